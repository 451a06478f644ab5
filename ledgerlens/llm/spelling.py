"""Group spelling variants: rare words with the frequent word one edit away.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Such an edit leaves the first or the last half of the shorter
word as it is, so near words share a half, and only words with an equal half
and about equal length are compared: their other parts are sorted, and the
edit matrix of every word against the sorted list is filled by one scan.  Only
the three cells around the diagonal matter.  Their rows are computed once per
shared prefix, as adjacent common prefix lengths tell, and all words behind a
prefix that already needs more than one edit are skipped.

Words are compared by code points.  A null text has no words.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]"
LEAST_LENGTH = 6
LEAST_COUNT = 5
RATIO = 5  # a form occurs this many times as often as its variant
SLIP = 199  # one word in so many loses a letter

COUNTED_WORDS = 200_000  # words that a task counts before it passes them on
SLICE_CELLS = 2_000_000  # code points compared at a time
BLOCK_WORDS = 10_000  # words matched with the sorted list at a time
FAR = 9  # any distance over one


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, slip: int | None = SLIP) -> DataFrame:
    """Words of all texts and how often they occur: word and n.

    Words are runs of Latin letters with A-Z in lower case.  With ``slip``, a
    word loses one letter in about one of so many documents, chosen by a
    checksum of document and word, as a known share of typing errors to judge
    the grouping by.
    """
    def run(batches):
        runs, counts = re.compile(f"{LETTERS}{{{least_length},}}"), Counter()

        def counted():
            out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                             names=["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                # Lower-casing bytes changes A-Z only.
                text = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                found, seed = Counter(runs.findall(text)), zlib.crc32(f"{doc_id}:".encode())
                for word, n in found.items():
                    if slip and (h := zlib.crc32(word.encode(), seed)) % slip == 0:
                        at = h % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < least_length:
                            continue
                    counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    return docs.select("doc_id", "text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def halves(words: DataFrame) -> DataFrame:
    """Every word by its halves: size, side, half, rest and n.

    ``size`` is the length of the shorter word of a pair, so a word has one row
    per side as the shorter and one as the longer.  Side 0 shares the first
    size / 2 characters, side 1 the others.
    """
    length = F.length("word")
    sizes = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    first = (F.col("size") / 2).cast("int")
    last = F.col("size") - first
    return sizes.select("size", "n", "word", F.explode(F.array(F.lit(0), F.lit(1))).alias("side")).select(
        "size", "side", "n",
        F.when(F.col("side") == 0, F.substring("word", F.lit(1), first)).otherwise(
            F.substring("word", length - last + 1, last)).alias("half"),
        F.when(F.col("side") == 0, F.substring("word", first + 1, length)).otherwise(
            F.substring("word", F.lit(1), length - last)).alias("rest"))


def _matrix(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words, one row each, filled up with zeros; and the words' lengths."""
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    codes = np.zeros((len(words), int(length.max(initial=0)) + 2), np.uint32)
    inside = np.arange(codes.shape[1]) < length[:, None]
    codes[inside] = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    return codes, length


def one_edit_apart(rest: pa.Array, group: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs one edit apart within a group: a word that asks, and one as long or one longer.

    ``rest`` is sorted within each group and has no word twice there.
    """
    codes, length = _matrix(rest)
    # Length of the prefix shared with the word before; -1 where a group begins.
    shared = np.full(len(rest), -1)
    differs = codes[1:] != codes[:-1]
    shared[1:] = np.where(group[1:] == group[:-1], differs.argmax(1), -1)
    firsts = np.flatnonzero(shared < 0)
    group_end = np.append(firsts[1:], len(rest))
    group_of = np.cumsum(shared < 0) - 1
    pairs = [(np.zeros(0, np.int64),) * 2]
    asking = np.flatnonzero(asks)
    for begin in range(0, len(asking), BLOCK_WORDS):
        # A row of the edit matrix per word that asks (q) and prefix; the prefix is that of the words from lo to hi.
        q = asking[begin:begin + BLOCK_WORDS]
        lo, hi = firsts[group_of[q]], group_end[group_of[q]]
        left, middle, right = np.full(len(q), FAR), np.zeros(len(q), np.int64), np.ones(len(q), np.int64)
        depth = 0
        while len(q):
            # Prefixes one longer begin where the shared prefix is not.
            starts = np.flatnonzero(shared <= depth)
            ends = np.append(starts[1:], len(rest))
            a, b = np.searchsorted(starts, lo), np.searchsorted(starts, hi)
            row = np.repeat(np.arange(len(q)), b - a)
            at = np.arange(len(row)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[row]
            longer = length[starts[at]] > depth
            row, at = row[longer], at[longer]
            q, lo, hi, left, middle, right = q[row], starts[at], ends[at], left[row], middle[row], right[row]
            depth += 1
            letter, last = codes[lo, depth - 1], codes.shape[1] - 1
            before = codes[q, depth - 2] if depth > 1 else np.zeros(len(q), np.uint32)
            left = np.minimum(left + (before != letter), middle + 1)
            middle = np.minimum(np.minimum(middle + (codes[q, depth - 1] != letter), right + 1), left + 1)
            right = np.minimum(right + (codes[q, min(depth, last)] != letter), middle + 1)
            left, middle, right = (np.where(depth + k <= length[q], cell, FAR)
                                   for k, cell in ((-1, left), (0, middle), (1, right)))
            done = length[lo] == depth
            distance = np.where(length[q] == depth, middle, np.where(length[q] == depth - 1, left, FAR))
            hit = done & (distance == 1)
            pairs.append((q[hit], lo[hit]))
            near = np.minimum(np.minimum(left, middle), right) <= 1
            q, lo, hi, left, middle, right = (x[near] for x in (q, lo, hi, left, middle, right))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sorted rows in slices of about SLICE_CELLS code points that end where a group ends, with group numbers."""
    waiting: list[pa.RecordBatch] = []

    def joined() -> tuple[pa.RecordBatch, np.ndarray]:
        rows = pa.Table.from_batches(waiting).combine_chunks().to_batches()[0]
        new = np.zeros(len(rows), bool)
        for name in ("size", "side", "half"):
            column = rows.column(name)
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        return rows, np.cumsum(new)

    cells, enough = 0, SLICE_CELLS
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            cells += batch.num_rows * (pc.max(batch.column("size")).as_py() + 2)
        if cells > enough:
            rows, group = joined()
            cut = int(np.searchsorted(group, group[-1]))
            if cut:
                yield rows.slice(0, cut), group[:cut]
            waiting = [rows.slice(cut)]
            cells = (len(rows) - cut) * (pc.max(waiting[0].column("size")).as_py() + 2)
            enough = max(SLICE_CELLS, 2 * cells)
    if waiting:
        yield joined()


def nearest_words(words: DataFrame) -> DataFrame:
    """Near words of every word that has any: word, n_near, and near, the most frequent of them (near_n times).

    ``words`` has distinct words and n.  Of equally frequent near words the
    first in code-point order counts.
    """
    def run(batches):
        for rows, group in _whole_groups(batches):
            size, side = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("size", "side"))
            half, rest, n = rows.column("half"), rows.column("rest"), rows.column("n").to_numpy(zero_copy_only=False)
            whole = pc.if_else(pa.array(side == 0), pc.binary_join_element_wise(half, rest, ""),
                               pc.binary_join_element_wise(rest, half, ""))
            short = pc.utf8_length(whole).to_numpy(zero_copy_only=False) == size
            a, b = one_edit_apart(rest, group, short)
            # Pairs that share both halves count on side 0.
            again = side[a] == 1
            again[again] = [y.startswith(x) for x, y in zip(rest.take(pa.array(a[again])).to_pylist(),
                                                            rest.take(pa.array(b[again])).to_pylist())]
            a, b = a[~again], b[~again]
            both = short[b]  # two words of equal length ask for each other
            word, near = np.concatenate([a, b[~both]]), np.concatenate([b, a[~both]])
            rank = pc.rank(whole, tiebreaker="dense").to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.lexsort((rank[near], -n[near], word))
            word, near = word[order], near[order]
            of, best, count = np.unique(word, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [whole.take(pa.array(of)), pa.array(count, pa.int64()), whole.take(pa.array(near[best])),
                 pa.array(n[near[best]], pa.int64())], names=["word", "n_near", "near", "near_n"])

    columns = ("size", "side", "half")
    found = halves(words).repartition(*columns).sortWithinPartitions(*columns, "rest").mapInArrow(
        run, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.n")).alias("near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """Where each word ends up when forms are followed to the last: word and root.

    Each pass doubles the steps taken, so a few suffice: every step leads to a
    word RATIO times as frequent.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if moved.filter("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")


def spelling_variants(docs: DataFrame, least_count: int = LEAST_COUNT, ratio: int = RATIO, slip: int | None = None,
                      least_length: int = LEAST_LENGTH) -> DataFrame:
    """Every word with its more frequent spelling.

    Returns word, form (its most frequent near word, if that occurs ``ratio``
    times as often; else null), root (the last of the forms, or the word
    itself), n, n_near and form_n.
    """
    words = materialize(word_counts(docs, least_length, slip).filter(F.col("n") >= least_count), "spelling-words")
    named = materialize(words.join(nearest_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(F.col("near_n") >= ratio * F.col("n"), F.col(c)).alias(name)
          for c, name in (("near", "form"), ("near_n", "form_n")))),
        "spelling-forms")
    return named.join(last_forms(named.filter("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, path: str) -> DataFrame:
    """Spelling variants among the words of all documents, with the known share of typing errors."""
    return spelling_variants(spark.read.parquet(f"{path}/documents.parquet"), slip=SLIP)
