"""Benchmark decontamination by a broadcast set of normalised test n-grams.

Every window of ten normalised words of a benchmark text is hashed into a set
that is sent to all tasks; the tasks slide the same window over whole training
texts, look each hash up and compare the words themselves where one is found.
The documents are never shuffled.

A benchmark is sent in parts of at most ``PART_CHARS`` characters.  One that
needs several parts is scanned part by part, with the words hit so far written
out in between, so that no task ever holds more than one part.

Nulls and empty texts have no words and are never hit.  An item of fewer than
ten words is a window of its own length; an item without words matches nothing.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.wordhash import ALPHANUMERIC, Words, slices, windows, words
from ledgerlens.session import materialize

WINDOW = 10
PART_CHARS = 16_000_000

HIT_COLUMNS = "n_words long, hits binary, item_ids array<string>"


def _spelled(found: Words, at: int, width: int) -> bytes:
    """The words of a window in lower case, to compare windows of equal hash."""
    return b" ".join(found.data[a:b].tobytes() for a, b in
                     zip(found.starts[at:at + width], found.ends[at:at + width])).lower()


def test_windows(item_ids: list, texts: list, width: int = WINDOW) -> dict[int, dict[int, dict[bytes, set[str]]]]:
    """Windows of benchmark texts: by length, then hash, then words, the items they occur in."""
    found = words(pa.array(texts, pa.string()), ALPHANUMERIC)
    by_length: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    text_of = np.repeat(np.arange(len(texts)), found.counts)
    for length in sorted({min(int(n), width) for n in found.counts if n}):
        for h, at in zip(*windows(found, length)):
            if length == min(int(found.counts[text_of[at]]), width):
                by_length[length][int(h)][_spelled(found, at, length)].add(str(item_ids[text_of[at]]))
    return {n: {h: dict(w) for h, w in hashes.items()} for n, hashes in by_length.items()}


def _scan(rows: DataFrame, grams: dict) -> DataFrame:
    """Add one part's hits to ``rows`` (row, text, n_words, hits, item_ids)."""
    shared = rows.sparkSession.sparkContext.broadcast(grams)

    def run(batches):
        known = {n: np.array(sorted(hashes), np.uint64) for n, hashes in shared.value.items()}
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), ALPHANUMERIC)
                hit = np.zeros(len(found.hashes) + 1, np.int64)  # +1 where a hit window starts, -1 after it
                items = [set(x or ()) for x in part.column("item_ids").to_pylist()]
                for length, have in known.items():
                    hashes, at = windows(found, length)
                    near = np.minimum(np.searchsorted(have, hashes), len(have) - 1)
                    for k in np.flatnonzero(have[near] == hashes):
                        start = int(at[k])
                        if owners := shared.value[length][int(hashes[k])].get(_spelled(found, start, length)):
                            hit[start] += 1
                            hit[start + length] -= 1
                            items[np.searchsorted(found.first, start, "right") - 1] |= owners
                inside = np.cumsum(hit)[:-1] > 0
                flags = []
                for i, before in enumerate(part.column("hits").to_pylist()):
                    own = inside[found.first[i]:found.first[i + 1]]
                    if before:
                        own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
                    flags.append(np.packbits(own).tobytes() if own.any() else b"")
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("text"), pa.array(found.counts, pa.int64()),
                     pa.array(flags, pa.binary()), pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    names=["row", "text", "n_words", "hits", "item_ids"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, text string, {HIT_COLUMNS}")


def find_test_windows(docs: DataFrame, benchmark: DataFrame, keep: list[str],
                      part_chars: int = PART_CHARS) -> DataFrame:
    """Hit words and benchmark items of every document.

    Returns row (a struct of the ``keep`` columns), n_words, hits (one bit per
    word, highest bit first; empty without a hit) and item_ids (the items with
    a window in the text, sorted as strings).
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // part_chars + 1
    found = docs.select(F.struct(*keep).alias("row"), "text", F.lit(0).cast("long").alias("n_words"),
                        F.lit(None).cast("binary").alias("hits"), F.lit(None).cast("array<string>").alias("item_ids"))
    for part in range(parts):
        rows = benchmark.select("item_id", "text").filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _scan(found, test_windows([r[0] for r in rows], [r[1] for r in rows]))
        if part < parts - 1:
            found = materialize(found, "test-windows")
    return found.drop("text")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a window of a benchmark text; columns as they were."""
    return find_test_windows(docs, benchmark, docs.columns).filter(F.length("hits") == 0).select("row.*")


def benchmark_overlap(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document lies in windows of benchmark texts.

    One row per document: doc_id, n_words, n_hit (words inside such windows),
    n_items, items_sha256 (of the sorted item ids joined by commas) and
    contaminated.
    """
    def summary(batches):
        for b in batches:
            hits = [int(np.unpackbits(np.frombuffer(h, np.uint8)).sum()) for h in b.column("hits").to_pylist()]
            items = b.column("item_ids").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [b.column("doc_id"), b.column("n_words"), pa.array(hits, pa.int64()),
                 pa.array([len(x) for x in items], pa.int64()),
                 pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]),
                 pa.array([h > 0 for h in hits])],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    found = find_test_windows(spark.read.parquet(f"{path}/documents.parquet"),
                              spark.read.parquet(f"{path}/benchmark.parquet"), ["doc_id"])
    return found.select("row.doc_id", "n_words", "hits", "item_ids").mapInArrow(summary, "doc_id long, n_words long, n_hit long, n_items long, "
                                     "items_sha256 string, contaminated boolean")
