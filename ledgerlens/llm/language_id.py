"""Language identification by known words first, then ever shorter character n-grams.

A word (a run of letters, in lower case) that was seen in training is scored by
its log frequency in each language.  An unseen word falls back to its character
4-grams, then 3-grams, 2-grams and single characters, taking the longest order
of which any is known.  A text gets the language with the highest sum over all
its words.

Frequencies come from a sample of about ``TRAINING_TEXTS`` whole texts, chosen by
a hash of the id, and keep the ``MAX_ENTRIES`` most frequent words and n-grams;
both bound the table that is sent to the scoring tasks.

A text that is null or has no letter gets the language und and score 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.characters import LETTER, character_classes, code_points
from ledgerlens.llm.wordhash import mix, slices

TRAINING_TEXTS = 20_000
MAX_ENTRIES = 200_000
LONGEST = 4
SMOOTHING = 0.5
UNKNOWN = "und"
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points with a 0 around every word, where words start (at that 0) and end, and each word's text."""
    _, codes, starts = code_points(texts, lower=True)
    letters = character_classes()[codes] == LETTER
    begin = letters.copy()
    begin[1:] &= ~letters[:-1]
    begin[starts[:-1][starts[:-1] < len(codes)]] = letters[starts[:-1][starts[:-1] < len(codes)]]
    first = np.flatnonzero(begin)
    own = np.searchsorted(starts, first, "right") - 1
    kept, word = codes[letters], np.cumsum(begin)[letters] - 1
    length = np.bincount(word, minlength=len(first))
    start = np.cumsum(length + 1) - (length + 1)
    padded = np.zeros(len(kept) + len(first) + 1, np.uint64)
    padded[np.arange(len(kept)) + word + 1] = kept
    return padded, start, start + length + 1, own


def _word_hashes(padded: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    powers = np.cumprod(np.full(int(length.max()), _STEP, np.uint64))
    at = np.arange(end[-1]) - np.repeat(start, length)
    return mix(np.add.reduceat(mix(padded[:end[-1]] + np.uint64(1)) * powers[at], start))


def _grams(padded: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters from every position on."""
    total = np.full(max(len(padded) - size + 1, 0), np.uint64(size))
    for k in range(size):
        total = total * _STEP + padded[k:len(padded) - size + 1 + k]
    return mix(total)


def _inside(start: np.ndarray, end: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose n-gram lies in one word, its closing 0 included, and the word of each."""
    first = start + (size == 1)
    count = np.maximum(end - first + (size > 1) - size + 1, 0)
    word = np.repeat(np.arange(len(start)), count)
    return np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + first[word], word


def fit(labelled: DataFrame, limit: int = MAX_ENTRIES) -> dict:
    """Log frequencies of words (order 0) and character n-grams per language, from columns text and lang."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                padded, start, end, own = _letter_runs(part.column("text"))
                lang = np.array(part.column("lang").to_pylist(), object)[own]
                counted = [(0, _word_hashes(padded, start, end), lang)]
                for size in range(1, LONGEST + 1):
                    at, word = _inside(start, end, size)
                    counted.append((size, _grams(padded, size)[at], lang[word]))
                for size, keys, langs in counted:
                    if len(keys):
                        table = pd.DataFrame({"key": keys.view(np.int64), "lang": langs}).groupby(["key", "lang"]).size()
                        table = table.rename("n").reset_index()
                        table.insert(0, "size", np.int32(size))
                        yield pa.RecordBatch.from_pandas(table, pa.schema(
                            [("size", pa.int32()), ("key", pa.int64()), ("lang", pa.string()), ("n", pa.int64())]), False)

    counts = labelled.select("text", "lang").mapInArrow(run, "size int, key long, lang string, n long")
    entries = counts.groupBy("size", "key", "lang").agg(F.sum("n").alias("n")).groupBy("size", "key").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by_lang"))
    entries = entries.filter("size > 0 or n > 1").orderBy(F.desc("n"), "size", "key").limit(limit).collect()
    langs = sorted({lang for r in entries for lang in r["by_lang"]})
    model = {"langs": langs, "orders": {}}
    for size in range(LONGEST + 1):
        rows = sorted((r for r in entries if r["size"] == size), key=lambda r: r["key"] % (1 << 64))
        n = np.array([[r["by_lang"].get(lang, 0) for lang in langs] for r in rows], float).reshape(len(rows), len(langs))
        share = (n + SMOOTHING) / (n.sum(0) + SMOOTHING * max(len(rows), 1))
        model["orders"][size] = np.array([r["key"] for r in rows], np.int64).view(np.uint64), np.log(share)
    return model


def score_languages(texts: pa.Array, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Sum of log frequencies per text and language, and the number of scored words per text."""
    padded, start, end, own = _letter_runs(texts)
    scores = np.zeros((len(start), len(model["langs"])))

    def look_up(size: int, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = model["orders"][size][0]
        if not len(keys):
            return np.zeros(len(some), np.int64), np.zeros(len(some), bool)
        at = np.minimum(np.searchsorted(keys, some), len(keys) - 1)
        return at, keys[at] == some

    at, known = look_up(0, _word_hashes(padded, start, end))
    scores[known] = model["orders"][0][1][at[known]]
    left = np.flatnonzero(~known)
    for size in range(LONGEST, 0, -1):
        if not len(left):
            break
        place, word = _inside(start[left], end[left], size)
        at, known = look_up(size, _grams(padded, size)[place])
        word, at = word[known], at[known]
        hits = np.bincount(word, minlength=len(left))
        for k in range(len(model["langs"])):
            total = np.bincount(word, model["orders"][size][1][at, k], len(left))
            scores[left, k] = total / np.maximum(hits, 1)
        left = left[hits == 0]
    sums = np.stack([np.bincount(own, scores[:, k], len(texts)) for k in range(len(model["langs"]))]
                    or [np.zeros(len(texts))], 1)
    return sums, np.bincount(own, minlength=len(texts))


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """Language of every text: doc_id, lang_pred and score, the probability of that language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        names = np.array([*shared.value["langs"], UNKNOWN], object)
        for batch in batches:
            for part in slices(batch):
                sums, count = score_languages(part.column("text"), shared.value)
                best = sums.argmax(1)
                odds = 1 / np.exp(np.maximum(sums - sums.max(1, keepdims=True), -700)).sum(1)
                none = (count == 0) | (len(names) == 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[np.where(none, len(names) - 1, best)], pa.string()),
                     pa.array(np.where(none, 0.0, odds))], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, path: str, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Language of every document: doc_id, held_out (not used for fitting), lang_pred and score."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    usable = docs.filter(~_held_out() & F.col("lang").isNotNull())
    share = min(1.0, training_texts / max(usable.count(), 1))
    sample = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return identify(docs, fit(sample)).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score")
