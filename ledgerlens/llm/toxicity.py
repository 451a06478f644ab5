"""Toxicity scores from two class-conditional Kneser-Ney language models.

Every labelled training text adds its words and word pairs to the counts of its
class, toxic or ordinary.  A word's probability in a class is its discounted
count, interpolated with a backoff distribution that both classes share: in how
many different contexts the word occurs.  An expression whose counts do not
differ between the classes beyond chance takes the shared estimate in both
models and so says nothing about toxicity; this is how rare expressions are
kept from adding noise.  A text's score compares its log-likelihoods under the
two models, divided by its number of words, and turns the difference into a
probability by a logistic curve fitted on the training texts.

Counts cover all training texts and are summed per expression by a shuffle.
The table of telling expressions is sent to the scoring tasks if it has at most
``MAX_EXPRESSIONS`` entries; a larger one is joined with the words of the texts.
Both ways use every entry.

Null and empty texts have no words and get the score of an even comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.wordhash import ALPHANUMERIC, Words, slices, words
from ledgerlens.session import materialize

DISCOUNT = 0.75
MIN_EVIDENCE = 20.0  # log-likelihood ratio statistic; chance exceeds it once in 100,000 expressions
MAX_EXPRESSIONS = 1 << 20  # of a table that every scoring task holds
THRESHOLD = 0.3
SMALL_LABELS = 2_000_000  # labels up to this number of rows are broadcast, more are joined by a shuffle
CURVE_STEP = 0.0005


def _expressions(found: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words, and of each word with the one before it (0 for a text's first word)."""
    word = found.hashes & np.uint64(0xFFFFFFFF)
    pair = np.zeros(len(word), np.uint64)
    pair[1:] = (word[:-1] << np.uint64(32)) | word[1:]
    pair[found.first[:-1][found.counts > 0]] = 0
    return word, pair


def _count_texts(labelled: DataFrame, buckets: int) -> DataFrame:
    """Expressions of each training text, once per text, packed by bucket of the last word."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), ALPHANUMERIC)
                toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
                keys = np.stack(_expressions(found), 1).ravel()
                owner = np.repeat(np.repeat(np.arange(len(toxic)), found.counts), 2)
                order = np.lexsort((keys, owner))
                keys, owner = keys[order], owner[order]
                fresh = keys > 0
                fresh[1:] &= (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                keys, marked = keys[fresh], toxic[owner[fresh]]
                home = ((keys & np.uint64(0xFFFFFFFF)) % np.uint64(buckets)).astype(np.int64) * 2 + marked
                order = np.argsort(home, kind="stable")
                cuts = np.searchsorted(home[order], np.arange(2 * buckets + 1))
                rows = [(k // 2, k % 2, keys[order[cuts[k]:cuts[k + 1]]].tobytes())
                        for k in range(2 * buckets) if cuts[k] < cuts[k + 1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()),
                     pa.array([r[2] for r in rows], pa.binary())], names=["bucket", "toxic", "keys"])

    return labelled.select("text", "toxic").mapInArrow(run, "bucket int, toxic int, keys binary")


def _telling(counts: DataFrame, toxic_texts: int, ordinary_texts: int, min_evidence: float) -> DataFrame:
    """Expressions with their counts per class and contexts, kept where the classes differ.

    One row per bucket, with evidence -1 and key 0, holds the bucket's totals.
    """
    share = toxic_texts / (toxic_texts + ordinary_texts)

    def run(blocks: pa.Table) -> pa.Table:
        marks = blocks.column("toxic").to_pylist()
        parts = [np.frombuffer(k.as_py(), np.uint64) for k in blocks.column("keys")]
        keys, inverse = np.unique(np.concatenate(parts), return_inverse=True)
        toxic = np.bincount(inverse, np.repeat(marks, [len(p) for p in parts]), len(keys))
        ordinary = np.bincount(inverse, minlength=len(keys)) - toxic
        single = keys < 1 << 32  # words sort before pairs
        word = keys[single]
        contexts = np.zeros(len(keys))
        last = np.searchsorted(word, keys[~single] & np.uint64(0xFFFFFFFF))
        contexts[single] = np.bincount(last, minlength=len(word)) + 1
        expected = (toxic + ordinary) * share, (toxic + ordinary) * (1 - share)
        evidence = 2 * sum(n * np.log(np.maximum(n, 1e-9) / e) for n, e in zip((toxic, ordinary), expected))
        keep = evidence > min_evidence
        columns = [np.append(keys[keep], np.uint64(0)).view(np.int64), np.append(evidence[keep], -1.0)]
        for values in (toxic, ordinary, contexts):
            columns.append(np.append(values[keep], values[single].sum()))
        columns.append(np.append(np.zeros(keep.sum()), len(word)))
        return pa.table(columns, names=["key", "evidence", "toxic", "ordinary", "contexts", "types"])

    return counts.groupBy("bucket").applyInArrow(
        run, "key long, evidence double, toxic double, ordinary double, contexts double, types double")


def _weights(found: DataFrame) -> DataFrame:
    """Log-likelihood ratio of every telling expression: key and weight."""
    total = found.filter("evidence < 0").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "contexts", "types"))).first()
    backoff = DISCOUNT * total.types / (total.toxic + total.ordinary)  # pooled, so that both classes back off alike
    shared = F.when(_is_word("key"), F.col("contexts") / total.contexts).otherwise(
        (F.col("toxic") + F.col("ordinary")) / (total.toxic + total.ordinary))
    toxic, ordinary = (F.log((1 - backoff) * F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / total[c] + backoff * shared)
                       for c in ("toxic", "ordinary"))
    return found.filter("evidence >= 0").select("key", (toxic - ordinary).alias("weight"))


def _is_word(key: str) -> F.Column:
    return F.shiftrightunsigned(key, 32) == 0


def fit(labelled: DataFrame, min_evidence: float = MIN_EVIDENCE, limit: int = MAX_EXPRESSIONS) -> dict:
    """Model from texts labelled 1 (toxic) or 0: log-likelihood ratios and the logistic curve.

    ``labelled`` has the columns text and toxic; other labels are left out.
    Without texts of both classes nothing tells them apart, and every text scores 0.
    The ratios are arrays, or the table ``expressions`` if there are more than ``limit``.
    """
    labelled = labelled.filter("toxic in (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, ordinary = sizes.get(1, 0), sizes.get(0, 0)
    model = {"keys": np.zeros(0, np.uint64), "weights": np.zeros(0), "slope": 0.0,
             "base": -30.0}
    if not toxic or not ordinary:
        return model
    buckets = max(16, int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    weights = _weights(materialize(_telling(_count_texts(labelled, buckets), toxic, ordinary, min_evidence), "expressions"))
    if weights.count() > limit:
        model["expressions"] = weights
    else:
        rows = weights.toPandas()
        keys = rows.key.to_numpy().view(np.uint64)
        order = np.argsort(keys)
        model["keys"], model["weights"] = keys[order], rows.weight.to_numpy()[order]
    curve = score_texts(labelled, model, ["toxic"]).groupBy(
        "row.toxic", F.round(F.col("ratio") / CURVE_STEP).alias("step")).count().collect()
    model["base"], model["slope"] = _logistic(np.array([r["step"] * CURVE_STEP for r in curve]),
                                              np.array([r["toxic"] for r in curve]), np.array([r["count"] for r in curve]))
    return model


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression on counted points, by damped Newton steps."""
    scale = max(float(np.sqrt((n * x * x).sum() / n.sum())), 1e-9)
    design, at = np.stack([np.ones(len(x)), x / scale], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -30, 30)))
        slope = design.T @ (n * (y - p)) - 1e-3 * at
        bend = (design * (n * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        at = at + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(at[0]), float(at[1] / scale)


def log_ratios(found: Words, model: dict) -> np.ndarray:
    """Length-normalised log-likelihood ratio of every text, toxic over ordinary."""
    keys, weights = model["keys"], model["weights"]
    if not len(keys) or not len(found.hashes):
        return np.zeros(len(found.first) - 1)

    def look_up(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(keys, some), len(keys) - 1)
        known = keys[at] == some
        return np.where(known, weights[at], 0.0), known

    word, pair = _expressions(found)
    alone, _ = look_up(word)
    together, known = look_up(pair)
    before = np.concatenate([[0.0], alone[:-1]])
    ratio = np.where(known, together - before, alone)  # P(w | h) = P(h w) / P(h); unknown pairs back off to the word
    total = np.concatenate([[0.0], np.cumsum(ratio)])
    return (total[found.first[1:]] - total[found.first[:-1]]) / np.maximum(found.counts, 1)


def _looked_up(rows: DataFrame, model: dict) -> DataFrame:
    """``log_ratios`` of every text, with the arrays of the model in each task."""
    shared = rows.sparkSession.sparkContext.broadcast({k: model[k] for k in ("keys", "weights")})

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                ratio = log_ratios(words(part.column("text"), ALPHANUMERIC), shared.value)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(ratio)], names=["row", "ratio"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ratio double")


def _joined(rows: DataFrame, expressions: DataFrame) -> DataFrame:
    """``log_ratios`` of every text by joins, for any number of expressions.

    The words of equal texts are averaged together, which gives each the same ratio.
    """
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), ALPHANUMERIC)
                word, pair = _expressions(found)
                text = part.column("digest").take(pa.array(np.repeat(np.arange(len(found.counts)), found.counts)))
                yield pa.RecordBatch.from_arrays([text, pa.array(word.view(np.int64)), pa.array(pair.view(np.int64))],
                                                 names=["digest", "word", "pair"])

    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    alone = expressions.filter(_is_word("key")).toDF("word", "alone")
    together = expressions.filter(~_is_word("key")).withColumn("word", F.shiftrightunsigned("key", 32)).join(
        alone, "word", "left").select(F.col("key").alias("pair"), (F.col("weight") - F.coalesce("alone", F.lit(0.0))).alias("together"))
    seen = rows.select("text", "digest").mapInArrow(run, "digest binary, word long, pair long")
    ratios = seen.join(together, "pair", "left").join(alone, "word", "left").groupBy("digest").agg(
        F.avg(F.coalesce("together", "alone", F.lit(0.0))).alias("ratio"))
    return rows.join(ratios, "digest", "left").select("row", F.coalesce("ratio", F.lit(0.0)).alias("ratio"))


def score_texts(docs: DataFrame, model: dict, keep: list[str]) -> DataFrame:
    """Score every text: row (a struct of the ``keep`` columns), ratio and score."""
    rows = docs.select(F.struct(*keep).alias("row"), "text")
    rated = _joined(rows, model["expressions"]) if "expressions" in model else _looked_up(rows, model)
    place = F.greatest(F.least(model["base"] + model["slope"] * F.col("ratio"), F.lit(30.0)), F.lit(-30.0))
    return rated.select("row", "ratio", (1 / (1 + F.exp(-place))).alias("score"))


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> dict:
    """Fit on the labelled documents outside the held-out quarter."""
    labels = labels.select("doc_id", "toxic").filter(F.col("toxic").isNotNull() & ~_held_out())
    if labels.limit(SMALL_LABELS + 1).count() <= SMALL_LABELS:
        labels = F.broadcast(labels)
    return fit(docs.select("doc_id", "text").filter(~_held_out()).join(labels, "doc_id"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; columns as they were."""
    return score_texts(docs, fit_on_labels(docs, labels), docs.columns).filter(F.col("score") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out (not used for fitting), score and predicted (1 from 0.3 on)."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{path}/labels.parquet"))
    return score_texts(docs, model, ["doc_id"]).select("row.doc_id", "score").select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
