"""Quality rules: counts of words, symbols and repeats, and a likelihood ratio of hashed n-grams.

Words and word pairs of a text are hashed into ``FEATURES`` bins.  A text's score
is the mean log-likelihood ratio of its bins between two multinomials: the texts
that are labelled as good, and the whole raw corpus.  Every text is kept or
dropped by fixed thresholds on these figures; nothing is sampled.

Null and empty texts have no words and fail the rules.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 10_000
LEAST_RATIO = -0.06  # mean log-likelihood ratio per word or pair
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW = 5
SPACE = r"[\x20\x09-\x0D]+"
SMALL_LABELS = 2_000_000  # labels up to this number of rows are broadcast, more are joined by a shuffle


def _words(text: str) -> F.Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACE)).otherwise(F.expr("cast(array() as array<string>)"))


def hashed_words(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns words and hashes (one 64-bit hash per word)."""
    return docs.withColumn("words", _words("text")).withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def _features() -> F.Column:
    """Bins of all words and word pairs."""
    alone = F.transform("hashes", lambda h: F.pmod(h, F.lit(FEATURES)).cast("int"))
    pairs = F.zip_with("hashes", F.slice("hashes", F.lit(2), F.greatest(F.size("hashes"), F.lit(1))),
                       lambda a, b: F.when(b.isNotNull(), F.pmod(F.xxhash64(a, b), F.lit(FEATURES)).cast("int")))
    return F.concat(alone, F.filter(pairs, lambda p: p.isNotNull()))


def fit_ratios(docs: DataFrame, labels: DataFrame) -> list[float]:
    """Log-likelihood ratio of every bin: texts labelled as good against all texts."""
    good = labels.filter("quality = 1").select("doc_id", F.lit(1).alias("good")).distinct()
    if good.limit(SMALL_LABELS + 1).count() <= SMALL_LABELS:
        good = F.broadcast(good)
    bins = hashed_words(docs.select("doc_id", "text").join(good, "doc_id", "left")).select(
        "good", F.explode(_features()).alias("bin"))
    counts = np.ones((2, FEATURES))  # every bin is counted once more
    for r in bins.groupBy("bin").agg(F.count("*").alias("n"), F.count("good").alias("n_good")).collect():
        counts[:, r["bin"]] += r["n_good"], r["n"]
    share = np.log(counts / counts.sum(1, keepdims=True))
    return [float(x) for x in share[0] - share[1]]


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside five-word windows that occur twice or more in their text.

    Only texts with a repeated window sort their windows to find where they are.
    """
    windows = F.when(F.size("hashes") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW)))))
    rows = rows.withColumn("windows", windows).withColumn("sorted", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    repeated = F.filter("sorted", lambda x, i: (F.get("sorted", i + 1)["w"] == x["w"])
                        | ((i > 0) & (F.get("sorted", F.greatest(i - 1, F.lit(0)))["w"] == x["w"])))
    places = F.array_sort(F.transform(repeated, lambda x: x["i"]))
    covered = F.aggregate(places, F.expr("named_struct('n', 0L, 'last', -5)"), lambda done, i: F.struct(
        (done["n"] + F.least(F.lit(WINDOW), i - done["last"])).alias("n"), i.alias("last")), lambda done: done["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("windows", "sorted")


def measure(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Figures, ratio and verdict for every row of ``docs`` (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    rows = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", lines.alias("lines"), F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    rows = hashed_words(rows).select(
        "doc_id", "hashes", "n_symbols", F.size("hashes").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    weights = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")
    rows = _repeated_words(rows).withColumn("bins", _features())
    ratio = F.aggregate("bins", F.lit(0.0), lambda total, b: total + F.get(weights, b)) / F.greatest(F.size("bins"), F.lit(1))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), ratio.alias("ratio")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    return measure(docs, fit_ratios(docs, spark.read.parquet(f"{path}/labels.parquet")))
