"""Compare the vocabulary of every source with that of the other sources of its language.

The divergence of two sources is a sum over all terms of a function of their
two shares.  Most terms share their counts with many others, so terms are not
taken one by one: for every source and count there is a bitmap of the terms
that occur so often there.  ANDing two bitmaps and counting bits tells how many
terms have this pair of counts, and the function is computed once for them all.
The terms that a source lacks are the complement of its other bitmaps.

All arithmetic is exact.  Null texts, languages and sources count as ''.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

TERM = "[^\x00-\x40\x5b-\x60\x7b-\x7f]+"
LEAST_DOCUMENTS = 10
SCALE = 1_000_000_000
TOP_TERMS = 10

COUNTED_TERMS = 200_000  # terms that a task counts before it passes them on
DOCUMENT = 1 << 40  # added to a task's count of a term for each document with it, above all counts of the term itself
WORD_BITS = 64  # terms per bitmap
SOURCE_BLOCK = 128  # sources on each side of a comparison
CELLS = 1 << 20  # pairs of bitmaps ANDed at a time


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every term: lang, term, source, n and n_docs (documents of that source with the term)."""
    def run(batches):
        terms, counts = re.compile(TERM), defaultdict(Counter)

        def counted():
            for (lang, source), found in counts.items():
                n = np.fromiter(found.values(), np.int64, len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found.keys(), pa.string()),
                     pa.array([source] * len(found), pa.string()), pa.array(n % DOCUMENT), pa.array(n // DOCUMENT)],
                    names=["lang", "term", "source", "n", "n_docs"])
            counts.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                # Lower-casing bytes changes A-Z only.
                found = Counter(terms.findall(text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                total = counts[lang, source]
                for term, n in found.items():
                    total[term] += n + DOCUMENT
            if sum(map(len, counts.values())) > COUNTED_TERMS:
                yield from counted()
        yield from counted()

    found = docs.select("lang", "source", "text").mapInArrow(run, "lang string, term string, source string, n long, n_docs long")
    # Dealt by term, so that sums by term need no further shuffle.
    return found.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(count, total) -> F.Column:
    """Smoothed share of a term in units of 1 / SCALE; ``total`` includes two for every term."""
    whole = F.lit(SCALE).cast("decimal(10,0)") * (count + 2).cast("decimal(19,0)")
    return F.call_function("div", whole, total.cast("decimal(19,0)")) + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What terms of the shares p and q add to the divergence of two sources."""
    return (p - q) ** 2 // (p + q)


def _bitmaps(source: np.ndarray, term: np.ndarray, count: np.ndarray, totals: list[int]) -> tuple[np.ndarray, ...]:
    """A bitmap of terms for every source and count, in order of the sources: bitmaps, shares, and where each source begins.

    ``term`` numbers up to 64 terms.  A source's last bitmap has the terms it
    lacks, out of all terms that occur.
    """
    order = np.lexsort((count, source))
    source, count, bit = source[order], count[order], np.uint64(1) << term[order].astype(np.uint64)
    begins = np.flatnonzero(np.r_[True, (np.diff(source) != 0) | (np.diff(count) != 0)][:len(source)])
    bitmaps = np.bitwise_or.reduceat(bit, begins) if len(begins) else bit
    source, count = source[begins], count[begins]
    held = np.zeros(len(totals), np.uint64)
    np.bitwise_or.at(held, source, bitmaps)
    source = np.concatenate([source, np.arange(len(totals))])
    order = np.argsort(source, kind="stable")
    bitmaps, source = np.concatenate([bitmaps, ~held])[order], source[order]
    count = np.concatenate([count, np.zeros(len(totals), np.int64)])[order]
    shares = np.array([1 + SCALE * (c + 2) // totals[s] for c, s in zip(count.tolist(), source.tolist())], np.int64)
    return bitmaps, shares, np.searchsorted(source, np.arange(len(totals)))


def joint_divergence(postings: list[list[dict]], left: dict[str, int], right: dict[str, int]) -> np.ndarray:
    """Divergence of every source on the left from every source on the right, summed over up to 64 terms.

    ``postings`` lists the sources of each term with its count there; ``left``
    and ``right`` have the sources' totals.
    """
    terms = np.uint64((1 << len(postings)) - 1)
    sides = []
    for totals in (left, right):
        place = {source: k for k, source in enumerate(totals)}
        found = np.array([(place[p["source"]], k, p["n"]) for k, term in enumerate(postings) for p in term
                          if p["source"] in place], np.int64).reshape(-1, 3)
        sides.append(_bitmaps(*found.T, list(totals.values())))
    (bits_a, p, begins_a), (bits_b, q, begins_b) = sides
    step = max(1, CELLS // len(bits_b))
    rows = [np.add.reduceat(np.bitwise_count(bits_a[k:k + step, None] & bits_b & terms) * divergence(p[k:k + step, None], q),
                            begins_b, axis=1) for k in range(0, len(bits_a), step)]
    return np.add.reduceat(np.concatenate(rows), begins_a, axis=0)


def source_pairs(postings: DataFrame, totals: dict[str, dict[str, int]]) -> DataFrame:
    """Divergence of all pairs of sources with kept terms: lang, a, b (places of the sources in ``totals``) and value.

    Sources are compared in blocks, so a task holds the sums of one pair of
    blocks.  ``totals`` goes to all tasks; the result has the square of its rows.
    """
    spark, width = postings.sparkSession, SOURCE_BLOCK
    blocks = [(lang, a, b) for lang, found in totals.items()
              for a in range(0, len(found), width) for b in range(a, len(found), width)]
    blocks = spark.createDataFrame(blocks, "lang string, a int, b int")
    shared = spark.sparkContext.broadcast(totals)

    def run(batches):
        key, sums = None, None

        def done():
            lang, a, b = key
            for x, y, values in ((a, b, sums), (b, a, sums.T))[:1 if a == b else 2]:
                i, j = np.indices(values.shape)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * values.size), pa.array((x + i).ravel(), pa.int32()),
                                                  pa.array((y + j).ravel(), pa.int32()), pa.array(values.ravel(), pa.int64())],
                                                 names=["lang", "a", "b", "value"])

        for batch in batches:
            rows = batch.to_pylist()
            for now, group in groupby(rows, key=lambda r: (r["lang"], r["a"], r["b"])):
                if now != key:
                    if key:
                        yield from done()
                    key, sums = now, 0
                lang, a, b = now
                found = [r["sources"] for r in group]
                sources = list(shared.value[lang].items())
                left, right = (dict(sources[x:x + width]) for x in (a, b))
                for k in range(0, len(found), WORD_BITS):
                    sums = sums + joint_divergence(found[k:k + WORD_BITS], left, right)
        if key:
            yield from done()

    # Terms of about equal frequency have few different counts, hence few bitmaps.
    rows = postings.join(F.broadcast(blocks), "lang").select("lang", "a", "b", "total", "sources")
    rows = rows.sortWithinPartitions("lang", "a", "b", "total").drop("total")
    return rows.mapInArrow(run, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(
        F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """Divergence of each source from the others of its language, and the terms that set it apart.

    Only terms in ``least_documents`` documents of the language count.  Returns
    lang, source, part, item, value and rank: part ``pair`` has all other
    sources of the language, part ``term`` the ``top`` terms that the source
    uses more than its language does.  Larger values come first, then smaller
    items.  A language without such terms has pairs of value 0.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = docs.select("lang", "source").distinct().select(
        "lang", "source", (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("number"))
    groups = materialize(groups, "audit-sources")
    postings = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("n_docs").alias("n_docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("sources"))
    postings = materialize(postings.filter(F.col("n_docs") >= least_documents).drop("n_docs"), "audit-terms")

    used = postings.select("lang", "term", "total", F.inline("sources").alias("source", "n"))
    of_source = used.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    of_lang = postings.groupBy("lang").agg(F.sum("total").alias("lang_words"), F.count("*").alias("terms"))
    groups = materialize(groups.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").select(
        "lang", "source", "number", (F.coalesce("words", F.lit(0)) + 2 * F.col("terms")).alias("total_p"),
        (F.col("lang_words") + 2 * F.col("terms")).alias("total_q")), "audit-totals")

    totals: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, source, total in groups.filter("total_p is not null").orderBy("lang", "number").select(
            "lang", "source", "total_p").collect():
        totals[lang][source] = total
    a, b = (groups.select("lang", F.col("number").alias(number), F.col("source").alias(name))
            for number, name in (("a", "source"), ("b", "item")))
    pairs = a.join(b, "lang").filter("a <> b").join(source_pairs(postings, dict(totals)), ["lang", "a", "b"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    p, q = _share(F.col("n"), F.col("total_p")), _share(F.col("total"), F.col("total_q"))
    terms = used.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), p.alias("p"), q.alias("q")).filter(
        "p > q").withColumn("value", F.expr("(p - q) * (p - q) div (p + q)")).drop("p", "q")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(ranked)).union(
        terms.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= top))


def document_source_audit(spark: SparkSession, path: str) -> DataFrame:
    """Vocabulary audit of all sources of the documents."""
    return audit_sources(spark.read.parquet(f"{path}/documents.parquet"))


# DuckDB form of the audit over a table named documents.
SOURCE_AUDIT_SQL = """
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS (
    SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT *, row_number() OVER () AS row FROM docs)
), kept AS (
    SELECT lang, term, count(*) AS total FROM found GROUP BY ALL HAVING count(DISTINCT row) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT s.lang, s.source, k.term, k.total, count(f.term) AS n
    FROM sources s JOIN kept k USING (lang) LEFT JOIN found f ON (f.lang, f.source, f.term) = (s.lang, s.source, k.term) GROUP BY ALL
), sums AS (
    SELECT lang, source, sum(n)::HUGEINT AS words, sum(total)::HUGEINT AS lang_words, count(*) AS terms FROM counts GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 2) // (words + 2 * terms) AS p,
           1 + 1000000000::HUGEINT * (total + 2) // (lang_words + 2 * terms) AS q
    FROM counts JOIN sums USING (lang, source)
), results AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON (x.lang, x.source) = (a.lang, a.source)
    LEFT JOIN shares y ON (y.lang, y.source, y.term) = (b.lang, b.source, x.term) GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM results
)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
