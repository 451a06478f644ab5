"""Reproducible shuffle into shards by a Feistel permutation of global row numbers.

Rows get gapless numbers from 0 on, in an order fixed by their content alone:
by hash bucket, then key.  A keyed Feistel network permutes the numbers; values
that fall outside the table's length are permuted again until they fall inside
(cycle walking).  Position p of the permuted order is slot p div n of shard
p mod n, so shard and slot of any row number can be computed without the data,
shards differ by one row at most, and slots have no gaps.

Rows equal in all columns are numbered among themselves in any order.  A null
key is a key like any other.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SHARDS = 40
SEED = 20_240_601
ROUNDS = 4
ROWS_PER_BUCKET = 50_000


def number_rows(rows: DataFrame, total: int, order: list[str]) -> DataFrame:
    """Add row_number from 0 on: by hash bucket of ``order``, then by ``order`` within a bucket.

    A bucket holds about 50,000 rows, so no task sorts the whole table; only the
    buckets' sizes are summed up in one place.
    """
    buckets = max(1, math.ceil(total / ROWS_PER_BUCKET)) * 4
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_bucket").count().select(
        "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return rows.withColumn("_inside", inside).join(offsets, "_bucket").withColumn(
        "row_number", F.col("_offset") + F.col("_inside") - 1).drop("_bucket", "_offset", "_inside")


def permute(number: F.Column, total: int, seed: int = SEED) -> F.Column:
    """Keyed permutation of the numbers 0 .. total - 1.

    The network works on pairs (number mod a, number div a) with a * b just
    above ``total``, so fewer than a values lie outside and a walk is at most
    that long plus one; for large tables 16 steps leave a chance below
    (1 / sqrt(total)) ** 16, which would raise an error and call for another seed.
    """
    a = max(1, math.isqrt(max(total - 1, 0)) + 1)
    b = max(1, -(-total // a))

    def once(x: F.Column) -> F.Column:
        left, right = x % a, F.floor(x / a)
        for step in range(ROUNDS):
            if step % 2:
                right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed + step)), F.lit(b)), F.lit(b))
            else:
                left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed + step)), F.lit(a)), F.lit(a))
        return (left + right * a).cast("long")

    steps = min(a * b - total + 1, 16)
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), once(number.cast("long")),
                         lambda x, _: F.when(x < total, x).otherwise(once(x)))
    return F.when(walked < total, walked).otherwise(F.raise_error(F.lit("walk too long: use another seed")).cast("long"))


def assign_shards(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add shard and slot to every row, in place of columns of these names; ``order`` lists columns that tell the rows apart."""
    total = rows.count()
    kept = F.struct(*[c for c in rows.columns if c not in ("shard", "slot")])
    keyed = rows.select(kept.alias("row"), *[F.col(c).alias(f"order_{i}") for i, c in enumerate(order)])
    numbered = number_rows(keyed, total, [f"order_{i}" for i in range(len(order))])
    return numbered.select("row", permute(F.col("row_number"), total, seed).alias("place")).select(
        "row.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).cast("long").alias("slot"))


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Shard and slot of every document, with counts per shard at most one apart (law rows)."""
    docs = spark.read.parquet(f"{path}/documents.parquet").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
