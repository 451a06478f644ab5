"""Copying a table from an operational relational database into the lake.

The read is split into ``num_partitions`` ranges of a numeric column, each
range one task with its own connection, so the copy scales with the cluster
instead of one connection.  Credentials are passed as arguments and go to
the driver as connection properties; they are never put in the URL or in SQL
text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schemas import TABLE_SCHEMAS


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=properties).first()
    return int(bounds["lo"] or 0), int(bounds["hi"] or 0)


def read_table_in_ranges(spark: SparkSession, url: str, table: str, user: str, password: str,
                         partition_column: str = "txn_seq", num_partitions: int = 64,
                         driver: str | None = None, fetch_size: int = 10_000,
                         declared: str = "asset_transactions") -> DataFrame:
    """Read ``table`` over JDBC in parallel ranges of ``partition_column``, cast to the declared schema."""
    props = {"user": user, "password": password, "fetchsize": str(fetch_size)}
    if driver:
        props["driver"] = driver
    lo, hi = column_bounds(spark, url, table, partition_column, props)
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                         numPartitions=num_partitions, properties=props)
    schema = TABLE_SCHEMAS[declared]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def copy_to_lake(df: DataFrame, target: str, partition_col: str | None = "date") -> None:
    """Write the copy as a Parquet table, replacing any earlier copy (rows kept as they are)."""
    out = df
    writer_col = None
    if partition_col:
        out = df.withColumn("year", F.year(partition_col))
        writer_col = "year"
    writer = out.write.mode("overwrite")
    if writer_col:
        writer = writer.partitionBy(writer_col)
    writer.parquet(target)
