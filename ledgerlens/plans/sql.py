"""Caller-supplied SELECT statements with bound parameters over the portfolio tables.

The tables are registered as temporary views under their own names and the
statement runs through ``spark.sql`` with named parameters (``:name``), so
values are bound, never pasted into the text, and Catalyst plans the query
like any other: filters and projections reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources.tables import load_tables

QUERY_TABLES = ("asset_transactions", "asset_ids", "asset_info", "asset_owner", "quotes", "fx_rates")

# Trades and net quantity per owner and asset within a date range.
TRADES_IN_RANGE_SQL = """
SELECT owner_id, asset_id, COUNT(*) AS trades, SUM(quantity) AS quantity, SUM(amount) AS amount
FROM asset_transactions
WHERE date >= :start_date AND date < :end_date
GROUP BY owner_id, asset_id
"""

# Parsed statements that do more than read: commands, inserts and writes to folders.
_WRITES = ("Command", "ParsedStatement", "InsertIntoDir")


def register_tables(spark: SparkSession, path: str, names=QUERY_TABLES) -> None:
    t = load_tables(spark, path)
    for name in names:
        t.get(name).createOrReplaceTempView(name)


def is_read_only(spark: SparkSession, query: str) -> bool:
    """Whether Spark's parser reads the text as one query without any part that writes or changes settings."""
    try:
        plans = [spark._jsparkSession.sessionState().sqlParser().parsePlan(query)]
    except ParseException:
        return False
    load = spark._jvm.java.lang.Thread.currentThread().getContextClassLoader().loadClass
    writes = [load(f"org.apache.spark.sql.catalyst.plans.logical.{name}") for name in _WRITES]
    while plans:
        plan = plans.pop()
        if any(kind.isInstance(plan) for kind in writes):
            return False
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
    return True


def run_select(spark: SparkSession, path: str, query: str, params: dict | None = None) -> DataFrame:
    """Run a SELECT (or WITH ... SELECT) with named parameters over the tables under ``path``."""
    if not is_read_only(spark, query):
        raise ValueError("only a single SELECT statement is accepted")
    register_tables(spark, path)
    return spark.sql(query, args=params or {})
