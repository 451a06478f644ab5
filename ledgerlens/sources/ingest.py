"""Loading raw files into clean lake tables.

* ``split_ledger`` checks the ledger's data rules: valid rows, one per
  txn_seq with NaN read as null, and a quarantine of invalid rows with the
  rule each one failed.
* ``ingest_ledger`` writes a full load, partitioned by trade year.
* ``merge_ledger_batches`` merges batches cut by record time and records the
  last merged cutoff, so a stopped merge resumes where it left off.
* ``upsert_quotes`` and ``upsert_fx_rates`` keep one bar per ticker and day
  (latest download wins) and one rate per pair and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import nan_to_null
from ledgerlens.schemas import LEDGER_COLUMNS, TABLE_SCHEMAS
from ledgerlens.sources import lake



def ledger_rules() -> dict:
    """The ledger's data rules by name: a row failing any of them is quarantined."""
    return {
        "missing_asset_id": F.col("asset_id").isNull(),
        "missing_owner_id": F.col("owner_id").isNull(),
        "missing_date": F.col("date").isNull(),
        "missing_quantity": F.col("quantity").isNull(),
        "missing_txn_seq": F.col("txn_seq").isNull(),
        "quantity_not_finite": F.isnan("quantity") | (F.abs("quantity") == F.lit(float("inf"))),
    }


PRICE_COLUMNS = ("price_fx", "price_eur", "amount", "quantity")
BAR_PRICE_COLUMNS = ("open", "high", "low", "close")
PARTITION = "year"


def read_raw(spark: SparkSession, source: str, table: str = "asset_transactions", fmt: str = "parquet") -> DataFrame:
    """Read raw files with the table's declared schema (no inference)."""
    reader = spark.read.schema(TABLE_SCHEMAS[table]).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    return reader.load(source)


@dataclass
class LedgerSplit:
    clean: DataFrame
    quarantine: DataFrame


def split_ledger(raw: DataFrame) -> LedgerSplit:
    """Valid rows (one per txn_seq, NaN read as null) and invalid rows with each failed rule."""
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in ledger_rules().items()]),
                      lambda x: x.isNotNull())
    tagged = raw.select(*LEDGER_COLUMNS).withColumn("_failed", failed)
    clean = tagged.where(F.size("_failed") == 0).drop("_failed").dropDuplicates(["txn_seq"])
    for c in PRICE_COLUMNS:
        clean = clean.withColumn(c, nan_to_null(c))
    quarantine = (tagged.where(F.size("_failed") > 0)
                  .select(*LEDGER_COLUMNS, F.explode("_failed").alias("rule")))
    return LedgerSplit(clean.select(*LEDGER_COLUMNS), quarantine)


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.year("date"))


def ingest_ledger(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Full load of the ledger into ``target/ledger`` and ``target/quarantine``; returns the clean table.

    Both tables are overwritten, so a rerun over the same files leaves them
    unchanged.
    """
    split = split_ledger(raw)
    lake.overwrite_table(_with_year(split.clean), f"{target}/ledger", PARTITION)
    lake.overwrite_table(split.quarantine, f"{target}/quarantine")
    return read_ledger_table(spark, target)


def read_ledger_table(spark: SparkSession, target: str) -> DataFrame:
    return lake.read_lake(spark, f"{target}/ledger").select(*LEDGER_COLUMNS)


def batch_bounds(cutoffs: Sequence) -> list[tuple]:
    """(low, high] record-time intervals of the batches, the last one open-ended."""
    points = [_as_ts(c) for c in cutoffs]
    if points != sorted(points) or len(set(points)) != len(points):
        raise ValueError("cutoffs must be strictly increasing")
    lows = [None, *points]
    highs = [*points, None]
    return list(zip(lows, highs))


def merge_ledger_batches(spark: SparkSession, raw: DataFrame, target: str, cutoffs: Sequence) -> DataFrame:
    """Merge the ledger into ``target/ledger`` batch by batch, in record-time order.

    After each batch the latest record time merged so far is recorded under
    ``target/_progress``, and a rerun goes on from there, whatever its cutoffs
    are.  The last batch takes every row not merged yet, whatever its record
    time, so a file that is delivered after later ones is not lost.
    A txn_seq already in the table is not added again, so replaying rows changes
    nothing and back-dated rows land in their trade year.  Invalid rows are kept
    in a quarantine partition named by where their batch began, which a replay
    of the same batch replaces; the last batch writes the whole quarantine anew.
    """
    progress = f"{target}/_progress"
    for low, high in batch_bounds(cutoffs):
        done = lake.read_last_marker(spark, progress)
        merged = dt.datetime.fromisoformat(done["high"]) if done else None
        if merged is not None and high is not None and high <= merged:
            continue
        start = max((t for t in (low, merged) if t is not None), default=None) if high is not None else None
        rows = raw
        if start is not None:  # inclusive: entries of the same record time may arrive later
            rows = rows.where(F.col("recorded_at") >= _utc(start))
        if high is not None:
            rows = rows.where(F.col("recorded_at") <= _utc(high))
        latest = rows.agg(F.unix_micros(F.max("recorded_at"))).first()[0]
        if latest is None:
            continue
        split = split_ledger(rows)
        lake.append_new_keys(spark, _with_year(split.clean), f"{target}/ledger", "txn_seq", PARTITION)
        began = 0 if start is None else _micros(start)
        fresh = split.quarantine.where(F.unix_micros("recorded_at") > began) if began else split.quarantine
        write = lake.overwrite_table if high is None else lake.overwrite_partitions
        write(fresh.withColumn("batch", F.lit(began).cast("long")), f"{target}/quarantine", "batch")
        lake.write_marker(spark, progress, {"batch": done["batch"] + 1 if done else 0,
                                            "high": (EPOCH + dt.timedelta(microseconds=latest)).isoformat()})
    return read_ledger_table(spark, target)


EPOCH = dt.datetime(1970, 1, 1)


def _micros(moment: dt.datetime) -> int:
    return (moment - EPOCH) // dt.timedelta(microseconds=1)


def _utc(moment: dt.datetime):
    """A moment given in UTC as a timestamp, whatever the session's time zone is."""
    return F.timestamp_micros(F.lit(_micros(moment)))


def upsert_quotes(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Merge bars into ``target`` keyed by (ticker, date); the latest fetched_at wins."""
    bars = raw.select(*[f.name for f in TABLE_SCHEMAS["quotes"].fields])
    for c in BAR_PRICE_COLUMNS:
        bars = bars.withColumn(c, nan_to_null(c))
    lake.upsert(spark, _with_year(bars), target, ["ticker", "date"], PARTITION, order_col="fetched_at")
    return lake.read_lake(spark, target).select(*bars.columns)


def upsert_fx_rates(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Merge rates into ``target`` keyed by (fx_ticker, date); a new batch replaces stored rates."""
    rates = raw.select("fx_ticker", "date", nan_to_null("rate").alias("rate"))
    lake.upsert(spark, _with_year(rates), target, ["fx_ticker", "date"], PARTITION)
    return lake.read_lake(spark, target).select(*rates.columns)


def _as_ts(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


# DuckDB forms of the ingested tables, as a full load over the raw tables.
LEDGER_INGEST_SQL = """
SELECT event_type, asset_id, owner_id, name, date, quantity,
       CASE WHEN isnan(price_fx) THEN NULL ELSE price_fx END AS price_fx,
       CASE WHEN isnan(price_eur) THEN NULL ELSE price_eur END AS price_eur,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       txn_seq, recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_seq) AS rn FROM asset_transactions
      WHERE asset_id IS NOT NULL AND owner_id IS NOT NULL AND date IS NOT NULL
        AND quantity IS NOT NULL AND txn_seq IS NOT NULL AND isfinite(quantity))
WHERE rn = 1
"""

QUOTES_UPSERT_SQL = """
SELECT ticker, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) AS rn FROM quotes)
WHERE rn = 1
"""

FX_RATES_INGEST_SQL = """
SELECT fx_ticker, date, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS rate
FROM (SELECT *, row_number() OVER (PARTITION BY fx_ticker, date) AS rn FROM fx_rates)
WHERE rn = 1
"""

TABLE_COPY_SQL = "SELECT * FROM asset_transactions"
