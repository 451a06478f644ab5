"""Streaming jobs over the trade ledger and the quote feed.

A txn_seq is counted once, whenever its copies arrive: repeats are recognised
by the keys seen so far, which the stream's checkpoint keeps, and not by age.
A file that is delivered late therefore still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import QTY_TYPE, nan_to_null

CLOSE_AFTER_DAYS = 7
DAY_MICROS = 86_400_000_000


def once_per_entry(ledger: DataFrame) -> DataFrame:
    """The stream with each txn_seq once."""
    return ledger.dropDuplicates(["txn_seq"])


def net_positions_stream(ledger: DataFrame) -> DataFrame:
    """Running exact net quantity, trade count and latest record time per owner and asset."""
    rows = once_per_entry(ledger)
    return (rows.groupBy("owner_id", "asset_id")
            .agg(F.sum(nan_to_null("quantity").cast(QTY_TYPE)).alias("quantity"),
                 F.count(F.lit(1)).alias("trades"),
                 F.max("recorded_at").alias("last_recorded_at")))


def delay_days(recorded_at="recorded_at", date="date"):
    """Whole days from the start (00:00 UTC) of the trade date to the record time, rounded down."""
    micros = F.unix_micros(F.col(recorded_at)) - F.unix_micros(F.to_timestamp(F.col(date)))
    return F.floor(micros / F.lit(DAY_MICROS)).cast("int")


def late_trades_stream(ledger: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Entries recorded more than ``max_delay_days`` days after the start of their trade date."""
    limit = F.to_timestamp("date") + F.make_interval(days=F.lit(max_delay_days))
    rows = once_per_entry(ledger.where(F.col("recorded_at") > limit))
    return rows.select("txn_seq", "owner_id", "asset_id", "date", "recorded_at",
                       delay_days().alias("delay_days"))


def latest_quotes_stream(quotes: DataFrame) -> DataFrame:
    """Per ticker: the latest bar date with a usable close, and that day's latest download."""
    usable = quotes.where(F.col("close").isNotNull() & ~F.isnan("close"))
    best = F.max(F.struct("date", "fetched_at", "close")).alias("_b")
    return usable.groupBy("ticker").agg(best).select("ticker", "_b.date", "_b.close", "_b.fetched_at")


def _day_start(date="date"):
    return F.to_timestamp(F.col(date))


def on_time(close_after_days: int = CLOSE_AFTER_DAYS):
    """Recorded before 00:00 UTC of the day ``close_after_days + 1`` days after the trade date."""
    return F.col("recorded_at") < _day_start() + F.make_interval(days=F.lit(close_after_days + 1))


def daily_trade_totals_stream(ledger: DataFrame, close_after_days: int = CLOSE_AFTER_DAYS) -> DataFrame:
    """Bought and sold EUR per owner and trade day over on-time entries; a day closes a week after it ends.

    Event time is the start of the trade day, with a watermark of
    ``close_after_days`` days: a day's state is dropped once the watermark
    passes the day's end, and rows for a closed day are dropped.  In update
    mode each batch emits the days it changed.
    """
    rows = (ledger.where(on_time(close_after_days))
            .withColumn("day", _day_start())
            .withWatermark("day", f"{close_after_days} days")
            .dropDuplicatesWithinWatermark(["txn_seq"]))
    amount = nan_to_null("amount")
    return (rows.groupBy("owner_id", F.window("day", "1 day").alias("w"))
            .agg(F.coalesce(F.sum(F.when(F.col("quantity") > 0, amount)), F.lit(0.0)).alias("bought"),
                 F.coalesce(-F.sum(F.when(F.col("quantity") < 0, amount)), F.lit(0.0)).alias("sold"),
                 F.count(F.lit(1)).alias("trades"))
            .select("owner_id", F.to_date(F.col("w.start")).alias("date"), "bought", "sold", "trades"))


def arrivals_stream(ledger: DataFrame) -> DataFrame:
    """Owner, trade day and number of every entry that arrives, whenever it does."""
    return ledger.select("owner_id", "date", "txn_seq")


def with_late_counts(totals: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Daily totals with the number of distinct entries of the same owner and day that are not in them.

    These were recorded after the day closed, or recorded in time but
    delivered after that.
    """
    counts = arrivals.groupBy("owner_id", "date").agg(F.count_distinct("txn_seq").alias("arrived"))
    return totals.join(counts, ["owner_id", "date"]).withColumn(
        "dropped_late", F.col("arrived") - F.col("trades")).drop("arrived")


# DuckDB forms of the final results over the whole feed.
NET_POSITIONS_STREAM_SQL = """
SELECT owner_id, asset_id,
       CAST(SUM(CAST(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS DECIMAL(28,8))) AS DOUBLE) AS quantity,
       COUNT(*) AS trades, MAX(recorded_at) AS last_recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_seq) AS rn FROM asset_transactions) WHERE rn = 1
GROUP BY owner_id, asset_id
"""

LATE_TRADES_SQL = """
SELECT txn_seq, owner_id, asset_id, date, recorded_at,
       CAST(floor((epoch_us(recorded_at) - epoch_us(CAST(date AS TIMESTAMP))) / 86400000000) AS INTEGER) AS delay_days
FROM (SELECT *, row_number() OVER (PARTITION BY txn_seq) AS rn FROM asset_transactions) WHERE rn = 1
  AND recorded_at > CAST(date AS TIMESTAMP) + INTERVAL 30 DAY
"""

LATEST_QUOTES_SQL = """
SELECT ticker, max(date) AS date, arg_max(close, (date, fetched_at)) AS close,
       arg_max(fetched_at, (date, fetched_at)) AS fetched_at
FROM quotes WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY ticker
"""

DAILY_TRADE_TOTALS_SQL = """
WITH once AS (SELECT *, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amt,
                     recorded_at < CAST(date AS TIMESTAMP) + INTERVAL 8 DAY AS on_time
              FROM (SELECT *, row_number() OVER (PARTITION BY txn_seq) AS rn FROM asset_transactions) WHERE rn = 1),
kept AS (SELECT owner_id, date, coalesce(SUM(amt) FILTER (WHERE quantity > 0), 0) AS bought,
                coalesce(-SUM(amt) FILTER (WHERE quantity < 0), 0) AS sold, COUNT(*) AS trades
         FROM once WHERE on_time GROUP BY owner_id, date),
late AS (SELECT owner_id, date, COUNT(DISTINCT txn_seq) AS dropped_late FROM once WHERE NOT on_time GROUP BY 1, 2)
SELECT k.owner_id, k.date, k.bought, k.sold, k.trades, coalesce(l.dropped_late, 0) AS dropped_late
FROM kept k LEFT JOIN late l ON l.owner_id = k.owner_id AND l.date = k.date
"""
