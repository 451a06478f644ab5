"""Positions: day positions, trade-date positions, anchors, effective dates and fills.

Holdings change only on trade days, so the operators work on sparse per-day
events.  They tell the spans of days over which a pair's position stays the
same, and only these are joined with the owner's dates and unfolded to single
days, so no range or as-of join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.grid import DEFAULT_PER_BUCKET, spread, unfold_spans, with_owner_days
from ledgerlens.functions.numeric import exact_qty
from ledgerlens.functions.running import running_sum

SAME_DAY_MODES = ("max", "last")


def pair_days(ledger: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per (owner, asset, trade date) of the pairs' ledger rows.

    Columns: ``day_max`` (largest running total reached that day), ``day_last``
    (running total after the day's last row), ``first_price`` (price_eur of the
    day's first row by txn_seq, possibly null) and ``last_price`` (the day's
    last non-null price_eur).  Running totals are exact decimals.
    """
    rows = (ledger.join(pairs.select("owner_id", "asset_id"), ["owner_id", "asset_id"], "left_semi")
            .select("owner_id", "asset_id", "date", "txn_seq", "price_eur", exact_qty().alias("_q")))
    rows = running_sum(rows, ["owner_id", "asset_id"], "_q", "_run")
    return rows.groupBy("owner_id", "asset_id", "date").agg(
        F.max("_run").alias("day_max"),
        F.max_by("_run", "txn_seq").alias("day_last"),
        F.min_by("price_eur", "txn_seq").alias("first_price"),
        F.max_by("price_eur", F.when(F.col("price_eur").isNotNull(), F.col("txn_seq"))).alias("last_price"),
    )


def owner_trade_dates(days: DataFrame) -> DataFrame:
    """Distinct (owner, date) on which the owner traded any of the pairs."""
    return days.select("owner_id", "date").distinct()


def anchor_dates(trade_dates: DataFrame, owner_days: DataFrame) -> DataFrame:
    """Owner dates on which the owner traded: the days holdings are re-read.

    ``owner_days`` has one row per owner with its ``days``.  Stored lists of
    days look much smaller than they are, so they are kept from being broadcast.
    """
    return (trade_dates.join(owner_days.hint("merge"), "owner_id").where(F.array_contains("days", F.col("date")))
            .select("owner_id", "date"))


def effective_dates(trade_dates: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each owner trade date with the earliest anchor date on or after it (null when none).

    A running minimum over the owner's trade dates in descending order; the
    window partition is one owner's distinct trade days.
    """
    flagged = trade_dates.join(anchors.withColumn("_anchor", F.col("date")), ["owner_id", "date"], "left")
    w = (Window.partitionBy("owner_id").orderBy(F.col("date").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return flagged.select("owner_id", F.col("date").alias("trade_date"),
                          F.min("_anchor").over(w).alias("effective_date"))


def carried_spans(pairs: DataFrame, events: DataFrame, fill_cols: list[str], start_date=None) -> DataFrame:
    """One row per (owner, asset) of ``pairs`` with ``spans``: which values its events carry from when until when.

    ``events`` has owner_id, asset_id, date, ``_t`` (order among events of one
    date) and ``fill_cols``.  A span holds, for each fill column, the last
    non-null value among the events up to its first day.  The first span
    (``since`` null) lies before all events and holds nulls.  Spans that end by
    ``start_date`` are left out.
    """
    keys = ["owner_id", "asset_id"]
    nothing = [F.lit(None).cast(events.schema[c].dataType).alias(c) for c in ["_t", *fill_cols]]
    before = pairs.select(*keys).distinct().select(*keys, F.lit(None).cast("date").alias("date"), *nothing)
    order = Window.partitionBy(*keys).orderBy("date", "_t")
    carried = [F.last(c, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(c)
               for c in fill_cols]
    spans = (spread(events.select(*keys, "date", "_t", *fill_cols).unionByName(before), *keys)
             .select(*keys, F.col("date").alias("since"), F.lead("date").over(order).alias("until"), *carried))
    # Of several events on one date the last one counts.
    first = F.greatest("since", F.lit(start_date))
    lasting = F.col("until").isNull() | first.isNull() | (F.col("until") > first)
    return spans.where(lasting).groupBy(*keys).agg(F.collect_list(F.struct("since", "until", *fill_cols)).alias("spans"))


def trade_date_positions(days: DataFrame, pairs: DataFrame, same_day: str = "max",
                         per_bucket: int = DEFAULT_PER_BUCKET) -> DataFrame:
    """Position of every pair on each date its owner traded any pair (null before its first trade)."""
    dates = days.groupBy("owner_id").agg(F.sort_array(F.collect_set("date")).alias("days"))
    pairs = pairs.select("owner_id", "asset_id")
    events = days.select("owner_id", "asset_id", "date", F.col("date").alias("_t"),
                         F.col(_day_col(same_day)).cast("double").alias("quantity"))
    spans = pairs.join(carried_spans(pairs, events, ["quantity"]), ["owner_id", "asset_id"])
    return unfold_spans(with_owner_days(dates, spans, per_bucket)).select("owner_id", "date", "asset_id", "quantity")


def _day_col(same_day: str) -> str:
    if same_day not in SAME_DAY_MODES:
        raise ValueError(f"same_day must be one of {SAME_DAY_MODES}, got {same_day!r}")
    return "day_max" if same_day == "max" else "day_last"
