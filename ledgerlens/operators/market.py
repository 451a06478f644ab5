"""Market-data operators: bars, trading calendar, coverage, calendar prices and EUR prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.grid import spread
from ledgerlens.functions.numeric import as_date, dates_between, in_range, nan_to_null, safe_div

# The rate series whose days form the trading calendar, and the pair that means
# "already in EUR".
CALENDAR_PAIR = "EURUSD=X"
EUR_PAIR = "EUREUR=X"
# A ticker is unusable when more than this share of its bars have no close.
MAX_NULL_RATIO = 0.80

BAR_COLUMNS = ("open", "high", "low", "close", "volume", "fetched_at")


def latest_bars(quotes: DataFrame, columns=BAR_COLUMNS) -> DataFrame:
    """One bar per (ticker, date): the latest download, NaN prices read as null.

    ``columns`` picks the bar columns to keep (all by default); the scan reads
    only those plus ticker, date and fetched_at, since the columns travel
    together through the aggregate and Parquet pruning cannot see inside it.
    ``max_by`` is a partial aggregate, so repeated downloads of one bar collapse
    before the shuffle.
    """
    columns = [c for c in BAR_COLUMNS if c in set(columns) | {"fetched_at"}]
    bar = F.struct(*[F.col(c) for c in columns])
    df = (quotes.groupBy("ticker", "date").agg(F.max_by(bar, "fetched_at").alias("_b"))
          .select("ticker", "date", *[F.col(f"_b.{c}").alias(c) for c in columns]))
    for c in ("open", "high", "low", "close"):
        if c in columns:
            df = df.withColumn(c, nan_to_null(c))
    return df


LATEST_BARS_SQL = """
SELECT ticker, date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       volume, fetched_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) AS rn FROM quotes)
WHERE rn = 1
"""


def clean_fx(fx_rates: DataFrame) -> DataFrame:
    """One rate per (pair, date), NaN read as null (repeated rows are copies)."""
    return (fx_rates.groupBy("fx_ticker", "date").agg(F.first("rate").alias("rate"))
            .withColumn("rate", nan_to_null("rate")))


def trading_calendar(fx_rates: DataFrame, start_date, end_date) -> DataFrame:
    """Days in [start, end) on which the EUR/USD series has a row, whatever its rate."""
    return (fx_rates.where((F.col("fx_ticker") == CALENDAR_PAIR) & in_range("date", start_date, end_date))
            .select("date").distinct())


def trading_calendar_sql(start_date, end_date) -> str:
    return f"""
SELECT DISTINCT date FROM fx_rates
WHERE fx_ticker = '{CALENDAR_PAIR}' AND date >= DATE '{as_date(start_date)}' AND date < DATE '{as_date(end_date)}'
"""


def calendar_slots(calendar: DataFrame) -> DataFrame:
    """Every day between the first and last calendar date (``day``) with the next calendar date, itself included.

    The window covers the calendar, whose size is bounded by the range.
    """
    before = F.date_add(F.lag("date").over(Window.orderBy("date")), 1)
    return calendar.select("date", F.coalesce(before, "date").alias("_from")).select(
        F.explode(F.sequence("_from", "date")).alias("day"), "date")


def currency_of(fx_ticker: str):
    """Quote currency of a rate pair, 'unknown' without one."""
    return F.when(F.col(fx_ticker).isNull(), F.lit("unknown")).otherwise(F.substring(fx_ticker, 4, 3))


def tickers_of(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("yahoo_ticker").alias("ticker")).distinct()


def bars_of(bars: DataFrame, pairs: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Bars of the pairs' tickers (exact match) within [start, end)."""
    return bars.where(in_range("date", start_date, end_date)).join(tickers_of(pairs), "ticker", "left_semi")


def quote_coverage(pairs: DataFrame, bars: DataFrame, start_date, end_date,
                   max_null_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """Bars, null closes and the missing flag of every ticker of ``pairs``."""
    stats = (bars_of(bars, pairs, start_date, end_date).groupBy("ticker")
             .agg(F.count(F.lit(1)).alias("bars"),
                  F.count_if(F.col("close").isNull()).alias("null_closes")))
    df = (tickers_of(pairs).join(stats, "ticker", "left")
          .select(F.col("ticker").alias("yahoo_ticker"),
                  F.coalesce("bars", F.lit(0)).cast("long").alias("bars"),
                  F.coalesce("null_closes", F.lit(0)).cast("long").alias("null_closes")))
    missing = (F.col("bars") == 0) | (F.col("null_closes") / F.col("bars") > F.lit(max_null_ratio))
    return df.withColumn("missing", missing)


def priced_assets(pairs: DataFrame, coverage: DataFrame) -> DataFrame:
    """Pairs with usable quotes and a rate pair."""
    ok = coverage.where(~F.col("missing")).select("yahoo_ticker")
    return (pairs.join(ok, "yahoo_ticker", "left_semi").where(F.col("yahoo_fx_ticker").isNotNull())
            .select("owner_id", "asset_id", "yahoo_ticker", "yahoo_fx_ticker"))


def unpriced_assets(pairs: DataFrame, coverage: DataFrame) -> DataFrame:
    """Pairs without a market price, with the reason."""
    cov = coverage.select("yahoo_ticker", "bars", "missing")
    reason = (F.when(F.col("bars") == 0, F.lit("no_quotes"))
              .when(F.col("missing"), F.lit("sparse_quotes"))
              .otherwise(F.lit("no_fx_pair")))
    return (pairs.join(cov, "yahoo_ticker")
            .where(F.col("missing") | F.col("yahoo_fx_ticker").isNull())
            .select("owner_id", "asset_id", "yahoo_ticker", reason.alias("reason")))


def calendar_days(calendar: DataFrame, start_date, end_date, keys: DataFrame) -> DataFrame:
    """Every row of ``keys`` with every calendar day.

    Each key expands to the days of [start, end) (a bounded range) and an
    equi-join with the broadcast calendar keeps the trading days; the
    calendar's size is bounded by the length of the range.
    """
    days = keys.withColumn("date", F.explode(dates_between(start_date, end_date)))
    return days.join(F.broadcast(calendar), "date")


def calendar_prices(priced: DataFrame, bars: DataFrame, calendar: DataFrame,
                    start_date, end_date, earlier: bool = False) -> DataFrame:
    """Each priced ticker's close on every calendar day, carried forward, else 0.

    With ``earlier``, days before the first close in the range take the latest
    one before the range.
    """
    tickers = tickers_of(priced)
    grid = calendar_days(calendar, start_date, end_date, tickers)
    closes = bars_of(bars, priced, start_date, end_date).select("ticker", "date", "close")
    w = (Window.partitionBy("ticker").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    df = spread(spread(grid, "ticker", "date").join(closes, ["ticker", "date"], "left"), "ticker")
    known = [F.last("close", ignorenulls=True).over(w), F.lit(0.0)]
    if earlier:
        before = bars_of(bars, priced, None, start_date).where(F.col("close").isNotNull())
        df = df.join(before.groupBy("ticker").agg(F.max_by("close", "date").alias("_before")), "ticker", "left")
        known.insert(1, F.col("_before"))
    return df.select(F.col("ticker").alias("yahoo_ticker"), "date", F.coalesce(*known).alias("close"))


def series_of(priced: DataFrame) -> DataFrame:
    return priced.select("yahoo_ticker", "yahoo_fx_ticker").distinct()


def pair_days(fx: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar days on which each pair has a rate row (any rate)."""
    return fx.select("fx_ticker", "date").join(F.broadcast(calendar), "date")


def eur_prices(priced: DataFrame, cal_prices: DataFrame, fx: DataFrame, calendar: DataFrame) -> DataFrame:
    """EUR series of every priced (ticker, pair) on the calendar at the same day's rate.

    EUR series cover every calendar day; other series only the days on which
    their pair has a row.  A null or zero rate gives price 0.
    """
    series = series_of(priced)
    local = series.join(cal_prices, "yahoo_ticker")
    eur = local.where(F.col("yahoo_fx_ticker") == EUR_PAIR).select(
        "yahoo_ticker", "yahoo_fx_ticker", "date", F.col("close").alias("price_eur"))
    rates = fx.join(F.broadcast(calendar), "date").select(
        F.col("fx_ticker").alias("yahoo_fx_ticker"), "date", "rate")
    other = (local.where(F.col("yahoo_fx_ticker") != EUR_PAIR).join(rates, ["yahoo_fx_ticker", "date"])
             .select("yahoo_ticker", "yahoo_fx_ticker", "date",
                     F.coalesce(safe_div("close", "rate"), F.lit(0.0)).alias("price_eur")))
    return eur.unionByName(other)


def carried_rates(fx: DataFrame, calendar: DataFrame, start_date, end_date) -> DataFrame:
    """Rate of each pair on every calendar day: its latest usable rate on or before the day.

    Days with no usable rate yet get null.  The window runs per pair over its
    days, which is bounded by the length of the rate history.
    """
    usable = fx.where(F.col("rate").isNotNull() & (F.col("date") < F.lit(as_date(end_date))))
    pairs = fx.select("fx_ticker").distinct()
    cal_rows = calendar_days(calendar, start_date, end_date, pairs)
    both = (usable.select("fx_ticker", "date", "rate", F.lit(0).alias("_k"))
            .unionByName(cal_rows.select("fx_ticker", "date", F.lit(None).cast("double").alias("rate"),
                                         F.lit(1).alias("_k"))))
    w = (Window.partitionBy("fx_ticker").orderBy("date", "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn("rate", F.last("rate", ignorenulls=True).over(w))
            .where(F.col("_k") == 1).select("fx_ticker", "date", "rate"))


def eur_prices_fx_ffill(priced: DataFrame, cal_prices: DataFrame, fx: DataFrame, calendar: DataFrame,
                        start_date, end_date) -> DataFrame:
    """EUR series on every calendar day, a missing rate replaced by the pair's latest earlier one.

    Next to price_eur stand the close and rate that it comes from (rate 1 for
    series in EUR).
    """
    series = series_of(priced)
    local = series.join(cal_prices, "yahoo_ticker")
    rates = carried_rates(fx, calendar, start_date, end_date).select(
        F.col("fx_ticker").alias("yahoo_fx_ticker"), "date", "rate")
    df = local.join(rates, ["yahoo_fx_ticker", "date"], "left")
    rate = F.when(F.col("yahoo_fx_ticker") == EUR_PAIR, F.lit(1.0)).otherwise(F.col("rate"))
    return df.select("yahoo_ticker", "yahoo_fx_ticker", "date",
                     F.coalesce(safe_div("close", rate), F.lit(0.0)).alias("price_eur"), "close", rate.alias("rate"))


def fx_rate_lookup(transactions: DataFrame, asset_ids: DataFrame, fx: DataFrame) -> DataFrame:
    """Rate for each (pair, trade date) of the stored ledger rows; inverted for EUR/USD; null when absent."""
    req = (transactions.select("asset_id", "date").distinct().join(asset_ids.select("asset_id", "yahoo_fx_ticker"), "asset_id")
           .where(F.col("yahoo_fx_ticker").isNotNull() & (F.col("yahoo_fx_ticker") != EUR_PAIR))
           .select(F.col("yahoo_fx_ticker").alias("fx_ticker"), "date").distinct())
    rate = F.when(F.col("rate") != 0, F.col("rate"))
    value = F.when(F.col("fx_ticker") == CALENDAR_PAIR, safe_div(F.lit(1.0), rate)).otherwise(rate)
    return req.join(fx, ["fx_ticker", "date"], "left").select("fx_ticker", "date", value.alias("rate"))


def scan_closes(bars: DataFrame, pairs: DataFrame, start_date, end_date) -> DataFrame:
    """Closes of the pairs' tickers from start_date until end_date."""
    return bars_of(bars, pairs, start_date, end_date).select("ticker", "date", "close")


def scan_ohlcv(bars: DataFrame, pairs: DataFrame, start_date, end_date) -> DataFrame:
    """Full daily bars of the pairs' tickers between two dates."""
    return bars_of(bars, pairs, start_date, end_date).select(
        "ticker", "date", "open", "high", "low", "close", "volume")


def stale_quotes(bars_raw: DataFrame, pairs: DataFrame, as_of, max_age_days: int = 5) -> DataFrame:
    """Tickers whose latest usable close on or before ``as_of`` is old or missing."""
    as_of = as_date(as_of)
    usable = (bars_raw.where((F.col("date") <= F.lit(as_of)) & F.col("close").isNotNull()
                             & ~F.isnan("close"))
              .groupBy("ticker").agg(F.max("date").alias("last_close_date")))
    df = tickers_of(pairs).join(usable, "ticker", "left")
    age = F.datediff(F.lit(as_of), F.col("last_close_date"))
    return df.select(F.col("ticker").alias("yahoo_ticker"), "last_close_date",
                     age.cast("int").alias("age_days"),
                     (F.col("last_close_date").isNull() | (age > max_age_days)).alias("stale"))


def fx_gaps(fx_raw: DataFrame, calendar: DataFrame, start_date, end_date) -> DataFrame:
    """Calendar days on which a pair has no row, or only rows without a usable rate."""
    pairs = fx_raw.select("fx_ticker").distinct()
    grid = calendar_days(calendar, start_date, end_date, pairs)
    day = (fx_raw.join(F.broadcast(calendar), "date").groupBy("fx_ticker", "date")
           .agg(F.count_if(F.col("rate").isNotNull() & ~F.isnan("rate")).alias("_usable")))
    df = grid.join(day, ["fx_ticker", "date"], "left")
    kind = F.when(F.col("_usable").isNull(), F.lit("missing")).when(F.col("_usable") == 0, F.lit("null_rate"))
    return df.select("fx_ticker", "date", kind.alias("kind")).where(F.col("kind").isNotNull())
