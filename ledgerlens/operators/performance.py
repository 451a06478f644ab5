"""What owners' money did: currency exposure, performance statements and comparison with an index fund.

``detail`` is the report with each row's rate pair, ``flows`` the ledger rows of
the valued pairs.  Both cover sold positions too.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import VALUE_TYPE, safe_div
from ledgerlens.functions.rates import money_weighted_rate
from ledgerlens.operators.market import calendar_slots, currency_of


def _exact_sum(column) -> F.Column:
    """Sum of a column in any order, 0 without values."""
    return F.coalesce(F.sum(column.cast(VALUE_TYPE)).cast("double"), F.lit(0.0))


def currency_exposure(detail: DataFrame, flows: DataFrame, calendar: DataFrame) -> DataFrame:
    """EUR value held and EUR paid in (or out, negative) per owner, calendar date and currency.

    Payments between two calendar dates count on the later one.
    """
    keys = ["owner_id", "date", "currency"]
    held = (detail.withColumn("currency", currency_of("yahoo_fx_ticker")).groupBy(*keys)
            .agg(_exact_sum(F.col("value")).alias("exposure")))
    paid = (flows.withColumnRenamed("date", "day").join(F.broadcast(calendar_slots(calendar)), "day")
            .groupBy(*keys).agg(_exact_sum(F.col("amount")).alias("cash_flow")))
    return held.join(paid, keys, "left").withColumn("cash_flow", F.coalesce("cash_flow", F.lit(0.0)))


def opening_and_closing(detail: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Value of each owner's holdings on the first and the last date."""
    def on(date: dt.date) -> F.Column:
        return _exact_sum(F.when(F.col("date") == F.lit(date), F.col("value")))

    return detail.groupBy("owner_id").agg(on(first).alias("opening"), on(last).alias("closing"))


def _rate(owner_flows: pd.Series, opening: pd.Series, closing: pd.Series, years: pd.Series) -> pd.Series:
    """Yearly money-weighted return from arrays of (years, amount)."""
    found = []
    for flows, start, end, span in zip(owner_flows, opening, closing, years):
        flows = [] if flows is None else flows
        found.append(money_weighted_rate(np.array([start, -end, *(f["amount"] for f in flows)]),
                                         np.array([span, 0.0, *(f["years"] for f in flows)])))
    return pd.Series(found, dtype="float64")


def performance_statement(balances: DataFrame, flows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Opening and closing value, money put in and taken out, gain and yearly return per owner.

    Payments after the first and up to the last date count.  They are summed
    per owner and day before the rate is solved for, so an owner never has
    more of them in a task than the range has days.
    """
    years = F.datediff(F.lit(last), F.col("date")) / F.lit(365.0)
    amount = F.col("amount")
    days = (flows.where((F.col("date") > F.lit(first)) & (F.col("date") <= F.lit(last))).groupBy("owner_id", "date")
            .agg(_exact_sum(amount).alias("amount"), _exact_sum(F.when(amount > 0, amount)).alias("invested"),
                 _exact_sum(F.when(amount < 0, -amount)).alias("withdrawn"),
                 F.count_if(amount.isNull()).alias("missing")))
    paid = days.groupBy("owner_id").agg(
        _exact_sum(F.col("invested")).alias("invested"), _exact_sum(F.col("withdrawn")).alias("withdrawn"),
        F.sum("missing").alias("missing"), F.collect_list(F.struct(years.alias("years"), "amount")).alias("flows"))
    zero = F.lit(0.0)
    rate = F.pandas_udf(_rate, "double")("flows", "opening", "closing", F.lit((last - first).days / 365))
    df = balances.join(paid, "owner_id", "left").select(
        "owner_id", "opening", F.coalesce("invested", zero).alias("invested"), F.coalesce("withdrawn", zero).alias("withdrawn"),
        "closing", F.coalesce("missing", F.lit(0)).cast("long").alias("missing_amounts"), rate.alias("rate"))
    gain = F.col("closing") - F.col("opening") - F.col("invested") + F.col("withdrawn")
    return df.select("owner_id", "opening", "invested", "withdrawn", "closing", gain.alias("gain"), "missing_amounts",
                     F.when(~F.isnan("rate"), F.col("rate")).alias("rate"))


def index_fund_comparison(balances: DataFrame, flows: DataFrame, fund_prices: DataFrame, calendar: DataFrame,
                          first: dt.date, last: dt.date) -> DataFrame:
    """Value of each owner's money had it gone into a fund on the same days.

    ``fund_prices`` has the fund's price_eur per calendar date.  Money paid
    between two dates buys at the later one's price.  The three fund columns
    are null when a price that they need is 0 or missing.
    """
    prices = fund_prices.where(F.col("price_eur") != 0).select("date", "price_eur")
    slots = calendar_slots(calendar).join(prices, "date", "left").select(F.col("day").alias("date"), "price_eur")
    amounts = flows.where((F.col("date") > F.lit(first)) & (F.col("date") <= F.lit(last)) & F.col("amount").isNotNull())
    bought = (amounts.groupBy("owner_id", "date").agg(_exact_sum(F.col("amount")).alias("amount"))
              .join(F.broadcast(slots), "date", "left").groupBy("owner_id")
              .agg(F.sum(F.col("amount") / F.col("price_eur")).alias("units"), F.count_if(F.col("price_eur").isNull()).alias("unpriced")))
    known = {r.date: r.price_eur for r in prices.where(F.col("date").isin(first, last)).collect()}
    start, end = (F.lit(known.get(day)).cast("double") for day in (first, last))
    units = F.when(F.coalesce("unpriced", F.lit(0)) == 0, safe_div("opening", start) + F.coalesce("units", F.lit(0.0)))
    df = balances.join(bought, "owner_id", "left").select("owner_id", "opening", "closing", units.alias("fund_units"))
    value = F.col("fund_units") * end
    return df.withColumn("fund_value", value).withColumn("difference", F.col("closing") - value)
