"""The valuation pipeline: one lazily built plan for all owners.

``Valuation`` wires the ledger, market-data and position operators into the
daily report ``(owner_id, date, asset_id, name, quantity, price_eur, value,
total, proportion)``.  Intermediate results are exposed as properties so jobs
can return any stage; each is built once per instance and shares its subplans
with the later stages.

Options pick between the historical accounting and corrected accounting:

* ``universe``: ``"active"`` values open positions only; ``"ever_held"``
  values every pair the owner ever traded.
* ``same_day``: a traded day's position is the ``"max"`` running total reached
  that day, or the ``"last"`` one.
* ``carry``: ``"anchor"`` shows a trade from the owner's next calendar trade
  day on; ``"asof"`` uses the true position after all trades up to the date.
* ``fx_gap``: ``"zero"`` prices a day without a rate at 0 (and drops it from
  the series); ``"ffill"`` uses the pair's latest earlier rate.
* ``early_close``: days before a ticker's first close in the range are priced
  at ``"zero"``, or ``"carry"`` in the latest close before the range.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.grid import DEFAULT_PER_BUCKET, by_place, spread, unfold_spans, with_owner_days
from ledgerlens.functions.numeric import VALUE_TYPE, as_date, r2, r2_decimal, safe_div
from ledgerlens.operators import ledger as L
from ledgerlens.operators import market as M
from ledgerlens.operators import positions as P
from ledgerlens.session import materialize
from ledgerlens.sources.tables import Tables

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2026, 7, 1)


@dataclass(frozen=True)
class ValuationOptions:
    start_date: dt.date = DEFAULT_START
    end_date: dt.date = DEFAULT_END
    universe: str = "active"
    same_day: str = "max"
    carry: str = "anchor"
    fx_gap: str = "zero"
    early_close: str = "zero"
    per_bucket: int = DEFAULT_PER_BUCKET

    def __post_init__(self):
        object.__setattr__(self, "start_date", as_date(self.start_date))
        object.__setattr__(self, "end_date", as_date(self.end_date))
        checks = {"universe": ("active", "ever_held"), "same_day": P.SAME_DAY_MODES,
                  "carry": ("anchor", "asof"), "fx_gap": ("zero", "ffill"), "early_close": ("zero", "carry")}
        for name, allowed in checks.items():
            if getattr(self, name) not in allowed:
                raise ValueError(f"{name} must be one of {allowed}, got {getattr(self, name)!r}")

    def with_(self, **changes) -> "ValuationOptions":
        return replace(self, **changes)


ACCURATE = dict(same_day="last", carry="asof", fx_gap="ffill")
# What owners really had on each day, sold positions included.
EXPOSURE = dict(universe="ever_held", early_close="carry", **ACCURATE)


class Valuation:
    """All stages of the daily valuation for every owner, as lazy DataFrames."""

    def __init__(self, tables: Tables, options: ValuationOptions | None = None, **overrides):
        self.tables = tables
        self.options = (options or ValuationOptions()).with_(**overrides) if overrides else (options or ValuationOptions())

    # -- inputs ---------------------------------------------------------------
    @cached_property
    def ledger(self) -> DataFrame:
        return L.clean_ledger(self.tables.transactions)

    @cached_property
    def bars(self) -> DataFrame:
        return M.latest_bars(self.tables.quotes, ("close",))

    @cached_property
    def full_bars(self) -> DataFrame:
        """Latest bars with every column, for scans that return whole bars."""
        return M.latest_bars(self.tables.quotes)

    @cached_property
    def fx(self) -> DataFrame:
        return M.clean_fx(self.tables.fx_rates)

    @cached_property
    def calendar(self) -> DataFrame:
        o = self.options
        return M.trading_calendar(self.tables.fx_rates, o.start_date, o.end_date)

    # -- pairs and pricing ----------------------------------------------------
    @cached_property
    def active(self) -> DataFrame:
        return materialize(L.active_assets(self.ledger, self.tables.asset_ids))

    @cached_property
    def pairs(self) -> DataFrame:
        """The valued (owner, asset) pairs with name, ticker and rate pair."""
        if self.options.universe == "active":
            return self.active
        return materialize(L.ever_held_assets(self.ledger, self.tables.asset_ids))

    @cached_property
    def coverage(self) -> DataFrame:
        o = self.options
        return materialize(M.quote_coverage(self.pairs, self.bars, o.start_date, o.end_date))

    @cached_property
    def priced(self) -> DataFrame:
        return M.priced_assets(self.pairs, self.coverage)

    @cached_property
    def unpriced(self) -> DataFrame:
        return M.unpriced_assets(self.pairs, self.coverage)

    @cached_property
    def calendar_prices(self) -> DataFrame:
        o = self.options
        return M.calendar_prices(self.priced, self.bars, self.calendar, o.start_date, o.end_date,
                                 earlier=o.early_close == "carry")

    @cached_property
    def market_series(self) -> DataFrame:
        """EUR prices with carried rates, next to the closes and rates that they come from."""
        o = self.options
        return materialize(M.eur_prices_fx_ffill(self.priced, self.calendar_prices, self.fx,
                                                 self.calendar, o.start_date, o.end_date))

    @cached_property
    def eur_prices(self) -> DataFrame:
        if self.options.fx_gap == "ffill":
            return self.market_series.select("yahoo_ticker", "yahoo_fx_ticker", "date", "price_eur")
        return materialize(M.eur_prices(self.priced, self.calendar_prices, self.fx, self.calendar))

    @cached_property
    def owner_days(self) -> DataFrame:
        """Each owner once, with ``days``: the dates in order on which the owner is valued.

        A date counts when one of the owner's priced series has a row that day:
        EUR series and every series under ``fx_gap="ffill"`` have every calendar
        day, others the days their pair has a rate row.  Owners without a priced
        asset get every calendar day.  The calendar travels as one broadcast row
        that names the pairs of each day, so an owner's dates are picked in place
        and never compared or sorted as single rows.
        """
        owners = self.pairs.select("owner_id", F.lit(None).cast("string").alias("fx_ticker"))
        if self.options.fx_gap == "ffill":
            rated = self.calendar.select("date", F.array().cast("array<string>").alias("rated"))
        else:
            owners = owners.unionByName(self.priced.select("owner_id", F.col("yahoo_fx_ticker").alias("fx_ticker")))
            rows = (M.pair_days(self.fx.where(F.col("fx_ticker") != M.EUR_PAIR), self.calendar)
                    .unionByName(self.calendar.select(F.lit(M.EUR_PAIR).alias("fx_ticker"), "date")))
            rated = rows.groupBy("date").agg(F.collect_set("fx_ticker").alias("rated"))
        held = spread(owners, "owner_id").groupBy("owner_id").agg(F.collect_set("fx_ticker").alias("_held"))
        calendar = rated.agg(F.sort_array(F.collect_list(F.struct("date", "rated"))).alias("_calendar"))
        valued = F.filter("_calendar", lambda day: (F.size("_held") == 0) | F.arrays_overlap(day["rated"], "_held"))
        return materialize(held.join(F.broadcast(calendar)).select("owner_id", valued["date"].alias("days")), "owner-days")

    @cached_property
    def owner_dates(self) -> DataFrame:
        """(owner, date) on which each owner is valued."""
        return self.owner_days.select("owner_id", F.explode("days").alias("date"))

    @cached_property
    def grid_days(self) -> DataFrame:
        """The days that the report covers, as ``owner_days``: all, unless a caller values some days anew."""
        return self.owner_days

    # -- positions ------------------------------------------------------------
    @cached_property
    def days(self) -> DataFrame:
        return materialize(P.pair_days(self.ledger, self.pairs))

    @cached_property
    def trade_dates(self) -> DataFrame:
        return P.owner_trade_dates(self.days)

    @cached_property
    def anchors(self) -> DataFrame:
        return P.anchor_dates(self.trade_dates, self.owner_days)

    @cached_property
    def effective_dates(self) -> DataFrame:
        return materialize(P.effective_dates(self.trade_dates, self.anchors))

    @cached_property
    def trade_date_positions(self) -> DataFrame:
        return P.trade_date_positions(self.days, self.pairs, self.options.same_day, self.options.per_bucket)

    @cached_property
    def holdings(self) -> DataFrame:
        """The valued pairs with ``spans``: the position and fallback price that hold from when until when."""
        o = self.options
        flags = self.priced.select("owner_id", "asset_id", F.lit(True).alias("priced"))
        pairs = (spread(self.pairs.select("owner_id", "asset_id", "name", "yahoo_ticker", "yahoo_fx_ticker"), "owner_id", "asset_id")
                 .join(flags.distinct(), ["owner_id", "asset_id"], "left")
                 .withColumn("priced", F.coalesce("priced", F.lit(False))))
        if o.carry == "anchor":
            pos_col = "day_max" if o.same_day == "max" else "day_last"
            eff = self.effective_dates.where(F.col("effective_date").isNotNull()).select(
                "owner_id", F.col("trade_date").alias("date"), "effective_date")
            # Stored dates look much smaller than they are, so they are kept from being broadcast.
            events = (spread(self.days, "owner_id", "date").join(eff.hint("merge"), ["owner_id", "date"])
                      .select("owner_id", "asset_id", F.col("effective_date").alias("date"),
                              F.col("date").alias("_t"), F.col(pos_col).alias("pos"),
                              F.col("first_price").alias("fb")))
        else:
            events = self.days.select("owner_id", "asset_id", "date", F.col("date").alias("_t"),
                                      F.col("day_last").alias("pos"), F.col("last_price").alias("fb"))
        return pairs.join(P.carried_spans(pairs, events, ["pos", "fb"], o.start_date), ["owner_id", "asset_id"])

    @cached_property
    def filled(self) -> DataFrame:
        """Grid of (owner, owner date, pair) with the carried position and fallback price."""
        return unfold_spans(with_owner_days(self.grid_days, self.holdings, self.options.per_bucket)).drop("place")

    @cached_property
    def daily_holdings(self) -> DataFrame:
        return self.filled.select("owner_id", "date", "asset_id", self._quantity.alias("quantity"))

    @property
    def _quantity(self):
        return r2(F.coalesce(F.col("pos"), F.lit(0)).cast("double"))

    @cached_property
    def fallback_prices(self) -> DataFrame:
        return (self.filled.where(~F.col("priced"))
                .select("owner_id", "date", "asset_id", F.col("fb").alias("price_eur")))

    @cached_property
    def price_lists(self) -> DataFrame:
        """Each EUR series as one row with ``prices``: a place for every day from the start date to its last one."""
        keys = ["yahoo_ticker", "yahoo_fx_ticker"]
        place = F.datediff("date", F.lit(self.options.start_date)).alias("place")
        listed = (spread(self.eur_prices, *keys).groupBy(*keys)
                  .agg(F.sort_array(F.collect_list(F.struct(place, "price_eur"))).alias("_days")))
        return listed.select(*keys, by_place("_days", "price_eur").alias("prices"))

    def _price_on_date(self):
        """The row's market price on ``date``, null without one."""
        return F.get("prices", F.datediff("date", F.lit(self.options.start_date)))

    @cached_property
    def priced_holdings(self) -> DataFrame:
        """``holdings`` with the price list of each pair, null without one."""
        return materialize(self.holdings.join(self.price_lists.hint("merge"), ["yahoo_ticker", "yahoo_fx_ticker"], "left"),
                           "holdings")

    def _priced_days(self, owner_days: DataFrame) -> DataFrame:
        df = unfold_spans(with_owner_days(owner_days, self.priced_holdings, self.options.per_bucket))
        price = F.when(F.col("priced"), F.coalesce(self._price_on_date(), F.lit(0.0))).otherwise(F.col("fb"))
        return df.withColumn("price_eur", price).withColumn("quantity", self._quantity).drop("prices")

    @cached_property
    def priced_grid(self) -> DataFrame:
        """Filled grid with the day's EUR price of every pair."""
        return self._priced_days(self.grid_days).drop("place")

    @cached_property
    def valued_grid(self) -> DataFrame:
        """Priced grid with each holding's value."""
        return self.priced_grid.withColumn("value", r2(F.col("price_eur") * F.col("quantity")))

    @cached_property
    def price_matrix(self) -> DataFrame:
        """EUR price of every priced asset on its owner's dates; needs no positions."""
        pairs = self.priced.join(self.price_lists.hint("merge"), ["yahoo_ticker", "yahoo_fx_ticker"], "left")
        days = with_owner_days(self.owner_days, pairs, self.options.per_bucket)
        return days.withColumn("date", F.explode("days")).select(
            "owner_id", "date", "asset_id", "yahoo_ticker", F.coalesce(self._price_on_date(), F.lit(0.0)).alias("price_eur"))

    @cached_property
    def report_detail(self) -> DataFrame:
        """The report with each row's ticker, rate pair and priced flag.

        Totals are worked out first and join the holdings as a list per owner.
        """
        totals = self.totals.groupBy("owner_id").agg(F.sort_array(F.collect_list(F.struct("date", "total"))).alias("_t"))
        df = self._priced_days(totals.select("owner_id", F.col("_t.date").alias("days"), F.col("_t.total").alias("totals")))
        df = (df.withColumn("value", r2(F.col("price_eur") * F.col("quantity")))
              .withColumn("total", F.get("totals", F.col("place"))))
        share = r2(safe_div(F.col("value"), F.col("total")) * 100)
        return df.select("owner_id", "date", "asset_id", "name", "quantity", "price_eur", "value", "total",
                         share.alias("proportion"), "yahoo_ticker", "yahoo_fx_ticker", "priced")

    @cached_property
    def report(self) -> DataFrame:
        """The daily report: quantity, price, value, total and share per owner, date and asset."""
        return self.report_detail.select("owner_id", "date", "asset_id", "name", "quantity", "price_eur",
                                         "value", "total", "proportion")

    @cached_property
    def flows(self) -> DataFrame:
        """Ledger rows of the valued pairs with the pair's currency: owner_id, asset_id, currency, date and amount."""
        pairs = self.pairs.select("owner_id", "asset_id", M.currency_of("yahoo_fx_ticker").alias("currency"))
        return self.ledger.select("owner_id", "asset_id", "date", "amount").join(pairs, ["owner_id", "asset_id"])

    @cached_property
    def last_owner_dates(self) -> DataFrame:
        """Each owner's latest owner date."""
        return self.owner_dates.groupBy("owner_id").agg(F.max("date").alias("date"))

    @cached_property
    def totals(self) -> DataFrame:
        """Portfolio total per owner and owner date (0 when every value is null)."""
        raw = (F.col("price_eur") * F.col("quantity")).cast(VALUE_TYPE)
        return (self.priced_grid.groupBy("owner_id", "date")
                .agg(F.coalesce(r2_decimal(F.sum(raw)), F.lit(0.0)).alias("total")))
