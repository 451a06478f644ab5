"""Jobs: each reads the tables under a folder and returns one result DataFrame.

Every job takes ``(spark, path)`` plus keyword parameters with the documented
defaults, builds its plan lazily and leaves the action to the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import ledger as L
from ledgerlens.operators import market as M
from ledgerlens.plans.valuation import ACCURATE, DEFAULT_END, DEFAULT_START, EXPOSURE, Valuation, ValuationOptions
from ledgerlens.sources.tables import load_tables


def valuation(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
              **options) -> Valuation:
    return Valuation(load_tables(spark, path), ValuationOptions(start_date, end_date, **options))


# -- ledger -----------------------------------------------------------------
def owner_transactions(spark: SparkSession, path: str, owners=None) -> DataFrame:
    """Every owner's ledger rows (the nine report columns and txn_seq), over all time."""
    t = load_tables(spark, path)
    return L.owner_transactions(t.transactions, owners)


def scan_transactions(spark: SparkSession, path: str, asset_id=None, start_date=None, end_date=None) -> DataFrame:
    """Stored ledger rows, optionally limited to one asset and a date range."""
    return L.scan_transactions(load_tables(spark, path).transactions, asset_id, start_date, end_date)


def net_positions(spark: SparkSession, path: str) -> DataFrame:
    """Exact net quantity per owner and asset, kept when above zero."""
    return L.net_positions(L.clean_ledger(load_tables(spark, path).transactions))


def active_assets(spark: SparkSession, path: str) -> DataFrame:
    """Open positions with a usable ticker."""
    t = load_tables(spark, path)
    return L.active_assets(L.clean_ledger(t.transactions), t.asset_ids)


def running_quantity(spark: SparkSession, path: str) -> DataFrame:
    """Running position after every ledger row."""
    return L.running_quantity(L.clean_ledger(load_tables(spark, path).transactions))


def ledger_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per owner: first and last trade date, trades and open positions."""
    t = load_tables(spark, path)
    ledger = L.clean_ledger(t.transactions)
    return L.ledger_profile(ledger, L.active_assets(ledger, t.asset_ids))


def transaction_summary(spark: SparkSession, path: str) -> DataFrame:
    """Trade count and total amount per asset."""
    return L.transaction_summary(L.clean_ledger(load_tables(spark, path).transactions))


def table_preview(spark: SparkSession, path: str, n: int = 5) -> DataFrame:
    """The first n identifier rows by asset_id."""
    return L.table_preview(load_tables(spark, path).asset_ids, n)


def _of_asset(table: DataFrame, asset_id: int | None) -> DataFrame:
    return table if asset_id is None else table.where(F.col("asset_id") == asset_id)


def scan_asset_info(spark: SparkSession, path: str, asset_id: int | None = None) -> DataFrame:
    """Stored asset attributes, of one asset or all."""
    return _of_asset(load_tables(spark, path).asset_info, asset_id)


def scan_asset_owners(spark: SparkSession, path: str, asset_id: int | None = None) -> DataFrame:
    """Registered holdings with owner, bank and account, of one asset or all."""
    return _of_asset(load_tables(spark, path).asset_owner, asset_id)


def scan_asset_ids(spark: SparkSession, path: str, asset_id: int | None = None) -> DataFrame:
    """Asset identifiers with ticker, rate pair and security code, of one asset or all."""
    return _of_asset(load_tables(spark, path).asset_ids, asset_id)


def portfolio_assets(spark: SparkSession, path: str) -> DataFrame:
    """Registered assets per owner with ticker, pair and instrument."""
    t = load_tables(spark, path)
    return L.portfolio_assets(t.asset_ids, t.asset_owner, t.asset_info)


def asset_ownership(spark: SparkSession, path: str) -> DataFrame:
    """Asset attributes with the owners, banks and accounts holding them."""
    t = load_tables(spark, path)
    return L.asset_ownership(t.asset_info, t.asset_owner)


def monthly_cash_flows(spark: SparkSession, path: str) -> DataFrame:
    """Money invested and withdrawn per owner and month."""
    return L.monthly_cash_flows(L.clean_ledger(load_tables(spark, path).transactions))


def asset_name_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Ledger names differing from the registered asset name."""
    t = load_tables(spark, path)
    return L.asset_name_mismatch(L.clean_ledger(t.transactions), t.asset_ids)


def oversold_positions(spark: SparkSession, path: str) -> DataFrame:
    """Pairs whose running position ever fell below zero."""
    return L.oversold_positions(running_quantity(spark, path))


def closed_positions(spark: SparkSession, path: str) -> DataFrame:
    """Positions sold down to exactly zero."""
    return L.closed_positions(L.clean_ledger(load_tables(spark, path).transactions))


def asset_holder_counts(spark: SparkSession, path: str) -> DataFrame:
    """Owners holding each asset and their combined units."""
    return L.asset_holder_counts(net_positions(spark, path))


def approx_asset_holder_counts(spark: SparkSession, path: str) -> DataFrame:
    """Approximate distinct owners per asset and month."""
    return L.approx_asset_holder_counts(load_tables(spark, path).transactions)


def approx_trade_size_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate trade-size quantiles per asset."""
    return L.approx_trade_size_quantiles(L.clean_ledger(load_tables(spark, path).transactions))


# -- market data ----------------------------------------------------------------
def trading_calendar(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Days in range with an EUR/USD rate row."""
    return M.trading_calendar(load_tables(spark, path).fx_rates, start_date, end_date)


def quote_coverage(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Bar counts and the missing flag per active ticker."""
    return valuation(spark, path, start_date, end_date).coverage


def priced_assets(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Active pairs with usable quotes and a rate pair."""
    return valuation(spark, path, start_date, end_date).priced


def unpriced_assets(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Active pairs priced from trades, with the reason."""
    return valuation(spark, path, start_date, end_date).unpriced


def calendar_prices(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Carried-forward local closes of priced tickers on the calendar."""
    return valuation(spark, path, start_date, end_date).calendar_prices


def eur_prices(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """EUR series of priced tickers at the same day's rate."""
    return valuation(spark, path, start_date, end_date).eur_prices


def eur_prices_fx_ffill(spark: SparkSession, path: str, start_date=DEFAULT_START,
                        end_date=DEFAULT_END) -> DataFrame:
    """EUR series with missing rates carried from the latest earlier rate."""
    return valuation(spark, path, start_date, end_date, fx_gap="ffill").eur_prices


def owner_calendar(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """The dates on which each owner is valued."""
    return valuation(spark, path, start_date, end_date).owner_dates


def fx_rate_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Rate per (pair, trade date) of the ledger, null when absent."""
    t = load_tables(spark, path)
    return M.fx_rate_lookup(t.transactions, t.asset_ids, M.clean_fx(t.fx_rates))


def scan_closes(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Closes of the active tickers in range."""
    v = valuation(spark, path, start_date, end_date)
    return M.scan_closes(v.bars, v.active, start_date, end_date)


def scan_ohlcv(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Full bars of the active tickers in range."""
    v = valuation(spark, path, start_date, end_date)
    return M.scan_ohlcv(v.full_bars, v.active, start_date, end_date)


def stale_quotes(spark: SparkSession, path: str, as_of=dt.date(2026, 6, 30), max_age_days: int = 5) -> DataFrame:
    """Active tickers whose latest usable close is old or missing."""
    v = valuation(spark, path)
    return M.stale_quotes(v.tables.quotes, v.active, as_of, max_age_days)


def fx_gaps(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Calendar days on which a pair has no usable rate."""
    t = load_tables(spark, path)
    cal = M.trading_calendar(t.fx_rates, start_date, end_date)
    return M.fx_gaps(t.fx_rates, cal, start_date, end_date)


# -- positions and valuation ----------------------------------------------------
def trade_date_positions(spark: SparkSession, path: str) -> DataFrame:
    """Position in every active asset on each owner trade date."""
    return valuation(spark, path).trade_date_positions


def effective_trade_dates(spark: SparkSession, path: str, start_date=DEFAULT_START,
                          end_date=DEFAULT_END) -> DataFrame:
    """First valuation date on which each owner trade date shows."""
    return (valuation(spark, path, start_date, end_date).effective_dates
            .where(F.col("effective_date").isNotNull()))


def daily_holdings(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Daily quantities placed on the calendar through anchor dates."""
    return valuation(spark, path, start_date, end_date).daily_holdings


def daily_holdings_last(spark: SparkSession, path: str, start_date=DEFAULT_START,
                        end_date=DEFAULT_END) -> DataFrame:
    """Daily quantities taking a day's last running total."""
    return valuation(spark, path, start_date, end_date, same_day="last").daily_holdings


def daily_holdings_asof(spark: SparkSession, path: str, start_date=DEFAULT_START,
                        end_date=DEFAULT_END) -> DataFrame:
    """True daily quantities after all trades up to each owner date."""
    return valuation(spark, path, start_date, end_date, carry="asof", same_day="last").daily_holdings


def fallback_prices(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Trade-derived EUR prices of unpriced assets."""
    return valuation(spark, path, start_date, end_date).fallback_prices


def price_matrix(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """EUR price of every priced active asset on each owner date."""
    return valuation(spark, path, start_date, end_date).price_matrix


def portfolio_report(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Daily EUR valuation of every owner's open positions."""
    return valuation(spark, path, start_date, end_date).report


def portfolio_values(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Value per asset and day with the day's total."""
    return portfolio_report(spark, path, start_date, end_date).select(
        "owner_id", "date", "asset_id", "value", "total")


def portfolio_totals(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Portfolio total per owner date."""
    return valuation(spark, path, start_date, end_date).totals


def portfolio_proportions(spark: SparkSession, path: str, start_date=DEFAULT_START,
                          end_date=DEFAULT_END) -> DataFrame:
    """Allocation share per asset and day."""
    return portfolio_report(spark, path, start_date, end_date).select(
        "owner_id", "date", "asset_id", "proportion")


def portfolio_report_ever_held(spark: SparkSession, path: str, start_date=DEFAULT_START,
                               end_date=DEFAULT_END) -> DataFrame:
    """Daily valuation over every asset an owner ever traded."""
    return valuation(spark, path, start_date, end_date, universe="ever_held").report


def portfolio_report_accurate(spark: SparkSession, path: str, start_date=DEFAULT_START,
                              end_date=DEFAULT_END) -> DataFrame:
    """Daily valuation with end-of-day, as-of holdings and carried rates."""
    return valuation(spark, path, start_date, end_date, **ACCURATE).report


# -- indicators -----------------------------------------------------------------
def moving_averages(spark: SparkSession, path: str, periods=(20, 50, 200)) -> DataFrame:
    """Trailing means of closes over 20, 50 and 200 bars, full history."""
    from ledgerlens.operators.indicators import moving_averages as ma
    return ma(M.latest_bars(load_tables(spark, path).quotes, ("close",)), periods)


def exponential_moving_averages(spark: SparkSession, path: str, periods=(20, 50, 200)) -> DataFrame:
    """EMAs of usable closes over 20, 50 and 200 bars."""
    from ledgerlens.operators.indicators import exponential_moving_averages as ema
    return ema(M.latest_bars(load_tables(spark, path).quotes, ("close",)), periods)


def asset_daily_returns(spark: SparkSession, path: str) -> DataFrame:
    """Close-to-close returns of every ticker over its full history."""
    from ledgerlens.operators.indicators import daily_returns
    return daily_returns(M.latest_bars(load_tables(spark, path).quotes, ("close",)))


def rolling_volatility(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """Rolling sample standard deviation of the last n daily returns."""
    from ledgerlens.operators.indicators import rolling_volatility as rv
    return rv(asset_daily_returns(spark, path), n)


def chart_series(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                 periods=(20, 50, 200), target: str | None = None) -> DataFrame:
    """Close and moving-average series of each owner's active assets, ready to plot.

    Written as one named data set per owner and asset; the long rows are
    returned.
    """
    from ledgerlens.operators.exports import write_chart_files
    from ledgerlens.operators.indicators import chart_series as cs
    from ledgerlens.session import materialize
    from ledgerlens.sources.lake import lake_folder
    v = valuation(spark, path, start_date, end_date)
    series = cs(materialize(v.bars, "bars"), v.active, start_date, end_date, periods)
    write_chart_files(series, target or lake_folder(spark, "charts"), together=True)
    return series


# -- analytics on the report ----------------------------------------------------
def max_drawdown(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Largest fall of each owner's total from a previous peak."""
    from ledgerlens.operators.analytics import max_drawdown as mdd
    return mdd(valuation(spark, path, start_date, end_date).totals)


def owner_concentration(spark: SparkSession, path: str, start_date=DEFAULT_START,
                        end_date=DEFAULT_END) -> DataFrame:
    """Positions and Herfindahl index per owner and day."""
    from ledgerlens.operators.analytics import owner_concentration as oc
    return oc(valuation(spark, path, start_date, end_date).report)


def allocation_by_category(spark: SparkSession, path: str, start_date=DEFAULT_START,
                           end_date=DEFAULT_END) -> DataFrame:
    """Share per instrument type, region and industry."""
    from ledgerlens.operators.analytics import allocation_by_category as abc
    v = valuation(spark, path, start_date, end_date)
    return abc(v.report, v.tables.asset_info)


def allocation_by_currency(spark: SparkSession, path: str, start_date=DEFAULT_START,
                           end_date=DEFAULT_END) -> DataFrame:
    """Value and share per quote currency."""
    from ledgerlens.operators.analytics import allocation_by_currency as abc
    return abc(valuation(spark, path, start_date, end_date).report_detail)


def top_holdings(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                 k: int = 10) -> DataFrame:
    """The k largest positions of each owner on its latest owner date."""
    from ledgerlens.operators.analytics import top_holdings as th
    v = valuation(spark, path, start_date, end_date)
    return th(v.report, v.last_owner_dates, k)


def portfolio_daily_returns(spark: SparkSession, path: str, start_date=DEFAULT_START,
                            end_date=DEFAULT_END) -> DataFrame:
    """Day-over-day change of each owner's total."""
    from ledgerlens.operators.analytics import portfolio_daily_returns as pdr
    return pdr(valuation(spark, path, start_date, end_date).totals)


def monthly_snapshots(spark: SparkSession, path: str, start_date=DEFAULT_START,
                      end_date=DEFAULT_END) -> DataFrame:
    """Month-end holdings, values and shares."""
    from ledgerlens.operators.analytics import monthly_snapshots as ms
    v = valuation(spark, path, start_date, end_date)
    return ms(v.report, v.owner_dates)


def time_weighted_returns(spark: SparkSession, path: str, start_date=DEFAULT_START,
                          end_date=DEFAULT_END) -> DataFrame:
    """Time-weighted return per owner, neutralising deposits and withdrawals."""
    from ledgerlens.operators.analytics import time_weighted_returns as twr
    v = valuation(spark, path, start_date, end_date)
    flows = (v.ledger.join(v.active.select("owner_id", "asset_id"), ["owner_id", "asset_id"], "left_semi")
             .where(F.col("amount").isNotNull()).select("owner_id", "date", "amount"))
    return twr(v.totals, flows)


# -- what owners' money did, sold positions included ---------------------------------
def owner_currency_exposure_history(spark: SparkSession, path: str, start_date=DEFAULT_START,
                                    end_date=DEFAULT_END) -> DataFrame:
    """Daily EUR exposure and cash flow per owner and quote currency."""
    from ledgerlens.operators.performance import currency_exposure
    v = valuation(spark, path, start_date, end_date, **EXPOSURE)
    return currency_exposure(v.valued_grid, v.flows, v.calendar)


def _balances(v: Valuation) -> tuple[DataFrame, dt.date, dt.date]:
    """Every owner's holdings on the first and last calendar date, and these dates."""
    from ledgerlens.operators.performance import opening_and_closing
    first, last = v.calendar.agg(*(F.coalesce(f("date"), F.lit(v.options.start_date)) for f in (F.min, F.max))).first()
    v.grid_days = v.owner_days.withColumn("days", F.filter("days", lambda day: day.isin(first, last)))
    return opening_and_closing(v.valued_grid, first, last), first, last


def owner_performance_statement(spark: SparkSession, path: str, start_date=DEFAULT_START,
                                end_date=DEFAULT_END) -> DataFrame:
    """Opening value, money put in and taken out, closing value, gain and yearly return per owner."""
    from ledgerlens.operators.performance import performance_statement
    v = valuation(spark, path, start_date, end_date, **EXPOSURE)
    balances, first, last = _balances(v)
    return performance_statement(balances, v.flows, first, last)


def index_fund_comparison(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                          fund: int = 1001) -> DataFrame:
    """What each portfolio would be worth had the same money gone into a fund on the same days."""
    from ledgerlens.operators.performance import index_fund_comparison as compare
    v = valuation(spark, path, start_date, end_date, **EXPOSURE)
    balances, first, last = _balances(v)
    of_fund = valuation(spark, path, start_date, end_date, **EXPOSURE)
    of_fund.pairs = L.usable_assets(v.tables.asset_ids).where(F.col("asset_id") == fund).withColumn("owner_id", F.lit(0))
    return compare(balances, v.flows, of_fund.eur_prices, v.calendar, first, last)


def value_change_attribution(spark: SparkSession, path: str, start_date=DEFAULT_START,
                             end_date=DEFAULT_END) -> DataFrame:
    """Monthly change in value of every holding by price moves, currency moves and trades."""
    from ledgerlens.operators.risk import value_change_attribution as attribution
    v = valuation(spark, path, start_date, end_date, **EXPOSURE)
    return attribution(v.priced_grid, v.market_series)


def portfolio_value_at_risk(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                            tail_percent: float = 5) -> DataFrame:
    """One-day loss that each owner's present portfolio risks, by every daily price move in the range."""
    from ledgerlens.operators.risk import value_at_risk
    v = valuation(spark, path, start_date, end_date, **ACCURATE)
    return value_at_risk(v.report, v.calendar.agg(F.max("date")).first()[0], tail_percent)


# -- costs, gains and data quality ------------------------------------------------
def average_cost_basis(spark: SparkSession, path: str) -> DataFrame:
    """Average-cost basis of every open position."""
    from ledgerlens.operators.costs import average_cost_basis as acb
    t = load_tables(spark, path)
    ledger = L.clean_ledger(t.transactions)
    return acb(ledger, L.active_assets(ledger, t.asset_ids))


def fifo_realized_gains(spark: SparkSession, path: str) -> DataFrame:
    """Realized gains per pair under FIFO lot matching."""
    from ledgerlens.operators.costs import fifo_realized_gains as fifo
    return fifo(L.clean_ledger(load_tables(spark, path).transactions))


def unrealized_gains(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Market value minus average cost on the owner's latest owner date."""
    from ledgerlens.operators.costs import average_cost_basis as acb
    from ledgerlens.operators.costs import unrealized_gains as ug
    v = valuation(spark, path, start_date, end_date)
    return ug(v.report, v.last_owner_dates, acb(v.ledger, v.active))


def realized_gains_by_year(spark: SparkSession, path: str) -> DataFrame:
    """Realized FIFO gains per owner, asset and year of sale, with proceeds and cost."""
    from ledgerlens.operators.costs import fifo_gains_by_year
    return fifo_gains_by_year(L.clean_ledger(load_tables(spark, path).transactions))


def reentered_trades(spark: SparkSession, path: str) -> DataFrame:
    """Trades entered again under a new sequence number, with the corrected position."""
    from ledgerlens.operators.quality import reentered_trades as again
    return again(L.clean_ledger(load_tables(spark, path).transactions))


def ledger_validation_issues(spark: SparkSession, path: str) -> DataFrame:
    """Ledger rows breaking data rules, one row per rule."""
    from ledgerlens.operators.quality import ledger_validation_issues as lvi
    t = load_tables(spark, path)
    return lvi(t.transactions, t.asset_ids)


def ownership_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Open positions compared with registered holdings."""
    from ledgerlens.operators.quality import ownership_reconciliation as rec
    t = load_tables(spark, path)
    return rec(L.active_assets(L.clean_ledger(t.transactions), t.asset_ids), t.asset_owner)


def trade_price_outliers(spark: SparkSession, path: str, threshold: float = 0.10) -> DataFrame:
    """Trades priced far from the same day's close."""
    from ledgerlens.operators.quality import trade_price_outliers as tpo
    t = load_tables(spark, path)
    return tpo(L.clean_ledger(t.transactions), t.asset_ids, M.latest_bars(t.quotes, ("close",)), threshold)


def asset_labels(spark: SparkSession, path: str) -> DataFrame:
    """Unique display label per owner's active asset."""
    from ledgerlens.operators.quality import asset_labels as al
    t = load_tables(spark, path)
    return al(L.active_assets(L.clean_ledger(t.transactions), t.asset_ids))


def asset_dimension_load(spark: SparkSession, path: str) -> DataFrame:
    """One asset table from identifiers and attributes."""
    from ledgerlens.operators.quality import asset_dimension
    t = load_tables(spark, path)
    return asset_dimension(t.asset_ids, t.asset_info)


# -- ingest into the lake ---------------------------------------------------------
DEFAULT_CUTOFFS = ("2019-01-01T00:00:00", "2022-01-01T00:00:00", "2024-07-01T00:00:00")


def ledger_ingest(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Full load of the raw ledger into a clean year-partitioned table, invalid rows quarantined."""
    from ledgerlens.sources import ingest, lake
    target = target or lake.lake_folder(spark, "ledger")
    raw = ingest.read_raw(spark, f"{path.rstrip('/')}/asset_transactions.parquet")
    return ingest.ingest_ledger(spark, raw, target)


def ledger_incremental_merge(spark: SparkSession, path: str, cutoffs=DEFAULT_CUTOFFS,
                             target: str | None = None) -> DataFrame:
    """Merge the raw ledger in record-time batches; the end state equals a full load."""
    from ledgerlens.sources import ingest, lake
    target = target or lake.lake_folder(spark, "ledger-merge")
    raw = ingest.read_raw(spark, f"{path.rstrip('/')}/asset_transactions.parquet")
    return ingest.merge_ledger_batches(spark, raw, target, cutoffs)


def quotes_ingest_upsert(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Upsert downloaded bars into a quote table, one bar per ticker and day."""
    from ledgerlens.sources import ingest, lake
    target = target or lake.lake_folder(spark, "quotes")
    raw = ingest.read_raw(spark, f"{path.rstrip('/')}/quotes.parquet", "quotes")
    return ingest.upsert_quotes(spark, raw, target)


def fx_rates_ingest(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Upsert daily rates into a table with one rate per pair and day."""
    from ledgerlens.sources import ingest, lake
    target = target or lake.lake_folder(spark, "fx")
    raw = ingest.read_raw(spark, f"{path.rstrip('/')}/fx_rates.parquet", "fx_rates")
    return ingest.upsert_fx_rates(spark, raw, target)


def database_table_import(spark: SparkSession, path: str, url: str | None = None, table: str = "asset_transactions",
                          user: str | None = None, password: str | None = None,
                          target: str | None = None, num_partitions: int = 64) -> DataFrame:
    """Copy the ledger table into the lake unchanged, repeats kept.

    With ``url`` the rows come from the database over JDBC in parallel ranges
    of txn_seq; without it the Parquet export of the table under ``path``
    stands in for the database.
    """
    from ledgerlens.sources import database, lake
    from ledgerlens.sources.ingest import read_raw
    target = target or lake.lake_folder(spark, "import")
    if url:
        src = database.read_table_in_ranges(spark, url, table, user or "", password or "",
                                            num_partitions=num_partitions)
    else:
        src = read_raw(spark, f"{path.rstrip('/')}/{table}.parquet")
    database.copy_to_lake(src, target)
    return spark.read.parquet(target).drop("year")


# -- SQL, exports and wide views ---------------------------------------------------
def parameterised_sql(spark: SparkSession, path: str, query: str | None = None, params: dict | None = None) -> DataFrame:
    """A caller's SELECT with bound parameters; by default trades per owner and asset in the report range."""
    from ledgerlens.plans.sql import TRADES_IN_RANGE_SQL, run_select
    if query is None:
        query = TRADES_IN_RANGE_SQL
        params = {"start_date": DEFAULT_START, "end_date": DEFAULT_END, **(params or {})}
    return run_select(spark, path, query, params)


def report_export(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                  run_id: str = "latest", target: str | None = None) -> DataFrame:
    """Write each owner's quantity, value and proportion reports as CSV files; return the long rows."""
    from ledgerlens.operators.exports import export_reports
    from ledgerlens.sources.lake import lake_folder
    target = target or lake_folder(spark, "reports")
    return export_reports(portfolio_report(spark, path, start_date, end_date), target, run_id)


def owner_report_wide(spark: SparkSession, path: str, owner_id: int = 10, start_date=DEFAULT_START,
                      end_date=DEFAULT_END) -> DataFrame:
    """One owner's three reports as wide tables with a column per asset and a total."""
    from ledgerlens.operators.exports import long_reports, owner_wide_reports
    from ledgerlens.operators.quality import asset_labels as labels_of
    t = load_tables(spark, path)
    t.frames["asset_transactions"] = t.transactions.where(F.col("owner_id") == owner_id)  # value this owner alone
    v = Valuation(t, ValuationOptions(start_date, end_date))
    return owner_wide_reports(long_reports(v.report), labels_of(v.active), owner_id)


def positions_wide(spark: SparkSession, path: str, owners=None) -> DataFrame:
    """Largest running quantity of open positions, carried forward: a row per owner and trade date, a column per ticker.

    All owners by default, or only the given ones, with the tickers that they
    hold.
    """
    from ledgerlens.operators.exports import wide_positions
    t = load_tables(spark, path)
    if owners is not None:
        t.frames["asset_transactions"] = t.transactions.where(F.col("owner_id").isin(list(owners)))
    v = Valuation(t)
    return wide_positions(v.trade_date_positions, v.active)


# -- streaming ----------------------------------------------------------------------
def _stream_folder(spark: SparkSession, name: str, target: str | None) -> str:
    from ledgerlens.sources.lake import lake_folder
    return (target or lake_folder(spark, name)).rstrip("/")


def _feed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    from ledgerlens.streaming.feeds import read_feed
    return read_feed(spark, f"{path.rstrip('/')}/{table}.parquet", table, max_files_per_trigger)


def _start_positions(spark: SparkSession, path: str, folder: str):
    """Start the stream that keeps the position table under ``folder``."""
    from ledgerlens.streaming import feeds
    from ledgerlens.streaming.ledger_streams import net_positions_stream
    return feeds.start(net_positions_stream(_feed(spark, path, "asset_transactions")), f"{folder}/_checkpoint/positions",
                       output_mode="update",
                       foreach_batch=feeds.table_writer(spark, f"{folder}/positions", ["owner_id", "asset_id"]))


def streaming_net_positions(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Net position per owner and asset kept current from the ledger stream; returns the table."""
    from ledgerlens.streaming import feeds
    folder = _stream_folder(spark, "stream-positions", target)
    feeds.run_until_caught_up(_start_positions(spark, path, folder))
    current = feeds.read_table(spark, f"{folder}/positions", ["owner_id", "asset_id"])
    return current.select("owner_id", "asset_id", F.col("quantity").cast("double").alias("quantity"),
                          "trades", "last_recorded_at")


def streaming_late_trades(spark: SparkSession, path: str, max_delay_days: int = 30,
                          target: str | None = None) -> DataFrame:
    """Entries recorded more than max_delay_days after their trade date, flagged as they arrive.

    The position table is kept next to the list, so late trades reach it too.
    """
    from ledgerlens.streaming import feeds
    from ledgerlens.streaming.ledger_streams import late_trades_stream
    folder = _stream_folder(spark, "stream-late", target)
    stream = late_trades_stream(_feed(spark, path, "asset_transactions"), max_delay_days)
    feeds.run_until_caught_up([_start_positions(spark, path, folder),
                               feeds.start(stream, f"{folder}/_checkpoint/late", path=f"{folder}/late")])
    return spark.read.schema(stream.schema).parquet(f"{folder}/late")


def streaming_latest_quotes(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Latest usable close per ticker, kept current from the bar stream."""
    from ledgerlens.streaming import feeds
    from ledgerlens.streaming.ledger_streams import latest_quotes_stream
    folder = _stream_folder(spark, "stream-quotes", target)
    stream = latest_quotes_stream(_feed(spark, path, "quotes"))
    feeds.run_until_caught_up(feeds.start(stream, f"{folder}/_checkpoint", output_mode="update",
                                          foreach_batch=feeds.table_writer(spark, f"{folder}/latest", ["ticker"])))
    return feeds.read_table(spark, f"{folder}/latest", ["ticker"]).select("ticker", "date", "close", "fetched_at")


def streaming_daily_trade_totals(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Bought and sold EUR per owner and day, each day closed a week after it ends."""
    from ledgerlens.streaming import feeds
    from ledgerlens.streaming import ledger_streams as S
    folder = _stream_folder(spark, "stream-daily", target)
    ledger = _feed(spark, path, "asset_transactions")
    totals = S.daily_trade_totals_stream(ledger)
    arrivals = S.arrivals_stream(ledger)
    feeds.run_until_caught_up([
        feeds.start(totals, f"{folder}/_checkpoint/totals", output_mode="update",
                    foreach_batch=feeds.table_writer(spark, f"{folder}/totals", ["owner_id", "date"])),
        feeds.start(arrivals, f"{folder}/_checkpoint/arrivals", path=f"{folder}/arrivals"),
    ])
    current = feeds.read_table(spark, f"{folder}/totals", ["owner_id", "date"])
    return S.with_late_counts(current, spark.read.schema(arrivals.schema).parquet(f"{folder}/arrivals"))


def streaming_daily_valuation(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                              target: str | None = None) -> DataFrame:
    """The daily report kept current from the trade, identifier, bar and rate streams."""
    from ledgerlens.streaming import feeds
    from ledgerlens.streaming.valuation_stream import FEEDS, StreamingValuation
    folder = _stream_folder(spark, "stream-valuation", target)
    sv = StreamingValuation(spark, folder, start_date, end_date)
    sources = {name: f"{path.rstrip('/')}/{name}.parquet" for name in FEEDS}
    feeds.run_until_caught_up(sv.start(sources, f"{folder}/_checkpoint"))
    return sv.report()


REPORT_CUTOFFS = ("2025-07-01T00:00:00", "2025-10-01T00:00:00", "2026-01-01T00:00:00", "2026-04-01T00:00:00")


def streaming_daily_valuation_incremental(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                                          cutoffs=REPORT_CUTOFFS, target: str | None = None) -> DataFrame:
    """The daily report revised batch by batch, with the batch since which each row holds.

    A batch brings what was known before its cutoff (an instant, UTC unless it
    says otherwise), the last one everything.  Only days that a batch touches
    are valued again.  Started again with the same ``target``, the run goes on
    behind its last completed batch.
    """
    from ledgerlens.streaming.incremental_valuation import IncrementalReport, known_before
    instants = [dt.datetime.fromisoformat(str(c)) for c in cutoffs]
    instants = [c if c.tzinfo else c.replace(tzinfo=dt.timezone.utc) for c in instants]
    if instants != sorted(set(instants)):
        raise ValueError("cutoffs must increase")
    report = IncrementalReport(spark, _stream_folder(spark, "valuation-batches", target), start_date, end_date)
    tables = load_tables(spark, path)
    for batch, cutoff in enumerate([*instants, None], 1):
        report.apply(batch, known_before(tables, cutoff))
    return report.current()


# -- return analytics ----------------------------------------------------------------
def return_correlations(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END,
                        min_obs: int = 20) -> DataFrame:
    """Correlation of owner-date EUR returns between every two priced assets of an owner."""
    from ledgerlens.operators.returns import return_correlations as rc
    return rc(valuation(spark, path, start_date, end_date).price_matrix, min_obs)


def price_forecast(spark: SparkSession, path: str, horizon: int = 20) -> DataFrame:
    """Drift forecast of every quoted ticker's closes for the next trading days."""
    from ledgerlens.operators.returns import price_forecast as pf
    return pf(M.latest_bars(load_tables(spark, path).quotes, ("close",)), horizon)


def asset_return_clusters(spark: SparkSession, path: str, k: int = 4) -> DataFrame:
    """Assets grouped by similar daily return behaviour (k-means on return features)."""
    from ledgerlens.operators.indicators import daily_returns
    from ledgerlens.operators.returns import cluster_assets, return_features
    from ledgerlens.session import materialize
    t = load_tables(spark, path)
    features = materialize(return_features(daily_returns(M.latest_bars(t.quotes, ("close",)))),
                           "return-features")
    clusters = cluster_assets(features, k)
    assets = L.usable_assets(t.asset_ids).select("asset_id", "name", F.col("yahoo_ticker").alias("ticker"))
    return assets.join(clusters, "ticker").select("asset_id", "name", "ticker", "cluster", "n_returns",
                                                  "mean_return", "volatility", "beta", "market_corr")


def portfolio_turnover(spark: SparkSession, path: str, start_date=DEFAULT_START, end_date=DEFAULT_END) -> DataFrame:
    """Yearly EUR bought and sold per owner and the turnover against the average portfolio total."""
    from ledgerlens.operators.analytics import portfolio_turnover as pt
    # Trades cover sold positions too, and so must the totals they are set against.
    v = valuation(spark, path, start_date, end_date, universe="ever_held")
    trades = v.ledger.join(v.pairs.select("owner_id", "asset_id"), ["owner_id", "asset_id"], "left_semi")
    return pt(trades, v.totals, v.options.start_date, v.options.end_date)
