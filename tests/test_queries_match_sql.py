"""Every job with a DuckDB form returns the same rows as that SQL run in DuckDB.

The clean sample and the odd sample (nulls, repeated rows, repeated keys) are
both checked.
"""

from __future__ import annotations

import pytest

from ledgerlens.operators import ledger as ledger_sql
from ledgerlens.operators import market as market_sql
from ledgerlens.operators import quality as quality_sql
from ledgerlens.plans import jobs
from ledgerlens.plans import valuation_sql as vsql
from ledgerlens.sources import ingest as ingest_sql
from ledgerlens.streaming import ledger_streams as stream_sql
from tests.frames import assert_same_rows, duck_query

CASES = {
    "net_positions": (jobs.net_positions, ledger_sql.NET_POSITIONS_SQL),
    "active_assets": (jobs.active_assets, ledger_sql.ACTIVE_ASSETS_SQL),
    "owner_transactions": (jobs.owner_transactions, ledger_sql.OWNER_TRANSACTIONS_SQL),
    "scan_transactions": (jobs.scan_transactions, ledger_sql.SCAN_TRANSACTIONS_SQL),
    "scan_asset_info": (jobs.scan_asset_info, "SELECT * FROM asset_info"),
    "scan_asset_owners": (jobs.scan_asset_owners, "SELECT * FROM asset_owner"),
    "scan_asset_ids": (jobs.scan_asset_ids, "SELECT * FROM asset_ids"),
    "one_asset_info": (lambda spark, path: jobs.scan_asset_info(spark, path, 1001), "SELECT * FROM asset_info WHERE asset_id = 1001"),
    "running_quantity": (jobs.running_quantity, ledger_sql.RUNNING_QUANTITY_SQL),
    "ledger_profile": (jobs.ledger_profile, ledger_sql.LEDGER_PROFILE_SQL),
    "transaction_summary": (jobs.transaction_summary, ledger_sql.TRANSACTION_SUMMARY_SQL),
    "table_preview": (jobs.table_preview, ledger_sql.TABLE_PREVIEW_SQL),
    "portfolio_assets": (jobs.portfolio_assets, ledger_sql.PORTFOLIO_ASSETS_SQL),
    "asset_ownership": (jobs.asset_ownership, ledger_sql.ASSET_OWNERSHIP_SQL),
    "monthly_cash_flows": (jobs.monthly_cash_flows, ledger_sql.MONTHLY_CASH_FLOWS_SQL),
    "asset_name_mismatch": (jobs.asset_name_mismatch, ledger_sql.ASSET_NAME_MISMATCH_SQL),
    "oversold_positions": (jobs.oversold_positions, ledger_sql.OVERSOLD_POSITIONS_SQL),
    "closed_positions": (jobs.closed_positions, ledger_sql.CLOSED_POSITIONS_SQL),
    "asset_holder_counts": (jobs.asset_holder_counts, ledger_sql.ASSET_HOLDER_COUNTS_SQL),
    "trading_calendar": (jobs.trading_calendar, market_sql.trading_calendar_sql("2025-01-01", "2026-07-01")),
    "quote_coverage": (jobs.quote_coverage, vsql.QUOTE_COVERAGE_SQL),
    "priced_assets": (jobs.priced_assets, vsql.PRICED_ASSETS_SQL),
    "unpriced_assets": (jobs.unpriced_assets, vsql.UNPRICED_ASSETS_SQL),
    "calendar_prices": (jobs.calendar_prices, vsql.CALENDAR_PRICES_SQL),
    "eur_prices": (jobs.eur_prices, vsql.EUR_PRICES_SQL),
    "owner_calendar": (jobs.owner_calendar, vsql.OWNER_CALENDAR_SQL),
    "effective_trade_dates": (jobs.effective_trade_dates, vsql.EFFECTIVE_TRADE_DATES_SQL),
    "trade_date_positions": (jobs.trade_date_positions, vsql.TRADE_DATE_POSITIONS_SQL),
    "daily_holdings": (jobs.daily_holdings, vsql.DAILY_HOLDINGS_SQL),
    "daily_holdings_last": (jobs.daily_holdings_last, vsql.DAILY_HOLDINGS_LAST_SQL),
    "fallback_prices": (jobs.fallback_prices, vsql.FALLBACK_PRICES_SQL),
    "price_matrix": (jobs.price_matrix, vsql.PRICE_MATRIX_SQL),
    "portfolio_totals": (jobs.portfolio_totals, vsql.PORTFOLIO_TOTALS_SQL),
    "portfolio_report": (jobs.portfolio_report, vsql.PORTFOLIO_REPORT_SQL),
    "portfolio_report_ever_held": (jobs.portfolio_report_ever_held, vsql.PORTFOLIO_REPORT_EVER_HELD_SQL),
    "report_export": (jobs.report_export, vsql.REPORT_EXPORT_SQL),
    "portfolio_turnover": (jobs.portfolio_turnover, vsql.PORTFOLIO_TURNOVER_SQL),
    "time_weighted_returns": (jobs.time_weighted_returns, vsql.TIME_WEIGHTED_RETURNS_SQL),
    "portfolio_report_accurate": (jobs.portfolio_report_accurate, vsql.PORTFOLIO_REPORT_ACCURATE_SQL),
    "daily_holdings_asof": (jobs.daily_holdings_asof, vsql.DAILY_HOLDINGS_ASOF_SQL),
    "eur_prices_fx_ffill": (jobs.eur_prices_fx_ffill, vsql.EUR_PRICES_FX_FFILL_SQL),
    "chart_series": (jobs.chart_series, vsql.CHART_SERIES_SQL),
    "asset_dimension_load": (jobs.asset_dimension_load, quality_sql.ASSET_DIMENSION_LOAD_SQL),
    "monthly_snapshots": (jobs.monthly_snapshots, vsql.MONTHLY_SNAPSHOTS_SQL),
    "ledger_validation_issues": (jobs.ledger_validation_issues, quality_sql.LEDGER_VALIDATION_ISSUES_SQL),
    "ownership_reconciliation": (jobs.ownership_reconciliation, quality_sql.OWNERSHIP_RECONCILIATION_SQL),
    "asset_labels": (jobs.asset_labels, quality_sql.ASSET_LABELS_SQL),
    "allocation_by_category": (jobs.allocation_by_category, vsql.ALLOCATION_BY_CATEGORY_SQL),
    "portfolio_values": (jobs.portfolio_values, vsql.PORTFOLIO_VALUES_SQL),
    "portfolio_proportions": (jobs.portfolio_proportions, vsql.PORTFOLIO_PROPORTIONS_SQL),
    "scan_closes": (jobs.scan_closes, vsql.SCAN_CLOSES_SQL),
    "scan_ohlcv": (jobs.scan_ohlcv, vsql.SCAN_OHLCV_SQL),
    "fx_gaps": (jobs.fx_gaps, vsql.FX_GAPS_SQL),
    "stale_quotes": (jobs.stale_quotes, vsql.STALE_QUOTES_SQL),
    "fx_rate_lookup": (jobs.fx_rate_lookup, vsql.FX_RATE_LOOKUP_SQL),
    "allocation_by_currency": (jobs.allocation_by_currency, vsql.ALLOCATION_BY_CURRENCY_SQL),
    "max_drawdown": (jobs.max_drawdown, vsql.MAX_DRAWDOWN_SQL),
    "owner_concentration": (jobs.owner_concentration, vsql.OWNER_CONCENTRATION_SQL),
    "top_holdings": (jobs.top_holdings, vsql.TOP_HOLDINGS_SQL),
    "portfolio_daily_returns": (jobs.portfolio_daily_returns, vsql.PORTFOLIO_DAILY_RETURNS_SQL),
    "moving_averages": (jobs.moving_averages, vsql.MOVING_AVERAGES_SQL),
    "asset_daily_returns": (jobs.asset_daily_returns, vsql.ASSET_DAILY_RETURNS_SQL),
    "rolling_volatility": (jobs.rolling_volatility, vsql.ROLLING_VOLATILITY_SQL),
    "trade_price_outliers": (jobs.trade_price_outliers, vsql.TRADE_PRICE_OUTLIERS_SQL),
    "ledger_ingest": (jobs.ledger_ingest, ingest_sql.LEDGER_INGEST_SQL),
    "ledger_incremental_merge": (jobs.ledger_incremental_merge, ingest_sql.LEDGER_INGEST_SQL),
    "quotes_ingest_upsert": (jobs.quotes_ingest_upsert, ingest_sql.QUOTES_UPSERT_SQL),
    "fx_rates_ingest": (jobs.fx_rates_ingest, ingest_sql.FX_RATES_INGEST_SQL),
    "database_table_import": (jobs.database_table_import, ingest_sql.TABLE_COPY_SQL),
    "owner_currency_exposure_history": (jobs.owner_currency_exposure_history, vsql.CURRENCY_EXPOSURE_SQL),
    "owner_performance_statement": (lambda spark, path: jobs.owner_performance_statement(spark, path).drop("rate"),
                                    vsql.PERFORMANCE_STATEMENT_SQL),
    "index_fund_comparison": (jobs.index_fund_comparison, vsql.INDEX_FUND_SQL),
    "value_change_attribution": (jobs.value_change_attribution, vsql.VALUE_CHANGE_SQL),
    "portfolio_value_at_risk": (jobs.portfolio_value_at_risk, vsql.PORTFOLIO_VALUE_AT_RISK_SQL),
    "reentered_trades": (jobs.reentered_trades, quality_sql.REENTERED_TRADES_SQL),
    "streaming_net_positions": (jobs.streaming_net_positions, stream_sql.NET_POSITIONS_STREAM_SQL),
    "streaming_late_trades": (jobs.streaming_late_trades, stream_sql.LATE_TRADES_SQL),
    "streaming_latest_quotes": (jobs.streaming_latest_quotes, stream_sql.LATEST_QUOTES_SQL),
    "streaming_daily_trade_totals": (jobs.streaming_daily_trade_totals, stream_sql.DAILY_TRADE_TOTALS_SQL),
    "streaming_daily_valuation": (jobs.streaming_daily_valuation, vsql.PORTFOLIO_REPORT_SQL),
}


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, sample, name):
    job, sql = CASES[name]
    folder = f"{data_dir}/{sample}"
    actual = job(spark, folder).toPandas()
    expected = duck_query(folder, sql)
    assert_same_rows(actual, expected[list(actual.columns)], tol=1e-9)
