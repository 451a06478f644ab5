"""Portfolio valuation and ledger analytics on Spark.

The library turns a trade ledger, asset reference tables, daily quotes and
daily EUR exchange rates into per-owner daily holdings, EUR prices, market
values and allocation shares, plus the ledger, market-data and analytics
jobs built on them.  Every function maps DataFrames to DataFrames and handles
all owners in one plan.
"""

__all__ = ["schemas", "session"]
