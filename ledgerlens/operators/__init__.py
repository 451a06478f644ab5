"""DataFrame-to-DataFrame operators: ledger, market data, positions, valuation, analytics."""
