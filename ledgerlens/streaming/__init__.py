"""Structured Streaming jobs over the ledger, quote and rate feeds."""
