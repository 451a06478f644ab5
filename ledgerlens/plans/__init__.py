"""Composed plans: the valuation pipeline, report exports and the (spark, path) jobs."""
