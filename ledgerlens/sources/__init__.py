"""Readers and loaders: Parquet or JDBC tables, ingest and upsert jobs."""
