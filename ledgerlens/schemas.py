"""Declared schemas of the input tables and of the main results."""

from pyspark.sql import types as T

LEDGER = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("price_fx", T.DoubleType()),
    T.StructField("price_eur", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("txn_seq", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

ASSET_IDS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("yahoo_ticker", T.StringType()),
    T.StructField("yahoo_fx_ticker", T.StringType()),
    T.StructField("isin", T.StringType()),
])

ASSET_INFO = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("currency", T.StringType()),
    T.StructField("instrument", T.StringType()),
    T.StructField("geographical_area", T.StringType()),
    T.StructField("industry", T.StringType()),
])

ASSET_OWNER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("owner_id", T.LongType()),
    T.StructField("bank", T.StringType()),
    T.StructField("account", T.StringType()),
])

QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FX_RATES = T.StructType([
    T.StructField("fx_ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("rate", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "asset_transactions": LEDGER,
    "asset_ids": ASSET_IDS,
    "asset_info": ASSET_INFO,
    "asset_owner": ASSET_OWNER,
    "quotes": QUOTES,
    "fx_rates": FX_RATES,
}

LEDGER_COLUMNS = [f.name for f in LEDGER.fields]
REPORT_LEDGER_COLUMNS = [
    "event_type", "asset_id", "owner_id", "name", "date",
    "quantity", "price_fx", "price_eur", "amount",
]

REPORT = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("asset_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("price_eur", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("total", T.DoubleType()),
    T.StructField("proportion", T.DoubleType()),
])
