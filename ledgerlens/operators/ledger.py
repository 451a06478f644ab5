"""Ledger operators: cleaning, scans, net positions, running quantities and summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_qty, in_range, nan_to_null
from ledgerlens.functions.running import running_sum
from ledgerlens.schemas import LEDGER_COLUMNS, REPORT_LEDGER_COLUMNS

NUMERIC_LEDGER_COLUMNS = ("quantity", "price_fx", "price_eur", "amount")

# DuckDB form of the cleaned ledger, shared by the SQL forms below.
CLEAN_LEDGER_SQL = """
SELECT event_type, asset_id, owner_id, name, date,
       CASE WHEN isnan(quantity) THEN NULL ELSE quantity END AS quantity,
       CASE WHEN isnan(price_fx) THEN NULL ELSE price_fx END AS price_fx,
       CASE WHEN isnan(price_eur) THEN NULL ELSE price_eur END AS price_eur,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       txn_seq, recorded_at
FROM (SELECT *, row_number() OVER (PARTITION BY txn_seq) AS rn FROM asset_transactions)
WHERE rn = 1
"""


def clean_ledger(transactions: DataFrame) -> DataFrame:
    """The ledger with each txn_seq once and NaN read as null.

    Rows sharing a txn_seq are copies of one entry; the map-side partial
    aggregate of ``dropDuplicates`` collapses even a very large group of copies
    before the shuffle.
    """
    df = transactions.dropDuplicates(["txn_seq"])
    for c in NUMERIC_LEDGER_COLUMNS:
        df = df.withColumn(c, nan_to_null(c))
    return df.select(*LEDGER_COLUMNS)


def owner_transactions(transactions: DataFrame, owners: Sequence[int] | None = None) -> DataFrame:
    """Every ledger row of the given owners (all owners by default), over all time.

    Takes the stored rows: copies of an entry have the same owner, so the owner
    filter can run in the scan, before repeats are removed.
    """
    df = transactions if owners is None else transactions.where(F.col("owner_id").isin(list(owners)))
    return clean_ledger(df).select(*REPORT_LEDGER_COLUMNS, "txn_seq")


OWNER_TRANSACTIONS_SQL = f"""
SELECT event_type, asset_id, owner_id, name, date, quantity, price_fx, price_eur, amount, txn_seq
FROM ({CLEAN_LEDGER_SQL})
"""


def scan_transactions(transactions: DataFrame, asset_id: int | None = None,
                      start_date: str | dt.date | None = None,
                      end_date: str | dt.date | None = None) -> DataFrame:
    """Stored ledger rows, repeats kept, limited to one asset and a date range when given."""
    df = transactions
    if asset_id is not None:
        df = df.where(F.col("asset_id") == F.lit(asset_id))
    if start_date is not None or end_date is not None:
        df = df.where(in_range("date", start_date, end_date))
    return df


SCAN_TRANSACTIONS_SQL = "SELECT * FROM asset_transactions"


def net_positions(ledger: DataFrame) -> DataFrame:
    """Exact net quantity per (owner, asset) over the whole ledger, kept when above 0."""
    sums = ledger.groupBy("owner_id", "asset_id").agg(F.sum(exact_qty()).alias("total_quantity"))
    return (sums.where(F.col("total_quantity") > 0)
                .select("owner_id", "asset_id", F.col("total_quantity").cast("double").alias("total_quantity")))


NET_POSITIONS_SQL = f"""
SELECT owner_id, asset_id, CAST(SUM(CAST(quantity AS DECIMAL(28,8))) AS DOUBLE) AS total_quantity
FROM ({CLEAN_LEDGER_SQL})
GROUP BY owner_id, asset_id
HAVING SUM(CAST(quantity AS DECIMAL(28,8))) > 0
"""


def usable_assets(asset_ids: DataFrame) -> DataFrame:
    """Assets with a ticker that is neither null nor empty."""
    return asset_ids.where(F.col("yahoo_ticker").isNotNull() & (F.col("yahoo_ticker") != ""))


def active_assets(ledger: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Open positions: positive exact net quantity and a usable ticker."""
    assets = usable_assets(asset_ids).select("asset_id", "name", "yahoo_ticker", "yahoo_fx_ticker")
    return (net_positions(ledger).join(assets, "asset_id")
            .select("owner_id", "asset_id", "name", "yahoo_ticker", "total_quantity", "yahoo_fx_ticker"))


ACTIVE_ASSETS_SQL = f"""
SELECT n.owner_id, n.asset_id, i.name, i.yahoo_ticker, n.total_quantity, i.yahoo_fx_ticker
FROM ({NET_POSITIONS_SQL}) n JOIN asset_ids i ON i.asset_id = n.asset_id
WHERE i.yahoo_ticker IS NOT NULL AND i.yahoo_ticker <> ''
"""


def ever_held_assets(ledger: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Every (owner, asset) of the ledger with a usable ticker, whatever its net quantity."""
    assets = usable_assets(asset_ids).select("asset_id", "name", "yahoo_ticker", "yahoo_fx_ticker")
    sums = ledger.groupBy("owner_id", "asset_id").agg(
        F.sum(exact_qty()).cast("double").alias("total_quantity"))
    return (sums.join(assets, "asset_id")
            .select("owner_id", "asset_id", "name", "yahoo_ticker", "total_quantity", "yahoo_fx_ticker"))


def running_quantity(ledger: DataFrame) -> DataFrame:
    """Running exact position after every ledger row, per owner and asset in (date, txn_seq) order."""
    df = ledger.select("txn_seq", "owner_id", "asset_id", "date", "quantity",
                       exact_qty().alias("_q"))
    df = running_sum(df, ["owner_id", "asset_id"], "_q", "_running")
    return df.select("txn_seq", "owner_id", "asset_id", "date", "quantity",
                     F.col("_running").cast("double").alias("running_quantity"))


RUNNING_QUANTITY_SQL = f"""
SELECT txn_seq, owner_id, asset_id, date, quantity,
       CAST(SUM(CAST(quantity AS DECIMAL(28,8))) OVER (
            PARTITION BY owner_id, asset_id ORDER BY date, txn_seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_quantity
FROM ({CLEAN_LEDGER_SQL})
"""


def ledger_profile(ledger: DataFrame, active: DataFrame) -> DataFrame:
    """Per owner: first and last trade date, trades, and open positions."""
    prof = ledger.groupBy("owner_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("trades"))
    act = active.groupBy("owner_id").agg(F.count(F.lit(1)).alias("active_assets"))
    return (prof.join(act, "owner_id", "left")
            .select("owner_id", "first_date", "last_date", "trades",
                    F.coalesce("active_assets", F.lit(0)).cast("long").alias("active_assets")))


LEDGER_PROFILE_SQL = f"""
SELECT l.owner_id, min(date) AS first_date, max(date) AS last_date, count(*) AS trades,
       coalesce(max(a.n), 0) AS active_assets
FROM ({CLEAN_LEDGER_SQL}) l
LEFT JOIN (SELECT owner_id, count(*) AS n FROM ({ACTIVE_ASSETS_SQL}) GROUP BY owner_id) a
  ON a.owner_id = l.owner_id
GROUP BY l.owner_id
"""


def transaction_summary(ledger: DataFrame) -> DataFrame:
    """Trade count and total cash amount per asset."""
    return ledger.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("amount").alias("total_amount"))


TRANSACTION_SUMMARY_SQL = f"""
SELECT asset_id, count(*) AS trades, sum(amount) AS total_amount
FROM ({CLEAN_LEDGER_SQL}) GROUP BY asset_id
"""


def table_preview(asset_ids: DataFrame, n: int = 5) -> DataFrame:
    """The n identifier rows with the smallest asset_id."""
    return asset_ids.orderBy("asset_id").limit(n)


TABLE_PREVIEW_SQL = "SELECT * FROM asset_ids ORDER BY asset_id LIMIT 5"


def portfolio_assets(asset_ids: DataFrame, asset_owner: DataFrame, asset_info: DataFrame) -> DataFrame:
    """Each owner's registered assets with ticker, pair and instrument, held or not."""
    ids = asset_ids.select("asset_id", "name", "yahoo_ticker", "yahoo_fx_ticker")
    owners = asset_owner.select("asset_id", "owner_id")
    info = asset_info.select("asset_id", "instrument")
    return (ids.join(owners, "asset_id").join(info, "asset_id", "left")
            .select("owner_id", "name", "asset_id", "yahoo_ticker", "yahoo_fx_ticker", "instrument"))


PORTFOLIO_ASSETS_SQL = """
SELECT o.owner_id, i.name, i.asset_id, i.yahoo_ticker, i.yahoo_fx_ticker, f.instrument
FROM asset_ids i JOIN asset_owner o ON o.asset_id = i.asset_id
LEFT JOIN asset_info f ON f.asset_id = i.asset_id
"""


def asset_ownership(asset_info: DataFrame, asset_owner: DataFrame) -> DataFrame:
    """Asset attributes joined with the owners, banks and accounts holding them."""
    owners = asset_owner.select("asset_id", "owner_id", "bank", "account")
    return (asset_info.join(owners, "asset_id")
            .select("name", "asset_id", "currency", "instrument", "geographical_area", "industry",
                    "owner_id", "bank", "account"))


ASSET_OWNERSHIP_SQL = """
SELECT f.name, f.asset_id, f.currency, f.instrument, f.geographical_area, f.industry,
       o.owner_id, o.bank, o.account
FROM asset_info f JOIN asset_owner o ON o.asset_id = f.asset_id
"""


def monthly_cash_flows(ledger: DataFrame) -> DataFrame:
    """Money invested and withdrawn per owner and calendar month."""
    amt = F.col("amount")
    return (ledger.groupBy("owner_id", F.trunc("date", "month").alias("month"))
            .agg(F.coalesce(F.sum(F.when(F.col("quantity") > 0, amt)), F.lit(0.0)).alias("bought"),
                 F.coalesce(-F.sum(F.when(F.col("quantity") < 0, amt)), F.lit(0.0)).alias("sold"),
                 F.coalesce(F.sum(amt), F.lit(0.0)).alias("net"),
                 F.count(F.lit(1)).alias("trades")))


MONTHLY_CASH_FLOWS_SQL = f"""
SELECT owner_id, CAST(date_trunc('month', date) AS DATE) AS month,
       coalesce(sum(CASE WHEN quantity > 0 THEN amount END), 0) AS bought,
       coalesce(-sum(CASE WHEN quantity < 0 THEN amount END), 0) AS sold,
       coalesce(sum(amount), 0) AS net, count(*) AS trades
FROM ({CLEAN_LEDGER_SQL}) GROUP BY 1, 2
"""


def asset_name_mismatch(ledger: DataFrame, asset_ids: DataFrame) -> DataFrame:
    """Ledger names that differ from the registered asset name, with their spans.

    The ledger is first counted by asset and name, so only those groups are joined.
    """
    reg = asset_ids.select("asset_id", F.col("name").alias("registered_name"))
    names = (ledger.groupBy("asset_id", F.col("name").alias("ledger_name"))
             .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    df = names.join(reg, "asset_id").where(~F.col("ledger_name").eqNullSafe(F.col("registered_name")))
    return (df.groupBy("asset_id", "ledger_name")
            .agg(F.first("registered_name").alias("registered_name"), F.sum("rows").alias("rows"),
                 F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date")))


ASSET_NAME_MISMATCH_SQL = f"""
SELECT l.asset_id, l.name AS ledger_name, any_value(i.name) AS registered_name, count(*) AS rows,
       min(l.date) AS first_date, max(l.date) AS last_date
FROM ({CLEAN_LEDGER_SQL}) l JOIN asset_ids i ON i.asset_id = l.asset_id
WHERE l.name IS DISTINCT FROM i.name
GROUP BY l.asset_id, l.name
"""


def oversold_positions(running: DataFrame) -> DataFrame:
    """Pairs whose running position ever fell below zero."""
    neg = F.col("running_quantity") < 0
    order = F.struct("date", "txn_seq")
    return (running.groupBy("owner_id", "asset_id")
            .agg(F.min(F.when(neg, order)).alias("_first_neg"),
                 F.min("running_quantity").alias("min_running"),
                 F.max_by("running_quantity", order).alias("final_quantity"))
            .where(F.col("_first_neg").isNotNull())
            .select("owner_id", "asset_id", F.col("_first_neg.date").alias("first_negative_date"),
                    "min_running", "final_quantity"))


OVERSOLD_POSITIONS_SQL = f"""
SELECT owner_id, asset_id,
       min(date) FILTER (WHERE running_quantity < 0) AS first_negative_date,
       min(running_quantity) AS min_running,
       arg_max(running_quantity, (date, txn_seq)) AS final_quantity
FROM ({RUNNING_QUANTITY_SQL})
GROUP BY owner_id, asset_id
HAVING min(running_quantity) < 0
"""


def closed_positions(ledger: DataFrame) -> DataFrame:
    """Pairs whose exact net quantity is zero and that traded a non-zero quantity."""
    return (ledger.groupBy("owner_id", "asset_id")
            .agg(F.sum(exact_qty()).alias("_net"),
                 F.max(F.when(F.col("quantity") != 0, F.lit(1))).alias("_moved"),
                 F.min("date").alias("first_date"), F.max("date").alias("close_date"),
                 F.count(F.lit(1)).alias("trades"))
            .where((F.col("_net") == 0) & F.col("_moved").isNotNull())
            .select("owner_id", "asset_id", "first_date", "close_date", "trades"))


CLOSED_POSITIONS_SQL = f"""
SELECT owner_id, asset_id, min(date) AS first_date, max(date) AS close_date, count(*) AS trades
FROM ({CLEAN_LEDGER_SQL})
GROUP BY owner_id, asset_id
HAVING sum(CAST(quantity AS DECIMAL(28,8))) = 0 AND count(*) FILTER (WHERE quantity <> 0) > 0
"""


def asset_holder_counts(net: DataFrame) -> DataFrame:
    """Owners with an open position per asset and the units they hold together."""
    return net.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("holders"),
        F.sum(F.col("total_quantity").cast("decimal(28,8)")).cast("double").alias("total_quantity"))


ASSET_HOLDER_COUNTS_SQL = f"""
SELECT asset_id, count(*) AS holders,
       CAST(sum(CAST(total_quantity AS DECIMAL(28,8))) AS DOUBLE) AS total_quantity
FROM ({NET_POSITIONS_SQL}) GROUP BY asset_id
"""


def approx_asset_holder_counts(transactions: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct owners trading each asset per month.

    Takes the stored rows, as repeated entries do not change a distinct count.

    Uses mergeable HLL sketches: small sets are kept as exact coupon lists, so
    counts in the low hundreds come out exact, and large ones stay within about
    1% (lg_config_k=14).
    """
    return (transactions.groupBy("asset_id", F.trunc("date", "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("owner_id", lg_config_k)).alias("owners")))


def approx_trade_size_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of |amount| per asset."""
    qs = [0.5, 0.9, 0.99]
    sized = ledger.where(F.col("amount").isNotNull()).select("asset_id", F.abs("amount").alias("size"))
    agg = sized.groupBy("asset_id").agg(
        F.percentile_approx("size", qs, accuracy).alias("_sizes"))
    return (agg.select("asset_id", F.posexplode("_sizes").alias("_i", "size"))
            .select("asset_id", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
                    "size"))
