"""Data-quality and reconciliation operators over the ledger and reference tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_qty, safe_div
from ledgerlens.operators.ledger import ACTIVE_ASSETS_SQL, CLEAN_LEDGER_SQL
from ledgerlens.session import materialize

# Trade labels (trimmed, upper-cased) that promise a purchase or a sale; a
# quantity of the other sign contradicts them.
BUY_LABELS = ("BUY", "KÖP", "SUBSCRIPTION", "TRANSFER_IN")
SELL_LABELS = ("SELL", "SÄLJ", "REDEMPTION", "TRANSFER_OUT")
LATE_AFTER_DAYS = 30


def ledger_validation_issues(transactions: DataFrame, asset_ids: DataFrame,
                             late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """One row per txn_seq and data rule it breaks."""
    entries = transactions.groupBy("txn_seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.first(F.struct("owner_id", "asset_id", "date", "event_type", "quantity", "price_fx",
                         "price_eur", "recorded_at")).alias("_r"))
    e = entries.select("txn_seq", "_copies", "_r.*")
    known = asset_ids.select("asset_id", F.lit(True).alias("_known")).dropDuplicates(["asset_id"])
    e = e.join(known, "asset_id", "left")
    label = F.upper(F.trim("event_type"))
    q = F.col("quantity")
    missing = lambda c: F.col(c).isNull() | F.isnan(c)
    start_of_day = F.to_utc_timestamp(F.col("date").cast("timestamp"), "UTC")
    rules = {
        "repeated_entry": F.col("_copies") > 1,
        "null_event_type": F.col("event_type").isNull(),
        "sign_mismatch": (label.isin(*BUY_LABELS) & (q < 0)) | (label.isin(*SELL_LABELS) & (q > 0)),
        "missing_price": missing("price_fx") | missing("price_eur"),
        "zero_quantity": q == 0,
        "weekend_trade": F.dayofweek("date").isin(1, 7),
        "unknown_asset": F.col("_known").isNull(),
        "late_entry": F.col("recorded_at") > start_of_day + F.make_interval(days=F.lit(late_after_days)),
    }
    broken = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return (e.select("txn_seq", "owner_id", "asset_id", "date", F.explode(F.array_compact(broken)).alias("rule")))


def ownership_reconciliation(active: DataFrame, asset_owner: DataFrame) -> DataFrame:
    """Held pairs versus registrations: unregistered, registered but not held, or registered twice."""
    regs = (asset_owner.select("owner_id", "asset_id", "bank", "account").distinct()
            .groupBy("owner_id", "asset_id").agg(F.count(F.lit(1)).alias("_n")))
    held = active.select("owner_id", "asset_id", F.lit(True).alias("_held"))
    df = held.join(regs, ["owner_id", "asset_id"], "full")
    status = (F.when(F.col("_held").isNotNull() & F.col("_n").isNull(), F.lit("unregistered"))
              .when(F.col("_held").isNull(), F.lit("registered_not_held"))
              .when(F.col("_n") > 1, F.lit("multiple_registrations")))
    return (df.select("owner_id", "asset_id", status.alias("status"),
                      F.coalesce("_n", F.lit(0)).cast("long").alias("registrations"))
            .where(F.col("status").isNotNull()))


def reentered_trades(ledger: DataFrame) -> DataFrame:
    """Entries that repeat an earlier one under a new txn_seq, with the position with and without them.

    Entries are alike when they agree in everything but txn_seq and
    recorded_at, nulls included; the one recorded first is the original.  Alike
    entries are counted by a plain aggregate, so a large group of them is never
    gathered in one task, and only the few groups of several entries are joined
    back.
    """
    alike = [c for c in ledger.columns if c not in ("txn_seq", "recorded_at")]
    groups = (ledger.groupBy(*alike).agg(F.min(F.struct("recorded_at", "txn_seq")).alias("first"), F.count("*").alias("entries"))
              .where("entries > 1").select(*[F.col(c).alias(f"{c}_g") for c in alike], F.col("first.txn_seq").alias("original_txn_seq")))
    same = reduce(and_, [ledger[c].eqNullSafe(groups[f"{c}_g"]) for c in alike])
    again = ledger.join(groups, same).where("txn_seq <> original_txn_seq").select(
        "txn_seq", "original_txn_seq", "owner_id", "asset_id", "date", "quantity", "recorded_at")
    again = materialize(again, "reentered")
    pair = ["owner_id", "asset_id"]
    extra = again.groupBy(*pair).agg(F.sum(exact_qty()).alias("extra"))
    net = ledger.join(extra, pair).groupBy(*pair).agg(F.sum(exact_qty()).alias("net"), F.first("extra").alias("extra"))
    return again.join(net, pair).select(
        *again.columns, F.col("net").cast("double").alias("net_quantity"),
        (F.col("net") - F.coalesce("extra", F.lit(0))).cast("double").alias("corrected_quantity"))


REENTERED_TRADES_SQL = f"""
WITH ledger AS ({CLEAN_LEDGER_SQL}),
ranked AS (SELECT *, first_value(txn_seq) OVER (
               PARTITION BY event_type, asset_id, owner_id, name, date, quantity, price_fx, price_eur, amount
               ORDER BY recorded_at, txn_seq) AS original_txn_seq FROM ledger),
sums AS (SELECT owner_id, asset_id, sum(CAST(quantity AS DECIMAL(28,8))) AS net,
                coalesce(sum(CAST(quantity AS DECIMAL(28,8))) FILTER (WHERE txn_seq = original_txn_seq), 0) AS corrected
         FROM ranked GROUP BY ALL)
SELECT txn_seq, original_txn_seq, owner_id, asset_id, date, quantity, recorded_at,
       CAST(net AS DOUBLE) AS net_quantity, CAST(corrected AS DOUBLE) AS corrected_quantity
FROM ranked JOIN sums USING (owner_id, asset_id) WHERE txn_seq <> original_txn_seq
"""


def trade_price_outliers(ledger: DataFrame, asset_ids: DataFrame, bars: DataFrame,
                         threshold: float = 0.10) -> DataFrame:
    """Trades whose price_fx deviates from the same day's close by more than ``threshold``."""
    tickers = asset_ids.select("asset_id", F.col("yahoo_ticker").alias("ticker"))
    closes = bars.where(F.col("close") > 0).select("ticker", "date", "close")
    df = (ledger.where(F.col("price_fx") > 0).join(tickers, "asset_id").join(closes, ["ticker", "date"])
          .withColumn("deviation", safe_div("price_fx", "close") - 1))
    return (df.where(F.abs("deviation") > threshold)
            .select("txn_seq", "owner_id", "asset_id", "date", "price_fx", "close", "deviation"))


def asset_labels(pairs: DataFrame) -> DataFrame:
    """Report column label per owner's asset: the name, suffixed with the id when not unique."""
    w = Window.partitionBy("owner_id", "name")
    same = F.count(F.lit(1)).over(w)
    tag = F.concat(F.lit("["), F.col("asset_id").cast("string"), F.lit("]"))
    label = (F.when(F.col("name").isNull(), tag)
             .when(same > 1, F.concat(F.col("name"), F.lit(" "), tag))
             .otherwise(F.col("name")))
    return pairs.select("owner_id", "asset_id", "yahoo_ticker", label.alias("label"))


def asset_dimension(asset_ids: DataFrame, asset_info: DataFrame) -> DataFrame:
    """One row per asset: identifiers plus each attribute when the info rows agree on one value."""
    attrs = ("currency", "instrument", "geographical_area", "industry")
    info = asset_info.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("info_rows"),
        *[F.min(a).alias(f"_lo_{a}") for a in attrs], *[F.max(a).alias(f"_hi_{a}") for a in attrs])
    ids = asset_ids.dropDuplicates(["asset_id"])
    df = ids.join(info, "asset_id", "left")
    return df.select("asset_id", "name", "yahoo_ticker", "yahoo_fx_ticker", "isin",
                     *[F.when(F.col(f"_lo_{a}") == F.col(f"_hi_{a}"), F.col(f"_lo_{a}")).alias(a) for a in attrs],
                     F.coalesce("info_rows", F.lit(0)).cast("long").alias("info_rows"))


# DuckDB forms of the checks above, used as test oracles.
LEDGER_VALIDATION_ISSUES_SQL = """
WITH once AS (SELECT *, row_number() OVER (PARTITION BY txn_seq) AS rn,
                     count(*) OVER (PARTITION BY txn_seq) AS copies FROM asset_transactions),
l AS (SELECT *, upper(trim(event_type)) AS ev FROM once WHERE rn = 1)
SELECT txn_seq, owner_id, asset_id, date, 'repeated_entry' AS rule FROM l WHERE copies > 1
UNION ALL SELECT txn_seq, owner_id, asset_id, date, 'null_event_type' FROM l WHERE event_type IS NULL
UNION ALL SELECT txn_seq, owner_id, asset_id, date, 'sign_mismatch' FROM l
  WHERE (ev IN ('BUY', 'KÖP', 'SUBSCRIPTION', 'TRANSFER_IN') AND quantity < 0)
     OR (ev IN ('SELL', 'SÄLJ', 'REDEMPTION', 'TRANSFER_OUT') AND quantity > 0)
UNION ALL SELECT txn_seq, owner_id, asset_id, date, 'missing_price' FROM l
  WHERE price_fx IS NULL OR isnan(price_fx) OR price_eur IS NULL OR isnan(price_eur)
UNION ALL SELECT txn_seq, owner_id, asset_id, date, 'zero_quantity' FROM l WHERE quantity = 0
UNION ALL SELECT txn_seq, owner_id, asset_id, date, 'weekend_trade' FROM l WHERE dayofweek(date) IN (0, 6)
UNION ALL SELECT txn_seq, owner_id, asset_id, date, 'unknown_asset' FROM l
  WHERE asset_id NOT IN (SELECT asset_id FROM asset_ids)
UNION ALL SELECT txn_seq, owner_id, asset_id, date, 'late_entry' FROM l
  WHERE recorded_at > CAST(date AS TIMESTAMP) + INTERVAL 30 DAY
"""

OWNERSHIP_RECONCILIATION_SQL = f"""
WITH held AS (SELECT owner_id, asset_id FROM ({ACTIVE_ASSETS_SQL})),
reg AS (SELECT owner_id, asset_id, count(*) AS n
        FROM (SELECT DISTINCT owner_id, asset_id, bank, account FROM asset_owner) GROUP BY 1, 2)
SELECT coalesce(h.owner_id, r.owner_id) AS owner_id, coalesce(h.asset_id, r.asset_id) AS asset_id,
       CASE WHEN r.n IS NULL THEN 'unregistered' WHEN h.owner_id IS NULL THEN 'registered_not_held'
            ELSE 'multiple_registrations' END AS status,
       coalesce(r.n, 0) AS registrations
FROM held h FULL OUTER JOIN reg r ON h.owner_id = r.owner_id AND h.asset_id = r.asset_id
WHERE r.n IS NULL OR h.owner_id IS NULL OR r.n > 1
"""

ASSET_LABELS_SQL = f"""
SELECT owner_id, asset_id, yahoo_ticker,
       CASE WHEN name IS NULL THEN '[' || asset_id || ']'
            WHEN count(*) OVER (PARTITION BY owner_id, name) > 1 THEN name || ' [' || asset_id || ']'
            ELSE name END AS label
FROM ({ACTIVE_ASSETS_SQL})
"""

ASSET_DIMENSION_LOAD_SQL = """
SELECT i.asset_id, i.name, i.yahoo_ticker, i.yahoo_fx_ticker, i.isin,
       CASE WHEN count(DISTINCT f.currency) = 1 THEN min(f.currency) END AS currency,
       CASE WHEN count(DISTINCT f.instrument) = 1 THEN min(f.instrument) END AS instrument,
       CASE WHEN count(DISTINCT f.geographical_area) = 1 THEN min(f.geographical_area) END AS geographical_area,
       CASE WHEN count(DISTINCT f.industry) = 1 THEN min(f.industry) END AS industry,
       count(f.asset_id) AS info_rows
FROM asset_ids i LEFT JOIN asset_info f ON f.asset_id = i.asset_id
GROUP BY i.asset_id, i.name, i.yahoo_ticker, i.yahoo_fx_ticker, i.isin
"""
