"""Valuation dates are kept as one row per owner and unfolded only where single days are needed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_qty
from ledgerlens.functions.running import running_sum
from ledgerlens.operators.positions import carried_spans
from ledgerlens.plans.valuation import Valuation, ValuationOptions
from ledgerlens.schemas import TABLE_SCHEMAS
from ledgerlens.sources.tables import tables_from_frames

DAYS = [dt.date(2025, 1, d) for d in (1, 2, 3, 6, 7)]


def _frame(spark, table: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def small(spark):
    """Made-up tables: owner 1 holds a EUR and a USD asset, owner 2 a SEK asset, owner 3 an asset without quotes.

    SEK has no rate on the 3rd and USD none on the 6th, which is no calendar day then.
    """
    assets = {11: ("A", "EUREUR=X"), 12: ("B", "EURUSD=X"), 13: ("C", "EURSEK=X"), 14: ("D", "EURSEK=X")}
    trades = [(1, 11, 1, 5.0), (1, 12, 1, 2.0), (1, 12, 3, -1.0), (2, 13, 2, 4.0), (3, 14, 2, 1.0), (3, 14, 7, 1.0)]
    return tables_from_frames(
        spark,
        asset_ids=_frame(spark, "asset_ids", [dict(asset_id=a, name=f"Asset {a}", yahoo_ticker=t, yahoo_fx_ticker=fx)
                                              for a, (t, fx) in assets.items()]),
        asset_transactions=_frame(spark, "asset_transactions", [
            dict(owner_id=o, asset_id=a, date=dt.date(2025, 1, d), quantity=q, price_eur=10.0 + d, amount=q * 10, txn_seq=n,
                 recorded_at=dt.datetime(2025, 1, d)) for n, (o, a, d, q) in enumerate(trades, 1)]),
        quotes=_frame(spark, "quotes", [dict(ticker=t, date=d, close=100.0 + d.day, fetched_at=dt.datetime(2025, 2, 1))
                                        for t in "ABC" for d in DAYS]),
        fx_rates=_frame(spark, "fx_rates", [dict(fx_ticker=f"EUR{c}=X", date=d, rate=2.0) for c, gap in (("USD", 6), ("SEK", 3))
                                            for d in DAYS if d.day != gap]))


def test_an_owner_has_one_row_of_valuation_days(small):
    days = {r.owner_id: [d.day for d in r.days] for r in Valuation(small, ValuationOptions("2025-01-01", "2025-01-08")).owner_days.collect()}
    assert days == {1: [1, 2, 3, 7], 2: [1, 2, 7], 3: [1, 2, 3, 7]}


def test_single_days_are_never_broadcast(small):
    v = Valuation(small, ValuationOptions("2025-01-01", "2025-01-08"))
    for frame in (v.anchors, v.holdings, v.price_matrix):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert "strategy=merge" in plan
    assert {(r.owner_id, r.date.day) for r in v.anchors.collect()} == {(1, 1), (1, 3), (2, 2), (3, 2), (3, 7)}


def test_price_lists_have_a_place_for_every_day(small):
    lists = {r.yahoo_ticker: r.prices for r in Valuation(small, ValuationOptions("2025-01-01", "2025-01-08")).price_lists.collect()}
    assert lists == {"A": [101.0, 102.0, 103.0, None, None, None, 107.0], "B": [50.5, 51.0, 51.5, None, None, None, 53.5],
                     "C": [50.5, 51.0, None, None, None, None, 53.5]}


def test_rows_that_are_sorted_or_listed_lie_in_all_partitions(small):
    v = Valuation(small, ValuationOptions("2025-01-01", "2025-01-08"))
    events = v.days.select("owner_id", "asset_id", "date", F.col("date").alias("_t"), "day_max")
    ledger = v.ledger.withColumn("_q", exact_qty())
    partitions = int(v.tables.spark.conf.get("spark.sql.shuffle.partitions"))
    for frame in (v.price_lists, v.calendar_prices, carried_spans(v.pairs, events, ["day_max"]),
                  running_sum(ledger, ["owner_id", "asset_id"], "_q", "_run")):
        assert frame.rdd.getNumPartitions() == partitions
