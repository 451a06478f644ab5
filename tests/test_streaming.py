"""Streaming jobs restarted from their checkpoints as files keep landing."""

from __future__ import annotations

import datetime as dt

from ledgerlens.plans import jobs
from ledgerlens.schemas import TABLE_SCHEMAS

D = dt.date
T = dt.datetime


def land(spark, folder, rows):
    spark.createDataFrame(rows, TABLE_SCHEMAS["asset_transactions"]).coalesce(1).write.mode("append").parquet(folder)


def run_positions(spark, source_parent, target):
    return {(r["owner_id"], r["asset_id"]): r
            for r in jobs.streaming_net_positions(spark, source_parent, target=target).collect()}


def test_restart_counts_each_entry_once(spark, workdir):
    source = f"{workdir}/feed/asset_transactions.parquet"
    target = f"{workdir}/out"
    # made-up trades arriving in two drops; the second repeats entry 2
    land(spark, source, [
        ("BUY", 1, 10, "A", D(2024, 1, 2), 3.0, 1.0, 1.0, 3.0, 1, T(2024, 1, 2, 9)),
        ("BUY", 1, 10, "A", D(2024, 1, 3), 2.0, 1.0, 1.0, 2.0, 2, T(2024, 1, 3, 9)),
    ])
    first = run_positions(spark, f"{workdir}/feed", target)
    assert first[(10, 1)]["quantity"] == 5.0 and first[(10, 1)]["trades"] == 2
    land(spark, source, [
        ("BUY", 1, 10, "A", D(2024, 1, 3), 2.0, 1.0, 1.0, 2.0, 2, T(2024, 1, 3, 9)),
        ("SELL", 1, 10, "A", D(2024, 1, 4), -5.0, 1.0, 1.0, -5.0, 3, T(2024, 1, 4, 9)),
        ("BUY", 2, 11, "B", D(2023, 12, 1), 1.5, 1.0, 1.0, 1.5, 4, T(2024, 1, 4, 10)),
    ])
    second = run_positions(spark, f"{workdir}/feed", target)
    assert second[(10, 1)]["quantity"] == 0.0 and second[(10, 1)]["trades"] == 3
    assert second[(11, 2)]["trades"] == 1
    # a third run with nothing new changes nothing
    assert run_positions(spark, f"{workdir}/feed", target) == second
    # a file delivered months late still counts, and its repeat of entry 1 does not
    land(spark, source, [
        ("BUY", 1, 10, "A", D(2023, 5, 2), 4.0, 1.0, 1.0, 4.0, 5, T(2023, 5, 2, 9)),
        ("BUY", 1, 10, "A", D(2024, 1, 2), 3.0, 1.0, 1.0, 3.0, 1, T(2024, 1, 2, 9)),
    ])
    third = run_positions(spark, f"{workdir}/feed", target)
    assert third[(10, 1)]["quantity"] == 4.0 and third[(10, 1)]["trades"] == 4


def test_daily_totals_drop_entries_recorded_after_the_day_closed(spark, workdir):
    source = f"{workdir}/feed/asset_transactions.parquet"
    # made-up trades: one on time, one recorded exactly eight days after its date
    land(spark, source, [
        ("BUY", 1, 10, "A", D(2024, 1, 2), 1.0, 1.0, 1.0, 10.0, 1, T(2024, 1, 2, 9)),
        ("SELL", 1, 10, "A", D(2024, 1, 2), -1.0, 1.0, 1.0, -4.0, 2, T(2024, 1, 9, 23, 59)),
        ("BUY", 1, 10, "A", D(2024, 1, 2), 1.0, 1.0, 1.0, None, 3, T(2024, 1, 10, 0, 0)),
    ])
    rows = jobs.streaming_daily_trade_totals(spark, f"{workdir}/feed", target=f"{workdir}/out").collect()
    assert [(r["date"], r["bought"], r["sold"], r["trades"], r["dropped_late"]) for r in rows] == [
        (D(2024, 1, 2), 10.0, 4.0, 2, 1)]


def test_an_entry_delivered_after_its_day_closed_is_counted_as_dropped(spark, workdir):
    source, target = f"{workdir}/feed/asset_transactions.parquet", f"{workdir}/out"
    # made-up trades, all recorded in time; the last one is delivered when its day has long closed
    land(spark, source, [("BUY", 1, 10, "A", D(2024, 1, 2), 1.0, 1.0, 1.0, 10.0, 1, T(2024, 1, 2, 9)),
                         ("BUY", 1, 10, "A", D(2024, 3, 1), 1.0, 1.0, 1.0, 5.0, 2, T(2024, 3, 1, 9))])
    jobs.streaming_daily_trade_totals(spark, f"{workdir}/feed", target=target).collect()
    land(spark, source, [("BUY", 1, 10, "A", D(2024, 1, 2), 1.0, 1.0, 1.0, 7.0, 3, T(2024, 1, 2, 10)),
                         ("BUY", 1, 10, "A", D(2024, 1, 2), 1.0, 1.0, 1.0, 7.0, 3, T(2024, 1, 2, 10))])
    rows = jobs.streaming_daily_trade_totals(spark, f"{workdir}/feed", target=target).collect()
    assert {(r.date, r.bought, r.trades, r.dropped_late) for r in rows} == {
        (D(2024, 1, 2), 10.0, 1, 1), (D(2024, 3, 1), 5.0, 1, 0)}


def test_an_older_bar_never_replaces_a_newer_one(spark, workdir):
    source, target = f"{workdir}/feed/quotes.parquet", f"{workdir}/out"
    # made-up bars: the second drop brings an older day and a later download without a close
    for bars in ([("A", D(2024, 1, 3), 1.0, 1.0, 1.0, 5.0, 1, T(2024, 1, 4))],
                 [("A", D(2024, 1, 2), 1.0, 1.0, 1.0, 4.0, 1, T(2024, 2, 1)),
                  ("A", D(2024, 1, 3), 1.0, 1.0, 1.0, None, 1, T(2024, 2, 1))]):
        spark.createDataFrame(bars, TABLE_SCHEMAS["quotes"]).write.mode("append").parquet(source)
        rows = jobs.streaming_latest_quotes(spark, f"{workdir}/feed", target=target).collect()
        assert [(r.ticker, r.date, r.close) for r in rows] == [("A", D(2024, 1, 3), 5.0)]


def test_valuation_restarts_and_follows_a_back_dated_trade(spark, workdir):
    """The report after each run equals a full valuation of the rows that have arrived."""
    days = [D(2024, 1, d) for d in (2, 3, 4, 5)]
    names = TABLE_SCHEMAS["asset_ids"].names
    ids = [dict(asset_id=k, name=n, yahoo_ticker=n, yahoo_fx_ticker="EUREUR=X") for k, n in ((1, "A"), (2, "B"))]  # made up
    drops = [
        {"asset_ids": [tuple(i.get(c) for c in names) for i in ids], "fx_rates": [("EURUSD=X", d, 1.1) for d in days],
         "quotes": [(t, d, 1.0, 1.0, 1.0, 2.0, 1, T(2024, 1, 6)) for t in "AB" for d in days[:3]],
         "asset_transactions": [("BUY", 1, 10, "A", days[1], 3.0, 1.0, 1.0, 3.0, 1, T(2024, 1, 3)),
                                ("BUY", 2, 11, "B", days[0], 1.0, 1.0, 1.0, 1.0, 2, T(2024, 1, 3))]},
        {"asset_transactions": [("BUY", 1, 10, "A", days[0], 5.0, 1.0, 1.0, 5.0, 3, T(2024, 1, 9))]},
        {"quotes": [("B", days[3], 1.0, 1.0, 1.0, 9.0, 1, T(2024, 1, 9))]}]
    feed, columns = f"{workdir}/feed", ("owner_id", "date", "asset_id", "quantity", "price_eur", "value", "total")
    for drop in drops:
        for table, rows in drop.items():
            spark.createDataFrame(rows, TABLE_SCHEMAS[table]).write.mode("append").parquet(f"{feed}/{table}.parquet")
        got = jobs.streaming_daily_valuation(spark, feed, D(2024, 1, 1), D(2024, 2, 1), target=f"{workdir}/out")
        full = jobs.portfolio_report(spark, feed, D(2024, 1, 1), D(2024, 2, 1))
        assert sorted(got.select(*columns).collect()) == sorted(full.select(*columns).collect()) != []
