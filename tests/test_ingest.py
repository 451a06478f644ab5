"""Ingest, incremental merge and upserts on small hand-built batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.schemas import TABLE_SCHEMAS
from ledgerlens.sources import ingest

D = dt.date
T = dt.datetime
NAN = float("nan")


def ledger_rows(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["asset_transactions"])


def sample_ledger(spark):
    # made-up trades: a repeated entry, a back-dated entry, NaN prices and invalid rows
    return ledger_rows(spark, [
        ("BUY", 1, 10, "A", D(2020, 1, 2), 5.0, 10.0, 10.0, 50.0, 1, T(2020, 1, 2, 9)),
        ("BUY", 1, 10, "A", D(2020, 1, 2), 5.0, 10.0, 10.0, 50.0, 1, T(2020, 1, 2, 9)),
        ("SELL", 1, 10, "A", D(2020, 3, 2), -2.0, NAN, 11.0, -22.0, 2, T(2020, 3, 2, 9)),
        ("BUY", 2, 10, None, D(2019, 5, 6), 1.0, 3.0, NAN, NAN, 3, T(2023, 1, 1, 9)),
        ("BUY", None, 10, "B", D(2021, 1, 4), 1.0, 3.0, 3.0, 3.0, 4, T(2021, 1, 4, 9)),
        ("BUY", 2, 11, "B", D(2021, 1, 4), NAN, 3.0, 3.0, 3.0, 5, T(2021, 1, 4, 9)),
        ("BUY", 2, 11, "B", D(2021, 1, 5), 2.0, 3.0, 3.0, 6.0, None, T(2021, 1, 5, 9)),
    ])


def test_split_quarantines_each_failed_rule(spark):
    split = ingest.split_ledger(sample_ledger(spark))
    clean = {r["txn_seq"]: r for r in split.clean.collect()}
    assert sorted(clean) == [1, 2, 3]
    assert clean[2]["price_fx"] is None and clean[3]["amount"] is None and clean[3]["price_eur"] is None
    rules = sorted((r["rule"], r["txn_seq"]) for r in split.quarantine.collect())
    assert rules == [("missing_asset_id", 4), ("missing_txn_seq", None), ("quantity_not_finite", 5)]


def test_full_load_rerun_is_unchanged(spark, workdir):
    raw = sample_ledger(spark)
    first = sorted(ingest.ingest_ledger(spark, raw, workdir).collect())
    second = sorted(ingest.ingest_ledger(spark, raw, workdir).collect())
    assert first == second and len(first) == 3


def test_batched_merge_equals_full_load_and_resumes(spark, workdir):
    raw = sample_ledger(spark)
    full = sorted(ingest.ingest_ledger(spark, raw, f"{workdir}/full").collect(), key=lambda r: r["txn_seq"])
    cutoffs = ["2020-02-01T00:00:00", "2022-01-01T00:00:00"]
    merged = ingest.merge_ledger_batches(spark, raw, f"{workdir}/merge", cutoffs)
    assert sorted(merged.collect(), key=lambda r: r["txn_seq"]) == full
    # a rerun skips the recorded batches and adds nothing
    again = ingest.merge_ledger_batches(spark, raw, f"{workdir}/merge", cutoffs)
    assert again.count() == len(full)


@pytest.mark.parametrize("cutoffs", [["2020-02-01T00:00:00"], ["2020-02-01T00:00:00", "2022-01-01T00:00:00", "2031-01-01T00:00:00"]])
def test_rows_added_after_a_full_run_are_merged(spark, workdir, cutoffs):
    raw = sample_ledger(spark)
    split = ingest.split_ledger(raw)
    ingest.merge_ledger_batches(spark, raw, f"{workdir}/late", ["2020-02-01T00:00:00"])
    bad = spark.read.parquet(f"{workdir}/late/quarantine").count()
    assert bad == split.quarantine.count()
    # a made-up back-dated trade and an invalid one, recorded after all others
    one = split.clean.limit(1).select(*[f.name for f in raw.schema.fields])
    later = F.lit("2030-01-01 00:00:00").cast("timestamp")
    good = one.withColumn("txn_seq", F.lit(999).cast("long")).withColumn("recorded_at", later)
    more = raw.unionByName(good).unionByName(good.withColumn("txn_seq", F.lit(998).cast("long")).withColumn(
        "quantity", F.lit(None).cast("double")))
    merged = ingest.merge_ledger_batches(spark, more, f"{workdir}/late", cutoffs)
    full = ingest.ingest_ledger(spark, more, f"{workdir}/late-full")
    assert sorted(r["txn_seq"] for r in merged.collect()) == sorted(r["txn_seq"] for r in full.collect())
    assert spark.read.parquet(f"{workdir}/late/quarantine").count() == bad + 1


def test_files_delivered_late_are_merged_in_any_order(spark, workdir):
    raw = sample_ledger(spark)
    times = sorted(r.recorded_at for r in raw.select("recorded_at").distinct().collect())
    target = f"{workdir}/order"
    # the newest entries are delivered first, the others afterwards
    ingest.merge_ledger_batches(spark, raw.where(F.col("recorded_at") == times[-1]), target, ["2020-02-01T00:00:00"])
    merged = ingest.merge_ledger_batches(spark, raw, target, ["2020-02-01T00:00:00"])
    full = ingest.ingest_ledger(spark, raw, f"{workdir}/order-full")
    assert sorted(map(str, merged.collect())) == sorted(map(str, full.collect()))
    assert spark.read.parquet(f"{target}/quarantine").count() == spark.read.parquet(f"{workdir}/order-full/quarantine").count()


def quote_rows(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS["quotes"])


def test_quote_upsert_keeps_latest_download_in_any_order(spark, workdir):
    # made-up bars: one day downloaded twice with a revised close
    old = quote_rows(spark, [("AAA", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.0, 10, T(2024, 1, 2, 20)),
                             ("AAA", D(2024, 1, 3), 1.0, 1.0, 1.0, NAN, 10, T(2024, 1, 3, 20))])
    new = quote_rows(spark, [("AAA", D(2024, 1, 2), 1.0, 1.0, 1.0, 1.5, 10, T(2024, 2, 1, 20))])
    a = ingest.upsert_quotes(spark, old, f"{workdir}/a")
    a = ingest.upsert_quotes(spark, new, f"{workdir}/a")
    ingest.upsert_quotes(spark, new, f"{workdir}/b")
    b = ingest.upsert_quotes(spark, old, f"{workdir}/b")
    ra, rb = sorted(a.collect()), sorted(b.collect())
    assert ra == rb
    assert [r["close"] for r in ra] == [1.5, None]


def test_fx_upsert_one_rate_per_pair_and_day(spark, workdir):
    rows = spark.createDataFrame([("EURUSD=X", D(2024, 1, 2), 1.1), ("EURUSD=X", D(2024, 1, 2), 1.1),
                                  ("EURSEK=X", D(2024, 1, 2), NAN)], TABLE_SCHEMAS["fx_rates"])
    out = sorted(ingest.upsert_fx_rates(spark, rows, f"{workdir}/fx").collect())
    assert [(r["fx_ticker"], r["rate"]) for r in out] == [("EURSEK=X", None), ("EURUSD=X", 1.1)]
