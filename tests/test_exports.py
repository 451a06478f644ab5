"""Parameterised SQL, report files and wide views."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pandas as pd
import pytest
from ledgerlens.operators.ledger import ACTIVE_ASSETS_SQL, CLEAN_LEDGER_SQL
from ledgerlens.plans import jobs
from tests.frames import duck_query


def test_parameterised_sql_binds_values(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    q = "SELECT owner_id, COUNT(*) AS n FROM asset_transactions WHERE owner_id = :owner GROUP BY owner_id"
    got = jobs.parameterised_sql(spark, folder, q, {"owner": 10}).collect()
    want = duck_query(folder, "SELECT COUNT(*) AS n FROM asset_transactions WHERE owner_id = 10")
    assert [(r["owner_id"], r["n"]) for r in got] == [(10, int(want["n"][0]))]


def test_parameterised_sql_accepts_a_semicolon_in_a_string(spark, data_dir):
    got = jobs.parameterised_sql(spark, f"{data_dir}/sf0.001", "SELECT 'a;b' AS x FROM asset_ids LIMIT 1;", {}).collect()
    assert [r["x"] for r in got] == ["a;b"]


def test_parameterised_sql_never_writes(spark, data_dir, workdir):
    query = f"WITH a AS (SELECT 1 AS x) INSERT OVERWRITE DIRECTORY '{workdir}/out' USING parquet SELECT * FROM a"
    with pytest.raises(ValueError):
        jobs.parameterised_sql(spark, f"{data_dir}/sf0.001", query)
    assert not os.path.exists(f"{workdir}/out")


@pytest.mark.parametrize("query", ["SET spark.sql.ansi.enabled=false", "FROM asset_ids INSERT INTO asset_ids SELECT *",
                                   "DROP TABLE asset_ids", "SELECT 1; DROP TABLE asset_ids",
                                   "INSERT INTO asset_ids SELECT * FROM asset_ids"])
def test_parameterised_sql_rejects_other_statements(spark, data_dir, query):
    with pytest.raises(ValueError):
        jobs.parameterised_sql(spark, f"{data_dir}/sf0.001", query)


def test_report_files_per_report_and_owner_and_rerun_overwrites(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.001"
    long = jobs.report_export(spark, folder, run_id="r1", target=workdir).toPandas()
    jobs.report_export(spark, folder, run_id="r1", target=workdir)
    files = glob.glob(f"{workdir}/run_id=r1/report=*/owner_id=*/*.csv")
    owners = {os.path.basename(os.path.dirname(f)) for f in files}
    assert {os.path.basename(os.path.dirname(os.path.dirname(f))) for f in files} == {
        "report=quantities", "report=values", "report=proportions"}
    assert owners == {f"owner_id={o}" for o in long["owner_id"].unique()}
    text = pd.concat([pd.read_csv(f, dtype=str) for f in files])
    assert list(text.columns) == ["date", "asset_id", "column", "amount"]
    assert len(text) == len(long)
    assert not text["amount"].dropna().str.contains("E", case=False).any()


def test_a_report_of_an_owner_lies_in_few_files(spark, data_dir, workdir):
    jobs.report_export(spark, f"{data_dir}/sf0.001", run_id="r1", target=workdir)
    for folder in glob.glob(f"{workdir}/run_id=r1/report=*/owner_id=*"):
        assert len(glob.glob(f"{folder}/*.csv")) <= 2  # one with the assets, one with the totals


def test_owner_wide_report_rows_match_long_form(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    wide = jobs.owner_report_wide(spark, folder, owner_id=10).toPandas()
    report = jobs.portfolio_report(spark, folder).where("owner_id = 10").toPandas()
    assert set(wide["report"]) == {"quantities", "values", "proportions"}
    values = wide[wide["report"] == "values"].set_index("date")
    totals = report.groupby("date")["total"].first()
    assert len(values) == len(totals)
    for day, total in totals.items():
        assert float(values.loc[day, "total"]) == pytest.approx(total, abs=0.005)


def test_positions_wide_against_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    ledger = duck_query(folder, f"""
        SELECT l.owner_id, l.asset_id, l.date, l.txn_seq, l.quantity, a.yahoo_ticker
        FROM ({CLEAN_LEDGER_SQL}) l JOIN ({ACTIVE_ASSETS_SQL}) a USING (owner_id, asset_id) ORDER BY date, txn_seq""")
    ledger["run"] = ledger.groupby(["owner_id", "asset_id"])["quantity"].cumsum()
    day = ledger.groupby(["owner_id", "date", "asset_id", "yahoo_ticker"])["run"].max().unstack(["asset_id", "yahoo_ticker"])
    expected = day.groupby("owner_id").ffill().T.groupby("yahoo_ticker").sum(min_count=1).T
    got = jobs.positions_wide(spark, folder).toPandas()
    got = got.assign(date=pd.to_datetime(got["date"])).set_index(["owner_id", "date"]).sort_index()
    expected.index = expected.index.set_levels(pd.to_datetime(expected.index.levels[1]), level=1)
    pd.testing.assert_frame_equal(got, expected.sort_index(), check_names=False, check_index_type=False, atol=1e-6, check_dtype=False)
    one = jobs.positions_wide(spark, folder, owners=[10])
    assert set(one.columns[2:]) == set(ledger[ledger["owner_id"] == 10]["yahoo_ticker"])
