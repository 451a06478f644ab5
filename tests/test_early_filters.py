"""Filters that must reach the scan."""

from __future__ import annotations

from ledgerlens.plans import jobs


def test_owner_filter_reaches_the_scan(spark, data_dir, capsys):
    folder = f"{data_dir}/sf0.001"
    mine = jobs.owner_transactions(spark, folder, owners=[10])
    mine.explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert pushed and all("owner_id" in line for line in pushed)
    everyone = jobs.owner_transactions(spark, folder).where("owner_id = 10")
    rows = sorted(mine.collect(), key=lambda r: r.txn_seq)
    assert rows and [r.txn_seq for r in rows] == sorted(r.txn_seq for r in everyone.select("txn_seq").collect())
