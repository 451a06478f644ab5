"""Laws the daily report keeps on every owner and day."""

from __future__ import annotations

from ledgerlens.plans import jobs


def test_shares_and_totals_agree_with_rounded_values(spark, data_dir):
    report = jobs.portfolio_report(spark, f"{data_dir}/odd").toPandas()
    for (owner, day), g in report.groupby(["owner_id", "date"]):
        total = g["total"].iloc[0]
        assert (g["total"] == total).all()
        n = len(g)
        # the total rounds the exact sum; the rounded values are each off by at most half a cent
        assert abs(g["value"].fillna(0).sum() - total) <= 0.005 * n + 0.005 + 1e-9
        if total > 0 and g["value"].notna().all():
            assert abs(g["proportion"].sum() - 100) <= 0.01 * n + 1e-9


def test_labels_are_unique_within_an_owner(spark, data_dir):
    labels = jobs.asset_labels(spark, f"{data_dir}/odd").toPandas()
    assert not labels.duplicated(["owner_id", "label"]).any()
    assert labels["label"].notna().all()
