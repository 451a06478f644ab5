"""EMAs against pandas, approximate aggregates against exact counts and ranks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators.ledger import CLEAN_LEDGER_SQL
from ledgerlens.operators.market import LATEST_BARS_SQL
from ledgerlens.plans import jobs
from tests.frames import duck_query


def test_ema_matches_recurrence(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = jobs.exponential_moving_averages(spark, folder).toPandas()
    bars = duck_query(folder, f"SELECT ticker, date, close FROM ({LATEST_BARS_SQL}) WHERE close IS NOT NULL")
    bars = bars.sort_values(["ticker", "date"])
    assert len(got) == 3 * len(bars)
    for n in (20, 50, 200):
        a = 2.0 / (n + 1)
        want = {}
        for ticker, g in bars.groupby("ticker"):
            prev = None
            for d, c in zip(g["date"], g["close"]):
                prev = c if prev is None else a * c + (1 - a) * prev
                want[(ticker, pd.Timestamp(d).date())] = prev
        mine = got[got["period"] == n]
        for t, d, e in zip(mine["ticker"], mine["date"], mine["ema"]):
            assert e == pytest.approx(want[(t, d)], rel=1e-9)


@pytest.mark.parametrize("sample", ["odd", "sf0.1"])
def test_approx_holder_counts_within_bounds(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    got = jobs.approx_asset_holder_counts(spark, folder).toPandas()
    exact = duck_query(folder, f"""
        SELECT asset_id, CAST(date_trunc('month', date) AS DATE) AS month, count(DISTINCT owner_id) AS owners
        FROM ({CLEAN_LEDGER_SQL}) GROUP BY 1, 2""")
    got["month"] = pd.to_datetime(got["month"])
    exact["month"] = pd.to_datetime(exact["month"])
    both = exact.merge(got, on=["asset_id", "month"], how="outer", suffixes=("_exact", "_approx"))
    assert both["owners_approx"].notna().all() and both["owners_exact"].notna().all()
    small = both["owners_exact"] <= 100
    assert (both.loc[small, "owners_approx"] == both.loc[small, "owners_exact"]).all()
    assert ((both["owners_approx"] - both["owners_exact"]).abs() <= 0.05 * both["owners_exact"]).all()


@pytest.mark.parametrize("sample", ["odd", "sf0.1"])
def test_approx_quantiles_have_ranks_near_the_target(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    got = jobs.approx_trade_size_quantiles(spark, folder).toPandas()
    sizes = duck_query(folder, f"SELECT asset_id, abs(amount) AS size FROM ({CLEAN_LEDGER_SQL}) WHERE amount IS NOT NULL")
    groups = {k: np.sort(g["size"].to_numpy()) for k, g in sizes.groupby("asset_id")}
    assert set(got["asset_id"]) == set(groups)
    assert len(got) == 3 * len(groups)
    for asset, q, size in zip(got["asset_id"], got["q"], got["size"]):
        s = groups[asset]
        n = len(s)
        lo, hi = np.searchsorted(s, size, "left") + 1, np.searchsorted(s, size, "right")
        assert hi >= lo, (asset, size)
        target = q * n
        assert lo <= target + 0.01 * n + 1 and hi >= target - 0.01 * n - 1, (asset, q, size, lo, hi, target)
