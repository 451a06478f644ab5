"""Return analytics: correlations against SQL, forecasts and clusters against brute force."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ledgerlens.operators import returns as R
from ledgerlens.plans import jobs
from ledgerlens.plans import valuation_sql as vsql
from tests.frames import assert_same_rows, duck_query


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_return_correlations_match_sql(spark, data_dir, sample):
    folder = f"{data_dir}/{sample}"
    got = jobs.return_correlations(spark, folder).toPandas()
    want = duck_query(folder, vsql.RETURN_CORRELATIONS_SQL)
    assert_same_rows(got, want[list(got.columns)], tol=1e-7)


def test_small_blocks_give_the_same_pairs(spark, data_dir):
    folder = f"{data_dir}/odd"
    pm = jobs.price_matrix(spark, folder)
    one = R.return_correlations(pm, block_size=1000).toPandas()
    many = R.return_correlations(pm, block_size=2).toPandas()
    assert_same_rows(many, one, tol=1e-9)


def test_forecast_is_the_drift_of_log_returns(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = jobs.price_forecast(spark, folder).toPandas()
    bars = duck_query(folder, """
        SELECT ticker, date, arg_max(close, fetched_at) AS close FROM quotes GROUP BY ticker, date""")
    bars = bars[bars["close"].notna() & (bars["close"] > 0)].sort_values(["ticker", "date"])
    for ticker, g in bars.groupby("ticker"):
        lr = np.log(g["close"].to_numpy()[1:] / g["close"].to_numpy()[:-1])
        mine = got[got["ticker"] == ticker].sort_values("horizon")
        assert list(mine["horizon"]) == list(range(1, 21))
        assert all(pd.Timestamp(d).dayofweek < 5 for d in mine["date"])
        want = g["close"].iloc[-1] * np.exp(np.arange(1, 21) * lr.mean())
        assert np.allclose(mine["forecast"].to_numpy(), want, rtol=1e-9)
        assert (mine["lower_90"] < mine["forecast"]).all() and (mine["upper_90"] > mine["forecast"]).all()


def test_clusters_assign_each_asset_to_its_nearest_center(spark, data_dir):
    got = jobs.asset_return_clusters(spark, f"{data_dir}/sf0.01").toPandas()
    assert got["asset_id"].is_unique
    short = got["n_returns"] < 20
    assert got.loc[short, "cluster"].isna().all()
    got = got[got["cluster"].notna()]
    x = got[list(R.FEATURES)].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    centers = np.array([z[got["cluster"].to_numpy() == c].mean(axis=0) for c in sorted(got["cluster"].unique())])
    labels = sorted(got["cluster"].unique())
    nearest = np.array([labels[i] for i in np.argmin(((z[:, None, :] - centers[None]) ** 2).sum(-1), axis=1)])
    assert (nearest == got["cluster"].to_numpy()).all()
