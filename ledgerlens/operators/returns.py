"""Return analytics: pairwise correlations per owner, price forecasts and return clusters.

Correlations between every two of an owner's assets are computed as blocked
matrix products.  Each owner's assets are hashed into blocks of at most
``block_size``; a task receives the returns of two blocks (a date-by-asset
matrix of bounded width) and computes the pairwise-complete sums for all
pairs across them with numpy.  No task holds more than two blocks of one
owner, however many assets the owner has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BLOCK = 128
CORR_SCHEMA = T.StructType([
    T.StructField("owner_id", T.LongType()),
    T.StructField("asset_a", T.LongType()),
    T.StructField("asset_b", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("corr", T.DoubleType()),
])
# A series whose variance is below this share of its mean square is constant.
CONSTANT_TOLERANCE = 1e-12


def owner_date_returns(price_matrix: DataFrame) -> DataFrame:
    """p_t / p_prev - 1 per owner and asset, prev being the previous owner date; null unless both > 0."""
    w = Window.partitionBy("owner_id", "asset_id").orderBy("date")
    prev = F.lag("price_eur").over(w)
    ret = F.when((F.col("price_eur") > 0) & (prev > 0), F.col("price_eur") / prev - 1)
    return price_matrix.select("owner_id", "asset_id", "date", ret.alias("ret"))


def _pair_stats_fn(min_obs: int):
    """The per-group function: pairwise-complete correlations of two asset blocks of one owner.

    Built as a closure so it travels to the Python workers by value, without
    the workers importing this package.
    """
    tolerance = CONSTANT_TOLERANCE

    def pair_stats(pdf: pd.DataFrame) -> pd.DataFrame:
        owner = int(pdf["owner_id"].iloc[0])
        bi, bj = int(pdf["_bi"].iloc[0]), int(pdf["_bj"].iloc[0])
        wide = pdf.pivot_table(index="date", columns="asset_id", values="ret", aggfunc="first", dropna=False)
        assets = np.array(sorted(pdf["asset_id"].unique()))
        wide = wide.reindex(columns=assets)
        x = wide.to_numpy(dtype=float)
        m = (~np.isnan(x)).astype(float)
        x0 = np.where(m > 0, x, 0.0)
        n = m.T @ m
        sx = x0.T @ m            # sx[a, b]: sum of a's returns on dates where both exist
        sxx = (x0 * x0).T @ m
        sxy = x0.T @ x0
        with np.errstate(invalid="ignore", divide="ignore"):
            var_a = sxx - sx * sx / n
            var_b = var_a.T
            cov = sxy - sx * sx.T / n
            corr = cov / np.sqrt(var_a * var_b)
        flat_a = (var_a <= tolerance * sxx) | (var_a <= 0)
        bad = (n < min_obs) | flat_a | flat_a.T | ~np.isfinite(corr)
        corr = np.where(bad, np.nan, np.clip(corr, -1.0, 1.0))
        block = pdf.drop_duplicates("asset_id").set_index("asset_id")["_block"].reindex(assets).to_numpy()
        ia, ib = np.triu_indices(len(assets), k=1)
        keep = ((block[ia] == bi) & (block[ib] == bj)) | ((block[ia] == bj) & (block[ib] == bi))
        ia, ib = ia[keep], ib[keep]
        return pd.DataFrame({"owner_id": owner, "asset_a": assets[ia], "asset_b": assets[ib],
                             "n": n[ia, ib].astype("int64"), "corr": corr[ia, ib]})

    return pair_stats


def return_correlations(price_matrix: DataFrame, min_obs: int = 20, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Pearson correlation of owner-date returns for every two priced assets of an owner (a < b)."""
    rets = owner_date_returns(price_matrix)
    blocks = (rets.select("owner_id", "asset_id").distinct().groupBy("owner_id")
              .agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).cast("int").alias("_nb")))
    tagged = (rets.join(blocks, "owner_id")
              .withColumn("_block", F.pmod(F.xxhash64("asset_id"), F.col("_nb")).cast("int")))
    spread = (tagged.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)))
              .select("owner_id", "asset_id", "date", "ret", "_block",
                      F.least("_block", "_other").alias("_bi"), F.greatest("_block", "_other").alias("_bj")))
    return (spread.groupBy("owner_id", "_bi", "_bj")
            .applyInPandas(_pair_stats_fn(min_obs), CORR_SCHEMA))


# -- forecasts -----------------------------------------------------------------
FORECAST_DAYS = 20
Z90 = 1.6448536269514722  # two-sided 90% normal quantile


def price_forecast(bars: DataFrame, horizon: int = FORECAST_DAYS, lookback: int | None = None) -> DataFrame:
    """Drift forecast of each ticker's close for the next ``horizon`` weekdays.

    The log close follows a random walk with drift: the forecast ``h`` days
    ahead is ``last_close * exp(h * mu)`` with ``mu`` the mean daily log return
    of the ticker's usable closes (over the last ``lookback`` returns when
    given), and a 90% band of ``exp(+-z * sigma * sqrt(h))`` around it.  Every
    statistic is a per-ticker aggregate, so tickers are independent and the
    work is one shuffle by ticker.
    """
    usable = bars.where(F.col("close").isNotNull() & (F.col("close") > 0)).select("ticker", "date", "close")
    w = Window.partitionBy("ticker").orderBy("date")
    logret = usable.withColumn("lr", F.log(F.col("close") / F.lag("close").over(w)))
    if lookback:
        logret = (logret.withColumn("_rn", F.row_number().over(w.orderBy(F.col("date").desc())))
                  .where(F.col("_rn") <= lookback))
    stats = logret.groupBy("ticker").agg(
        F.max("date").alias("last_date"),
        F.max_by("close", "date").alias("last_close"),
        F.avg("lr").alias("mu"),
        F.stddev_samp("lr").alias("sigma"),
        F.count("lr").alias("n_returns"))
    days = (stats.withColumn("date", F.explode(F.sequence(F.date_add("last_date", 1),
                                                          F.date_add("last_date", horizon * 2 + 7))))
            .where(~F.dayofweek("date").isin(1, 7)))
    ranked = days.withColumn("h", F.row_number().over(Window.partitionBy("ticker").orderBy("date")))
    ranked = ranked.where(F.col("h") <= horizon)
    mean = F.col("last_close") * F.exp(F.col("h") * F.col("mu"))
    band = F.exp(F.lit(Z90) * F.col("sigma") * F.sqrt(F.col("h")))
    return ranked.select("ticker", "date", F.col("h").cast("int").alias("horizon"), "last_date", "last_close",
                         mean.alias("forecast"), (mean / band).alias("lower_90"), (mean * band).alias("upper_90"),
                         "n_returns")


# -- clusters ------------------------------------------------------------------
def return_features(returns: DataFrame) -> DataFrame:
    """Per ticker: mean and volatility of daily returns, and beta and correlation to the market.

    The market return of a day is the mean return of all tickers that day; the
    market series has one row per trading day and is joined back by date.
    """
    rets = returns.where(F.col("ret").isNotNull()).select("ticker", "date", "ret")
    market = rets.groupBy("date").agg(F.avg("ret").alias("mkt"))
    both = rets.join(market, "date")
    return both.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.avg("ret").alias("mean_return"),
        F.stddev_samp("ret").alias("volatility"),
        (F.covar_samp("ret", "mkt") / F.var_samp("mkt")).alias("beta"),
        F.corr("ret", "mkt").alias("market_corr"))


FEATURES = ("mean_return", "volatility", "beta", "market_corr")


def cluster_assets(features: DataFrame, k: int = 4, seed: int = 7, min_returns: int = 20) -> DataFrame:
    """K-means clusters of tickers on standardized return features (Spark ML, distributed).

    A ticker with fewer than ``min_returns`` returns, or without some feature, has a null cluster.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    usable = features.where(F.col("n_returns") >= min_returns).dropna(subset=list(FEATURES))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(usable)
    return features.join(model.transform(usable).select("ticker", "cluster"), "ticker", "left")
