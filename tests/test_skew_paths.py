"""The skew-splitting paths give the same results when forced on small data.

Running sums cut a pair's rows into sequence chunks and grids split an owner's
assets into buckets; at test sizes both normally use a single chunk or bucket,
so here they are made tiny.
"""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_qty
from ledgerlens.functions.running import running_sums
from ledgerlens.operators import ledger as L
from ledgerlens.plans.valuation import Valuation, ValuationOptions
from ledgerlens.sources.tables import load_tables
from tests.frames import assert_same_rows


def test_chunked_running_sums_equal_a_plain_window(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/odd")
    rows = L.clean_ledger(t.transactions).select("owner_id", "asset_id", "date", "txn_seq", exact_qty().alias("q"))
    chunked = running_sums(rows, ["owner_id", "asset_id"], {"s": "q"}, min_of="s", chunk_size=7)
    w = (Window.partitionBy("owner_id", "asset_id").orderBy("date", "txn_seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_prev = (Window.partitionBy("owner_id", "asset_id").orderBy("date", "txn_seq")
              .rowsBetween(Window.unboundedPreceding, -1))
    plain = (rows.withColumn("s", F.sum("q").over(w))
             .withColumn("s_min", F.min("s").over(w))
             .withColumn("s_min_prev", F.min("s").over(w_prev)))
    cols = ["owner_id", "asset_id", "date", "txn_seq", "s", "s_min", "s_min_prev"]
    assert_same_rows(chunked.select(*cols).toPandas(), plain.select(*cols).toPandas())


def test_report_is_the_same_with_tiny_asset_buckets(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/odd")
    default = Valuation(tables, ValuationOptions()).report.toPandas()
    tiny = Valuation(load_tables(spark, f"{data_dir}/odd"), ValuationOptions(per_bucket=2)).report.toPandas()
    assert_same_rows(tiny, default)
