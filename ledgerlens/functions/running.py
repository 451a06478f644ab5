"""Running sums in ledger order with bounded window partitions.

A running position is a prefix sum over a pair's rows in (date, seq) order.
A plain window partitioned by the pair puts a heavily traded pair into one
task.  Here the rows are cut into chunks of at most ``chunk_size`` sequence
numbers (sequence numbers are unique, so a chunk holds at most that many
rows), prefix sums run inside each chunk, and a second, much smaller window
adds up the chunk totals that come before.  Every window partition is bounded
either by the chunk size or by the number of (date, chunk) steps of a pair.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.grid import spread

DEFAULT_CHUNK = 1 << 20


def running_sums(df: DataFrame, keys: Sequence[str], sums: Mapping[str, str],
                 min_of: str | None = None, date_col: str = "date", seq_col: str = "txn_seq",
                 chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add one running-sum column per ``sums`` entry (output name -> input column).

    Each output is the sum of its input over rows of the same ``keys`` up to
    and including this row in (date_col, seq_col) order.  Nulls are skipped;
    an output is null while every input so far is null, as SQL's windowed
    ``sum`` gives.

    With ``min_of`` naming one output S, two more columns are added:
    ``{S}_min``, the smallest S over rows up to and including this one, and
    ``{S}_min_prev``, the same over the rows before it (null on the first row).
    """
    keys = list(keys)
    part = keys + [date_col, "_chunk"]
    d = spread(df.withColumn("_chunk", F.floor(F.col(seq_col) / F.lit(chunk_size))), *part)
    w_in = (Window.partitionBy(*part).orderBy(seq_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chunk_aggs, chunk_cols = [], []
    for out, value in sums.items():
        d = (d.withColumn(f"_in_{out}", F.sum(value).over(w_in))
              .withColumn(f"_inc_{out}", F.count(value).over(w_in)))
        chunk_aggs += [F.sum(value).alias(f"_cs_{out}"), F.count(value).alias(f"_cc_{out}")]
    if min_of is not None:
        # Running minimum of the in-chunk prefix, inclusive and exclusive.
        inner = F.coalesce(F.col(f"_in_{min_of}"), F.lit(0))
        d = d.withColumn("_inner", inner)
        w_prev = (Window.partitionBy(*part).orderBy(seq_col)
                  .rowsBetween(Window.unboundedPreceding, -1))
        d = (d.withColumn("_in_min", F.min("_inner").over(w_in))
              .withColumn("_in_min_prev", F.min("_inner").over(w_prev)))
        chunk_aggs.append(F.min("_inner").alias("_cmin"))
    chunks = d.groupBy(*part).agg(*chunk_aggs)
    w_before = (Window.partitionBy(*keys).orderBy(date_col, "_chunk")
                .rowsBetween(Window.unboundedPreceding, -1))
    for out in sums:
        chunk_cols += [F.sum(f"_cs_{out}").over(w_before).alias(f"_bs_{out}"),
                       F.sum(f"_cc_{out}").over(w_before).alias(f"_bc_{out}")]
    chunks = chunks.select(*part, *chunk_cols, *(["_cmin", *[f"_cs_{min_of}"]] if min_of else []))
    if min_of is not None:
        before = F.coalesce(F.col(f"_bs_{min_of}"), F.lit(0))
        chunks = (chunks.withColumn("_v", before + F.col("_cmin"))
                  .withColumn("_pmin", F.min("_v").over(w_before))
                  .drop("_v", "_cmin", f"_cs_{min_of}"))
    d = d.join(chunks, part)
    drop = ["_chunk"]
    for out, value in sums.items():
        total = F.coalesce(F.col(f"_bs_{out}"), F.lit(0)) + F.coalesce(F.col(f"_in_{out}"), F.lit(0))
        seen = F.coalesce(F.col(f"_bc_{out}"), F.lit(0)) + F.col(f"_inc_{out}")
        d = d.withColumn(out, F.when(seen > 0, total.cast(df.schema[value].dataType)))
        drop += [f"_in_{out}", f"_inc_{out}", f"_bs_{out}", f"_bc_{out}"]
    if min_of is not None:
        typ = df.schema[sums[min_of]].dataType
        before = F.coalesce(F.col(f"_bs_{min_of}"), F.lit(0))
        cur = before + F.col("_in_min")
        prev_in = F.when(F.col("_in_min_prev").isNotNull(), before + F.col("_in_min_prev"))
        d = (d.withColumn(f"{min_of}_min", F.least(F.col("_pmin"), cur).cast(typ))
              .withColumn(f"{min_of}_min_prev", F.least(F.col("_pmin"), prev_in).cast(typ)))
        drop += ["_inner", "_in_min", "_in_min_prev", "_pmin"]
    return d.drop(*drop)


def running_sum(df: DataFrame, keys: Sequence[str], value: str, out: str,
                date_col: str = "date", seq_col: str = "txn_seq",
                chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: running sum of ``value`` per ``keys`` in (date_col, seq_col) order."""
    return running_sums(df, keys, {out: value}, None, date_col, seq_col, chunk_size)
