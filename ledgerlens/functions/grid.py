"""Dense (owner, date, asset) grids that are unfolded where they are used.

An owner's report has a row for every owner date and every asset of the owner,
many times the rows that it is made from.  So everything that varies by day
travels as lists, in one row per owner or per asset, and single days come into
being only after the last join: no shuffle, sort or join ever carries them.

The rows of a heavy owner's assets are dealt over ``ceil(assets / per_bucket)``
buckets, each with a copy of the owner's lists, so that no task unfolds more
than ``per_bucket`` assets of an owner for one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PER_BUCKET = 256


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal rows that are about to be unfolded, sorted or listed over all shuffle partitions.

    Going by their compressed size, adaptive execution would put them into few
    tasks, each of which then needs memory in proportion to the input.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def by_place(cells: str, value: str) -> Column:
    """Array with the ``value`` of each of the ``cells`` at its ``place`` (from 0) and null everywhere else.

    ``cells`` names an array of structs sorted by ``place``.  The result ends with the last cell.
    """
    def with_gap(cell: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get(cells, i - 1)["place"]).otherwise(-1)
        return F.concat(F.array_repeat(F.lit(None).cast("double"), cell["place"] - before - 1), F.array(cell[value]))

    return F.flatten(F.transform(cells, with_gap))


def with_owner_days(owner_days: DataFrame, pairs: DataFrame, per_bucket: int = DEFAULT_PER_BUCKET) -> DataFrame:
    """Every row of ``pairs`` with the lists of its owner; pairs of owners without lists are left out.

    Stored lists look much smaller than they are, so they are kept from being
    broadcast.  Only owners with more than one bucket are, of which there is at
    most one per ``per_bucket`` pairs.
    """
    counts = pairs.groupBy("owner_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(per_bucket)).cast("long").alias("_nb"))
    heavy = F.broadcast(counts.where("_nb > 1"))
    buckets = F.coalesce("_nb", F.lit(1).cast("long"))
    dealt = pairs.join(heavy, "owner_id", "left").withColumn("_bucket", F.pmod(F.xxhash64("asset_id"), buckets)).drop("_nb")
    days = (owner_days.join(heavy, "owner_id", "left")
            .withColumn("_bucket", F.explode(F.sequence(F.lit(0).cast("long"), buckets - 1))).drop("_nb"))
    dealt = spread(dealt, "owner_id", "_bucket")
    return days.hint("merge").join(dealt, ["owner_id", "_bucket"]).drop("_bucket")


def days_before(day: Column) -> Column:
    """How many of the row's ``days`` (sorted) lie before ``day``.

    Most days asked for are among ``days`` and found at once.
    """
    place = F.array_position("days", day)
    return (F.when(day <= F.get("days", F.lit(0)), 0).when(place > 0, place.cast("int") - 1)
            .otherwise(F.size(F.filter("days", lambda d: d < day))))


def unfold_spans(rows: DataFrame) -> DataFrame:
    """One row per day of ``days``, with the values of the span in ``spans`` that covers it.

    Spans run from ``since`` (null: the first day) until before ``until`` (null:
    without end) and do not overlap.  ``place`` is the day's place in ``days``, from 0.
    """
    rest = [c for c in rows.columns if c not in ("days", "spans")]
    values = [f.name for f in rows.schema["spans"].dataType.elementType if f.name not in ("since", "until")]
    spans = (rows.select("days", *rest, F.explode("spans").alias("_s"))
             .select("days", *rest, *[F.col("_s")[v].alias(v) for v in values],
                     F.when(F.col("_s.since").isNull(), 0).otherwise(days_before(F.col("_s.since"))).alias("_from"),
                     F.when(F.col("_s.until").isNull(), F.size("days")).otherwise(days_before(F.col("_s.until"))).alias("_to")))
    covered = F.slice("days", F.col("_from") + 1, F.greatest(F.col("_to") - F.col("_from"), F.lit(0)))
    return (spans.select(*rest, *values, "_from", F.posexplode(covered).alias("_at", "date"))
            .withColumn("place", F.col("_from") + F.col("_at")).drop("_from", "_at"))
