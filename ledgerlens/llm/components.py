"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _star(edges: DataFrame, to_smaller: bool) -> DataFrame:
    """Link every vertex's neighbours to the smallest vertex around it.

    With ``to_smaller`` only the smaller neighbours (and the vertex itself) are
    moved, otherwise only the larger ones, which keeps the number of links from
    growing.  The smallest neighbour is a plain minimum joined back, so a vertex
    with very many neighbours is spread over tasks like any other skewed join.
    """
    if to_smaller:
        near = edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    else:
        near = edges.select(F.col("a").alias("v"), F.col("b").alias("u")).union(
            edges.select(F.col("b").alias("v"), F.col("a").alias("u")))
    least = near.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("m"))
    joined = near.join(least, "v")
    if to_smaller:
        moved = joined.select(F.col("u").alias("a"), F.col("m").alias("b")).union(
            least.select(F.col("v").alias("a"), F.col("m").alias("b")))
    else:
        moved = joined.filter("u > v").select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every linked vertex: v and the smallest vertex it is connected with.

    ``edges`` has two long columns a and b.  Self-links and repeats are fine; a
    vertex without links to others is not in the result.  Each pass is written
    to the checkpoint folder; the passes needed grow with the logarithm of the
    longest chain.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        edges = materialize(_star(_star(edges, False), True), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            roots = edges.select(F.col("b").alias("v"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("v"), F.col("b").alias("component")).union(roots)
        before = now
