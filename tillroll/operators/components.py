"""Connected components of a graph given as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


#: Links up to this number are joined by a broadcast; more by a shuffle.
BROADCAST_LINKS = 1_000_000


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return ``node`` and ``component``, the smallest node it is linked with over any number of links.

    Every node hangs its larger neighbours, then its smaller ones, under the
    smallest node it knows, until each hangs directly under the smallest of all.
    That takes few rounds even for long chains and none for plain pairs, and a
    node with very many neighbours is only ever aggregated, never expanded into
    pairs.  Nodes without links are left out.
    """
    links = links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v")).dropna().distinct()
    links = cut_lineage(links.where("u != v"))
    while True:
        count, unfinished = _progress(links)
        if not unfinished:
            break
        joined = F.broadcast if count <= BROADCAST_LINKS else lambda df: df
        both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(joined(lowest), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(joined(lowest), "u").select("u", "v", "m")
        ends = F.explode(F.array("u", "v")).alias("u")
        links = cut_lineage(small.select(ends, F.col("m").alias("v")).where("u != v").distinct())
    return links.select(F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.col("v").alias("component")),
        F.struct(F.col("v").alias("node"), F.col("v").alias("component"))))).distinct()


def _progress(links: DataFrame) -> tuple[int, int]:
    """The number of links, and of nodes that hang under several nodes or both hang and carry others."""
    ends = links.select(F.inline(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("above"), F.lit(0).alias("below")),
                                         F.struct(F.col("v").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("below")))))
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.max("below").alias("below"))
    row = nodes.agg(F.sum("above"), F.count_if((F.col("above") > 1) | ((F.col("above") == 1) & (F.col("below") == 1)))).first()
    return row[0] or 0, row[1]
