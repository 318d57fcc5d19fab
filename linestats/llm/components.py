"""Connected components of a link table, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.llm.common import staged


def _signature(links: DataFrame) -> tuple:
    row = links.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("u", "v")).alias("h"),
    ).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (bigint columns ``u``, ``v``).

    ``component`` is the smallest node that can be reached.  Each round joins
    every node's neighbours to the smallest of them, first those above the node
    and then those below (Kiveris et al., *Connected Components in MapReduce and
    Beyond*, 2014), until the links are stars around the smallest node.  Rounds
    are written to the checkpoint folder.  Links of a node with itself and
    repeated links change nothing; an empty table gives no rows.
    """
    pair = [F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")]
    now = staged(links.where("u <> v").select(*pair).distinct(), "components")
    seen = _signature(now)
    while seen[0]:
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Neighbours above a node move to its smallest neighbour.
        up = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        up = up.where("u <> v").distinct()
        # Then those below it, and the node itself.
        low = up.groupBy("u").agg(F.min("v").alias("m"))
        down = up.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = down.unionByName(low.select("u", F.col("m").alias("v"))).distinct()
        now = staged(down, "components")
        after = _signature(now)
        if after == seen:
            break
        seen = after
    stars = now.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.unionByName(roots)
