"""Connected components of an undirected graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlens.session import work_dir


def connected(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """``node, component`` for every node that has an edge to another node; the component is
    named by its smallest node. Self-loops, null ends and repeated edges change nothing.

    Each round first hangs every node's larger neighbours, then its smaller ones, under the
    smallest node it knows. The edges end as one star per component, after a number of rounds
    that grows with the logarithm of the graph's size. A round is checkpointed, so a lost
    executor repeats one round at most, and no task ever holds a node's whole neighbourhood."""
    work_dir(edges.sparkSession)
    pairs = (edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") != F.col("lo")))
             .distinct().checkpoint())
    seen = None
    while True:
        both = pairs.union(pairs.select("lo", "hi")).toDF("node", "other")
        low = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("low"))
        larger = (both.where(F.col("other") > F.col("node")).join(low, "node")
                  .select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct())
        low = larger.groupBy("hi").agg(F.min("lo").alias("low"))
        pairs = (larger.join(low, "hi")
                 .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("low").alias("lo"))
                 .where(F.col("hi") != F.col("lo")).distinct().checkpoint())
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == seen:
            roots = pairs.select("lo", F.col("lo").alias("component")).distinct()
            return pairs.union(roots).toDF("node", "component")
        seen = now
