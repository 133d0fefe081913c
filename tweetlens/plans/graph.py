"""The retweet mention graph between handles, its PageRank and its connected groups.

In a retweet, the handle the retweet ranking credits points at every other handle the text
mentions. PageRank and connected components iterate DataFrame joins; each round's result
is checkpointed to the shared checkpoint folder, so the plan stays one round deep and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.operators.components import connected
from tweetlens.plans import sqltext as S
from tweetlens.plans.ingest import DEDUPE_TWEETS_SQL, tweets
from tweetlens.plans.words import tweet_mentions
from tweetlens.session import work_dir


def handle_mention_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted edges from a retweeted handle to the other handles its retweet mentions."""
    rt = tweets(spark, tables_dir).where(F.col("text").startswith("RT"))
    m = tweet_mentions(rt).withColumn("src", T.retweet_handle_of_field(F.col("text"))).where(F.col("src") != "")
    edges = m.select("src", F.explode("handles").alias("dst")).where(F.col("dst") != F.col("src"))
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def _nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("handle")).union(edges.select(F.col("dst").alias("handle"))).distinct()


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_rounds: int = 100) -> DataFrame:
    """Weighted PageRank over ``src, dst, weight`` edges; rank mass of nodes without
    out-edges is spread evenly. Returns ``handle, rank, in_weight, out_weight``."""
    work_dir(spark)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    in_w = edges.groupBy("dst").agg(F.sum("weight").alias("in_weight"))
    nodes = (_nodes(edges)
             .join(out_w.withColumnRenamed("src", "handle"), "handle", "left")
             .join(in_w.withColumnRenamed("dst", "handle"), "handle", "left")
             .select("handle", F.coalesce("in_weight", F.lit(0)).cast("bigint").alias("in_weight"),
                     F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"))).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("handle", F.lit(0.0).alias("rank"), "in_weight", "out_weight")
    shares = (edges.join(out_w, "src")
              .select("src", "dst", (F.col("weight") / F.col("out_weight")).alias("share"))).checkpoint()
    ranks = nodes.select("handle", F.lit(1.0 / n).alias("rank"), (F.col("out_weight") == 0).alias("dangling"))
    ranks = ranks.checkpoint()
    dangling = 1.0 * nodes.where(F.col("out_weight") == 0).count() / n
    for _ in range(max_rounds):
        flow = (shares.join(ranks.select(F.col("handle").alias("src"), "rank"), "src")
                .groupBy("dst").agg(F.sum(F.col("share") * F.col("rank")).alias("flow")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.select("handle", "dangling", F.col("rank").alias("old"))
               .join(flow.withColumnRenamed("dst", "handle"), "handle", "left")
               .select("handle", "dangling", "old",
                       (F.lit(base) + F.lit(damping) * F.coalesce("flow", F.lit(0.0))).alias("rank"))).checkpoint()
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
                        F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling")).first()
        ranks = new.select("handle", "rank", "dangling")
        dangling = float(stats["dangling"] or 0.0)
        if stats["change"] < tol:
            break
    return ranks.join(nodes, "handle").select("handle", "rank", "in_weight", "out_weight")


def handle_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank of handles over the retweet mention graph."""
    return pagerank(spark, handle_mention_graph(spark, tables_dir))


def connected_components(edges: DataFrame) -> DataFrame:
    """``handle, component, size``: the component is named by its smallest handle."""
    labels = connected(edges).toDF("handle", "component")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("handle", "component", "size")


def handle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of handles linked by retweet mentions, directions ignored."""
    return connected_components(handle_mention_graph(spark, tables_dir))


# ------------------------------------------------ result stated in SQL (DuckDB)

HANDLE_MENTION_GRAPH_SQL = f"""
SELECT src, dst, count(*)::BIGINT AS weight FROM (
  SELECT DISTINCT tweet_id, src, {S.normalize_handle('raw')} AS dst FROM (
    SELECT tweet_id, {S.retweet_handle('text')} AS src, unnest(regexp_extract_all(text, {S.RAW_MENTION})) AS raw
    FROM ({DEDUPE_TWEETS_SQL}) WHERE starts_with(text, 'RT')))
WHERE src <> '' AND dst <> src
GROUP BY src, dst
"""
