"""Hashtag topics: hashtags grouped by the authors and words they share.

Each hashtag gets a set of features: its authors (``u:`` + id) and the words of its tweets
(``w:`` + word). MinHash signatures and banded hashing pair hashtags whose feature sets
overlap by an estimated Jaccard similarity of at least ``threshold``. The topics are the
connected groups of that pair graph, each named by its smallest hashtag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.plans.graph import connected_components
from tweetlens.plans.hashtags import tweet_hashtags
from tweetlens.plans.ingest import tweets
from tweetlens.plans.sketches import minhash_signatures, similar_pairs
from tweetlens.plans.words import tweet_words
from tweetlens.session import work_dir


def hashtag_features(tw: DataFrame) -> DataFrame:
    """Distinct ``(hashtag, feature)`` pairs: authors and words of the tweets using it."""
    tags = tweet_hashtags(tw).select("tweet_id", "user_id", "hashtag")
    authors = tags.select("hashtag", F.concat(F.lit("u:"), F.col("user_id")).alias("feature"))
    words = (tweet_words(tw).select("tweet_id", F.concat(F.lit("w:"), F.col("word")).alias("feature"))
             .join(tags.select("tweet_id", "hashtag"), "tweet_id").select("hashtag", "feature"))
    return authors.unionByName(words).distinct()


def hashtag_topic_clusters(spark: SparkSession, tables_dir: str, threshold: float = 0.3,
                           bands: int = 170, rows: int = 3) -> DataFrame:
    """``hashtag, topic, topic_size, tweets`` for every hashtag; one with no similar partner is a
    topic of its own.

    A pair at the threshold misses all 170 three-row bands with probability 0.01. Hashtags with equal
    signatures, such as those of a single tweet, are tied to the smallest of them, and only that one
    is compared with others, so their pairs do not multiply."""
    tw = tweets(spark, tables_dir)
    usage = tweet_hashtags(tw).groupBy("hashtag").agg(F.count(F.lit(1)).alias("tweets"))
    work_dir(spark)
    signatures = minhash_signatures(hashtag_features(tw), "hashtag", "feature", bands * rows).checkpoint()
    smallest = signatures.groupBy("sig").agg(F.min("hashtag").alias("dst"))
    equal = signatures.join(smallest, "sig").select(F.col("hashtag").alias("src"), "dst")
    pairs = similar_pairs(smallest.withColumnRenamed("dst", "hashtag"), "hashtag", bands, rows, threshold)
    grouped = connected_components(equal.union(pairs.select("tag_a", "tag_b")))
    return (usage.join(grouped.withColumnRenamed("handle", "hashtag"), "hashtag", "left")
            .select("hashtag", F.coalesce("component", "hashtag").alias("topic"),
                    F.coalesce("size", F.lit(1)).cast("bigint").alias("topic_size"), "tweets"))
