"""Word search over tweets, answered from a saved index.

The index lists, for every word, the tweets that hold it. It is stored in parts by word and sorted within
them, so a search reads the parts of its own words only, and a very common word is spread over several files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.operators.relational import top_k_per_group
from tweetlens.plans.ingest import tweets
from tweetlens.plans.words import words_in
from tweetlens.session import fresh_dir
from tweetlens.sources.releases import Releases

#: Parts of the index. More would mean smaller reads per search, and more folders.
PARTS = 64
POSTINGS = "tweet_id long, length int, word string, tf int, part int"
QUERIES = ("good love", "new day out", "ÉTÉ")


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def build_index(spark: SparkSession, tw: DataFrame, folder: str) -> None:
    """Save an index of ``tweet_id, text`` rows, one per tweet, under ``folder``. A new index replaces the one before
    it once it is complete.

    A row of the index is a word, a tweet, the word's occurrences in it and the tweet's length in words. Each tweet
    is also listed once under the empty word, so that the number of tweets and their length come from the same pass."""
    listed = F.transform(F.array_distinct(F.concat("words", F.array(F.lit("")))), lambda w: F.struct(
        w.alias("word"), F.size(F.filter("words", lambda other: other == w)).alias("tf")))
    postings = (tw.select("tweet_id", F.coalesce(words_in(F.col("text")), F.array().cast("array<string>")).alias("words"))
                .select("tweet_id", F.size("words").alias("length"), F.inline(listed)).withColumn("part", _part(F.col("word"))))
    releases = Releases(spark, folder)
    latest = releases.number()
    postings = postings.repartitionByRange("part", "word", "tweet_id").sortWithinPartitions("part", "word", "tweet_id")
    path = releases.write(postings, "postings", "part")
    n, length = (spark.read.schema(POSTINGS).parquet(path).where((F.col("part") == _part(F.lit(""))) & (F.col("word") == ""))
                 .agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first())
    releases.publish({"postings": path, "tweets": n, "words": length}, latest)


def search(spark: SparkSession, folder: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """``query, rank, tweet_id, score``: the ``k`` tweets that match each query best, by the index under ``folder``.

    A tweet matches if it holds one of the query's words. It scores by BM25 (k1 = 1.2, b = 0.75): rare words count more,
    and so do repeated words, less and less, and words of short tweets. Equal scores are ranked by ``tweet_id``."""
    index = Releases(spark, folder).current()
    asked = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
             .select("query", F.explode(F.array_distinct(words_in(F.col("query")))).alias("word")))
    words = asked.select("word", _part(F.col("word")).alias("part")).distinct().collect()
    found = (spark.read.schema(POSTINGS).parquet(index["postings"])
             .where(F.col("part").isin([w.part for w in words]) & F.col("word").isin([w.word for w in words]))
             .select("word", "tweet_id", "tf", "length"))
    n, mean = index["tweets"], index["words"] / max(index["tweets"], 1)
    weights = found.groupBy("word").agg(F.count(F.lit(1)).alias("df")).select(
        "word", F.log(1 + (n - F.col("df") + 0.5) / (F.col("df") + 0.5)).alias("weight"))
    score = F.col("weight") * 2.2 * F.col("tf") / (F.col("tf") + 1.2 * (0.25 + 0.75 * F.col("length") / mean))
    scored = (found.join(asked.join(weights, "word"), "word").groupBy("query", "tweet_id")
              .agg(F.round(F.sum(score), 6).alias("score")))
    return (top_k_per_group(scored, "query", [F.col("score").desc(), F.col("tweet_id").asc()], k)
            .select("query", F.col("rank").cast("int").alias("rank"), "tweet_id", "score"))


def search_tweets(spark: SparkSession, tables_dir: str, queries: Sequence[str] = QUERIES, k: int = 10) -> DataFrame:
    """Index all tweets in a new folder and search them."""
    folder = fresh_dir(spark, "search_index")
    build_index(spark, tweets(spark, tables_dir, "text"), folder)
    return search(spark, folder, queries, k)
