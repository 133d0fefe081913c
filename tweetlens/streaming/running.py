"""Running counts over the tweet stream, kept as Spark streaming aggregation state.

Spark keeps the per-key totals in its state store (checkpointed, so restarts resume them);
each micro-batch emits only the keys it changed (update mode). ``foreachBatch`` merges
those into a table snapshot per batch and publishes the current top entries beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlens.functions.dates import leading_date
from tweetlens.operators.relational import top_k
from tweetlens.plans import active_users as A
from tweetlens.plans.rankings import day_tokens, mention_handles
from tweetlens.streaming.feed import start, tweet_feed_stream
from tweetlens.streaming.microbatch import latest_batch, write_batch


class RunningCounts:
    """Running totals per key of a streaming DataFrame of ``key`` rows.

    ``table`` holds one snapshot per batch (the previous snapshot with the changed keys
    replaced); ``top`` holds the top ``k`` after each batch. ``query`` is the stream once started."""

    def __init__(self, spark: SparkSession, out_dir: str, key: str, k: int):
        self.spark = spark
        self.root = out_dir.rstrip("/")
        self.key = key
        self.k = k
        self.schema = f"{key} string, n long"
        self.query: StreamingQuery | None = None

    def process(self, changed: DataFrame, batch_id: int) -> None:
        previous = latest_batch(self.spark, f"{self.root}/table", self.schema, batch_id).drop("batch_id")
        snapshot = previous.join(changed.select(self.key), self.key, "left_anti").unionByName(
            changed.select(self.key, F.col("n").cast("long").alias("n")))
        write_batch(snapshot, f"{self.root}/table", batch_id)
        current = latest_batch(self.spark, f"{self.root}/table", self.schema, batch_id + 1).drop("batch_id")
        write_batch(top_k(current, self.key, self.k).coalesce(1), f"{self.root}/top", batch_id)

    def start(self, keys: DataFrame, checkpoint: str, available_now: bool = True) -> None:
        """Count what has landed and return, or start to count for good and return at once."""
        totals = keys.groupBy(self.key).agg(F.count(F.lit(1)).alias("n"))
        writer = totals.writeStream.outputMode("update").foreachBatch(self.process)
        self.query = start(writer, checkpoint, available_now)
        if available_now:
            self.query.awaitTermination()

    def table(self) -> DataFrame:
        """The latest snapshot: every key with its running total."""
        return latest_batch(self.spark, f"{self.root}/table", self.schema, 2 ** 62).select(self.key, "n")

    def top(self) -> DataFrame:
        return latest_batch(self.spark, f"{self.root}/top", self.schema, 2 ** 62).select(self.key, "n")


def running_day_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> RunningCounts:
    """Tweets per day token, as the day ranking counts them, over the tweet stream."""
    job = RunningCounts(spark, out_dir, "day", 20)
    job.start(day_tokens(tweet_feed_stream(spark, landing_dir, files_per_batch)), checkpoint,
              available_now)
    return job


def running_mentions(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True) -> RunningCounts:
    """Mentions per handle, as the mention ranking counts them, with the top twenty published."""
    job = RunningCounts(spark, out_dir, "handle", 20)
    job.start(mention_handles(tweet_feed_stream(spark, landing_dir, files_per_batch)), checkpoint,
              available_now)
    return job


def running_active_users(spark: SparkSession, landing_dir: str, profiles: DataFrame, out_dir: str,
                         checkpoint: str, place: str = A.DEFAULT_PLACE, start_day: dt.date = A.DEFAULT_START,
                         end_day: dt.date = A.DEFAULT_END, files_per_batch: int | None = None,
                         available_now: bool = True) -> RunningCounts:
    """Running tweets per author in ``place`` and the date range, joining each tweet to the
    current profile table (a static snapshot, such as the merged profile edits)."""
    feed = tweet_feed_stream(spark, landing_dir, files_per_batch)
    tweets = A.tweet_records(feed)
    day = leading_date(F.col("created_at"))
    in_range = tweets.where(F.col("user_id").isNotNull() & day.between(F.lit(start_day), F.lit(end_day)))
    here = profiles.where(F.col("location").contains(place)).select("user_id")
    keys = in_range.join(here, "user_id").select("user_id")
    job = RunningCounts(spark, out_dir, "user_id", 10)
    job.start(keys, checkpoint, available_now)
    return job
