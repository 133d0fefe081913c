"""A summary of tweets per day, kept up to date by one run per landing day.

A run reads the lines that landed on its day and the stored tweets they touch, never the whole feed. Late tweets
belong to earlier days, so a run adds them to just those days, in new folders, sums these days up again, and then
publishes all days as a new version. Running a day again, or after a stop, changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.functions.dates import ntz_lit
from tweetlens.plans import sqltext as S
from tweetlens.plans.ingest import DEDUPE_TWEETS_SQL, parse_lines
from tweetlens.sources.releases import Releases

#: What is stored of a tweet; ``copy`` tells which landed line it came from, in the order copies are preferred.
TWEETS = ("tweet_id long, copy struct<landed_at: timestamp_ntz, src_file: string, line_no: long>, tweet_day date, user_id string, "
          "is_retweet boolean, hashtags array<string>")
#: Folders that a day's stored tweets may be spread over; a day with more is written anew as one.
PARTS = 16

#: Bits that mark arrived tweets by a hash of their id, in bitmaps of 4 KB that take 16 MB together.
MARKS = 2 ** 27

SUMMARY = "day date, tweets long, authors long, retweets long, top_hashtag string, last_landed date"


def _kept_copies(feed: DataFrame) -> DataFrame:
    """The earliest landed well-formed copy of each tweet, as :data:`TWEETS` has it."""
    parsed = parse_lines(feed).where("reason IS NULL")
    first = F.min(F.struct(F.struct("landed_at", "src_file", "line_no").alias("copy"), F.col("created_at").cast("date").alias("tweet_day"),
                           "user_id", F.col("text").startswith("RT").alias("is_retweet"), T.hashtags_in(F.col("text")).alias("hashtags")))
    return parsed.groupBy("tweet_id").agg(first.alias("t")).select("tweet_id", "t.*")


def _may_be_among(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """The ``stored`` tweets whose id may be among the ``arrived`` ones: all that are, and few others.

    The arrived ids are broadcast as bitmaps, so the other stored tweets are never shuffled."""
    mark = F.pmod(F.xxhash64("tweet_id"), F.lit(MARKS))
    marks = (arrived.select(F.bitmap_bucket_number(mark).alias("bucket"), F.bitmap_bit_position(mark).alias("bit"))
             .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("marks")))
    byte = F.conv(F.hex(F.substring("marks", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (stored.withColumns({"bucket": F.bitmap_bucket_number(mark), "bit": F.bitmap_bit_position(mark)})
            .join(F.broadcast(marks), "bucket").where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*stored.columns))


def summary_of(kept: DataFrame) -> DataFrame:
    """One row per day of ``kept`` tweets, as :data:`SUMMARY` has it. Tied hashtags are told apart by code points."""
    days = kept.groupBy(F.col("tweet_day").alias("day")).agg(
        F.count(F.lit(1)).alias("tweets"), F.count_distinct("user_id").alias("authors"), F.count_if("is_retweet").alias("retweets"),
        F.max("copy.landed_at").cast("date").alias("last_landed"))
    tags = (kept.select(F.col("tweet_day").alias("day"), F.explode("hashtags").alias("tag")).groupBy("day", "tag")
            .agg((-F.count(F.lit(1))).alias("n")).groupBy("day").agg(F.min(F.struct("n", "tag")).alias("top")))
    return days.join(tags, "day", "left").select("day", "tweets", "authors", "retweets", F.col("top.tag").alias("top_hashtag"), "last_landed")


def _folders(stored: str | list[str]) -> list[str]:
    return [stored] if isinstance(stored, str) else stored


class DailySummary:
    """The stored tweets and their summary under ``folder``. Each version names the folders of every day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.releases = spark, Releases(spark, folder)

    def _read(self, kind: str, schema: str, days: dict[str, dict[str, str]]) -> DataFrame:
        paths = [f"{folder}/part_day={name}" for name, day in days.items() for folder in _folders(day[kind])]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def table(self) -> DataFrame:
        """The summary of the latest finished run, one row per day."""
        return self._read("summary", SUMMARY, self.releases.current())

    def add_day(self, feed: DataFrame, landed: dt.date) -> list[str]:
        """Take in the lines of ``feed`` that landed on one day; return the tweet days that changed.

        Of a tweet that landed several times, the earliest copy counts, so days may be taken in in any order."""
        latest, days = self.releases.number(), self.releases.current()
        start = dt.datetime.combine(landed, dt.time())
        arrived = self.spark.read.schema(TWEETS).parquet(self.releases.write(_kept_copies(
            feed.where((F.col("landed_at") >= ntz_lit(start)) & (F.col("landed_at") < ntz_lit(start + dt.timedelta(days=1))))), "arrived"))
        rivals = _may_be_among(self._read("tweets", TWEETS, days).select("tweet_id", F.col("copy").alias("rival"), F.col("tweet_day").alias("left_day")), arrived)
        changes = self.spark.read.schema(f"{TWEETS}, left_day date").parquet(self.releases.write(
            arrived.join(rivals, "tweet_id", "left").where("rival IS NULL OR copy < rival").drop("rival"), "changes"))
        touched = changes.select("tweet_day", "left_day").distinct().collect()
        names = sorted({str(d) for r in touched for d in r if d is not None})
        if not names:
            return []

        # Days that lose a later copy are written anew; others only get a further folder.
        parts = {n: _folders(days[n]["tweets"]) if n in days else [] for n in names}
        anew = {str(r.left_day) for r in touched if r.left_day is not None} | {n for n in names if len(parts[n]) >= PARTS}
        stored = self._read("tweets", TWEETS, {n: days[n] for n in anew if n in days})
        added = changes.drop("left_day")
        if anew:
            added = stored.join(changes.select("tweet_id"), "tweet_id", "left_anti").unionByName(added)
        tweets = self.releases.write(added.withColumn("part_day", F.col("tweet_day")).hint("rebalance", "part_day"), "tweets", "part_day")
        written = {str(r.tweet_day) for r in self.spark.read.schema(TWEETS).parquet(tweets).select("tweet_day").distinct().collect()}
        parts = {n: ([] if n in anew else parts[n]) + [tweets] * (n in written) for n in names}
        now = self._read("tweets", TWEETS, {n: {"tweets": p} for n, p in parts.items() if p})
        summary = self.releases.write(summary_of(now).withColumn("part_day", F.col("day")).coalesce(1), "summary", "part_day")
        left = {str(r.day) for r in self.spark.read.schema(SUMMARY).parquet(summary).select("day").collect()}
        kept = {n: d for n, d in days.items() if n not in names}
        self.releases.publish(kept | {n: {"tweets": parts[n], "summary": summary} for n in left}, latest)
        return names


DAILY_SUMMARY_SQL = f"""
WITH t AS (
  SELECT CAST(d.created_at AS DATE) AS day, d.tweet_id, d.user_id, d.text, l.landed_at
  FROM ({DEDUPE_TWEETS_SQL}) d JOIN (SELECT DISTINCT src_file, line_no, landed_at FROM tweet_feed) l USING (src_file, line_no)),
tags AS (
  SELECT day, tag, count(*) AS n
  FROM (SELECT day, unnest({S.hashtag_list('text')}) AS tag FROM t) GROUP BY day, tag),
top AS (SELECT day, tag FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, tag) AS rn FROM tags) WHERE rn = 1)
SELECT day, count(*)::BIGINT AS tweets, count(DISTINCT user_id)::BIGINT AS authors,
       count(*) FILTER (WHERE starts_with(text, 'RT'))::BIGINT AS retweets, any_value(top.tag) AS top_hashtag,
       CAST(max(landed_at) AS DATE) AS last_landed
FROM t LEFT JOIN top USING (day) GROUP BY day
"""
