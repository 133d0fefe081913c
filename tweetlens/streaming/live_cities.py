"""Tweets per city, kept current while tweet files and profile edits arrive.

Both streams are read together and reduced to one row per user in each batch. An author's whole count moves
with them: when an edit changes their city, it is taken from the old city's total and added to the new one's. Later
edits win by the time they were made, so it doesn't matter in what order or batches the files arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlens.functions import text as T
from tweetlens.plans.profiles import clean_city
from tweetlens.sources.releases import Releases
from tweetlens.streaming.feed import profile_update_stream, start, tweet_feed_stream

EDIT = "struct<updated_at: timestamp_ntz, update_id: long, op: string, location: string>"
CHANGES = f"user_id string, n long, edit {EDIT}"
USERS = f"{CHANGES}, old struct<n: long, edit: {EDIT}>"
TOTALS = "city string, tweets long, authors long"
#: Users are stored in so many parts, and a batch rewrites those it touches.
PARTS = 32


def _city(edit: Column) -> Column:
    """The city a user counts for; an empty string if they have no profile or it names none."""
    return F.coalesce(F.when(edit["op"] != "delete", clean_city(edit["location"])), F.lit(""))


class LiveCityTotals:
    """The running totals under ``folder``, which also holds the progress of the streams.

    A batch writes new files and then publishes users, totals and its own number as one version. A batch that is
    repeated after a stop finds its number there, or starts from the version before it."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder, self.releases = spark, folder.rstrip("/"), Releases(spark, folder)

    def table(self) -> DataFrame:
        """``city, tweets, authors`` after the latest batch, for cities with tweets."""
        version = self.releases.current()
        return (self.spark.read.schema(TOTALS).parquet(version["totals"]) if version else
                self.spark.createDataFrame([], TOTALS))

    def process(self, changes: DataFrame, batch: int) -> None:
        """Apply ``user_id, n, edit`` rows: ``n`` more tweets, or a profile edit."""
        latest, version = self.releases.number(), self.releases.current()
        if version and version["batch"] >= batch:
            return
        changed = changes.groupBy("user_id").agg(F.sum("n").alias("n"), F.max("edit").alias("edit"))
        part = F.pmod(F.xxhash64("user_id"), F.lit(PARTS)).cast("int")
        arrived = self.spark.read.schema(f"{CHANGES}, part int").parquet(
            self.releases.write(changed.withColumn("part", part), "changes", "part"))
        touched = [str(r.part) for r in arrived.select("part").distinct().collect()]
        if not touched and version:
            return

        users = version.get("users", {})
        stored = [f"{users[p]}/part={p}" for p in touched if p in users]
        before = self.spark.read.schema(CHANGES).parquet(*stored) if stored else self.spark.createDataFrame([], CHANGES)
        merged = (before.withColumn("old", F.struct("n", "edit")).unionByName(arrived.drop("part"), allowMissingColumns=True)
                  .groupBy("user_id").agg(F.sum("n").alias("n"), F.max("edit").alias("edit"), F.max("old").alias("old")))
        path = self.releases.write(merged.withColumn("part", part).hint("rebalance", "part"), "users", "part")

        def counted(edit: Column, n: Column, sign: int) -> Column:
            return F.struct(_city(edit).alias("city"), (sign * n).alias("tweets"), F.when(n > 0, sign).otherwise(0).cast("long").alias("authors"))

        moves = (self.spark.read.schema(USERS).parquet(path)
                 .select(F.inline(F.array(counted(F.col("edit"), F.col("n"), 1),
                                          counted(F.col("old.edit"), F.coalesce("old.n", F.lit(0)), -1)))))
        totals = (self.table().unionByName(moves).groupBy("city")
                  .agg(F.sum("tweets").alias("tweets"), F.sum("authors").alias("authors")).where("tweets > 0"))
        self.releases.publish({"batch": batch, "users": users | {p: path for p in touched},
                               "totals": self.releases.write(totals, "totals")}, latest)

    def start(self, tweets_dir: str, updates_dir: str, profiles: DataFrame, available_now: bool = True,
              files_per_batch: int | None = None) -> StreamingQuery:
        """Read what has landed and stop, or keep reading. ``profiles``, ``user_id`` and ``location``, are the
        state before any edit, and count on the first start only."""
        edit = lambda *fields: F.struct(*fields).cast(EDIT).alias("edit")
        if not self.releases.number():
            self.process(profiles.select("user_id", F.lit(0).alias("n"), edit(F.lit(None), F.lit(None), F.lit("upsert"), "location")), -1)
        value = F.col("value")
        tweets = (tweet_feed_stream(self.spark, tweets_dir, files_per_batch).where(~T.is_blank(value))
                  .select(T.java_trim(T.before_first_tab(value)).alias("user_id"), F.lit(1).alias("n"), F.lit(None).cast(EDIT).alias("edit")))
        edits = (profile_update_stream(self.spark, updates_dir, files_per_batch)
                 .select(T.java_trim(F.col("user_id")).alias("user_id"), F.lit(0).alias("n"), edit("updated_at", "update_id", "op", "location")))
        return start(tweets.unionByName(edits).writeStream.foreachBatch(self.process), f"{self.folder}/progress", available_now)
