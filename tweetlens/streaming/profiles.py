"""Profile edits applied to the profile table as they arrive, in micro-batches.

The table keeps, per user, the edit time and id of the last applied edit, and keeps
deleted users as tombstones, so an edit older than the one already applied is ignored even
after a delete. Each batch writes a new snapshot from the previous one; replaying a batch
rewrites the same snapshot, and a redelivered edit changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlens.plans.profiles import clean_city, distinct_edits
from tweetlens.streaming.feed import profile_update_stream, start
from tweetlens.streaming.microbatch import latest_batch, write_batch

TABLE_SCHEMA = ("user_id string, location string, deleted boolean, applied_at timestamp_ntz, "
                "last_update_id long")


class ProfileUpserts:
    def __init__(self, spark: SparkSession, out_dir: str, base: DataFrame):
        """``base`` is the profile table before any edit (``user_id, location``)."""
        self.spark = spark
        self.root = out_dir.rstrip("/")
        self.base = base.select("user_id", "location", F.lit(False).alias("deleted"),
                                F.lit(None).cast("timestamp_ntz").alias("applied_at"),
                                F.lit(None).cast("long").alias("last_update_id"))

    def _previous(self, batch_id: int) -> DataFrame:
        prior = latest_batch(self.spark, f"{self.root}/table", TABLE_SCHEMA, batch_id)
        if prior.limit(1).count() == 0:
            return self.base
        return prior.drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        edits = distinct_edits(batch)
        latest = edits.groupBy("user_id").agg(F.max(F.struct("updated_at", "update_id", "op", "location")).alias("e"))
        table = self._previous(batch_id)
        joined = table.join(latest, "user_id", "full")
        newer = F.col("e").isNotNull() & (
            F.col("applied_at").isNull()
            | (F.struct(F.col("e.updated_at"), F.col("e.update_id"))
               > F.struct(F.col("applied_at"), F.col("last_update_id"))))
        out = joined.select(
            "user_id",
            F.when(newer, F.when(F.col("e.op") == "delete", F.lit(None)).otherwise(F.col("e.location")))
             .otherwise(F.col("location")).alias("location"),
            F.when(newer, F.col("e.op") == "delete").otherwise(F.col("deleted")).alias("deleted"),
            F.when(newer, F.col("e.updated_at")).otherwise(F.col("applied_at")).alias("applied_at"),
            F.when(newer, F.col("e.update_id")).otherwise(F.col("last_update_id")).alias("last_update_id"))
        write_batch(out, f"{self.root}/table", batch_id)

    def start(self, landing_dir: str, checkpoint: str, files_per_batch: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        stream = profile_update_stream(self.spark, landing_dir, files_per_batch)
        return start(stream.writeStream.foreachBatch(self.process), checkpoint, available_now)

    def profiles(self) -> DataFrame:
        """The current profiles: ``user_id, location, city, last_update_id``."""
        table = latest_batch(self.spark, f"{self.root}/table", TABLE_SCHEMA, 2 ** 62)
        if table.limit(1).count() == 0:
            table = self.base
        return (table.where(~F.col("deleted"))
                .select("user_id", "location", clean_city(F.col("location")).alias("city"), "last_update_id"))
