"""Continuous and incremental ingest of landed tweet files, exactly once across restarts.

Each micro-batch parses its lines by the ingest rules, drops lines already stored by an
earlier batch (a file redelivered under another name) and writes parsed rows, quarantined
rows and a count report as that batch's partitions. Outputs are partitioned by landing day
as well, so the check against earlier batches reads only the days a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlens.plans.ingest import TWEET_COLUMNS, parse_lines, well_formed
from tweetlens.streaming.feed import start, tweet_feed_stream
from tweetlens.streaming.microbatch import read_batches, write_batch

TWEETS_SCHEMA = ("src_file string, line_no long, user_id string, tweet_id long, text string, "
                 "created_at timestamp_ntz, landed_at timestamp_ntz, landed_day date")
QUARANTINE_SCHEMA = "src_file string, line_no long, reason string, value string, landed_day date"
REPORT_SCHEMA = "read long, parsed long, quarantined long"


class TweetIngest:
    """Outputs under ``out_dir``: ``tweets``, ``quarantine`` and ``reports``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.tweets_path = f"{self.out_dir}/tweets"
        self.quarantine_path = f"{self.out_dir}/quarantine"
        self.reports_path = f"{self.out_dir}/reports"

    def _stored_keys(self, days: list, batch_id: int) -> DataFrame:
        parts = []
        for path, schema in ((self.tweets_path, TWEETS_SCHEMA), (self.quarantine_path, QUARANTINE_SCHEMA)):
            parts.append(read_batches(self.spark, path, schema, before=batch_id)
                         .where(F.col("landed_day").isin(days)).select("src_file", "line_no"))
        return parts[0].unionByName(parts[1])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["src_file", "line_no"]).withColumn("landed_day", F.col("landed_at").cast("date"))
        lines = lines.persist()
        days = [r[0] for r in lines.select("landed_day").distinct().collect()]
        new = lines.join(self._stored_keys(days, batch_id), ["src_file", "line_no"], "left_anti")
        parsed = parse_lines(new).persist()
        good = well_formed(parsed).withColumn("landed_day", F.col("landed_at").cast("date"))
        bad = parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason", "value", "landed_day")
        write_batch(good, self.tweets_path, batch_id)
        write_batch(bad, self.quarantine_path, batch_id)
        report = parsed.agg(F.count(F.lit(1)).alias("read"),
                            F.count(F.when(F.col("reason").isNull(), 1)).alias("parsed"),
                            F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"))
        write_batch(report.coalesce(1), self.reports_path, batch_id)
        parsed.unpersist()
        lines.unpersist()

    def start(self, landing_dir: str, checkpoint: str, files_per_batch: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        stream = tweet_feed_stream(self.spark, landing_dir, files_per_batch)
        return start(stream.writeStream.foreachBatch(self.process), checkpoint, available_now)

    def tweets(self) -> DataFrame:
        """The ingested tweets, in the columns of the batch ingest."""
        return read_batches(self.spark, self.tweets_path, TWEETS_SCHEMA).select(*TWEET_COLUMNS)

    def quarantine(self) -> DataFrame:
        return read_batches(self.spark, self.quarantine_path, QUARANTINE_SCHEMA).select(
            "src_file", "line_no", "reason", "value")
