"""Streaming sources: landed tweet files and profile edit files, read with a fixed schema.

Files are taken in the order they appear (modification time), ``files_per_batch`` at a
time; a file path seen once is never read again, so a file landing again under the same
name adds nothing. A file is read however old its modification time is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

FEED_SCHEMA = "src_file string, line_no long, landed_at timestamp_ntz, author_key string, value string"

UPDATES_SCHEMA = ("update_id long, user_id string, location string, op string, updated_at timestamp_ntz, "
                  "received_at timestamp_ntz")


def landed_files(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
              .option("maxFileAge", "36500d"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def tweet_feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed tweet files: ``src_file, line_no, landed_at, author_key, value`` rows."""
    return landed_files(spark, landing_dir, FEED_SCHEMA, files_per_batch)


def profile_update_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed profile edit files, rows as in the ``profile_updates`` table."""
    return landed_files(spark, landing_dir, UPDATES_SCHEMA, files_per_batch)


def start(writer, checkpoint: str, available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start a configured ``DataStreamWriter`` with its checkpoint; by default it processes
    what has landed and stops (an incremental run), otherwise it keeps polling."""
    w = writer.option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
