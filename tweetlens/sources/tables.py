"""The Parquet tables the jobs read.

``tweet_feed`` holds one row per line of a landed tweet file, ``local_feed`` the same of a second crawl, ``profile_dump`` one row per
line of the profile dump, ``profile_updates`` the profile edit feed and ``place_names`` the
list of known places. Loading selects only the columns a job needs so that the Parquet scan
reads no other column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TWEET_FEED = "tweet_feed"
LOCAL_FEED = "local_feed"
PROFILE_DUMP = "profile_dump"
PROFILE_UPDATES = "profile_updates"
PLACE_NAMES = "place_names"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table, keeping ``columns`` if given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def tweet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw tweet lines, one ``value`` per landed row; redelivered rows stay."""
    return load(spark, tables_dir, TWEET_FEED, "value")


def profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw profile lines, one ``value`` per dump row."""
    return load(spark, tables_dir, PROFILE_DUMP, "value")
