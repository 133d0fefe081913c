"""Text sinks for rankings, and their readers.

Rows are sorted by a distributed sort. ``key<TAB>count`` lines are written as one file, for readers
that expect one; ``(key,count)`` lines as one file per sorted partition, in order of their names. The folder
must not exist; Spark's ``errorifexists`` mode fails before any file is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.operators.relational import ranking_order


def _write_text(lines: DataFrame, path: str) -> None:
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)


def write_counts_tsv(counts: DataFrame, path: str, key: str = "key", n: str = "n") -> None:
    """Write ``key<TAB>count`` lines, unquoted, count descending then key ascending."""
    ordered = counts.orderBy(*ranking_order(key, n))
    _write_text(ordered.select(F.concat_ws("\t", F.col(key), F.col(n).cast("string")).alias("value")).coalesce(1), path)


def read_counts_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key<TAB>count`` lines back, splitting each at its last tab."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.regexp_extract("value", r"\A(.*)\t[^\t]*\z", 1).alias("key"),
                        F.regexp_extract("value", r"\t([^\t]*)\z", 1).cast("bigint").alias("n"))


def write_count_tuples(counts: DataFrame, path: str, key: str = "key", n: str = "n") -> None:
    """Write ``(key,count)`` lines, unquoted, count descending then key ascending."""
    ordered = counts.orderBy(*ranking_order(key, n))
    line = F.concat(F.lit("("), F.col(key), F.lit(","), F.col(n).cast("string"), F.lit(")"))
    _write_text(ordered.select(line.alias("value")), path)


def read_count_tuples(spark: SparkSession, path: str) -> DataFrame:
    """Read the written lines back as ``line`` strings."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def read_counts_of_tuples(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(key,count)`` lines back as ``key, n``, splitting each at its last comma."""
    line = r"\A\((.*),([0-9]+)\)\z"
    return read_count_tuples(spark, path).select(F.regexp_extract("line", line, 1).alias("key"),
                                                 F.regexp_extract("line", line, 2).cast("bigint").alias("n"))


def write_partitioned_by_day(df: DataFrame, path: str, day: str = "day") -> None:
    """Write Parquet partitioned by ``day``, replacing only the day partitions present in
    ``df``; writing the same rows again leaves the folder as it was.

    No shuffle precedes the write: each task writes its own rows of each day, so a busy day
    is spread over as many tasks as the input has."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).parquet(path))
