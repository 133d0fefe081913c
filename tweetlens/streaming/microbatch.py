"""Exactly-once outputs for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch with the same ``batch_id`` and the same input
after a failure. Every output a batch writes therefore goes to its own ``batch_id=<id>``
partition with dynamic overwrite: a replay replaces what a failed attempt left behind, and a
reader of committed batches sees each batch once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_batch(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> None:
    """Write ``df`` as batch ``batch_id`` under ``root``, replacing an earlier attempt."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_by).parquet(root))


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All batches written under ``root`` (only those before ``before`` if given)."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    df = spark.read.schema(f"{schema}, batch_id long").parquet(root)
    return df if before is None else df.where(F.col("batch_id") < before)


def latest_batch(spark: SparkSession, root: str, schema: str, before: int) -> DataFrame:
    """The rows of the most recent batch before ``before`` (for state carried batch to batch)."""
    prior = read_batches(spark, root, schema, before)
    last = prior.agg(F.max("batch_id")).first()[0]
    if last is None:
        return prior.limit(0)
    return prior.where(F.col("batch_id") == last)
