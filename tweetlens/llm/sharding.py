"""Shuffled shards of a corpus, by a two-pass external shuffle.

The first pass scatters records over buckets with a seeded hash. The second
shuffles each bucket with Fisher-Yates and deals the buckets, one after another, over the
shards like cards. A bucket holds few enough records to be shuffled in memory, so the
corpus can be of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetlens.session import work_dir
from tweetlens.sources.tables import load


#: Buckets whose permutations one task makes.
TASK_BUCKETS = 1024


def bucket_orders(buckets: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """For each ``bucket``: the rows ``start`` in the buckets before it, and a random ``order`` of its own rows.

    Only the buckets' sizes pass through one task. The number of tasks that make the permutations, and
    the order of buckets within them, are fixed, so the same sizes always give the same permutations."""
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return (buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .repartition(-(-n_buckets // TASK_BUCKETS), "bucket").sortWithinPartitions("bucket")
            .select("bucket", "start", F.shuffle(F.sequence(F.lit(0), F.col("n") - 1), seed).alias("order"))
            .checkpoint())


def shuffled_shards(docs: DataFrame, n_shards: int, seed: int = 42, bucket_rows: int = 2048) -> DataFrame:
    """All rows and columns of ``docs`` plus ``shard`` and ``slot``, the place in the shard.

    Shards differ by one row at most, and slots count from 0 without gaps. Both depend only
    on the rows, ``seed``, ``n_shards`` and ``bucket_rows``. Rows are scattered by a hash of all their columns,
    so nulls are dealt out like any other value; rows that are equal in all columns share a bucket. An empty
    table gives an empty result, and input columns called ``shard`` or ``slot`` are replaced.

    The shuffle works on row numbers: a bucket's permutation takes a few bytes a row, while
    the records themselves are sorted by Spark, which can spill them. The permutations are
    checkpointed, so a task that runs again deals its rows as before."""
    work_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    n_buckets = -(-docs.count() // bucket_rows) or 1
    tied = docs.select(F.struct(*kept).alias("row")).withColumn("tie", F.xxhash64(F.lit(seed), "row"))
    # The tie orders a bucket's rows, so its bucket is taken from a hash of it.
    placed = tied.withColumn("bucket", F.pmod(F.xxhash64("tie"), F.lit(n_buckets)))
    orders = bucket_orders(placed.select("bucket"), n_buckets, seed)

    in_bucket = Window.partitionBy("bucket").orderBy("tie")
    placed = (placed.withColumn("nth", F.row_number().over(in_bucket))
              .join(orders, "bucket")
              .select("row", (F.col("start") + F.element_at("order", F.col("nth"))).alias("place")))
    return placed.select("row.*", (F.col("place") % n_shards).cast("int").alias("shard"),
                         F.floor(F.col("place") / n_shards).alias("slot"))


def write_shards(shards: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>`` of Parquet files, in slot order."""
    (shards.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, over eight shards of equal row counts."""
    shards = shuffled_shards(load(spark, tables_dir, "documents", "doc_id", "text"), 8)
    text = F.coalesce("text", F.lit(""))
    return shards.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                         F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
