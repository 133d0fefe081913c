"""Bounded-memory sketches: heavy-hitter hashtags and similar hashtag author sets.

Heavy hitters use Spark's own top-k sketch, of fixed size per task.
Similar hashtags use MinHash signatures (a fixed number of minimums per hashtag, computed
by one grouped aggregate) and banded locality-sensitive hashing to find candidate pairs;
only hashtags that share a band bucket are ever paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.plans.hashtags import tweet_hashtags
from tweetlens.plans.ingest import tweets
from tweetlens.plans.rankings import hashtag_occurrences
from tweetlens.session import work_dir
from tweetlens.sources.tables import tweet_lines


def heavy_hitters(occurrences: DataFrame, eps: float = 0.001) -> DataFrame:
    """Hashtags whose estimated count reaches 2 * eps * N, with ``n_est`` in [n, n + eps * N].

    At most 1 / (2 * eps) hashtags can be that frequent, with a little more for the estimates'
    error. The sketch tracks ten times 1 / eps, which keeps the error well below eps * N."""
    k = math.ceil(1.0 / eps)
    found = occurrences.agg(F.count("hashtag").alias("total"), F.expr(f"approx_top_k(hashtag, {k}, {10 * k})").alias("top"))
    return (found.select("total", F.inline("top").alias("hashtag", "n_est"))
            .where(F.col("n_est") >= 2.0 * eps * F.col("total")).select("hashtag", "n_est"))


def approx_top_hashtags(spark: SparkSession, tables_dir: str, eps: float = 0.001) -> DataFrame:
    """Heavy-hitter hashtags over all tweet lines, with counts within eps * N."""
    return heavy_hitters(hashtag_occurrences(tweet_lines(spark, tables_dir)), eps)


def _seeded(hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """What ``xxhash64(member, seed)`` gives for members hashed to ``hashes``: a row for each, a column for each seed."""
    p1, p2, p3, p5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5))
    h = (hashes.view(np.uint64) + p5 + np.uint64(4))[:, None] ^ (seeds.astype(np.uint64) * p1)
    h = ((h << np.uint64(23)) | (h >> np.uint64(41))) * p2 + p3
    h ^= h >> np.uint64(33)
    h *= p2
    h ^= h >> np.uint64(29)
    h *= p3
    h ^= h >> np.uint64(32)
    return h.view(np.int64)


def minhash_signatures(sets: DataFrame, key: str, member: str, num_hashes: int) -> DataFrame:
    """Per key, the array of ``num_hashes`` minimum seeded hashes over its members.

    A member is hashed once. Each task mixes in the seeds with numpy and sends on one row of minimums for each run of a key."""
    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                some = batch.slice(first, 1000)
                code = some.column(0).dictionary_encode("encode").indices.to_numpy()
                order = np.argsort(code, kind="stable")
                starts = np.flatnonzero(np.diff(code[order], prepend=-1))
                mins = np.minimum.reduceat(_seeded(some.column(1).to_numpy()[order], np.arange(num_hashes)), starts)
                offsets = pa.array(np.arange(len(starts) + 1) * num_hashes, pa.int32())
                yield pa.RecordBatch.from_arrays([some.column(0).take(pa.array(order[starts])), pa.ListArray.from_arrays(offsets, pa.array(mins.ravel()))],
                                                 names=[key, "sig"])

    hashed = sets.select(key, F.xxhash64(member).alias("hash")).sortWithinPartitions(key)
    parts = hashed.mapInArrow(least, f"`{key}` {sets.schema[key].dataType.simpleString()}, sig array<long>")
    mins = [F.min(F.get("sig", F.lit(i))).alias(f"h{i}") for i in range(num_hashes)]
    return parts.groupBy(key).agg(*mins).select(key, F.array(*[f"h{i}" for i in range(num_hashes)]).alias("sig"))


def similar_pairs(signatures: DataFrame, key: str, bands: int, rows: int, threshold: float) -> DataFrame:
    """Pairs of keys that share at least one band, with the share of equal signature
    positions as the Jaccard estimate, kept when the estimate reaches ``threshold``."""
    band_keys = signatures.select(
        key, F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                      lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    a, b = band_keys.alias("a"), band_keys.alias("b")
    candidates = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                         & (F.col(f"a.{key}") < F.col(f"b.{key}")))
                  .select(F.col(f"a.{key}").alias("tag_a"), F.col(f"b.{key}").alias("tag_b")).distinct())
    sa = signatures.select(F.col(key).alias("tag_a"), F.col("sig").alias("sa"))
    sb = signatures.select(F.col(key).alias("tag_b"), F.col("sig").alias("sb"))
    n = bands * rows
    equal = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda acc, v: acc + v)
    scored = candidates.join(sa, "tag_a").join(sb, "tag_b").select(
        "tag_a", "tag_b", (equal / F.lit(float(n))).alias("jaccard_est"))
    return scored.where(F.col("jaccard_est") >= threshold)


def approx_hashtag_similarity(spark: SparkSession, tables_dir: str, min_authors: int = 20, bands: int = 170,
                              rows: int = 3, threshold: float = 0.4) -> DataFrame:
    """Pairs of hashtags (with at least ``min_authors`` authors each) whose author sets have
    an estimated Jaccard similarity of at least ``threshold``.

    With 510 hash functions the estimate's standard error is at most 0.023, and a pair with
    similarity 0.5 misses every one of 170 three-row bands with probability about 1e-10."""
    work_dir(spark)
    authors = tweet_hashtags(tweets(spark, tables_dir)).select("hashtag", "user_id").distinct()
    sizes = authors.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_authors)
    eligible = authors.join(sizes.select("hashtag"), "hashtag", "left_semi")
    sigs = minhash_signatures(eligible, "hashtag", "user_id", bands * rows).checkpoint()
    return similar_pairs(sigs, "hashtag", bands, rows, threshold)
