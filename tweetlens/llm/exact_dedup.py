"""Exact deduplication: group texts by a 128-bit hash and keep the smallest id of each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.sources.tables import load

#: Runs of ASCII white space, but for a single space, which is what they are replaced with.
WHITE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def one_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space turned into one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = F.md5) -> DataFrame:
    """The group of equal texts that each row belongs to, one row per input row:
    ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are the same after :func:`one_spaced`; null, empty and
    all-blank texts follow the same rule (null equals empty, not a blank). The row with the
    smallest id stays; rows that repeat an id share its fate. Other columns are ignored.

    Grouping by ``(digest, text)`` compares the bytes of texts whose hashes are equal, so a
    collision of ``digest`` never merges two texts. Copies merge before the shuffle: each task
    sends one row per distinct text, however many copies there are. The rows then look up their
    group by hash alone, without their texts."""
    text = one_spaced(F.col(text_col))
    groups = (docs.select(F.col(id_col).alias("id"), text.alias("text"))
              .groupBy(digest(F.col("text")).alias("hash"), "text")
              .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = docs.select(F.col(id_col).alias("id"), digest(text).alias("hash"), F.sha2(text, 256).alias("text_sha256"))
    return (members.join(groups, ["hash", "text_sha256"])
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another one exactly, and which copy of each text stays."""
    return exact_groups(load(spark, tables_dir, "documents", "doc_id", "text"))


EXACT_DUPLICATES_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, sha256(t) AS text_sha256
FROM t WINDOW w AS (PARTITION BY t)
"""
