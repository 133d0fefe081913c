"""Benchmark decontamination: find test passages inside training documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.sources.tables import load

#: Words per window; a shorter benchmark item is one window of all its words.
WINDOW_WORDS = 13
#: What stands between words: anything in ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents are scanned in blocks of so many words, so a very long text never expands at once.
BLOCK_WORDS = 4096
#: Window text broadcast to the executors at once. A larger benchmark is looked up in several passes.
BROADCAST_BYTES = 64_000_000


def words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; null has none."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BETWEEN), "")


def _windows(words_: Column, n: int) -> Column:
    """All runs of ``n`` words, one for each word that starts one, as space-joined strings."""
    run = rf"(?=((?:[^ ]++ ){{{n - 1}}}[^ ]++))[^ ]++ ?"
    return F.regexp_extract_all(F.array_join(words_, " "), F.lit(run), F.lit(1))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``window, n, items``: each distinct window, its word count and the sorted items that hold it."""
    whole = F.array(F.array_join("w", " "))
    return (benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("w"))
            .where(F.size("w") > 0)
            .select("item", F.least(F.size("w"), F.lit(WINDOW_WORDS)).alias("n"), F.explode(
                F.when(F.size("w") < WINDOW_WORDS, whole).otherwise(_windows(F.col("w"), WINDOW_WORDS))).alias("window"))
            .groupBy("window", "n").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _near_seeds(blocks: DataFrame, table: DataFrame, n: int) -> DataFrame:
    """``doc_id, first, w``: the stretches of the blocks that may hold one of the windows in ``table``.

    Neighbouring windows of ``n`` words, about ``n / 2`` of them, have about ``n / 2`` words in common.
    A hash of these, their seed, stands for all of them: only where a benchmark window has the same
    words somewhere are the single windows looked up."""
    shared = (n + 1) // 2
    step = n - shared + 1
    seeds = (table.select(F.split("window", " ").alias("w"))
             .select(F.explode(F.array(*(F.xxhash64(F.slice("w", i + 1, shared)) for i in range(step)))).alias("seed")).distinct())

    def stretch(group: Column) -> Column:
        at = group * step
        first = F.greatest(at - step + 1, F.lit(0))
        return F.struct((F.col("block") * BLOCK_WORDS + first).alias("first"), F.slice("w", first + 1, at + n - first).alias("w"),
                        F.xxhash64(F.slice("w", at + 1, F.lit(shared))).alias("seed"))

    groups = F.sequence(F.lit(0), F.ceil((F.size("w") - n) / step).cast("int"))
    return (blocks.where(F.size("w") >= n).select("doc_id", F.inline(F.transform(groups, stretch)))
            .join(F.broadcast(seeds), "seed", "left_semi").select("doc_id", "first", "w"))


def _occurrences(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``doc_id, start, n, items`` for every place where a document holds a benchmark window."""
    size = windows.agg(F.sum(F.octet_length("window") + F.octet_length(F.array_join("items", " ")) + 64),
                       F.sort_array(F.collect_set("n"))).first()
    passes = -(-(size[0] or 0) // BROADCAST_BYTES) or 1
    blocks = (docs.select("doc_id", F.explode(F.array(words(F.col("text")))).alias("w")).where(F.size("w") > 0)
              .select("doc_id", F.posexplode(
                  F.transform(F.sequence(F.lit(0), F.floor((F.size("w") - 1) / BLOCK_WORDS).cast("int")),
                              lambda b: F.slice("w", b * BLOCK_WORDS + 1, BLOCK_WORDS + WINDOW_WORDS - 1)))
                      .alias("block", "w")))
    found = None
    for n in size[1] or [WINDOW_WORDS]:
        for part in range(passes):
            table = windows.where((F.col("n") == n) & (F.pmod(F.xxhash64("window"), F.lit(passes)) == part))
            hits = (_near_seeds(blocks, table, n)
                    .select("doc_id", "first", F.posexplode(_windows(F.col("w"), n)).alias("at", "window"))
                    .join(F.broadcast(table), "window")
                    .select("doc_id", (F.col("first") + F.col("at")).alias("start"), "n", "items"))
            found = hits if found is None else found.union(hits)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document comes from the benchmark, one row per row of ``docs``:
    ``doc_id, n_words, n_hit, n_items, items, spans, contaminated``.

    A word is hit if it lies in any occurrence of a benchmark window; ``spans`` lists the
    occurrences as ``(start, n)`` in words. ``items`` are the ids of the items found, as sorted
    strings. A document is contaminated when at least a twentieth of its words are hit. Null
    and empty texts have no words and are clean, and so is everything when the benchmark is
    empty. Rows that repeat a ``doc_id`` share their hits. Other columns are ignored.

    The windows go to every executor as a hash table, in passes of bounded size; joining on
    the window's text verifies each hash hit. Only hits are shuffled."""
    spans = F.sort_array(F.collect_set(F.struct("start", "n")))
    hits = (_occurrences(docs, benchmark_windows(benchmark)).groupBy("doc_id")
            .agg(spans.alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    none = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end"))

    def cover(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["start"] + span["n"])
        return F.struct((seen["hit"] + end - F.greatest(seen["end"], F.least(span["start"], end))).alias("hit"),
                        end.alias("end"))

    counted = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce(F.aggregate("spans", none, cover)["hit"], F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (counted.join(hits, "doc_id", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    items.alias("items"), "spans")
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, columns unchanged, without the contaminated documents."""
    bad = contamination(docs, benchmark).where("contaminated").select("doc_id")
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain passages of the benchmark, how much of them, and from which items."""
    found = contamination(load(spark, tables_dir, "documents", "doc_id", "text"),
                          load(spark, tables_dir, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
