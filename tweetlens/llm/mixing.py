"""Mixing of sources to target weights, by proportionate fair scheduling.

The corpus is dealt out block by block. The j-th block of a source has a release time and a
deadline that follow from the source's weight and keep the block near its even place in the mix.
Filling every slot with the released block of the earliest deadline meets all deadlines, so at
any point of the mix each source is less than one block away from its exact share.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from heapq import heappop, heappush
from math import ceil, floor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.sources.tables import load

#: Blocks grow so that the corpus has no more than about so many, which bounds the schedule.
MOST_BLOCKS = 1 << 17


def tempered(sizes: Mapping[str | None, int], least: int = 1, power: float = 0.8) -> dict[str | None, float]:
    """Weights that grow with a source's size to a power below one, which lifts small sources.

    Sources smaller than ``least`` count as that large: they can't be dealt out in smaller portions."""
    return {source: max(size, least) ** power for source, size in sizes.items()}


def shares(weights: Mapping[str | None, float]) -> dict[str | None, Fraction]:
    """Each source's exact share of the mix."""
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    exact = {s: Fraction(w) for s, w in weights.items()}
    total = sum(exact.values())
    return {s: w / total for s, w in exact.items()}


def schedule(share: Mapping[str | None, Fraction], slots: int) -> dict[str | None, list[int]]:
    """The slots of each source in a mix of ``slots`` blocks.

    Block j is released when the source's exact share reaches j blocks, and due before it reaches j + 1."""
    taken: dict[str | None, list[int]] = {s: [] for s in share}
    sources = list(share)
    waiting, released = [(0, n) for n in range(len(sources))], []
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            n = heappop(waiting)[1]
            heappush(released, (ceil((len(taken[sources[n]]) + 1) / share[sources[n]]), n))
        n = heappop(released)[1]
        taken[sources[n]].append(slot)
        heappush(waiting, (floor(len(taken[sources[n]]) / share[sources[n]]), n))
    return taken


def mixed(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_bytes: int = 1 << 20,
          seed: int = 42) -> DataFrame:
    """All rows and columns of ``docs`` plus ``slot``, the row's block in the mix, and ``epoch``.

    Every document is used. The mix ends when the source that lasts longest has been read
    once; sources that run out before start again, and ``epoch`` tells a row's uses apart. By
    default weights follow :func:`tempered`. Given weights may belong to any number of sources; the
    smaller the least of them, the longer the mix. A source missing from ``weights`` raises an error;
    null is a source of its own, and null texts count as empty. Input columns named ``slot`` or
    ``epoch`` are replaced.

    A block holds about ``block_bytes`` of text, and more in a corpus of over :data:`MOST_BLOCKS`
    blocks. Documents are dealt to their source's blocks by a seeded hash, so a source of any size is
    spread over as many tasks as its rows are. Only the schedule is joined, one row for each block."""
    spark, kept = docs.sparkSession, [c for c in docs.columns if c not in ("slot", "epoch")]
    found = docs.groupBy("source").agg(F.sum(F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in sorted(found, key=lambda r: (r["source"] is not None, r["source"]))}
    block_bytes = max(block_bytes, sum(sizes.values()) // MOST_BLOCKS)
    blocks = {s: -(-size // block_bytes) for s, size in sizes.items()}
    share = shares(tempered(sizes, block_bytes) if weights is None else {s: weights[s] for s in sizes})
    plan = schedule(share, max((ceil(blocks[s] / share[s]) for s in sizes), default=0))

    table = spark.createDataFrame([(s, blocks[s], b, plan[s][b::blocks[s]]) for s in plan for b in range(blocks[s])],
                                  "of string, blocks long, block long, slots array<int>")
    counts = F.broadcast(table.where("block = 0").select(F.col("of").alias("counted"), "blocks"))
    return (docs.select(F.struct(*kept).alias("row"), F.xxhash64(F.lit(seed), F.struct(*kept)).alias("hash"))
            .join(counts, F.col("row.source").eqNullSafe(F.col("counted")))
            .select("row", F.pmod("hash", "blocks").alias("nth"))
            .join(F.broadcast(table), F.col("row.source").eqNullSafe(F.col("of")) & (F.col("nth") == F.col("block")))
            .select("row.*", F.posexplode("slots").alias("epoch", "slot"))
            .select(*kept, "slot", "epoch"))


def write_mix(mix: DataFrame, path: str) -> None:
    """Write the mix as Parquet files that hold it in order, from the first file to the last."""
    mix.repartitionByRange("slot").sortWithinPartitions("slot").write.parquet(path)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their place in a mix of their sources, small sources lifted."""
    docs = load(spark, tables_dir, "documents", "doc_id", "source", "text")
    return mixed(docs).drop("text")
