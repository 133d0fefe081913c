"""Near-duplicate documents by SimHash, found with anchor points of a covering code.

The anchors are the codewords of a perfect code of 64 bits, made of four perfect codes side
by side. Every fingerprint lies within the code's covering radius of an anchor. Two
fingerprints that differ in a few bits have a point halfway between them, so both lie within
the covering radius plus half the threshold of that point's anchor: it is enough to send each
fingerprint to the anchors it can reach that way and to compare those that meet at one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.operators.components import connected
from tweetlens.session import work_dir
from tweetlens.sources.tables import load

#: Length, generator polynomial and covering radius of the cyclic codes that make up the 64
#: bits: two Golay codes, a Hamming code and a repetition code.
CODES = ((23, 0b110001110101, 3), (23, 0b110001110101, 3), (15, 0b10011, 1), (3, 0b111, 1))
#: Shingles counted at once, which bounds the memory that a very long text takes.
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed number; a text without words gives 0.

    Words are runs of anything but ASCII white space, with A-Z in lower case."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words)] if len(words) < shingle_words else \
        list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(shingles), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles[i:i + BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(shingles), bitorder="little").view("<i8")[0])


def _remainder(word: int, generator: int) -> int:
    while word.bit_length() >= generator.bit_length():
        word ^= generator << (word.bit_length() - generator.bit_length())
    return word


@cache
def _decoder(length: int, generator: int, radius: int) -> tuple[int, np.ndarray, np.ndarray]:
    """A code's number of check bits, the remainder of each high part, the error of each remainder."""
    check = generator.bit_length() - 1
    high = np.array([_remainder(h << check, generator) for h in range(1 << (length - check))], np.uint64)
    error = np.zeros(1 << check, np.uint64)
    for bits in masks(radius, length):
        error[_remainder(int(bits), generator)] = bits
    return check, high, error


@cache
def masks(bits: int, length: int = 64) -> np.ndarray:
    """All words of ``length`` bits that have at most ``bits`` bits set."""
    return np.array([sum(1 << i for i in chosen) for n in range(bits + 1)
                     for chosen in combinations(range(length), n)], np.uint64)


def nearest_anchor(points: np.ndarray) -> np.ndarray:
    """The one anchor within the covering radius of each 64-bit point."""
    anchors, at = points.copy(), 0
    for length, generator, radius in CODES:
        check, high, error = _decoder(length, generator, radius)
        part = (points >> np.uint64(at)) & np.uint64((1 << length) - 1)
        anchors ^= error[(part & np.uint64((1 << check) - 1)) ^ high[part >> np.uint64(check)]] << np.uint64(at)
        at += length
    return anchors


def _sent_to_anchors(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    steps = masks((max_bits + 1) // 2)
    for batch in batches:
        for i in range(0, len(batch), max(1, BLOCK * 4 // len(steps))):
            part = batch.iloc[i:i + max(1, BLOCK * 4 // len(steps))]
            points = part["fingerprint"].to_numpy().view(np.uint64)
            anchors = np.sort(nearest_anchor(points[:, None] ^ steps), axis=1)
            new = np.ones(anchors.shape, bool)
            new[:, 1:] = anchors[:, 1:] != anchors[:, :-1]
            row = np.nonzero(new)[0]
            yield pd.DataFrame({"anchor": anchors[new].view(np.int64), "fingerprint": part["fingerprint"].to_numpy()[row],
                                "id": part["id"].to_numpy()[row]})


def _stars(points: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join what is connected among the points of one anchor, one per point at most.

    A point is compared with all points not reached yet or, where they are very many, its
    possible neighbours are looked up among them."""
    order = np.argsort(points)
    points, ids = points[order], ids[order]
    near = masks(max_bits)
    while len(points) > 1:
        root, todo, points, ids = ids[0], [points[0]], points[1:], ids[1:]
        while todo and len(points):
            point = todo.pop()
            if len(points) < 100 * len(near):
                hit = np.bitwise_count(points ^ point) <= max_bits
            else:
                found = np.searchsorted(points, point ^ near).clip(max=len(points) - 1)
                hit = np.zeros(len(points), bool)
                hit[found[points[found] == point ^ near]] = True
            if hit.any():
                yield from ((root, x) for x in ids[hit])
                todo.extend(points[hit])
                points, ids = points[~hit], ids[~hit]


def _compared(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links between fingerprints that share an anchor; the rows come sorted by anchor."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch])
        anchors = rows["anchor"].to_numpy()
        last = np.searchsorted(anchors, anchors[-1]) if len(anchors) else 0
        yield _links(rows.iloc[:last], max_bits)
        rest = rows.iloc[last:]
    if rest is not None:
        yield _links(rest, max_bits)


def _links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    anchors, points, ids = rows["anchor"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64), rows["id"].to_numpy()
    bounds = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1], True]) if len(rows) else np.zeros(1, int)
    several = np.flatnonzero(np.diff(bounds) > 1)
    found = [x for i in several for x in _stars(points[bounds[i]:bounds[i + 1]], ids[bounds[i]:bounds[i + 1]], max_bits)]
    return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Fingerprints link when they differ in at most ``max_bits`` bits, and ``component_id`` is
    the smallest ``doc_id`` reachable over links. Null, empty and blank texts have fingerprint
    zero and link like any other; a text shorter than a shingle is one shingle. Repeated rows
    stay repeated, and columns other than ``doc_id`` and ``text`` are ignored. A row without ``doc_id`` names
    no group: it belongs to that of its fingerprint, or to none.

    Equal fingerprints are merged before anything else, so a group of copies counts once. At
    an anchor the points are joined by stars, never by all their pairs."""
    work_dir(docs.sparkSession)
    fingerprint = F.pandas_udf(lambda texts: texts.map(lambda t: simhash(t, shingle_words)).astype("int64"), "long")
    marked = docs.select("doc_id", fingerprint(F.coalesce("text", F.lit("")).cast("binary")).alias("fingerprint")).checkpoint()
    points = marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    links = (points.mapInPandas(lambda b: _sent_to_anchors(b, max_bits), "anchor long, fingerprint long, id long")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInPandas(lambda b: _compared(b, max_bits), "src long, dst long"))
    groups = (points.join(connected(links), F.col("id") == F.col("node"), "left")
              .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return (marked.join(groups, "fingerprint", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that every document belongs to."""
    return near_duplicates(load(spark, tables_dir, "documents", "doc_id", "text"))


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, columns unchanged, of the smallest ``doc_id`` in each group of near-copies.

    Rows without ``doc_id`` stay."""
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)
