"""Passages that repeat themselves over and over, found while a text is read word by word.

A run is a stretch of words that goes on with one period: "buy now buy now buy now buy now".
Every square (a passage and its immediate repetition) of a period from ``m`` to ``2 m - 1``
words, ``m`` a power of two, that is part of a long run is caught by blocks of ``m`` words.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and repeats its period at least so many times. Four times are
#: what the catchers need to see two neighbouring blocks come again.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Words read at once, over one or more texts; a longer text is read alone.
BLOCK = 1 << 18


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair, from which equal pairs can be told."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class Catchers:
    """Finds the runs of a growing sequence of words with periods under ``2 ** levels``.

    On level k, each completed block of ``m = 2 ** k`` words is a catcher. It waits for the same
    words to come again ``m`` to ``2 m - 1`` words later, so each appended word ends one suffix of
    ``m`` words that is compared, by hash, with one block. Two neighbouring blocks caught at one
    distance p make a square of period p, and squares that follow each other merge into a run."""

    def __init__(self, levels: int) -> None:
        self.hashes = [np.empty(0, np.uint64) for _ in range(levels + 1)]
        self.caught = [np.empty(0, bool) for _ in range(levels)]

    def append(self, words: np.ndarray) -> None:
        """Go on by any number of words, given as numbers; the same words give the same runs in any portions."""
        new = _mixed(words.astype(np.uint64), np.uint64(1))
        for k, caught in enumerate(self.caught):
            m, before = 1 << k, len(self.hashes[k])
            self.hashes[k] = hashes = np.concatenate([self.hashes[k], new])
            at = np.arange(before, len(hashes))
            block = np.maximum((at >> k) - 1, 0) << k
            self.caught[k] = np.concatenate([caught, (hashes[block] == new) & (at >= m)])
            first = len(self.hashes[k + 1])
            new = _mixed(hashes[first:max(first, len(hashes) - m)], hashes[first + m:])

    def runs(self) -> np.ndarray:
        """``start, length, period`` of all runs so far, one row each, by start and then period."""
        found = [self._runs_of_level(k) for k in range(len(self.caught))]
        start, length, period = np.concatenate([np.empty((0, 3), np.int64), *found]).T
        order = np.lexsort((period, length, start))  # a multiple of a run's period finds the same stretch again
        start, length, period = start[order], length[order], period[order]
        new = np.ones(len(order), bool)
        new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
        runs = np.stack([start, length, period], 1)[new]
        return runs[np.lexsort((runs[:, 2], runs[:, 0]))]

    def _runs_of_level(self, k: int) -> np.ndarray:
        m, hits = 1 << k, np.flatnonzero(self.caught[k])
        rows = (len(self.caught[k]) >> k) + 2
        keys = np.sort((hits & (m - 1)) * rows + (hits >> k))
        ends = np.flatnonzero(np.diff(keys, append=-1) != 1)
        starts = np.r_[0, ends[:-1] + 1] if len(ends) else ends
        squares = ends > starts
        first, last = keys[starts[squares]], keys[ends[squares]]
        period = m + first // rows
        left, right = (first % rows - 1) << k, (last % rows) << k
        for j in range(k - 1, -1, -1):
            left -= self._same(j, left - (1 << j), period) << j
            right += self._same(j, right, period) << j
        length = right + period - left
        long = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
        return np.stack([left, length, period], 1)[long]

    def _same(self, j: int, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """1 where the ``2 ** j`` words at a place come again one period later, else 0."""
        hashes = self.hashes[j]
        inside = (at >= 0) & (at + period < len(hashes))
        return (inside & (hashes[np.where(inside, at, 0)] == hashes[np.where(inside, at + period, 0)])).astype(np.int64)


def _in_blocks(texts: Iterable[bytes | None]) -> Iterable[list[list[bytes]]]:
    block, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if block and size + len(words) > BLOCK:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words) + 1
    if block:
        yield block


def repetitions(texts: Iterable[bytes | None]) -> Iterable[tuple[np.ndarray, bytes]]:
    """The runs of each UTF-8 text, and its words without the repetitions, joined by single spaces.

    Words are runs of anything but ASCII white space. Of a run, the words of the first period stay."""
    for block in _in_blocks(texts):
        # Each text ends in a number that is no word and comes once, so no run crosses it.
        words = [w for n, text in enumerate(block) for w in (*text, n)]
        seen: dict[bytes | int, int] = {}
        catchers = Catchers((max(map(len, block)) // LEAST_TIMES).bit_length())
        catchers.append(np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words)))
        runs = catchers.runs()
        at = np.cumsum([0, *(len(text) + 1 for text in block)])
        bounds = np.searchsorted(runs[:, 0], at)
        for text, offset, a, b in zip(block, at, bounds, bounds[1:]):
            if a == b:
                yield runs[:0], b" ".join(text)
                continue
            own = runs[a:b] - (offset, 0, 0)
            dropped = np.zeros(len(text) + 1, np.int64)
            np.add.at(dropped, own[:, 0] + own[:, 2], 1)
            np.add.at(dropped, own[:, 0] + own[:, 1], -1)
            yield own, b" ".join(text[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0))


def repeated(text: Column) -> Column:
    """A struct of ``runs``, an array of ``(start, length, period)`` in words, and ``collapsed``, the text without them.

    Null and blank texts have no runs and collapse to an empty text."""
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()], rest)
                for runs, rest in repetitions(texts)]
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    found = F.pandas_udf(find, "runs array<struct<start: long, length: long, period: long>>, collapsed binary")(
        text.cast("binary"))
    return found


def collapsed(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` freed of words that only repeat the passage before them.

    Texts without runs stay as they are, white space and null included."""
    found = docs.withColumn("text", F.struct("text", repeated(F.col("text")).alias("found")))
    return found.withColumn("text", F.when(F.size("text.found.runs") > 0, F.col("text.found.collapsed").cast("string"))
                            .otherwise(F.col("text.text")))


def repetition_report(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``, on its runs and on what is left without them:
    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256``.

    ``start``, ``length`` and ``period`` are those of the run that repeats most often (ties: the
    first, then the one of the shorter period) and null without runs. Repeated rows stay repeated,
    and columns other than ``doc_id`` and ``text`` are ignored."""
    # Quotients of whole numbers below 2^26 are equal as doubles only if they are equal.
    ranked = F.transform("found.runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"),
                                                          r["period"].alias("period"), r["length"].alias("length")))
    lines = F.transform("found.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (docs.select("doc_id", repeated(F.col("text")).alias("found"))
            .select("doc_id", F.size("found.runs").cast("long").alias("n_runs"), F.get(F.array_sort(ranked), 0).alias("top"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("found.collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                    F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
