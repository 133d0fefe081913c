"""Language identification that labels the spans of mixed-language texts.

A word is scored under every language by its letters, taken three at a time. The script of
its first letter narrows the languages that it may belong to. Viterbi then finds the most
likely language of each word in its text, where each change of language costs a penalty.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.sources.tables import load

#: First code points of the ranges that tell scripts apart: Latin, Greek, Cyrillic, Armenian,
#: Hebrew, Arabic, Indic and other Asian alphabets, Georgian, Hangul jamo, further alphabets,
#: Latin and Greek additions, symbols, kana, Han, Hangul, presentation forms.
SCRIPTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x2000, 0x3040,
                    0x3100, 0xAC00, 0xD7B0])
#: Three-letter groups are hashed to so many features.
FEATURES = 1 << 16
#: Characters scored at once, which bounds the memory that a batch of texts takes.
BLOCK = 1 << 20
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if unicodedata.category(c)[0] == "L":
            table[i] = ord(low) if len(low := c.lower()) == 1 else i
    return table


def _features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions of a text's letters, the letters, and the feature around each of them."""
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    at = np.flatnonzero(codes)
    codes = np.pad(codes, 1)
    mixed = (codes[at] * np.uint32(0x9E3779B1)) ^ (codes[at + 1] * np.uint32(0x85EBCA77)) ^ (codes[at + 2] * np.uint32(0xC2B2AE3D))
    return at, codes[at + 1], (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    """Learned log-likelihoods by feature and language, and which scripts each language uses."""

    languages: list[str]
    scores: np.ndarray
    scripts: np.ndarray
    penalty: float

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First letter position, letter count and score by language of each word."""
        at, letters, features = _features(text)
        if not len(at):
            return at, at, np.zeros((0, len(self.languages)), np.float32)
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        scores = np.add.reduceat(self.scores[features], first, axis=0)
        allowed = self.scripts[np.searchsorted(SCRIPTS, letters[first], "right") - 1]
        return at[first], np.diff(first, append=len(at)), np.where(allowed, scores, scores - 1e4)

    def label(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang``, ``score`` and ``spans`` of each text."""
        rows, block, size = [], [], 0
        for text in texts:
            block.append(text or "")
            size += len(block[-1])
            if size > BLOCK:
                rows += self._labelled(block)
                block, size = [], 0
        return pd.DataFrame(rows + self._labelled(block), columns=["lang", "score", "spans"])

    def _labelled(self, texts: list[str]) -> list[tuple[str, float, list[tuple[str, int, int]]]]:
        at, n, scores = self.words("\n".join(texts))
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        starts = np.searchsorted(at, offsets)
        path = _viterbi(scores, starts, self.penalty)
        rows = []
        for offset, a, b in zip(offsets, starts, starts[1:]):
            if a == b:
                rows.append((UNKNOWN, 0.0, []))
                continue
            langs, first, letters = path[a:b], at[a:b] - offset, n[a:b]
            share = np.bincount(langs, letters, len(self.languages)) / letters.sum()
            change = np.flatnonzero(np.diff(langs, prepend=-1))
            ends = np.r_[change[1:], b - a] - 1
            rows.append((self.languages[share.argmax()], float(share.max()),
                         [(self.languages[langs[i]], int(first[i]), int(first[j] + letters[j])) for i, j in zip(change, ends)]))
        return rows


def _viterbi(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word, for all texts side by side; text i has the words from
    ``starts[i]`` up to ``starts[i + 1]``."""
    counts = np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    first, counts = starts[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts[0] if len(counts) else 0), "left")
    total = np.zeros((len(counts), scores.shape[1]), np.float64)
    came_from = np.empty(scores.shape, np.int16)
    same = np.arange(scores.shape[1])
    for step, k in enumerate(active):
        now, word = total[:k], first[:k] + step
        best = now.argmax(1)
        switched = now[np.arange(k), best][:, None] - penalty
        came_from[word] = np.where(now >= switched, same, best[:, None])
        total[:k] = np.maximum(now, switched) + scores[word]
    path = np.empty(len(scores), np.int64)
    lang = total.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        word = first[:active[step]] + step
        path[word] = lang[:active[step]]
        lang[:active[step]] = came_from[word, lang[:active[step]]]
    return path


def train(labelled: DataFrame, texts_per_language: int = 2000, penalty: float = 12.0, seed: int = 42) -> LanguageModel:
    """Learn languages from the columns ``text`` and ``lang``; rows without either are ignored.

    About ``texts_per_language`` texts of each language, chosen at random, are read whole. The
    driver gets their feature counts, whose size depends on neither the texts nor their number."""
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    sample = labelled.sampleBy("lang", {k: min(1.0, texts_per_language / n) for k, n in sizes.items()}, seed)

    def count(batches):
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for text in texts:
                    _, letters, features = _features(text)
                    scripts = np.searchsorted(SCRIPTS, letters, "right") - 1
                    values, n = np.unique(np.r_[features, FEATURES + scripts], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "feature": values.astype("int32"), "n": n})

    counted = (sample.mapInPandas(count, "lang string, feature int, n long")
               .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    counts = np.zeros((FEATURES + len(SCRIPTS), len(languages)))
    counts[counted["feature"], counted["lang"].map(languages.index)] = counted["n"]
    grams, scripts = counts[:FEATURES], counts[FEATURES:]
    logs = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * FEATURES))
    used = scripts > 0.01 * scripts.sum(0)
    return LanguageModel(languages, (logs - logs.mean(1, keepdims=True)).astype(np.float32) if languages else logs,
                         used | ~used.any(1, keepdims=True), penalty)


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` and ``spans`` for a text column.

    ``lang`` holds most of the text's letters and ``score`` is its share of them. ``spans`` lists
    ``(lang, start, end)`` in characters. A text that is null or has no letter is ``und`` with score
    0 and no spans, and so is every text when nothing was learned."""
    def labels(texts: pd.Series) -> pd.DataFrame:
        if not model.languages:
            return pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "spans": [[] for _ in texts]})
        return model.label(list(texts))

    return F.pandas_udf(labels, "lang string, score double, spans array<struct<lang: string, start: int, end: int>>")(text)


def held_out(doc_id: Column) -> Column:
    """A fixed third of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from the documents not held out."""
    docs = load(spark, tables_dir, "documents", "doc_id", "text", "lang")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
