"""Token counts of texts under a byte-level BPE tokenizer, mostly without running it.

Most words of a text are whole entries of the vocabulary. Such a word is one token, but only
if the merges really lead to that entry, so every entry is first encoded by the tokenizer
itself. Words among the proven entries are then counted with a set lookup, and the tokenizer
merges only the rest.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tweetlens.sources.tables import load

#: How byte-level BPE cuts a text into words before merging.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that ``regex`` and the tokenizer may class differently, as their Unicode versions
#: differ. Outside of these, both cut alike: Latin, Greek and Cyrillic, punctuation, kana, Han, Hangul.
DISPUTED = regex.compile(r"[^\x00-ԯ -⁠ぁ-ゖァ-ヺ一-龥가-힣]")


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings of the vocabulary that the tokenizer encodes as that one token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    strings = tokenizer.decode_batch([[i] for i in ids])
    return frozenset(s for i, s, e in zip(ids, strings, tokenizer.encode_batch(strings, add_special_tokens=False))
                     if e.ids == [i])


def counter(definition: str, whole: frozenset[str]) -> Callable[[str | None], int]:
    """A function that counts a text's tokens as the tokenizer of that JSON definition would."""
    tokenizer = Tokenizer.from_str(definition)
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    special_token = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    @lru_cache(1 << 18)
    def merged(word: str) -> int:
        return len(tokenizer.encode(word, add_special_tokens=False).ids)

    def count(text: str | None) -> int:
        if not text:
            return 0
        if DISPUTED.search(text):
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        parts = special_token.split(text)
        n = len(parts) - 1
        for part in parts:
            words = PRE_TOKEN.findall(part)
            rest = [w for w in words if w not in whole]
            n += len(words) - len(rest) + sum(map(merged, rest))
        return n

    return count


def token_counts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", max_tokens: int = 1024) -> DataFrame:
    """All rows of ``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than
    ``max_tokens``), which replace columns of the same names. Null counts as empty, and an
    empty text has no tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a byte-level BPE without normalizer or
    prefix space. Only the driver reads it: executors get its content. No begin or end tokens
    are counted, and a special token's string inside a text counts as that token."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    parsed = json.loads(definition)
    pre = parsed["pre_tokenizer"] or {}
    if (parsed["normalizer"], pre.get("type"), pre.get("add_prefix_space"), pre.get("use_regex")) != (None, "ByteLevel", False, True) \
            or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in parsed["added_tokens"]):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")
    shipped = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = counter(*shipped.value)
        for texts in batches:
            yield texts.map(count, na_action=None).astype("int64")

    counts.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    text = F.coalesce(text_col, F.lit(""))
    return (docs.withColumns({"n_bytes": F.octet_length(text).cast("long"),
                              "n_tokens": F.pandas_udf(counts, "long")(text)})
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, by the tokenizer ``byte_bpe_50k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names."""
    docs = load(spark, tables_dir, "documents", "doc_id", "text")
    return token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("text")
