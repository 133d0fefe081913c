"""From raw documents to shuffled training shards.

Each stage takes the documents that the one before it kept. Stages are written as Parquet and
read again, so a failed run loses one stage at most and no stage computes another one twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.llm import decontamination, languages, mixing, sharding, simhash
from tweetlens.session import fresh_dir
from tweetlens.sources.tables import load

N_SHARDS = 8


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: those without any letter. Where ``lang`` is null, fill in the language found.

    Languages are learned from the documents that name theirs. If none does, documents with letters stay as they are."""
    model = languages.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # An exploded column is computed once, however often it is used.
    found = docs.withColumn("found", F.explode(F.array(languages.identify(model, F.col("text"))["lang"])))
    return (found.where(F.col("found") != languages.UNKNOWN)
            .select(*(F.coalesce("lang", "found").alias("lang") if c == "lang" else c for c in docs.columns)))


def near_deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies. Texts without words are copies of each other."""
    return simhash.one_per_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    return decontamination.without_contaminated(docs, load(spark, sf_dir, "benchmark", "item_id", "text"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares: all documents stay, and those of small sources come more than once.

    The order is left to the next stage, which shuffles the corpus."""
    return mixing.mixed(docs).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the corpus into shards of equal row counts."""
    return sharding.shuffled_shards(docs, N_SHARDS)


STAGES = [
    ("language ID", identified),
    ("near-duplicate removal", near_deduplicated),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the shards."""
    docs, folder = load(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
