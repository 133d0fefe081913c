"""Each stage of the corpus pipeline, and a whole run, on small made-up documents."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tweetlens.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"


def text(i):
    return " ".join(f"{w}{i * 31 % 97}" for w in ("river", "stone", "lamp", "green", "walk", "under", "seven", "cloud")) + f" end{i}"


@pytest.fixture(scope="module")
def folder(spark):
    """Twenty different texts, a copy of the first, a benchmark passage, one without letters, an empty and a null one."""
    texts = [text(i) for i in range(20)] + [text(0), PASSAGE.upper(), "12 !", "", None]
    rows = [(i, t, "en" if i % 2 else None, "big" if i % 5 else None, i) for i, t in enumerate(texts)]
    path = fresh_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b", PASSAGE), ("c", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return sorted(r.doc_id for r in df.collect())


def test_stages(spark, docs, folder):
    found = pipeline.identified(spark, docs, folder)
    assert ids(found) == list(range(22)) and found.where("lang = 'en'").count() == 22 and found.columns == docs.columns
    assert ids(pipeline.near_deduplicated(spark, docs, folder)) == [*range(20), 21, 22, 23]
    assert ids(pipeline.decontaminated(spark, docs, folder)) == [i for i in range(25) if i != 21]
    assert set(ids(pipeline.mixed(spark, docs, folder))) == set(range(25))
    assert ids(pipeline.sharded(spark, docs.union(docs), folder)) == sorted([*range(25)] * 2)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_an_empty_table(spark, docs, folder, name, stage):
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_documents_without_language_labels_stay(spark, docs, folder):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert ids(pipeline.identified(spark, unlabelled, folder)) == list(range(22))


def test_whole_run(spark, folder):
    assert set(ids(pipeline.run(spark, folder))) == set(range(20))
