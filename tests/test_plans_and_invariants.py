"""Physical plan shape and invariants that hold for any input."""

from __future__ import annotations

from pyspark.sql import functions as F

from tweetlens.plans import cities as C
from tweetlens.plans import rankings as R
from tweetlens.sources.tables import tweet_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_stay_in_the_jvm_and_use_top_k(spark, sf001):
    for df in (R.top_hashtags(spark, sf001), R.top_mentions(spark, sf001), R.top_days(spark, sf001),
               C.top_cities(spark, sf001)):
        plan = _plan(df)
        assert "TakeOrderedAndProject" in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(R.top_hashtags(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = tweet_lines(spark, sf001)
    a = sorted(map(tuple, R.hashtag_counts_of_lines(lines).collect()))
    b = sorted(map(tuple, R.hashtag_counts_of_lines(lines.repartition(13, F.rand(5))).collect()))
    assert a == b


def test_city_totals_add_up(spark, sf001):
    total = C.city_totals(spark, sf001).agg(F.sum("n")).first()[0]
    nonblank = tweet_lines(spark, sf001).where(F.btrim("value", F.lit("".join(map(chr, range(33))))) != "").count()
    assert total == nonblank


def test_ranking_keys_are_unique(spark, sf001):
    for df, key in ((R.hashtag_counts(spark, sf001), "hashtag"), (R.mention_counts(spark, sf001), "handle")):
        assert df.count() == df.select(key).distinct().count()
