"""The daily summary after one run per landing day equals one built from the whole feed at once."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from tweetlens.plans.daily import DAILY_SUMMARY_SQL, DailySummary
from tweetlens.plans.ingest import FEED_COLUMNS
from tweetlens.sources.tables import load


def test_runs_in_any_order_equal_a_full_build(spark, tiny, tmp_path):
    feed = load(spark, tiny, "tweet_feed", *FEED_COLUMNS)
    days = sorted(r[0] for r in feed.select(F.col("landed_at").cast("date")).distinct().collect())
    random.Random(1).shuffle(days)
    summary = DailySummary(spark, str(tmp_path / "daily"))
    for n, day in enumerate(days):
        touched = summary.add_day(feed, day)
        assert touched and len(touched) < 12
        if n % 9 == 0:
            version = summary.releases.number()
            assert summary.add_day(feed, day) == [] and summary.releases.number() == version
    assert_same_rows(summary.table(), tiny, DAILY_SUMMARY_SQL)


def test_a_run_that_stops_leaves_the_finished_version(spark, tiny, tmp_path, monkeypatch):
    feed = load(spark, tiny, "tweet_feed", *FEED_COLUMNS)
    first, second = [r[0] for r in feed.select(F.col("landed_at").cast("date").alias("d")).distinct().orderBy("d").limit(2).collect()]
    summary = DailySummary(spark, str(tmp_path / "daily"))
    summary.add_day(feed, first)
    before = sorted(map(tuple, summary.table().collect()))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(summary.releases, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            summary.add_day(feed, second)
    assert sorted(map(tuple, summary.table().collect())) == before
    assert summary.add_day(feed, second) and sorted(map(tuple, summary.table().collect())) != before


def test_late_tweets_are_added_to_their_day(spark, tmp_path):
    # Made-up lines: one tweet of the 17th lands a day late, then an earlier copy of it turns up under another day.
    at = dt.datetime(2009, 9, 17, 10)
    rows = [("b", 1, at, "1\t1\thello\t2009-09-17 09:00:00"), ("c", 1, at + dt.timedelta(days=1), "2\t2\tlate\t2009-09-17 09:30:00"),
            ("a", 1, at - dt.timedelta(days=1), "2\t2\tlate\t2009-09-16 09:00:00")]
    feed = spark.createDataFrame(rows, "src_file string, line_no long, landed_at timestamp_ntz, value string")
    summary = DailySummary(spark, str(tmp_path / "daily"))
    summary.add_day(feed, dt.date(2009, 9, 17))
    (first,) = summary.releases.current()["2009-09-17"]["tweets"]
    assert summary.add_day(feed, dt.date(2009, 9, 18)) == ["2009-09-17"]
    assert summary.releases.current()["2009-09-17"]["tweets"][0] == first and summary.table().first().tweets == 2
    assert summary.add_day(feed, dt.date(2009, 9, 16)) == ["2009-09-16", "2009-09-17"]
    assert sorted((r.day.day, r.tweets) for r in summary.table().collect()) == [(16, 1), (17, 1)]
