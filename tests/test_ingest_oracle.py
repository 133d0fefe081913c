"""Ingest jobs against their reference SQL, on regular and on deliberately odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tweetlens.plans import ingest as I

CASES = {
    "ingest_tweet_lines": (I.ingest_tweet_lines, I.INGEST_TWEET_LINES_SQL),
    "quarantine_tweet_lines": (I.quarantine_tweet_lines, I.QUARANTINE_TWEET_LINES_SQL),
    "dedupe_tweets": (I.dedupe_tweets, I.DEDUPE_TWEETS_SQL),
    "feed_quality_report": (I.feed_quality_report, I.FEED_QUALITY_REPORT_SQL),
    "arrival_lag_report": (I.arrival_lag_report, I.ARRIVAL_LAG_REPORT_SQL),
    "ingest_profiles": (I.ingest_profiles, I.INGEST_PROFILES_SQL),
    "profile_quality_report": (I.profile_quality_report, I.PROFILE_QUALITY_REPORT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    job, sql = CASES[name]
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
