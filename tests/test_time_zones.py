"""Results do not move with the session time zone: timestamps are zone-free throughout."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tweetlens.plans import activity as V
from tweetlens.plans import hashtags as H
from tweetlens.plans import ingest as I
from tweetlens.plans import profiles as P

CASES = {
    "profile_as_of": (P.profile_as_of, P.PROFILE_AS_OF_SQL),
    "profile_history": (P.profile_history, P.PROFILE_HISTORY_SQL),
    "user_sessions": (V.user_sessions, V.USER_SESSIONS_SQL),
    "hourly_tweet_volume": (V.hourly_tweet_volume, V.HOURLY_TWEET_VOLUME_SQL),
    "daily_active_users": (V.daily_active_users, V.DAILY_ACTIVE_USERS_SQL),
    "arrival_lag_report": (I.arrival_lag_report, I.ARRIVAL_LAG_REPORT_SQL),
    "hashtag_daily_counts": (H.hashtag_daily_counts, H.HASHTAG_DAILY_COUNTS_SQL),
}


@pytest.fixture
def los_angeles(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_in_another_time_zone(los_angeles, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(los_angeles, sf001), sf001, sql)
