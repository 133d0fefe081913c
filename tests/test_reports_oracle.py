"""Hashtag and activity reports against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tweetlens.plans import activity as V
from tweetlens.plans import hashtags as H

CASES = {
    "hashtag_daily_counts": (H.hashtag_daily_counts, H.HASHTAG_DAILY_COUNTS_SQL),
    "top_hashtags_per_day": (H.top_hashtags_per_day, H.TOP_HASHTAGS_PER_DAY_SQL),
    "trending_hashtags": (H.trending_hashtags, H.TRENDING_HASHTAGS_SQL),
    "hashtag_cooccurrence": (H.hashtag_cooccurrence, H.HASHTAG_COOCCURRENCE_SQL),
    "distinct_users_per_hashtag": (H.distinct_users_per_hashtag, H.DISTINCT_USERS_PER_HASHTAG_SQL),
    "hashtag_first_seen": (H.hashtag_first_seen, H.HASHTAG_FIRST_SEEN_SQL),
    "new_hashtags_per_day": (H.new_hashtags_per_day, H.NEW_HASHTAGS_PER_DAY_SQL),
    "city_top_hashtags": (H.city_top_hashtags, H.CITY_TOP_HASHTAGS_SQL),
    "hourly_tweet_volume": (V.hourly_tweet_volume, V.HOURLY_TWEET_VOLUME_SQL),
    "retweet_share_by_day": (V.retweet_share_by_day, V.RETWEET_SHARE_BY_DAY_SQL),
    "tweet_length_histogram": (V.tweet_length_histogram, V.TWEET_LENGTH_HISTOGRAM_SQL),
    "daily_active_users": (V.daily_active_users, V.DAILY_ACTIVE_USERS_SQL),
    "user_retention_cohorts": (V.user_retention_cohorts, V.USER_RETENTION_COHORTS_SQL),
    "user_activity_summary": (V.user_activity_summary, V.USER_ACTIVITY_SUMMARY_SQL),
    "user_sessions": (V.user_sessions, V.USER_SESSIONS_SQL),
    "top_active_users_per_city": (V.top_active_users_per_city, V.TOP_ACTIVE_USERS_PER_CITY_SQL),
    "city_daily_counts": (V.city_daily_counts, V.CITY_DAILY_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    job, sql = CASES[name]
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_bursty_authors_at_scale(spark):
    """Nobody reaches twenty tweets an hour in the smaller tables, so compare at sf0.1."""
    from tests.conftest import data_root

    tables_dir = f"{data_root()}/sf0.1"
    assert_same_rows(V.bursty_authors(spark, tables_dir), tables_dir, V.BURSTY_AUTHORS_SQL)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_bursty_authors_at_a_lower_threshold(spark, request, tables):
    """Twenty tweets an hour is rare in the small tables; five exercises the same rule."""
    tables_dir = request.getfixturevalue(tables)
    sql = V.BURSTY_AUTHORS_SQL.replace("HAVING max(w) >= 20", "HAVING max(w) >= 5")
    assert sql != V.BURSTY_AUTHORS_SQL
    assert_same_rows(V.bursty_authors(spark, tables_dir, threshold=5), tables_dir, sql)
