"""Exact, ordered results on a small hand-traced set of odd tweet and profile lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tweetlens.operators import lines as L
from tweetlens.operators.relational import top_k_distinct_counts
from tweetlens.plans import cities as C
from tweetlens.plans import rankings as R

# Made-up tweet and profile lines for the test; "\t" separates fields.
TWEETS = [
    "1\t100\tgood #fb #fb #FF #ff\t2009-09-16 00:00:00",
    "1\t101\tRT @Alice: news #fb #1st #end. #\t2009-09-20 23:59:59",
    "1\t102\t@bob hi @Bob @bob @bob\t2009-09-21 00:00:00",
    "2\t103\tRT (@al-ice) see @a-b me@x.org\t2009-09-15 23:59:59",
    "2\t104\tRT@carol via @dave #café #_x\t2009-09-18 12:00:00",
    "3\t105\tRTFM @erin:hello #FF\t2009-09-18 13:00:00",
    "3\t106\trt @alice @- @http://x\t2009-13-45 00:00:00",
    "4\t107\thas\ttab #fb\t2009-09-18 14:00:00",
    "5\t108\tzip user\t2009-09-18T15:00:00",
    "9\t109\tno profile\t2009-09-18 16:00:00",
    "RT @alice wrapped line #FF",
    "",
    " \t ",
    "7\t110\ttwo profiles\t2009-09-17 09:00:00",
]

USERS = [
    "1\tLos Angeles, CA",
    "2\tWest Los Angeles",
    "3\t Chicago , IL",
    "4\tlos angeles",
    "5\t90210",
    "6\tBoston, MA",
    "7\tLos Angeles",
    "7\tLos Angeles, California",
    "8",
]


@pytest.fixture(scope="module")
def tweets(spark):
    return spark.createDataFrame([(v,) for v in TWEETS], "value string")


@pytest.fixture(scope="module")
def users(spark):
    return spark.createDataFrame([(v,) for v in USERS], "value string")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_hashtags(tweets):
    assert rows(R.top_hashtags_of_lines(tweets)) == [("#fb", 4), ("#FF", 3), ("#", 1), ("#_x", 1), ("#ff", 1)]


def test_hashtag_count_levels(tweets):
    levels = top_k_distinct_counts(R.hashtag_counts_of_lines(tweets), "hashtag", 10)
    assert rows(levels) == [("#ff", 1), ("#FF", 3), ("#fb", 4)]


def test_days(tweets):
    assert rows(R.top_days_of_lines(tweets)) == [
        ("2009-09-18", 3), ("2009-09-15", 1), ("2009-09-16", 1), ("2009-09-17", 1), ("2009-09-20", 1),
        ("2009-09-21", 1), ("2009-13-45", 1)]


def test_cities(tweets, users):
    assert rows(C.top_cities_of_lines(tweets, users)) == [
        ("Los Angeles", 4), ("", 3), ("Chicago", 2), ("West Los Angeles", 2), ("los angeles", 1), ("Boston", 0)]


def test_city_totals_add_up_to_nonblank_lines(tweets, users):
    total = sum(n for _, n in rows(C.city_totals_of_lines(tweets, users)))
    assert total == sum(1 for v in TWEETS if v.strip(" \t"))


def test_mentions_deduplicate_before_lowercasing(tweets):
    assert rows(R.top_mentions_of_lines(tweets)) == [
        ("@alice", 3), ("@bob", 2), ("@", 1), ("@ab", 1), ("@dave", 1), ("@erin", 1), ("@http", 1)]


def test_retweets_normalize_before_matching(tweets):
    assert rows(R.top_retweeted_users_of_lines(tweets)) == [("@alice", 3), ("@dave", 1), ("@erinhello", 1)]


def test_line_operators(spark, tweets):
    assert rows(L.drop_blank_lines(tweets).select("value")) == [(v,) for v in TWEETS if v.strip(" \t")]
    fields = L.split_fields(tweets, ["user_id", "tweet_id", "text", "created_at"])
    assert fields.count() == 11
    assert rows(L.filter_prefix(L.explode_fields(tweets), "field").where("field = 'RTFM @erin:hello #FF'"))
    days = L.filter_date_range(fields, "created_at", "2009-09-18", "2009-09-18")
    assert sorted(r.tweet_id for r in days.collect()) == ["104", "105", "108", "109"]
    assert rows(L.filter_matches(L.explode_tokens(tweets, "value"), "token", "#[A-Za-z]+").distinct().orderBy("token")) \
        == [("#FF",), ("#fb",), ("#ff",)]
    cities = spark.createDataFrame([("90210",), ("Boston",)], "city string")
    assert rows(L.blank_numeric_cities(cities)) == [("",), ("Boston",)]
    trimmed = L.trim_columns(spark.createDataFrame([("\x00 a \t", "b ")], "x string, y string"), ["x"])
    assert rows(trimmed) == [("a", "b ")]
    assert rows(L.normalize_text(spark.createDataFrame([(" @A-b:",)], "h string"), "h")) == [("@ab",)]
    assert rows(L.extract_first_mention(spark.createDataFrame([("rt@carol via @dave",)], "f string"), "f")) \
        == [("@dave",)]
    assert rows(L.project_columns(fields, {"tweet_id": "id"}).limit(1)) == [("100",)]


def test_cities_without_unknown(tweets, users):
    got = rows(C.top_cities_of_lines(tweets, users, keep_unknown=False))
    assert [c for c, _ in got] == ["Los Angeles", "Chicago", "West Los Angeles", "los angeles", "Boston"]
