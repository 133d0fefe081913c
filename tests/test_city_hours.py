"""Tweets per city and hour of day, on made-up rows and by the laws that hold for any tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tweetlens.plans import city_hours


def test_hours_of_made_up_tweets(spark):
    tweets = spark.createDataFrame([(u, dt.datetime(2009, 9, d, h, 59)) for u, d, h in
                                    [("a", 1, 0), ("a", 2, 0), ("b", 1, 0), ("b", 1, 23), ("c", 1, 5), ("nowhere", 1, 5)]],
                                   "user_id string, created_at timestamp_ntz")
    homes = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2), ("silent", 3)], "user_id string, place_id long")
    places = spark.createDataFrame([(1, "Portland", "OR"), (2, "Portland", "ME"), (3, "Reno", "NV")], "place_id long, name string, region string")
    found = {(r.region, r.hour): (r.tweets, r.authors, r.share) for r in city_hours.hour_profile(tweets, homes, places).collect()}
    assert len(found) == 48
    assert {k: v for k, v in found.items() if v[0]} == {("OR", 0): (3, 2, 0.75), ("OR", 23): (1, 1, 0.25), ("ME", 5): (1, 1, 1.0)}
