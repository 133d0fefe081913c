"""Bucketed sequence operators against a brute-force computation on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tweetlens.operators.sequences import count_in_following_window, sessionize

T0 = dt.datetime(2009, 9, 18, 0, 0, 0)


def _rows():
    rng = random.Random(7)
    rows = []
    tid = 0
    for user in ("a", "b", "hot"):
        n = 400 if user == "hot" else 40
        for _ in range(n):
            tid += 1
            rows.append((user, tid, T0 + dt.timedelta(seconds=rng.randrange(0, 6 * 3600))))
    # Odd rows: equal timestamps, a gap of exactly 30 minutes, events on bucket edges.
    rows += [("c", 9001, T0), ("c", 9002, T0), ("c", 9003, T0 + dt.timedelta(minutes=30)),
             ("c", 9004, T0 + dt.timedelta(minutes=60, microseconds=1)),
             ("c", 9005, T0 + dt.timedelta(hours=1, microseconds=-1)),
             ("d", 9006, T0 + dt.timedelta(hours=3))]
    return rows


def _brute_sessions(rows, gap):
    out = {}
    by_user = {}
    for u, t, ts in rows:
        by_user.setdefault(u, []).append((ts, t))
    for u, evs in by_user.items():
        evs.sort()
        no, prev = 0, None
        for ts, t in evs:
            if prev is None or ts - prev > gap:
                no += 1
            out[t] = no
            prev = ts
    return out


def _brute_window(rows, width):
    out = {}
    for u, t, ts in rows:
        out[t] = sum(1 for u2, _, ts2 in rows if u2 == u and ts <= ts2 < ts + width)
    return out


def test_sessionize_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id string, tweet_id long, created_at timestamp_ntz")
    got = {r.tweet_id: r.session_no for r in sessionize(
        df, "user_id", "created_at", "tweet_id", 30 * 60 * 1_000_000, bucket_micros=20 * 60 * 1_000_000).collect()}
    assert got == _brute_sessions(rows, dt.timedelta(minutes=30))


def test_following_window_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id string, tweet_id long, created_at timestamp_ntz")
    out = count_in_following_window(df, "user_id", "created_at", 3_600_000_000, "w")
    got = {r.tweet_id: r.w for r in out.select("tweet_id", "w").collect()}
    assert got == _brute_window(rows, dt.timedelta(hours=1))


def test_sessionize_is_independent_of_partitioning(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "user_id string, tweet_id long, created_at timestamp_ntz")
    a = sessionize(df, "user_id", "created_at", "tweet_id", 30 * 60 * 1_000_000)
    b = sessionize(df.repartition(7, F.rand(3)), "user_id", "created_at", "tweet_id", 30 * 60 * 1_000_000)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
