"""File sources and sinks: exact round trips on small files written by the test."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from tweetlens.plans.outputs import archive_tweets
from tweetlens.sources import sinks
from tweetlens.sources.text import read_lines, read_tweets, read_users

# Made-up tweet lines for the test, with a trailing CR, an unbalanced quote, a
# whitespace-only line, an empty line, a short line and a five-field line.
LINES = [
    "1\t100\thello #fb\t2009-09-16 00:00:00",
    "2\t101\tends with CR\r\t2009-09-16 01:00:00",
    '3\t102\t"opens a quote\t2009-09-16 02:00:00',
    " \t ",
    "",
    "4\t103",
    "5\t104\thas\ttab\t2009-09-16 03:00:00",
    "6\t\t\t",
]


def _write(folder, name, lines, compress=False):
    os.makedirs(folder, exist_ok=True)
    data = "".join(v + "\n" for v in lines).encode("utf-8")
    path = os.path.join(folder, name + (".gz" if compress else ""))
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as fh:
        fh.write(data)


def test_read_lines_keeps_every_line_and_cr(spark, tmp_path):
    folder = str(tmp_path / "tweets")
    _write(folder, "a.tsv", LINES[:4])
    _write(folder, "b.tsv", LINES[4:], compress=True)
    got = sorted(r.value for r in read_lines(spark, folder).collect())
    assert got == sorted(LINES)


def test_read_tweets_splits_by_position(spark, tmp_path):
    folder = str(tmp_path / "tweets")
    _write(folder, "a.tsv", LINES)
    got = sorted(map(tuple, read_tweets(spark, folder).collect()), key=str)
    want = []
    for v in LINES:
        if v == "":
            continue
        f = v.split("\t")
        want.append(tuple((f[i] if i < len(f) and f[i] != "" else None) for i in range(4)))
    assert got == sorted(want, key=str)
    assert ('3', '102', '"opens a quote', '2009-09-16 02:00:00') in got


def test_read_users(spark, tmp_path):
    folder = str(tmp_path / "users")
    _write(folder, "u.tsv", ["1\tLos Angeles, CA", "2\t", "3", "", " 4\t Chicago , IL\textra"])
    got = sorted(map(tuple, read_users(spark, folder).collect()), key=str)
    assert got == sorted([("1", "Los Angeles, CA"), ("2", None), ("3", None), (" 4", " Chicago , IL")], key=str)


def test_counts_tsv_round_trip_and_refuses_existing_folder(spark, tmp_path):
    counts = spark.createDataFrame([("#b", 2), ("#a", 2), ("", 5), ("x y é", 1)], "key string, n long")
    path = str(tmp_path / "out")
    sinks.write_counts_tsv(counts, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        assert fh.read() == "\t5\n#a\t2\n#b\t2\nx y é\t1\n"
    assert sorted(map(tuple, sinks.read_counts_tsv(spark, path).collect())) == sorted(map(tuple, counts.collect()))
    with pytest.raises(Exception):
        sinks.write_counts_tsv(counts, path)


def test_count_tuples(spark, tmp_path):
    counts = spark.createDataFrame([("@b", 1), ("@a", 3)], "key string, n long")
    path = str(tmp_path / "tuples")
    sinks.write_count_tuples(counts, path)
    assert [r.line for r in sinks.read_count_tuples(spark, path).collect()] == ["(@a,3)", "(@b,1)"]


def test_archive_replaces_only_touched_days(spark, tmp_path):
    t = dt.datetime
    rows = [("f1", 1, 10, "u", t(2009, 9, 16, 1)), ("f1", 2, 11, "u", t(2009, 9, 17, 1))]
    df = spark.createDataFrame(rows, "src_file string, line_no long, tweet_id long, user_id string, "
                                     "created_at timestamp_ntz")
    path = str(tmp_path / "archive")
    first = sorted(map(tuple, archive_tweets(spark, df, path).collect()))
    again = sorted(map(tuple, archive_tweets(spark, df, path).collect()))
    assert first == again and len(first) == 2
    newer = spark.createDataFrame([("f2", 1, 12, "v", t(2009, 9, 17, 5))], df.schema)
    after = sorted(map(tuple, archive_tweets(spark, newer, path).collect()))
    assert [r[0] for r in after] == ["f1", "f2"]


def test_write_tweet_ingest_tables_and_counts(spark, sf001, tmp_path):
    from tweetlens.plans.ingest import (ingest_tweet_lines, quarantine_tweet_lines, write_profile_ingest,
                                        write_tweet_ingest, ingest_profiles)
    from tweetlens.sources.tables import PROFILE_DUMP, TWEET_FEED, load

    out = str(tmp_path / "ingest")
    counts = write_tweet_ingest(spark, load(spark, sf001, TWEET_FEED, "src_file", "line_no", "landed_at", "value"), out)
    tweets = spark.read.parquet(f"{out}/tweets")
    bad = spark.read.parquet(f"{out}/quarantine")
    assert counts["parsed"] == tweets.count() == ingest_tweet_lines(spark, sf001).count()
    assert counts["quarantined"] == bad.count() == quarantine_tweet_lines(spark, sf001).count()
    assert counts["read"] == counts["parsed"] + counts["quarantined"]
    pcounts = write_profile_ingest(spark, load(spark, sf001, PROFILE_DUMP, "src_file", "line_no", "value"),
                                   str(tmp_path / "profiles"))
    assert spark.read.parquet(str(tmp_path / "profiles" / "profiles")).count() == ingest_profiles(spark, sf001).count()
    assert pcounts["read"] >= pcounts["usable"]


def test_quoted_tsv_option(spark, tmp_path):
    folder = str(tmp_path / "quoted")
    _write(folder, "q.tsv", ['1\t100\t"a\tb"\t2009-09-16 00:00:00', "2\t101\tplain\t2009-09-16 01:00:00"])
    got = sorted(map(tuple, read_tweets(spark, folder, quote='"').collect()))
    assert got == [("1", "100", "a\tb", "2009-09-16 00:00:00"), ("2", "101", "plain", "2009-09-16 01:00:00")]
