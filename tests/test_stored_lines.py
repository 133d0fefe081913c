"""Erasing users from stored tables and repairing rejected lines: reference SQL, repeated and interrupted runs."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same_rows
from tweetlens.plans import stored_lines
from tweetlens.session import fresh_dir
from tweetlens.sources.releases import Releases

NOON = dt.datetime(2009, 9, 18, 12)
# Made-up lines: two authors, a text with tabs (landed twice), one with a bad date, and a line that isn't a tweet.
VALUES = ["1\t10\thi\t2009-09-18 10:00:00", "2\t20\tyo\t2009-09-18 10:00:00", " 1\t11\ta\t\tb\t2009-09-18T10:00:00",
          "2\t20\tc\td\t2009-09-18 10:00:00", "2\t21\tc\td\t2009-09-31 10:00:00", "loose words"]


@pytest.fixture
def stored(spark):
    feed = spark.createDataFrame([("f", i, NOON, v) for i, v in enumerate([*VALUES, VALUES[2]])] + [("f", 0, NOON, VALUES[0])],
                                 "src_file string, line_no long, landed_at timestamp, value string")
    profiles = spark.createDataFrame([("p", 0, " 1 \tHere"), ("p", 1, "2"), ("p", 2, "")], "src_file string, line_no long, value string")
    tables = stored_lines.StoredLines(spark, fresh_dir(spark, "test"))
    tables.fill(feed, profiles)
    return tables


def edits(spark, *rows):
    return spark.createDataFrame([(i, u, op, NOON + dt.timedelta(hours=h)) for i, u, op, h in rows],
                                 "update_id long, user_id string, op string, updated_at timestamp")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_match_reference_sql(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(stored_lines.erase_deleted_users(spark, folder), folder, stored_lines.ERASE_DELETED_USERS_SQL)
    assert_same_rows(stored_lines.repair_tweet_lines(spark, folder), folder, stored_lines.REPAIR_TWEET_LINES_SQL, allow_empty=True)


def test_erased_once_and_for_all(spark, stored):
    gone = edits(spark, (1, "1", "delete", 2), (2, " 1", "upsert", 1), (3, "2", "delete", 0), (4, "2", "upsert", 0), (5, "9", "delete", 0))
    before = stored.releases.current()
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in stored.erase(gone).collect()) == [("1", 1, 2, 1), ("9", 0, 0, 0)]
    assert {r.user_id for r in stored.table("tweets").collect()} == {"2"}
    assert stored.table("quarantine").count() == 3 and stored.table("profile_lines").count() == 2
    assert set(before["profile_lines"]) & set(stored.releases.current()["profile_lines"])  # files without erased users stay
    assert sorted(tuple(r)[2:] for r in stored.erase(gone).collect()) == [(0, 0, 0)] * 2 and stored.releases.number() == 2


def test_a_stopped_repair_can_be_repeated(spark, stored, monkeypatch):
    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(Releases, "publish", stop)
        with pytest.raises(OSError):
            stored.repair()
    assert stored.table("tweets").count() == 2 and stored.table("quarantine").count() == 5
    found = sorted((r.line_no, r.tweet_id, r.text, r.is_new) for r in stored.repair().collect())
    assert found == [(2, 11, "a\t\tb", True), (3, 20, "c\td", False), (6, 11, "a\t\tb", True)]
    assert stored.table("tweets").count() == 5 and stored.table("quarantine").count() == 2
    assert stored.repair().count() == 0 and stored.table("tweets").count() == 5
