"""Live city totals: authors take their tweets along, whatever the batches and stops. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from tweetlens.streaming.live_cities import CHANGES, LiveCityTotals

NOON = dt.datetime(2009, 9, 16, 12)


def test_totals_follow_moving_authors_in_any_batches(spark, tmp_path):
    rng = random.Random(3)
    changes = [(str(rng.randint(0, 30)), 1, None) for _ in range(200)]
    changes += [(str(rng.randint(0, 40)), 0, (NOON + dt.timedelta(hours=rng.randint(0, 9)), i, rng.choice(["upsert", "upsert", "delete"]),
                                             rng.choice(["Rome, IT", "Oslo", "90001", None]))) for i in range(60)]
    rng.shuffle(changes)
    tweets, edits = defaultdict(int), {}
    for user, n, edit in changes:
        tweets[user] += n
        if edit and edit[:2] > edits.get(user, (dt.datetime.min, 0))[:2]:
            edits[user] = edit
    expected = defaultdict(lambda: [0, 0])
    for user, n in tweets.items():
        op, place = edits.get(user, (0, 0, "delete", None))[2:]
        city = {"Rome, IT": "Rome", "Oslo": "Oslo"}.get(place, "") if op == "upsert" else ""
        expected[city][0] += n
        expected[city][1] += n > 0
    live = LiveCityTotals(spark, str(tmp_path / "live"))
    bounds = [0, 1, 90, 91, 200, len(changes)]
    for batch, (a, b) in enumerate(zip(bounds, bounds[1:])):
        for _ in range(2):  # A repeated batch changes nothing.
            live.process(spark.createDataFrame(changes[a:b], CHANGES), batch)
    assert {r.city: [r.tweets, r.authors] for r in live.table().collect()} == {c: v for c, v in expected.items() if v[0]}


def test_a_batch_that_stops_is_repeated_whole(spark, tmp_path, monkeypatch):
    landed = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.mode("append").parquet(str(tmp_path / name))
    tweet = "src_file string, line_no long, landed_at timestamp_ntz, author_key string, value string"
    edit = "update_id long, user_id string, location string, op string, updated_at timestamp_ntz, received_at timestamp_ntz"
    landed([("f", i, NOON, None, v) for i, v in enumerate(["1\t5\thi\tx", " 1\t6", "2", " "])], tweet, "tweets")
    landed([(1, "1 ", "Oslo", "upsert", NOON, NOON)], edit, "edits")
    profiles = spark.createDataFrame([("1", "Rome"), ("3", "Rome")], "user_id string, location string")
    live = LiveCityTotals(spark, str(tmp_path / "live"))
    run = lambda: live.start(str(tmp_path / "tweets"), str(tmp_path / "edits"), profiles).awaitTermination()
    publish = live.releases.publish

    def stop(version, after):
        if version["batch"] == 0:
            raise RuntimeError("stopped")
        return publish(version, after)

    with monkeypatch.context() as m:
        m.setattr(live.releases, "publish", stop)
        with pytest.raises(Exception, match="stopped"):
            run()
    assert live.table().count() == 0
    run()
    assert sorted(map(tuple, live.table().collect())) == [("", 1, 1), ("Oslo", 2, 1)]
    landed([(2, "1", None, "delete", NOON + dt.timedelta(days=1), NOON)], edit, "edits")
    landed([("g", 1, NOON, None, "3\t7")], tweet, "tweets")
    run()
    assert sorted(map(tuple, live.table().collect())) == [("", 3, 2), ("Rome", 1, 1)]
