"""The as-of join against a search of all versions for each event. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random


from tweetlens.operators.asof import as_of

DAY = dt.datetime(2009, 9, 1)


def test_as_of_matches_a_search_of_all_versions(spark):
    rng = random.Random(1)
    time = lambda: rng.choice([None, DAY + dt.timedelta(hours=6 * rng.randint(-8, 40))])
    versions = [(rng.choice(["a", "b", "c", None]), time(), n, rng.choice(["x", None])) for n in range(60)]
    events = [(n, rng.choice(["a", "b", "c", "d", None]), time()) for n in range(400)] * 2
    order = lambda v: (v[1] is not None, v[1] or DAY, v[2])

    def match(user, at):
        fit = [v for v in versions if v[0] == user is not None and (v[1] is None or (at is not None and v[1] <= at))]
        return max(fit, key=order)[2] if fit else None

    found = as_of(spark.createDataFrame(events, "id long, user string, at timestamp_ntz"),
                  spark.createDataFrame(versions, "user string, since timestamp_ntz, no long, place string"), "user", "at", "since", ["no"])
    assert sorted((r.id, r.version and r.version.no) for r in found.collect()) == sorted(((n, match(u, at)) for n, u, at in events))


def test_as_of_without_versions_or_events(spark):
    events = spark.createDataFrame([(1, "a", DAY)], "id long, user string, at timestamp_ntz")
    versions = spark.createDataFrame([("a", DAY, 1)], "user string, since timestamp_ntz, no long")
    assert [tuple(r)[-1] for r in as_of(events, versions.limit(0), "user", "at", "since", ["no"]).collect()] == [None]
    assert as_of(events.limit(0), versions, "user", "at", "since", ["no"]).count() == 0
