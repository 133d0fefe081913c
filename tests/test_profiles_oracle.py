"""Profile edit jobs against their reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same_rows
from tweetlens.plans import profiles as P

CASES = {
    "upsert_profile_updates": (P.upsert_profile_updates, P.UPSERT_PROFILE_UPDATES_SQL),
    "profile_history": (P.profile_history, P.PROFILE_HISTORY_SQL),
    "profile_as_of": (P.profile_as_of, P.PROFILE_AS_OF_SQL),
    "tweets_with_home_at_time": (P.tweets_with_home_at_time, P.TWEETS_WITH_HOME_AT_TIME_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, tables):
    job, sql = CASES[name]
    tables_dir = request.getfixturevalue(tables)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
