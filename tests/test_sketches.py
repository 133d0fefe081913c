"""Sketch jobs checked against exact answers and their stated error bounds."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pytest

from tests.oracle import duckdb_rows
from pyspark.sql import functions as F

from tweetlens.plans import hashtags as H
from tweetlens.plans import sketches as K
from tweetlens.plans.activity import approx_user_activity_quantiles
from tweetlens.plans.ingest import DEDUPE_TWEETS_SQL
from tweetlens.plans.rankings import HASHTAG_COUNTS_SQL


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_heavy_hitters_within_bounds(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    eps = 0.001
    exact = dict(duckdb_rows(tables_dir, HASHTAG_COUNTS_SQL)[1])
    total = sum(exact.values())
    got = {r.hashtag: r.n_est for r in K.approx_top_hashtags(spark, tables_dir, eps).collect()}
    for tag, n in exact.items():
        if n >= 2 * eps * total:
            assert tag in got
    for tag, est in got.items():
        n = exact[tag]
        assert n >= eps * total
        assert n <= est <= n + eps * total


def test_heavy_hitters_with_tiny_capacity(spark):
    rows = [("#a",)] * 500 + [("#b",)] * 300 + [(f"#x{i}",) for i in range(400)]
    df = spark.createDataFrame(rows, "hashtag string").repartition(3)
    eps = 0.1
    got = {r.hashtag: r.n_est for r in K.heavy_hitters(df, eps).collect()}
    total = len(rows)
    assert set(got) == {"#a", "#b"}
    assert 500 <= got["#a"] <= 500 + eps * total and 300 <= got["#b"] <= 300 + eps * total


def test_approx_distinct_users_within_bounds(spark, sf001):
    exact = {h: u for h, u, _, _ in duckdb_rows(sf001, H.DISTINCT_USERS_PER_HASHTAG_SQL)[1]}
    got = {r.hashtag: r.users_est for r in H.approx_distinct_users_per_hashtag(spark, sf001).collect()}
    assert set(got) == set(exact)
    for tag, users in exact.items():
        bound = 0.05 * users if users >= 1000 else 50
        assert abs(got[tag] - users) <= bound


def test_activity_quantiles_within_rank_error(spark, sf001):
    counts = sorted(n for _, n in duckdb_rows(sf001, f"SELECT user_id, count(*) FROM ({DEDUPE_TWEETS_SQL}) GROUP BY 1")[1])
    m = len(counts)
    for r in approx_user_activity_quantiles(spark, sf001).collect():
        lo = sum(1 for c in counts if c < r.value)
        hi = sum(1 for c in counts if c <= r.value)
        target = r.q * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m


def test_hashtag_similarity_within_bounds(spark, sf001):
    _, rows = duckdb_rows(sf001, f"SELECT tweet_id, user_id, text FROM ({DEDUPE_TWEETS_SQL})")
    import re

    tag = re.compile(r"(?<![^ \t\n\r\f])#(?:[A-Za-z_][A-Za-z0-9_]*)?(?![^ \t\n\r\f])")
    sets = defaultdict(set)
    for _, user, text in rows:
        for t in tag.findall(text):
            sets[t].add(user)
    big = {t: s for t, s in sets.items() if len(s) >= 20}
    truth = {}
    for a, b in combinations(sorted(big), 2):
        truth[(a, b)] = len(big[a] & big[b]) / len(big[a] | big[b])
    got = {(r.tag_a, r.tag_b): r.jaccard_est for r in K.approx_hashtag_similarity(spark, sf001).collect()}
    for pair, j in truth.items():
        if j >= 0.5:
            assert pair in got
    for pair, est in got.items():
        assert truth[pair] >= 0.3
        assert abs(est - truth[pair]) <= 0.1


def test_similarity_finds_planted_pairs(spark):
    # Made-up author sets: #a and #b share 30 of 40 authors, #c is unrelated.
    rows = ([("#a", f"u{i}") for i in range(35)] + [("#b", f"u{i}") for i in range(5, 40)]
            + [("#c", f"v{i}") for i in range(30)])
    df = spark.createDataFrame(rows, "hashtag string, user_id string")
    sigs = K.minhash_signatures(df, "hashtag", "user_id", 510)
    got = {(r.tag_a, r.tag_b): r.jaccard_est for r in K.similar_pairs(sigs, "hashtag", 170, 3, 0.4).collect()}
    assert set(got) == {("#a", "#b")}
    assert abs(got[("#a", "#b")] - 30 / 40) <= 0.1


def test_sample_is_repeatable_and_real(spark, sf001):
    from tweetlens.plans.activity import sample_tweets_by_day

    a = sorted(map(tuple, sample_tweets_by_day(spark, sf001).collect()))
    b = sorted(map(tuple, sample_tweets_by_day(spark, sf001).collect()))
    assert a == b and a
    real = {(t, u, text) for t, u, text in duckdb_rows(sf001, f"SELECT tweet_id, user_id, text FROM ({DEDUPE_TWEETS_SQL})")[1]}
    assert all((t, u, text) in real for t, u, _, text in a)


def test_signatures_are_minimums_of_seeded_hashes(spark):
    df = spark.createDataFrame([(f"#{i % 7}", f"u{i}") for i in range(3000)] + [("#0", None), (None, "u1")], "hashtag string, user_id string")
    plain = df.groupBy("hashtag").agg(*[F.min(F.xxhash64("user_id", F.lit(i))).alias(f"h{i}") for i in range(5)])
    found = K.minhash_signatures(df, "hashtag", "user_id", 5)
    assert {r[0]: list(r[1:]) for r in plain.collect()} == {r.hashtag: r.sig for r in found.collect()}
