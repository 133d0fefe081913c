"""Search results against scores computed tweet by tweet."""

from __future__ import annotations

from collections import Counter
from math import log

from tests.oracle import duckdb_rows
from tests.test_graph_words import brute_words
from tweetlens.plans.ingest import DEDUPE_TWEETS_SQL
from tweetlens.plans.search import QUERIES, build_index, search, search_tweets


def brute_search(rows, query, k):
    counts = {tid: Counter(brute_words(text or "")) for tid, text in rows}
    mean = sum(sum(c.values()) for c in counts.values()) / len(rows)
    df = Counter(w for c in counts.values() for w in c)
    scores = {}
    for tid, c in counts.items():
        hits = [w for w in set(brute_words(query)) if w in c]
        if hits:
            scores[tid] = round(sum(log(1 + (len(rows) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * c[w]
                                    / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w in hits), 6)
    return [(query, i, t, s) for i, (t, s) in enumerate(sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k], 1)]


def test_search_matches_brute_force(spark, sf001):
    _, rows = duckdb_rows(sf001, f"SELECT tweet_id, text FROM ({DEDUPE_TWEETS_SQL})")
    found = sorted(map(tuple, search_tweets(spark, sf001).collect()))
    expected = sorted(r for q in QUERIES for r in brute_search(rows, q, 10))
    assert len(found) == len(expected) > 10
    for got, want in zip(found, expected):
        assert got[:3] == want[:3] and abs(got[3] - want[3]) < 2e-6


def test_index_of_odd_tweets(spark, tmp_path):
    # Made-up tweets: equal scores, a repeated word, a null and an empty text.
    tw = spark.createDataFrame([(5, "red red"), (3, "Red car"), (2, "red CAR"), (7, None), (8, ""), (9, "@red #red")], "tweet_id long, text string")
    folder = str(tmp_path / "index")
    build_index(spark, tw, folder)
    rows = [tuple(r) for r in tw.collect()]
    for query in ("red", "RED red car", "blue", "", "#red"):
        assert sorted(map(tuple, search(spark, folder, [query, query], 2).collect())) == brute_search(rows, query, 2)
    build_index(spark, tw.limit(0), folder)
    assert search(spark, folder, ["red"]).count() == 0


def test_search_reads_only_the_parts_of_its_words(spark, sf001, tmp_path):
    tw = spark.createDataFrame([(i, f"word{i} common") for i in range(500)], "tweet_id long, text string")
    build_index(spark, tw, str(tmp_path / "index"))
    plan = search(spark, str(tmp_path / "index"), ["word7"])._jdf.queryExecution().toString()
    assert "PartitionFilters: [part" in plan and "PushedFilters: [In(word" in plan or "EqualTo(word" in plan
