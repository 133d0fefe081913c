"""The home-city model, its predictions and hashtag topics: properties that must hold."""

from __future__ import annotations

from datetime import datetime
from math import log
from tweetlens.plans import topics as P
from tweetlens.plans.hashtags import tweet_hashtags
from tweetlens.plans.ingest import DEDUPE_TWEETS_SQL, tweets


def test_topics_partition_all_hashtags(spark, sf001):
    out = P.hashtag_topic_clusters(spark, sf001).collect()
    assert out and len({r.hashtag for r in out}) == len(out)
    by_topic = {}
    for r in out:
        by_topic.setdefault(r.topic, []).append(r)
    for topic, members in by_topic.items():
        assert topic == min(m.hashtag for m in members)
        assert all(m.topic_size == len(members) for m in members)
    usage = tweet_hashtags(tweets(spark, sf001)).groupBy("hashtag").count().collect()
    assert {r.hashtag: r.tweets for r in out} == {r.hashtag: r["count"] for r in usage}
    assert 1 in {r.tweets for r in out}
