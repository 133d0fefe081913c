"""Hashtag reports over deduplicated tweets: per day, trends, pairs, reach and first use.

Hashtags are found in the text field by the ranking's rule (whole tokens, case kept). Each
report first reduces occurrences to one row per (tweet, hashtag) with an occurrence count,
so later aggregates count distinct tweets with a plain ``count`` instead of a distinct one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.operators.relational import top_k_per_group
from tweetlens.plans import sqltext as S
from tweetlens.plans.ingest import DEDUPE_TWEETS_SQL, INGEST_PROFILES_SQL, ingest_profiles, tweets


def tweet_hashtags(tw: DataFrame) -> DataFrame:
    """One row per (tweet, hashtag): ``tweet_id, user_id, created_at, hashtag, occurrences``."""
    found = (tw.where(F.col("text").contains("#"))
             .select("tweet_id", "user_id", "created_at", F.explode(T.hashtags_in(F.col("text"))).alias("hashtag")))
    return found.groupBy("tweet_id", "user_id", "created_at", "hashtag").agg(F.count(F.lit(1)).alias("occurrences"))


def hashtag_daily_counts_of_tweets(tw: DataFrame) -> DataFrame:
    per_tweet = tweet_hashtags(tw)
    return (per_tweet.groupBy(F.col("created_at").cast("date").alias("day"), "hashtag")
            .agg(F.sum("occurrences").cast("bigint").alias("n"), F.count(F.lit(1)).alias("tweets")))


def hashtag_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct tweets per (tweet day, hashtag)."""
    return hashtag_daily_counts_of_tweets(tweets(spark, tables_dir))


def top_hashtags_per_day(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most used hashtags of each day, ranked 1..k."""
    daily = hashtag_daily_counts(spark, tables_dir)
    ranked = top_k_per_group(daily, "day", [F.col("n").desc(), F.col("hashtag").asc()], k)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "hashtag", "n")


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10, min_n: int = 5) -> DataFrame:
    """Per day, the ``k`` hashtags (used at least ``min_n`` times) whose use grew most
    against the previous day: growth = (n + 1) / (prev + 1)."""
    daily = hashtag_daily_counts(spark, tables_dir).select("day", "hashtag", "n")
    previous = daily.select(F.date_add("day", 1).alias("day"), "hashtag", F.col("n").alias("prev"))
    rows = (daily.where(F.col("n") >= min_n)
            .join(previous, ["day", "hashtag"], "left")
            .withColumn("prev", F.coalesce("prev", F.lit(0)).cast("bigint"))
            .withColumn("growth", ((F.col("n") + 1) / (F.col("prev") + 1)).cast("double")))
    ranked = top_k_per_group(rows, "day", [F.col("growth").desc(), F.col("n").desc(), F.col("hashtag").asc()], k)
    return ranked.select("day", "hashtag", "n", "prev", "growth", F.col("rank").cast("int").alias("rank"))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str, min_tweets: int = 2) -> DataFrame:
    """Unordered pairs of different hashtags used together in at least ``min_tweets`` tweets.

    Pairs come from each tweet's own sorted set of hashtags, so a tweet yields at most
    (t choose 2) pairs for its t distinct tags; the pair counts are partially aggregated."""
    tags = (tweets(spark, tables_dir).where(F.col("text").contains("#"))
            .select(F.array_sort(F.array_distinct(T.hashtags_in(F.col("text")))).alias("s"))
            .where(F.size("s") >= 2))
    pairs = tags.select(F.explode(F.expr(
        "flatten(transform(sequence(1, size(s) - 1), i -> "
        "transform(slice(s, i + 1, size(s) - i), b -> named_struct('a', s[i - 1], 'b', b))))")).alias("p"))
    counted = pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("tweets"))
    return counted.where(F.col("tweets") >= min_tweets)


def distinct_users_per_hashtag_of_tweets(tw: DataFrame) -> DataFrame:
    per_tweet = tweet_hashtags(tw)
    return per_tweet.groupBy("hashtag").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("tweets"),
        F.sum("occurrences").cast("bigint").alias("n"))


def distinct_users_per_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct authors, distinct tweets and occurrences per hashtag."""
    return distinct_users_per_hashtag_of_tweets(tweets(spark, tables_dir))


def approx_distinct_users_per_hashtag(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per hashtag with a HyperLogLog++ sketch per hashtag.

    With ``rsd=0.01`` the sketch has 2^14 registers; the estimate stays well within 5% for
    large counts and is near exact for small ones, and memory per hashtag is fixed."""
    per_tweet = tweet_hashtags(tweets(spark, tables_dir))
    return per_tweet.groupBy("hashtag").agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_est"))


def hashtag_first_seen_of_tweets(tw: DataFrame) -> DataFrame:
    per_tweet = tweet_hashtags(tw)
    first = F.min(F.struct("created_at", "tweet_id", "user_id"))
    return per_tweet.groupBy("hashtag").agg(
        first.alias("f"), F.max("created_at").alias("last_at"),
        F.countDistinct(F.col("created_at").cast("date")).alias("days")).select(
        "hashtag", F.col("f.created_at").alias("first_at"), F.col("f.tweet_id").alias("first_tweet_id"),
        F.col("f.user_id").alias("first_user_id"), "last_at", "days")


def hashtag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When, in which tweet and by whom each hashtag was first used; its last use and days."""
    return hashtag_first_seen_of_tweets(tweets(spark, tables_dir))


def new_hashtags_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, how many hashtags were first used that day, and the most used of them."""
    tw = tweets(spark, tables_dir)
    per_tweet = tweet_hashtags(tw)
    per_tag = per_tweet.groupBy("hashtag").agg(
        F.min("created_at").cast("date").alias("day"), F.sum("occurrences").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("hashtag")))
    return (per_tag.groupBy("day").agg(F.count(F.lit(1)).alias("new_tags"), best.alias("b"))
            .select("day", "new_tags", F.col("b.hashtag").alias("top_new")))


def city_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` hashtags most used by each city's authors.

    Hashtag use is counted per (author, hashtag) before the join to the profile table, so
    an author with a huge share of tweets adds one row per hashtag to the join."""
    per_user = (tweet_hashtags(tweets(spark, tables_dir))
                .groupBy("user_id", "hashtag").agg(F.sum("occurrences").alias("n")))
    cities = ingest_profiles(spark, tables_dir).where(F.col("city").isNotNull()).select("user_id", "city")
    per_city = (per_user.join(cities, "user_id").groupBy("city", "hashtag")
                .agg(F.sum("n").cast("bigint").alias("n")))
    ranked = top_k_per_group(per_city, "city", [F.col("n").desc(), F.col("hashtag").asc()], k)
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "hashtag", "n")


# ------------------------------------------------ result stated in SQL (DuckDB)

_TWEET_TAGS = f"""
SELECT tweet_id, user_id, created_at, hashtag, count(*) AS occurrences
FROM (SELECT tweet_id, user_id, created_at, unnest({S.hashtag_list('text')}) AS hashtag FROM ({DEDUPE_TWEETS_SQL}))
GROUP BY ALL
"""

HASHTAG_DAILY_COUNTS_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, hashtag, sum(occurrences)::BIGINT AS n, count(*)::BIGINT AS tweets
FROM ({_TWEET_TAGS}) GROUP BY 1, 2
"""

TOP_HASHTAGS_PER_DAY_SQL = f"""
SELECT day, rank::INTEGER AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag) AS rank
  FROM ({HASHTAG_DAILY_COUNTS_SQL}))
WHERE rank <= 5
"""

TRENDING_HASHTAGS_SQL = f"""
WITH d AS (SELECT day, hashtag, n FROM ({HASHTAG_DAILY_COUNTS_SQL})),
     r AS (SELECT a.day, a.hashtag, a.n, coalesce(b.n, 0)::BIGINT AS prev,
                  (a.n + 1)::DOUBLE / (coalesce(b.n, 0) + 1) AS growth
           FROM d a LEFT JOIN d b ON b.hashtag = a.hashtag AND b.day = a.day - INTERVAL 1 DAY
           WHERE a.n >= 5)
SELECT day, hashtag, n, prev, growth, rank::INTEGER AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY growth DESC, n DESC, hashtag) AS rank FROM r)
WHERE rank <= 10
"""

HASHTAG_COOCCURRENCE_SQL = f"""
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*)::BIGINT AS tweets
FROM (SELECT DISTINCT tweet_id, hashtag FROM ({_TWEET_TAGS})) a
JOIN (SELECT DISTINCT tweet_id, hashtag FROM ({_TWEET_TAGS})) b ON a.tweet_id = b.tweet_id AND a.hashtag < b.hashtag
GROUP BY 1, 2 HAVING count(*) >= 2
"""

DISTINCT_USERS_PER_HASHTAG_SQL = f"""
SELECT hashtag, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS tweets, sum(occurrences)::BIGINT AS n
FROM ({_TWEET_TAGS}) GROUP BY hashtag
"""

HASHTAG_FIRST_SEEN_SQL = f"""
SELECT hashtag, f.created_at AS first_at, f.tweet_id AS first_tweet_id, f.user_id AS first_user_id,
       last_at, days
FROM (SELECT hashtag, min({{'created_at': created_at, 'tweet_id': tweet_id, 'user_id': user_id}}) AS f,
             max(created_at) AS last_at, count(DISTINCT CAST(created_at AS DATE))::BIGINT AS days
      FROM ({_TWEET_TAGS}) GROUP BY hashtag)
"""

NEW_HASHTAGS_PER_DAY_SQL = f"""
SELECT day, count(*)::BIGINT AS new_tags, arg_min(hashtag, {{'neg': -n, 'tag': hashtag}}) AS top_new
FROM (SELECT hashtag, CAST(min(created_at) AS DATE) AS day, sum(occurrences) AS n FROM ({_TWEET_TAGS}) GROUP BY 1)
GROUP BY day
"""

CITY_TOP_HASHTAGS_SQL = f"""
SELECT city, rank::INTEGER AS rank, hashtag, n FROM (
  SELECT p.city, t.hashtag, sum(t.occurrences)::BIGINT AS n,
         row_number() OVER (PARTITION BY p.city ORDER BY sum(t.occurrences) DESC, t.hashtag) AS rank
  FROM ({_TWEET_TAGS}) t JOIN ({INGEST_PROFILES_SQL}) p ON p.user_id = t.user_id
  WHERE p.city IS NOT NULL GROUP BY p.city, t.hashtag)
WHERE rank <= 5
"""
