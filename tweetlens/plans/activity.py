"""Author activity over deduplicated tweets: volume, sessions, bursts, retention, reach.

Per-author reports aggregate before they join: a very active author becomes one row (or one
row per day) before any join, and per-author sequences use the bucketed operators of
:mod:`tweetlens.operators.sequences` rather than a window over all of an author's tweets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.operators.relational import top_k_per_group
from tweetlens.operators.sequences import count_in_following_window, sessionize
from tweetlens.plans import sqltext as S
from tweetlens.plans.ingest import DEDUPE_TWEETS_SQL, INGEST_PROFILES_SQL, ingest_profiles, tweets

HOUR_MICROS = 3_600_000_000

#: Room for any day number from 1970 - 5000 years to 1970 + 5000 years when a count and a
#: day are packed into one bigint.
DAY_SLOTS = 4_000_000


def hour_of(ts: Column) -> Column:
    """A zone-free timestamp truncated to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def is_retweet(text: Column) -> Column:
    return text.startswith("RT")


def hourly_tweet_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets, distinct authors and retweets per hour of tweet time."""
    tw = tweets(spark, tables_dir)
    return tw.groupBy(hour_of(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("tweets"), F.countDistinct("user_id").alias("authors"),
        F.count(F.when(is_retweet(F.col("text")), 1)).alias("retweets"))


def retweet_share_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tweet day: tweets, retweets, replies and the retweet share."""
    tw = tweets(spark, tables_dir)
    daily = tw.groupBy(F.col("created_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("tweets"),
        F.count(F.when(is_retweet(F.col("text")), 1)).alias("retweets"),
        F.count(F.when(F.col("text").startswith("@"), 1)).alias("replies"))
    return daily.withColumn("retweet_share", (F.col("retweets") / F.col("tweets")).cast("double"))


def tweet_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per ten-character bucket of text length (in code points)."""
    length = F.length(F.col("text"))
    tw = tweets(spark, tables_dir, "text").select(length.alias("len"))
    return tw.groupBy((F.floor(F.col("len") / 10) * 10).cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("tweets"), F.count(F.when(F.col("len") > 140, 1)).alias("over_140"))


def _user_days(tw: DataFrame) -> DataFrame:
    return tw.select("user_id", F.col("created_at").cast("date").alias("day")).distinct()


def _day_span(user_days: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    row = user_days.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    return row["lo"], row["hi"]


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every day from the first to the last tweet day: tweets, daily active authors,
    authors active over the trailing seven days, and authors tweeting for the first time."""
    tw = tweets(spark, tables_dir, "user_id", "created_at")
    user_days = _user_days(tw)
    lo, hi = _day_span(user_days)
    calendar = spark.createDataFrame([], "day date") if lo is None else spark.sql(
        f"SELECT explode(sequence(DATE'{lo.isoformat()}', DATE'{hi.isoformat()}')) AS day")
    counts = tw.groupBy(F.col("created_at").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("tweets"))
    dau = user_days.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    weekly = (user_days.select("user_id", F.explode(F.sequence(F.col("day"), F.date_add("day", 6))).alias("day"))
              .groupBy("day").agg(F.countDistinct("user_id").alias("wau")))
    new = user_days.groupBy("user_id").agg(F.min("day").alias("day")).groupBy("day").agg(
        F.count(F.lit(1)).alias("new_users"))
    out = calendar
    for part in (counts, dau, weekly, new):
        out = out.join(part, "day", "left")
    return out.select("day", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                               for c in ("tweets", "dau", "wau", "new_users")))


def user_retention_cohorts(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Per first-tweet day (cohort) and offset k < ``days``: cohort size and how many of its
    authors tweeted on cohort + k, for every cohort + k up to the last tweet day."""
    user_days = _user_days(tweets(spark, tables_dir, "user_id", "created_at"))
    _, last = _day_span(user_days)
    firsts = user_days.groupBy("user_id").agg(F.min("day").alias("cohort"))
    sizes = firsts.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    active = (user_days.join(firsts, "user_id")
              .select("cohort", F.datediff("day", "cohort").alias("k"))
              .where(F.col("k") < days)
              .groupBy("cohort", "k").agg(F.count(F.lit(1)).alias("active")))
    grid = sizes.select("cohort", "users", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("k"))
    if last is not None:
        grid = grid.where(F.date_add("cohort", F.col("k")) <= F.lit(last))
    return (grid.join(active, ["cohort", "k"], "left")
            .select("cohort", F.col("k").cast("int").alias("k"), F.col("users").cast("bigint").alias("users"),
                    F.coalesce("active", F.lit(0)).cast("bigint").alias("active")))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: counts, time span, active days, retweets, hashtags, busiest day, city."""
    tw = tweets(spark, tables_dir).select(
        "user_id", "created_at", F.col("created_at").cast("date").alias("day"),
        is_retweet(F.col("text")).cast("int").alias("rt"), F.size(T.hashtags_in(F.col("text"))).alias("tags"))
    per_day = tw.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at").alias("lo"), F.max("created_at").alias("hi"),
        F.sum("rt").alias("rt"), F.sum("tags").alias("tags"))
    # The busiest day packed into one bigint, count first, then the earlier day larger, so a
    # plain max (a hash aggregate, unlike a max over a struct) picks it.
    day_no = F.datediff(F.col("day"), F.lit(dt.date(1970, 1, 1))).cast("bigint")
    packed = F.col("n").cast("bigint") * F.lit(DAY_SLOTS) + (F.lit(DAY_SLOTS // 2) - day_no)
    per_user = per_day.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("tweets"), F.min("lo").alias("first_at"), F.max("hi").alias("last_at"),
        F.count(F.lit(1)).alias("active_days"), F.sum("rt").cast("bigint").alias("retweets"),
        F.sum("tags").cast("bigint").alias("hashtags"), F.max(packed).alias("b"))
    cities = ingest_profiles(spark, tables_dir).select("user_id", "city")
    busiest_day = F.date_add(F.lit(dt.date(1970, 1, 1)),
                             (F.lit(DAY_SLOTS // 2) - F.pmod(F.col("b"), F.lit(DAY_SLOTS))).cast("int"))
    return per_user.join(cities, "user_id", "left").select(
        "user_id", "tweets", "first_at", "last_at", "active_days", "retweets", "hashtags",
        busiest_day.alias("busiest_day"), F.floor(F.col("b") / F.lit(DAY_SLOTS)).cast("bigint").alias("busiest_n"),
        "city")


SESSION_GAP_MICROS = 30 * 60 * 1_000_000


def sessions_of_tweets(tw: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    numbered = sessionize(tw.select("user_id", "tweet_id", "created_at"), "user_id", "created_at", "tweet_id",
                          gap_micros)
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("created_at").alias("start_at"), F.max("created_at").alias("end_at"),
        F.count(F.lit(1)).alias("tweets"))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's tweets split into sessions by gaps of more than 30 minutes."""
    return sessions_of_tweets(tweets(spark, tables_dir, "user_id", "created_at"))


def bursty_authors(spark: SparkSession, tables_dir: str, threshold: int = 20) -> DataFrame:
    """Authors with at least ``threshold`` tweets inside some one-hour span."""
    tw = tweets(spark, tables_dir, "user_id", "created_at").select("user_id", "created_at")
    counted = count_in_following_window(tw, "user_id", "created_at", HOUR_MICROS, "w")
    per_user = counted.groupBy("user_id").agg(
        F.max("w").cast("bigint").alias("max_per_hour"), F.count(F.lit(1)).alias("tweets"),
        F.min_by("created_at", F.struct((-F.col("w")).alias("neg_w"), F.col("created_at"))).alias("peak_start"))
    return per_user.where(F.col("max_per_hour") >= threshold).select("user_id", "max_per_hour", "tweets", "peak_start")


def approx_user_activity_quantiles(spark: SparkSession, tables_dir: str,
                                   qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999),
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of tweets per author (rank error at most 1/``accuracy``)."""
    per_user = tweets(spark, tables_dir, "user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    values = per_user.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return (values.select(F.explode(pairs).alias("p"))
            .select(F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("bigint").alias("value")))


def sample_tweets_by_day(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of each day's tweets, each kept by a hash of its id and ``seed``,
    so the same seed keeps the same tweets on every run and any partitioning."""
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.col("tweet_id"), F.lit(seed)), F.lit(buckets)) < F.lit(int(round(fraction * buckets)))
    return (tweets(spark, tables_dir).where(keep)
            .select("tweet_id", "user_id", F.col("created_at").cast("date").alias("day"), "text"))


def top_active_users_per_city(spark: SparkSession, tables_dir: str, start=dt.date(2009, 9, 16),
                              end=dt.date(2009, 9, 20), k: int = 3) -> DataFrame:
    """For every city, the ``k`` authors with most tweets between ``start`` and ``end``."""
    day = F.col("created_at").cast("date")
    per_user = (tweets(spark, tables_dir, "user_id", "created_at").where(day.between(F.lit(start), F.lit(end)))
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    cities = ingest_profiles(spark, tables_dir).where(F.col("city").isNotNull()).select("user_id", "city")
    ranked = top_k_per_group(per_user.join(cities, "user_id"), "city", [F.col("n").desc(), F.col("user_id").asc()], k)
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "user_id", "n")


def city_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets and distinct authors per (city, tweet day); '' for authors without a city."""
    per_user_day = (tweets(spark, tables_dir, "user_id", "created_at")
                    .groupBy("user_id", F.col("created_at").cast("date").alias("day"))
                    .agg(F.count(F.lit(1)).alias("n")))
    cities = ingest_profiles(spark, tables_dir).select("user_id", "city")
    joined = per_user_day.join(cities, "user_id", "left").withColumn("city", F.coalesce("city", F.lit("")))
    return joined.groupBy("city", "day").agg(F.sum("n").cast("bigint").alias("tweets"),
                                             F.count(F.lit(1)).alias("authors"))


# ------------------------------------------------ result stated in SQL (DuckDB)

_TW = f"SELECT tweet_id, user_id, text, created_at FROM ({DEDUPE_TWEETS_SQL})"

HOURLY_TWEET_VOLUME_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour, count(*)::BIGINT AS tweets, count(DISTINCT user_id)::BIGINT AS authors,
       count(*) FILTER (WHERE starts_with(text, 'RT'))::BIGINT AS retweets
FROM ({_TW}) GROUP BY 1
"""

RETWEET_SHARE_BY_DAY_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, count(*)::BIGINT AS tweets,
       count(*) FILTER (WHERE starts_with(text, 'RT'))::BIGINT AS retweets,
       count(*) FILTER (WHERE starts_with(text, '@'))::BIGINT AS replies,
       (count(*) FILTER (WHERE starts_with(text, 'RT')))::DOUBLE / count(*) AS retweet_share
FROM ({_TW}) GROUP BY 1
"""

TWEET_LENGTH_HISTOGRAM_SQL = f"""
SELECT (floor(length(text) / 10) * 10)::INTEGER AS bucket, count(*)::BIGINT AS tweets,
       count(*) FILTER (WHERE length(text) > 140)::BIGINT AS over_140
FROM ({_TW}) GROUP BY 1
"""

DAILY_ACTIVE_USERS_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM ({_TW})),
     cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM ud),
     c AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS tweets FROM ({_TW}) GROUP BY 1),
     d AS (SELECT day, count(*) AS dau FROM ud GROUP BY 1),
     f AS (SELECT day, count(*) AS new_users FROM (SELECT user_id, min(day) AS day FROM ud GROUP BY 1) GROUP BY 1)
SELECT cal.day, coalesce(c.tweets, 0)::BIGINT AS tweets, coalesce(d.dau, 0)::BIGINT AS dau,
       (SELECT count(DISTINCT user_id) FROM ud WHERE ud.day BETWEEN cal.day - 6 AND cal.day)::BIGINT AS wau,
       coalesce(f.new_users, 0)::BIGINT AS new_users
FROM cal LEFT JOIN c ON c.day = cal.day LEFT JOIN d ON d.day = cal.day LEFT JOIN f ON f.day = cal.day
"""

USER_RETENTION_COHORTS_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, CAST(created_at AS DATE) AS day FROM ({_TW})),
     fu AS (SELECT user_id, min(day) AS cohort FROM ud GROUP BY 1),
     sz AS (SELECT cohort, count(*) AS users FROM fu GROUP BY 1),
     g AS (SELECT cohort, users, unnest(range(0, 14)) AS k FROM sz)
SELECT g.cohort, g.k::INTEGER AS k, g.users::BIGINT AS users,
       (SELECT count(*) FROM fu JOIN ud ON fu.user_id = ud.user_id
        WHERE fu.cohort = g.cohort AND ud.day = g.cohort + g.k::INTEGER)::BIGINT AS active
FROM g WHERE g.cohort + g.k::INTEGER <= (SELECT max(day) FROM ud)
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH t AS (SELECT user_id, created_at, CAST(created_at AS DATE) AS day, starts_with(text, 'RT')::INTEGER AS rt,
                  len({S.hashtag_list('text')}) AS tags FROM ({_TW})),
     pd AS (SELECT user_id, day, count(*) AS n FROM t GROUP BY 1, 2),
     b AS (SELECT user_id, arg_min(day, {{'neg': -n, 'day': day}}) AS busiest_day, max(n)::BIGINT AS busiest_n
           FROM pd GROUP BY 1),
     u AS (SELECT user_id, count(*)::BIGINT AS tweets, min(created_at) AS first_at, max(created_at) AS last_at,
                  count(DISTINCT day)::BIGINT AS active_days, sum(rt)::BIGINT AS retweets, sum(tags)::BIGINT AS hashtags
           FROM t GROUP BY 1)
SELECT u.user_id, tweets, first_at, last_at, active_days, retweets, hashtags, busiest_day, busiest_n, p.city
FROM u JOIN b ON u.user_id = b.user_id LEFT JOIN ({INGEST_PROFILES_SQL}) p ON p.user_id = u.user_id
"""

USER_SESSIONS_SQL = f"""
WITH o AS (SELECT user_id, tweet_id, created_at,
                  lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, tweet_id) AS prev FROM ({_TW})),
     s AS (SELECT *, sum(CASE WHEN prev IS NULL OR created_at - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                       OVER (PARTITION BY user_id ORDER BY created_at, tweet_id ROWS UNBOUNDED PRECEDING) AS session_no
           FROM o)
SELECT user_id, session_no::INTEGER AS session_no, min(created_at) AS start_at, max(created_at) AS end_at,
       count(*)::BIGINT AS tweets
FROM s GROUP BY user_id, session_no
"""

BURSTY_AUTHORS_SQL = f"""
WITH w AS (SELECT user_id, created_at,
                  count(*) OVER (PARTITION BY user_id ORDER BY created_at
                                 RANGE BETWEEN CURRENT ROW AND INTERVAL '3599.999999 seconds' FOLLOWING) AS w
           FROM ({_TW}))
SELECT user_id, max(w)::BIGINT AS max_per_hour, count(*)::BIGINT AS tweets,
       arg_min(created_at, {{'neg': -w, 'ts': created_at}}) AS peak_start
FROM w GROUP BY user_id HAVING max(w) >= 20
"""

TOP_ACTIVE_USERS_PER_CITY_SQL = f"""
WITH n AS (SELECT user_id, count(*) AS n FROM ({_TW})
           WHERE CAST(created_at AS DATE) BETWEEN DATE '2009-09-16' AND DATE '2009-09-20' GROUP BY 1)
SELECT city, rank::INTEGER AS rank, user_id, n::BIGINT AS n FROM (
  SELECT p.city, n.user_id, n.n, row_number() OVER (PARTITION BY p.city ORDER BY n.n DESC, n.user_id) AS rank
  FROM n JOIN ({INGEST_PROFILES_SQL}) p ON p.user_id = n.user_id WHERE p.city IS NOT NULL)
WHERE rank <= 3
"""

CITY_DAILY_COUNTS_SQL = f"""
SELECT coalesce(p.city, '') AS city, CAST(t.created_at AS DATE) AS day, count(*)::BIGINT AS tweets,
       count(DISTINCT t.user_id)::BIGINT AS authors
FROM ({_TW}) t LEFT JOIN ({INGEST_PROFILES_SQL}) p ON p.user_id = t.user_id
GROUP BY 1, 2
"""
