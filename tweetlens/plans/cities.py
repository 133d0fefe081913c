"""The city ranking: which cities' users tweet most, and the steps inside it.

Tweets are counted per user first (a partial aggregate, so one very active author costs one
row per partition), cities are reduced to one per user, and only then are the two per-user
tables matched with a full outer join. Both sides of that join hold one row per user, so no
key can be skewed there, and neither side is broadcast because both grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.plans import sqltext as S
from tweetlens.operators.relational import count_by, sum_by, top_k
from tweetlens.operators.relational import union_keyed as stack
from tweetlens.sources.tables import PROFILE_DUMP, load, profile_lines, tweet_lines


def tweet_users(lines: DataFrame, col: str = "value") -> DataFrame:
    """One ``user_id`` row per non-blank line: the trimmed text before its first tab."""
    return (lines.where(~T.is_blank(F.col(col)))
            .select(T.java_trim(T.before_first_tab(F.col(col))).alias("user_id")))


def tweets_per_user(lines: DataFrame) -> DataFrame:
    return count_by(tweet_users(lines), "user_id")


def profile_cities(lines: DataFrame, col: str = "value", *keep: str) -> DataFrame:
    """``user_id`` and raw ``city`` of every non-blank profile line with two fields.

    The city is the trimmed text of field 1 before its first comma, kept even when it is all
    digits; ``keep`` names extra input columns to carry along."""
    fields = T.split_tabs_trailing_dropped(F.col(col))
    usable = (lines.where(~T.is_blank(F.col(col)))
              .select(*keep, fields.alias("f"))
              .where(F.size("f") >= 2))
    return usable.select(*keep, T.java_trim(F.col("f")[0]).alias("user_id"),
                         T.city_of_location(F.col("f")[1]).alias("city"))


def one_city_per_user_of_lines(lines: DataFrame) -> DataFrame:
    """The greatest city (code-point order) per user, an all-digit city counting as ''."""
    cities = profile_cities(lines).select("user_id", T.blank_if_all_digits(F.col("city")).alias("city"))
    return cities.groupBy("user_id").agg(F.max("city").alias("city"))


def join_counts_cities(counts: DataFrame, cities: DataFrame) -> DataFrame:
    """Full outer match of ``user_id, n`` counts with ``user_id, city``: users without a
    profile get city '', profiled users without tweets get n = 0."""
    joined = counts.join(cities, "user_id", "full")
    return joined.select("user_id", F.coalesce(F.col("city"), F.lit("")).alias("city"),
                         F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))


def user_counts_with_city_of_lines(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Full outer match of tweets per user with one city per user: ``user_id, city, n``."""
    return join_counts_cities(tweets_per_user(tweets), one_city_per_user_of_lines(profiles))


def city_totals_of_lines(tweets: DataFrame, profiles: DataFrame) -> DataFrame:
    return sum_by(user_counts_with_city_of_lines(tweets, profiles), "city", "n")


def top_cities_of_lines(tweets: DataFrame, profiles: DataFrame, k: int = 11, keep_unknown: bool = True) -> DataFrame:
    """The ``k`` largest city totals; ``keep_unknown=False`` leaves out the '' city that
    pools users without a usable profile."""
    totals = city_totals_of_lines(tweets, profiles)
    if not keep_unknown:
        totals = totals.where(F.col("city") != "")
    return top_k(totals, "city", k)


def extract_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city part of each usable profile line, before any choice per user."""
    dump = load(spark, tables_dir, PROFILE_DUMP, "src_file", "line_no", "value")
    return profile_cities(dump, "value", "src_file", "line_no")


def one_city_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One city per user, as the city ranking uses before joining."""
    return one_city_per_user_of_lines(profile_lines(spark, tables_dir))


def user_counts_with_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: city ('' without a usable profile) and tweet count (0 without tweets)."""
    return user_counts_with_city_of_lines(tweet_lines(spark, tables_dir), profile_lines(spark, tables_dir))


def city_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet totals for every city, with no cut; the totals add up to the non-blank lines."""
    return city_totals_of_lines(tweet_lines(spark, tables_dir), profile_lines(spark, tables_dir))


def top_cities(spark: SparkSession, tables_dir: str, k: int = 11, keep_unknown: bool = True) -> DataFrame:
    """The ``k`` cities whose users tweet most; users without a profile pool under ''."""
    return top_cities_of_lines(tweet_lines(spark, tables_dir), profile_lines(spark, tables_dir), k, keep_unknown)


def union_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet and profile lines in one user-keyed shape, tagged by source, duplicates kept."""
    tweets = tweet_users(tweet_lines(spark, tables_dir)).select(F.col("user_id").alias("key"),
                                                                 F.lit("1").alias("value"))
    users = profile_cities(profile_lines(spark, tables_dir)).select(F.col("user_id").alias("key"),
                                                                     F.col("city").alias("value"))
    return stack(tweets=tweets, users=users)


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of city spellings that differ only in case or spacing, with line counts.

    Cities are read as the city ranking reads them: postal codes count as '' and, like
    empty cities, are left out."""
    cities = (profile_cities(profile_lines(spark, tables_dir))
              .select(T.blank_if_all_digits(F.col("city")).alias("city")).where(F.col("city") != ""))
    norm = F.btrim(F.regexp_replace(F.lower(F.col("city")), r"\s+", " "))
    spellings = cities.groupBy(norm.alias("norm"), "city").agg(F.count(F.lit(1)).alias("lines"))
    variants = F.count(F.lit(1)).over(Window.partitionBy("norm"))
    return spellings.select("norm", "city", "lines", variants.alias("variants"))


# ------------------------------------------------ result stated in SQL (DuckDB)

_PROFILE_CITIES = f"""
SELECT src_file, line_no, {S.jtrim('f[1]')} AS user_id, {S.city_of('f[2]')} AS city FROM (
  SELECT src_file, line_no, {S.fields_trailing_dropped('value')} AS f FROM profile_dump
  WHERE NOT {S.is_blank('value')})
WHERE len(f) >= 2
"""

EXTRACT_CITY_SQL = _PROFILE_CITIES

ONE_CITY_PER_USER_SQL = f"""
SELECT user_id, max({S.blank_if_digits('city')}) AS city FROM ({_PROFILE_CITIES}) GROUP BY user_id
"""

_TWEETS_PER_USER = f"""
SELECT {S.jtrim("split_part(value, chr(9), 1)")} AS user_id, count(*) AS n
FROM tweet_feed WHERE NOT {S.is_blank('value')} GROUP BY 1
"""

USER_COUNTS_WITH_CITY_SQL = f"""
SELECT coalesce(t.user_id, c.user_id) AS user_id, coalesce(c.city, '') AS city, coalesce(t.n, 0)::BIGINT AS n
FROM ({_TWEETS_PER_USER}) t FULL JOIN ({ONE_CITY_PER_USER_SQL}) c ON t.user_id = c.user_id
"""

CITY_TOTALS_SQL = f"SELECT city, sum(n)::BIGINT AS n FROM ({USER_COUNTS_WITH_CITY_SQL}) GROUP BY city"

TOP_CITIES_SQL = f"SELECT * FROM ({CITY_TOTALS_SQL}) ORDER BY n DESC, city LIMIT 11"

UNION_KEYED_SQL = f"""
SELECT 'tweets' AS source, {S.jtrim("split_part(value, chr(9), 1)")} AS key, '1' AS value
FROM tweet_feed WHERE NOT {S.is_blank('value')}
UNION ALL
SELECT 'users', user_id, city FROM ({_PROFILE_CITIES})
"""

CITY_NAME_VARIANTS_SQL = f"""
SELECT norm, city, lines, count(*) OVER (PARTITION BY norm)::BIGINT AS variants FROM (
  SELECT trim(regexp_replace(lower(city), '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')) AS norm, city, count(*)::BIGINT AS lines
  FROM (SELECT {S.blank_if_digits('city')} AS city FROM ({_PROFILE_CITIES})) WHERE city <> '' GROUP BY 1, 2)
"""
