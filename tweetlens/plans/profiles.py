"""Profile edits: the current profile table, its history and its state at an instant.

The edit feed arrives out of order and with redelivered rows. Every result here is decided
by edit time (``updated_at``, then ``update_id``), never by arrival, and a redelivered
``update_id`` counts once. Picking each user's latest edit is a grouped ``max`` over a
struct, so a user with a very long edit history is merged by partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.functions.dates import ntz_lit
from tweetlens.operators.asof import as_of
from tweetlens.operators.sequences import with_next
from tweetlens.plans import sqltext as S
from tweetlens.plans.ingest import DEDUPE_TWEETS_SQL, INGEST_PROFILES_SQL, ingest_profiles, tweets
from tweetlens.sources.tables import PROFILE_UPDATES, load

DEFAULT_AS_OF = dt.datetime(2009, 9, 18, 0, 0, 0)


def clean_city(location: Column) -> Column:
    """The profile table's city rule: text before the first comma, trimmed; null when empty,
    all digits, or when there is no location."""
    city = T.city_of_location(location)
    return F.when((city != "") & ~city.rlike(T.ALL_DIGITS), city)


def distinct_edits(updates: DataFrame) -> DataFrame:
    """One row per ``update_id`` with the user id trimmed for matching."""
    return (updates.dropDuplicates(["update_id"])
            .select("update_id", T.java_trim(F.col("user_id")).alias("user_id"), "location", "op", "updated_at"))


def _edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_edits(load(spark, tables_dir, PROFILE_UPDATES, "update_id", "user_id", "location", "op",
                               "updated_at"))


def apply_edits(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Current profiles: each user's latest edit (by updated_at, then update_id) wins over the
    base row; a delete removes the user, an upsert sets (or clears) the location."""
    latest = edits.groupBy("user_id").agg(F.max(F.struct("updated_at", "update_id", "op", "location")).alias("e"))
    joined = base.select("user_id", "location").join(latest, "user_id", "full")
    has_edit = F.col("e").isNotNull()
    location = F.when(has_edit, F.col("e.location")).otherwise(F.col("location"))
    return (joined.where(~has_edit | (F.col("e.op") != "delete"))
            .select("user_id", location.alias("location"), clean_city(location).alias("city"),
                    F.col("e.update_id").alias("last_update_id")))


def upsert_profile_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table after merging the whole edit feed."""
    return apply_edits(ingest_profiles(spark, tables_dir), _edits(spark, tables_dir))


def profile_versions(base: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of every profile: the dump row (valid from the beginning, null) and one
    version per distinct edit (valid from its ``updated_at``)."""
    dump = base.select("user_id", F.lit(None).cast("bigint").alias("update_id"), F.lit("dump").alias("op"),
                       "location", F.lit(None).cast("timestamp_ntz").alias("valid_from"))
    changes = edits.select("user_id", "update_id", "op",
                           F.when(F.col("op") == "delete", F.lit(None)).otherwise(F.col("location")).alias("location"),
                           F.col("updated_at").cast("timestamp_ntz").alias("valid_from"))
    return dump.unionByName(changes)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each user's location; the next version closes the previous one."""
    versions = profile_versions(ingest_profiles(spark, tables_dir), _edits(spark, tables_dir))
    linked = with_next(versions, "user_id", "valid_from", "update_id", next_name="valid_to", last_name="last")
    return linked.select("user_id", "update_id", "op", "location", "valid_from", "valid_to",
                         (F.col("last") & (F.col("op") != "delete")).alias("is_current"))


def profile_as_of(spark: SparkSession, tables_dir: str, at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each user's location as it stood at ``at``: the last version valid from at or before it."""
    versions = profile_versions(ingest_profiles(spark, tables_dir), _edits(spark, tables_dir))
    known = versions.where(F.col("valid_from").isNull() | (F.col("valid_from") <= ntz_lit(at)))
    order = F.struct(F.col("valid_from").isNotNull().alias("dated"), F.col("valid_from"),
                     F.coalesce(F.col("update_id"), F.lit(-(2 ** 62))).alias("uid"), F.col("op"), F.col("location"))
    picked = known.groupBy("user_id").agg(F.max(order).alias("v"))
    return (picked.where(F.col("v.op") != "delete")
            .select("user_id", F.col("v.location").alias("location"), clean_city(F.col("v.location")).alias("city")))


def tweets_with_home_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tweet with its author's location as it stood when the tweet was written.

    ``update_id`` names the edit that set the location; it is null for the dump's version and if there is none."""
    versions = profile_versions(ingest_profiles(spark, tables_dir), _edits(spark, tables_dir))
    located = as_of(tweets(spark, tables_dir, "user_id", "created_at"), versions, "user_id", "created_at", "valid_from", ["update_id"])
    return located.select("tweet_id", "user_id", "created_at", "version.update_id", "version.location",
                          clean_city(F.col("version.location")).alias("city"))


# ------------------------------------------------ result stated in SQL (DuckDB)

_CITY = (f"CASE WHEN {S.city_of('location')} <> '' AND NOT regexp_full_match({S.city_of('location')}, '[0-9]+') "
         f"THEN {S.city_of('location')} END")

_EDITS = f"""
SELECT DISTINCT update_id, {S.jtrim('user_id')} AS user_id, location, op, updated_at FROM profile_updates
"""

UPSERT_PROFILE_UPDATES_SQL = f"""
WITH e AS (SELECT user_id, arg_max({{'op': op, 'location': location, 'update_id': update_id}},
                                   {{'t': updated_at, 'u': update_id}}) AS w FROM ({_EDITS}) GROUP BY user_id),
     b AS (SELECT user_id, location FROM ({INGEST_PROFILES_SQL})),
     j AS (SELECT coalesce(b.user_id, e.user_id) AS user_id,
                  CASE WHEN e.w IS NULL THEN b.location ELSE e.w.location END AS location,
                  e.w.update_id AS last_update_id, e.w.op AS op
           FROM b FULL JOIN e ON b.user_id = e.user_id)
SELECT user_id, location, {_CITY} AS city, last_update_id FROM j WHERE op IS NULL OR op <> 'delete'
"""

_VERSIONS = f"""
SELECT user_id, NULL::BIGINT AS update_id, 'dump' AS op, location, NULL::TIMESTAMP AS valid_from
FROM ({INGEST_PROFILES_SQL})
UNION ALL
SELECT user_id, update_id, op, CASE WHEN op = 'delete' THEN NULL ELSE location END, updated_at FROM ({_EDITS})
"""

PROFILE_HISTORY_SQL = f"""
SELECT user_id, update_id, op, location, valid_from,
       lead(valid_from) OVER w AS valid_to,
       (lead(1) OVER w IS NULL AND op <> 'delete') AS is_current
FROM ({_VERSIONS})
WINDOW w AS (PARTITION BY user_id ORDER BY valid_from ASC NULLS FIRST, update_id ASC NULLS FIRST)
"""

PROFILE_AS_OF_SQL = f"""
SELECT user_id, location, {_CITY} AS city FROM (
  SELECT user_id, op, location, row_number() OVER (
           PARTITION BY user_id ORDER BY valid_from DESC NULLS LAST, update_id DESC NULLS LAST) AS rn
  FROM ({_VERSIONS}) WHERE valid_from IS NULL OR valid_from <= TIMESTAMP '2009-09-18 00:00:00')
WHERE rn = 1 AND op <> 'delete'
"""

TWEETS_WITH_HOME_AT_TIME_SQL = f"""
SELECT tweet_id, user_id, created_at, update_id, location, {_CITY} AS city FROM (
  SELECT t.tweet_id, t.user_id, t.created_at, v.update_id, v.location, row_number() OVER (
           PARTITION BY t.tweet_id ORDER BY v.valid_from DESC NULLS LAST, v.update_id DESC NULLS LAST) AS rn
  FROM ({DEDUPE_TWEETS_SQL}) t
  LEFT JOIN ({_VERSIONS}) v ON t.user_id = v.user_id AND (v.valid_from IS NULL OR v.valid_from <= t.created_at))
WHERE rn = 1
"""
