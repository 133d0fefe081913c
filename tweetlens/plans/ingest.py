"""Ingest of landed tweet lines and of the profile dump into typed tables.

Landed files may arrive twice: rows equal in ``(src_file, line_no)`` are copies of one
line. A line is parsed once per ``(src_file, line_no)``; a line that fails a rule goes to a
quarantine with the first rule it fails. ``dedupe_tweets`` then keeps one row per tweet id.

Every step is a projection with built-in expressions, a ``dropDuplicates`` (partial
aggregation before the shuffle) or a grouped aggregate that picks a row with ``min`` over a
struct, so no step collects a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.functions.dates import parse_created_at
from tweetlens.plans import sqltext as S
from tweetlens.session import work_dir
from tweetlens.sources.tables import PROFILE_DUMP, TWEET_FEED, load

FEED_COLUMNS = ("src_file", "line_no", "landed_at", "value")
TWEET_COLUMNS = ("src_file", "line_no", "user_id", "tweet_id", "text", "created_at", "landed_at")

#: Quarantine reasons, in the order they are tested.
REASONS = ("blank", "fields", "user_id", "tweet_id", "created_at")


def _reason(value: Column) -> tuple[Column, dict[str, Column]]:
    f = T.split_tabs(value)
    user_id = T.java_trim(F.get(f, 0))
    tweet_id = F.when(F.get(f, 1).rlike(T.ALL_DIGITS), F.get(f, 1).try_cast("bigint"))
    created_at = parse_created_at(F.get(f, 3))
    ok = ((F.size(f) == 4) & user_id.rlike(T.ALL_DIGITS) & tweet_id.isNotNull() & created_at.isNotNull())
    # A well-formed line is never blank, so testing it first leaves the order of reasons
    # unchanged and spares the full-line trim for the common case.
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(T.is_blank(value), "blank")
              .when(F.size(f) != 4, "fields")
              .when(~user_id.rlike(T.ALL_DIGITS), "user_id")
              .when(tweet_id.isNull(), "tweet_id")
              .when(created_at.isNull(), "created_at"))
    parts = {"user_id": user_id, "tweet_id": tweet_id, "text": F.get(f, 2), "created_at": created_at}
    return reason, parts


def parse_lines(feed: DataFrame) -> DataFrame:
    """Add ``reason`` (null when well formed) and the parsed columns to each feed row."""
    reason, parts = _reason(F.col("value"))
    return feed.select(*feed.columns, reason.alias("reason"), *(c.alias(n) for n, c in parts.items()))


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per ``(src_file, line_no)``: redelivered copies are dropped."""
    return feed.dropDuplicates(["src_file", "line_no"])


def well_formed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*TWEET_COLUMNS)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "reason", "value")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, TWEET_FEED, *FEED_COLUMNS)


def ingest_tweet_lines_of_feed(feed: DataFrame) -> DataFrame:
    return well_formed(parse_lines(distinct_lines(feed)))


def ingest_tweet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tweets, one per well-formed distinct ``(src_file, line_no)``."""
    return ingest_tweet_lines_of_feed(_feed(spark, tables_dir))


def quarantine_tweet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct lines ingestion rejects, each with the first rule it fails."""
    return quarantined(parse_lines(distinct_lines(_feed(spark, tables_dir))))


def write_tweet_ingest(spark: SparkSession, feed: DataFrame, out_dir: str) -> dict[str, int]:
    """Ingest ``feed`` into ``out_dir/tweets`` and ``out_dir/quarantine`` (Parquet, new
    folders) and return the counts of read, parsed and quarantined lines.

    The parsed lines are written to a checkpoint once, so both tables and the counts come
    from the same parse."""
    work_dir(spark)
    parsed = parse_lines(distinct_lines(feed)).checkpoint()
    well_formed(parsed).write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/tweets")
    quarantined(parsed).write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/quarantine")
    row = parsed.agg(F.count(F.lit(1)).alias("read"), F.count(F.when(F.col("reason").isNull(), 1)).alias("parsed"),
                     F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined")).first()
    return row.asDict()


def write_profile_ingest(spark: SparkSession, dump: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the profile table and the quarantine of lines without a user id to new folders
    under ``out_dir``; return the counts."""
    work_dir(spark)
    parsed = parse_profile_lines(dump).checkpoint()
    profiles = ingest_profiles_of_dump(parsed.where(F.col("user_id").isNotNull()).select(*dump.columns))
    profiles.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/profiles")
    rejected = parsed.where(F.col("user_id").isNull()).select("src_file", "line_no", "value")
    rejected.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/quarantine")
    row = parsed.agg(F.count(F.lit(1)).alias("read"), F.count("user_id").alias("usable")).first()
    return row.asDict()


def dedupe_tweets_of_feed(feed: DataFrame, carry: tuple[str, ...] = ("user_id", "text", "created_at")) -> DataFrame:
    """One row per tweet id: the earliest landed copy (then smallest file, then line).

    ``copies`` counts every well-formed row carrying the id, redelivered rows included, so
    the raw rows are aggregated directly, without a separate line-level dedupe. Only the
    ``carry`` columns travel with the chosen copy: the struct an aggregate keeps cannot be
    pruned later, so a report that needs no text should not carry it through the shuffle."""
    parsed = parse_lines(feed).where(F.col("reason").isNull())
    first = F.min(F.struct("landed_at", "src_file", "line_no", *carry))
    agg = parsed.groupBy("tweet_id").agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
    return agg.select("tweet_id", *[f"f.{c}" for c in carry], "f.src_file", "f.line_no", "copies")


def dedupe_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per tweet id across all landed files."""
    return dedupe_tweets_of_feed(_feed(spark, tables_dir))


def tweets(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The deduplicated tweets most reports start from: ``tweet_id`` and ``columns`` (by
    default ``user_id, text, created_at``)."""
    carry = columns or ("user_id", "text", "created_at")
    return dedupe_tweets_of_feed(_feed(spark, tables_dir), tuple(carry)).select("tweet_id", *carry)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, distinct lines, parsed, quarantined, redelivered and late lines,
    and the range of created_at of its parsed lines."""
    feed = _feed(spark, tables_dir)
    per_line = feed.groupBy("src_file", "line_no").agg(
        F.count(F.lit(1)).alias("copies"), F.first("value").alias("value"), F.first("landed_at").alias("landed_at"))
    parsed = parse_lines(per_line)
    ok = F.col("reason").isNull()
    late = ok & (F.col("landed_at") > F.col("created_at") + F.expr("INTERVAL 1 HOUR"))
    return parsed.groupBy("src_file").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ok, 1)).alias("parsed"),
        F.count(F.when(~ok, 1)).alias("quarantined"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("redelivered"),
        F.count(F.when(late, 1)).alias("late"),
        F.min(F.when(ok, F.col("created_at"))).alias("first_created"),
        F.max(F.when(ok, F.col("created_at"))).alias("last_created"))


def arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing day: how late parsed lines landed after they were written."""
    lines = ingest_tweet_lines(spark, tables_dir)
    lag = F.timestamp_diff("SECOND", F.col("created_at"), F.col("landed_at"))
    return (lines.select(F.col("landed_at").cast("date").alias("landed_day"), lag.alias("lag"))
            .groupBy("landed_day").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("lag") <= 3600, 1)).alias("on_time"),
                F.count(F.when((F.col("lag") > 3600) & (F.col("lag") <= 86400), 1)).alias("late"),
                F.count(F.when(F.col("lag") > 86400, 1)).alias("very_late"),
                F.count(F.when(F.col("lag") < 0, 1)).alias("negative"),
                F.max("lag").cast("bigint").alias("max_lag_s")))


# ----------------------------------------------------------------------------- profiles


def parse_profile_lines(dump: DataFrame) -> DataFrame:
    """Add ``user_id`` (null when unusable), ``location`` and ``city`` to each dump row."""
    v = F.col("value")
    head = T.java_trim(T.before_first_tab(v))
    has_tab = F.instr(v, "\t") > 0
    rest = T.java_trim(F.expr("substring(value, instr(value, '\t') + 1)"))
    location = F.when(has_tab & (rest != ""), rest)
    city = T.city_of_location(location)
    city = F.when((city != "") & ~city.rlike(T.ALL_DIGITS), city)
    user_id = F.when(head.rlike(T.ALL_DIGITS), head)
    return dump.select(*dump.columns, user_id.alias("user_id"), location.alias("location"), city.alias("city"))


def ingest_profiles_of_dump(dump: DataFrame) -> DataFrame:
    """One profile per user: the line with the greatest line_no in the greatest src_file."""
    parsed = parse_profile_lines(dump).where(F.col("user_id").isNotNull())
    last = F.max(F.struct("src_file", "line_no", "location", "city"))
    return (parsed.groupBy("user_id").agg(last.alias("p"))
            .select("user_id", "p.location", "p.city", "p.src_file", "p.line_no"))


def profile_quarantine(dump: DataFrame) -> DataFrame:
    """Dump lines without a user id, with their file and line number."""
    return parse_profile_lines(dump).where(F.col("user_id").isNull()).select("src_file", "line_no", "value")


def ingest_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile table: one row per user with its location and clean city."""
    return ingest_profiles_of_dump(load(spark, tables_dir, PROFILE_DUMP, "src_file", "line_no", "value"))


COORDINATE_PAIR = r"[-+]?[0-9]+\.[0-9]+ *, *[-+]?[0-9]+\.[0-9]+"


def profile_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile dump lines counted by the form of their location."""
    dump = load(spark, tables_dir, PROFILE_DUMP, "value")
    v = F.col("value")
    head = T.java_trim(T.before_first_tab(v))
    rest = T.java_trim(F.expr("substring(value, instr(value, '\t') + 1)"))
    has_tab = F.instr(v, "\t") > 0
    kind = (F.when(T.is_blank(v), "blank")
            .when(~head.rlike(T.ALL_DIGITS), "no_user")
            .when(~has_tab | (rest == ""), "no_location")
            .when(rest.rlike(T.ALL_DIGITS), "postal")
            .when(rest.rlike(COORDINATE_PAIR), "coordinates")
            .when(T.city_of_location(rest) == "", "comma_only")
            .otherwise("city"))
    kinds = dump.select(kind.alias("kind"), F.when(~T.is_blank(v), head).alias("user"))
    return kinds.groupBy("kind").agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("user").alias("users"))


# ------------------------------------------------ result stated in SQL (DuckDB)

_FIELDS = "string_split(value, chr(9))"
_USER = S.jtrim("split_part(value, chr(9), 1)")
_TWEET_ID = "split_part(value, chr(9), 2)"
_CREATED = "split_part(value, chr(9), 4)"
_TS = (f"(CASE WHEN regexp_full_match({_CREATED}, "
       f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}( \\+0000)?') "
       f"THEN try_strptime(replace(substr({_CREATED}, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END)")
_REASON = (f"(CASE WHEN {S.is_blank('value')} THEN 'blank' WHEN len({_FIELDS}) <> 4 THEN 'fields' "
           f"WHEN NOT regexp_full_match({_USER}, '[0-9]+') THEN 'user_id' "
           f"WHEN NOT regexp_full_match({_TWEET_ID}, '[0-9]+') OR try_cast({_TWEET_ID} AS BIGINT) IS NULL "
           f"THEN 'tweet_id' WHEN {_TS} IS NULL THEN 'created_at' END)")

_PARSED_FEED = f"""
SELECT src_file, line_no, landed_at, value, {_REASON} AS reason, {_USER} AS user_id,
       try_cast({_TWEET_ID} AS BIGINT) AS tweet_id, split_part(value, chr(9), 3) AS text, {_TS} AS created_at
FROM tweet_feed
"""

_DISTINCT_PARSED = f"SELECT DISTINCT * FROM ({_PARSED_FEED})"

INGEST_TWEET_LINES_SQL = f"""
SELECT src_file, line_no, user_id, tweet_id, text, created_at, landed_at
FROM ({_DISTINCT_PARSED}) WHERE reason IS NULL
"""

QUARANTINE_TWEET_LINES_SQL = f"""
SELECT src_file, line_no, reason, value FROM ({_DISTINCT_PARSED}) WHERE reason IS NOT NULL
"""

DEDUPE_TWEETS_SQL = f"""
SELECT tweet_id, f.user_id, f.text, f.created_at, f.src_file, f.line_no, copies FROM (
  SELECT tweet_id, min({{'landed_at': landed_at, 'src_file': src_file, 'line_no': line_no, 'user_id': user_id,
                        'text': text, 'created_at': created_at}}) AS f, count(*)::BIGINT AS copies
  FROM ({_PARSED_FEED}) WHERE reason IS NULL GROUP BY tweet_id)
"""

FEED_QUALITY_REPORT_SQL = f"""
WITH raw AS (SELECT src_file, count(*) AS rows FROM tweet_feed GROUP BY src_file),
     d AS (SELECT * FROM ({_DISTINCT_PARSED}))
SELECT d.src_file, any_value(raw.rows)::BIGINT AS rows, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS parsed,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS quarantined,
       (any_value(raw.rows) - count(*))::BIGINT AS redelivered,
       count(*) FILTER (WHERE reason IS NULL AND landed_at > created_at + INTERVAL 1 HOUR)::BIGINT AS late,
       min(created_at) FILTER (WHERE reason IS NULL) AS first_created,
       max(created_at) FILTER (WHERE reason IS NULL) AS last_created
FROM d JOIN raw ON d.src_file = raw.src_file GROUP BY d.src_file
"""

ARRIVAL_LAG_REPORT_SQL = f"""
SELECT landed_day, count(*)::BIGINT AS lines, count(*) FILTER (WHERE lag <= 3600)::BIGINT AS on_time,
       count(*) FILTER (WHERE lag > 3600 AND lag <= 86400)::BIGINT AS late,
       count(*) FILTER (WHERE lag > 86400)::BIGINT AS very_late,
       count(*) FILTER (WHERE lag < 0)::BIGINT AS negative, max(lag)::BIGINT AS max_lag_s
FROM (SELECT CAST(landed_at AS DATE) AS landed_day, date_diff('second', created_at, landed_at) AS lag
      FROM ({INGEST_TWEET_LINES_SQL}))
GROUP BY landed_day
"""

_PROFILE_HEAD = S.jtrim("split_part(value, chr(9), 1)")
_PROFILE_REST = S.jtrim("substr(value, strpos(value, chr(9)) + 1)")
_PROFILE_LOCATION = f"(CASE WHEN strpos(value, chr(9)) > 0 AND {_PROFILE_REST} <> '' THEN {_PROFILE_REST} END)"

_PARSED_PROFILES = f"""
SELECT src_file, line_no, {_PROFILE_HEAD} AS user_id, location,
       CASE WHEN {S.city_of('location')} <> '' AND NOT regexp_full_match({S.city_of('location')}, '[0-9]+')
            THEN {S.city_of('location')} END AS city
FROM (SELECT *, {_PROFILE_LOCATION} AS location FROM profile_dump)
WHERE regexp_full_match({_PROFILE_HEAD}, '[0-9]+')
"""

INGEST_PROFILES_SQL = f"""
SELECT user_id, location, city, src_file, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY src_file DESC, line_no DESC) AS rn
  FROM ({_PARSED_PROFILES}))
WHERE rn = 1
"""

PROFILE_QUALITY_REPORT_SQL = f"""
SELECT kind, count(*)::BIGINT AS lines, count(DISTINCT CASE WHEN kind <> 'blank' THEN head END)::BIGINT AS users
FROM (SELECT {_PROFILE_HEAD} AS head,
        CASE WHEN {S.is_blank('value')} THEN 'blank'
             WHEN NOT regexp_full_match({_PROFILE_HEAD}, '[0-9]+') THEN 'no_user'
             WHEN strpos(value, chr(9)) = 0 OR {_PROFILE_REST} = '' THEN 'no_location'
             WHEN regexp_full_match({_PROFILE_REST}, '[0-9]+') THEN 'postal'
             WHEN regexp_matches({_PROFILE_REST}, '[-+]?[0-9]+\\.[0-9]+ *, *[-+]?[0-9]+\\.[0-9]+') THEN 'coordinates'
             WHEN {S.city_of(_PROFILE_REST)} = '' THEN 'comma_only'
             ELSE 'city' END AS kind
      FROM profile_dump)
GROUP BY kind
"""
