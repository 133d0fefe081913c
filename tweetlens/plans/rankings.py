"""Rankings read from raw tweet lines: hashtags, days, mentions and retweeted handles.

Each ranking is a map-only extraction (explode of an array built by built-in regular
expressions), a ``groupBy`` count with partial aggregation, and a top-k. Every line counts,
so a line landed twice counts twice, as in a count over the raw files.

The functions named after a job take ``(spark, tables_dir)`` and read the ``tweet_feed``
table; the ``*_of_lines`` functions take any DataFrame with a ``value`` column of lines, such
as the output of :func:`tweetlens.sources.text.read_lines`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.plans import sqltext as S
from tweetlens.operators.relational import count_by, top_k, top_k_distinct_counts
from tweetlens.sources.tables import TWEET_FEED, load, tweet_lines

# ---------------------------------------------------------------------------- hashtags


def hashtag_occurrences(lines: DataFrame, col: str = "value") -> DataFrame:
    """One ``hashtag`` row per occurrence, whole-line tokens, case kept."""
    return (lines.where(F.col(col).contains("#"))
            .select(F.explode(T.hashtags_in(F.col(col))).alias("hashtag")))


def hashtag_counts_of_lines(lines: DataFrame) -> DataFrame:
    """Every hashtag in ``lines`` with its occurrence count."""
    return count_by(hashtag_occurrences(lines), "hashtag")


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag in the tweet lines with its exact occurrence count."""
    return hashtag_counts_of_lines(tweet_lines(spark, tables_dir))


def top_hashtags_of_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of ``lines``, count descending, ties by hashtag."""
    return top_k(hashtag_counts_of_lines(lines), "hashtag", k)


def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags, count descending, ties by hashtag."""
    return top_hashtags_of_lines(tweet_lines(spark, tables_dir), k)


def top_hashtag_count_levels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest distinct hashtag counts, each with the greatest hashtag holding it,
    ascending by count: the rule of a reducer that keys its results by count."""
    return top_k_distinct_counts(hashtag_counts(spark, tables_dir), "hashtag", k)


def hashtag_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that differ only in letter case ('#FF', '#ff', '#Ff'), grouped: per spelling
    its count, the number of spellings of its lowercase form and their total count. Only
    forms written in more than one way are listed."""
    counts = hashtag_counts(spark, tables_dir).withColumn("folded", F.lower(F.col("hashtag")))
    w = Window.partitionBy("folded")
    out = counts.select("folded", "hashtag", "n", F.count(F.lit(1)).over(w).alias("variants"),
                        F.sum("n").over(w).cast("bigint").alias("total"))
    return out.where(F.col("variants") > 1)


def extract_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hashtag occurrence with its line and 1-based token position."""
    feed = load(spark, tables_dir, TWEET_FEED, "src_file", "line_no", "value")
    toks = (feed.where(F.col("value").contains("#"))
            .select("src_file", "line_no", F.posexplode(T.tokens(F.col("value"))).alias("p", "tok")))
    return (toks.where(T.is_hashtag(F.col("tok")))
            .select("src_file", "line_no", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("tok").alias("hashtag")))


# -------------------------------------------------------------------------------- days


def day_tokens(lines: DataFrame, col: str = "value") -> DataFrame:
    """Date-shaped, trimmed tokens of field 3 of each non-blank line with at least four
    fields (trailing empty fields not counted).

    Neither condition needs its own test: a blank line has no digits, and a line whose
    field 3 is empty (the only way trailing empty fields could matter) has no tokens there.
    So field 3 of a plain tab split is taken directly, with no full-line trim or regex."""
    field3 = F.get(T.split_tabs(F.col(col)), 3)
    stamped = lines.select(F.explode(T.tokens(field3)).alias("tok"))
    return (stamped.select(T.java_trim(F.col("tok")).alias("day"))
            .where(F.col("day").rlike(T.DAY_SHAPE)))


def day_counts_of_lines(lines: DataFrame) -> DataFrame:
    """Every day token of ``lines`` with its count."""
    return count_by(day_tokens(lines), "day")


def day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day token with its count."""
    return day_counts_of_lines(tweet_lines(spark, tables_dir))


def top_days_of_lines(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` days with the most date tokens in ``lines``."""
    return top_k(day_counts_of_lines(lines), "day", k)


def top_days(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` days with the most tweets."""
    return top_days_of_lines(tweet_lines(spark, tables_dir), k)


# ---------------------------------------------------------------------------- mentions


def mention_handles(lines: DataFrame, col: str = "value") -> DataFrame:
    """One ``handle`` row per distinct raw mention per tab field, normalized."""
    raw = (lines.where(F.col(col).contains("@"))
           .select(F.explode(T.line_raw_mentions(F.col(col))).alias("raw")))
    return raw.select(T.normalize_handle_text(F.col("raw")).alias("handle"))


def mention_counts_of_lines(lines: DataFrame) -> DataFrame:
    """Every mentioned handle of ``lines`` with its count."""
    return count_by(mention_handles(lines), "handle")


def mention_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every handle with its mention count, with no cut."""
    return mention_counts_of_lines(tweet_lines(spark, tables_dir))


def top_mentions_of_lines(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned handles of ``lines``."""
    return top_k(mention_counts_of_lines(lines), "handle", k)


def top_mentions(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most mentioned handles."""
    return top_mentions_of_lines(tweet_lines(spark, tables_dir), k)


def extract_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw mention per tab field, with the field's index."""
    feed = load(spark, tables_dir, TWEET_FEED, "src_file", "line_no", "value")
    fields = (feed.where(F.col("value").contains("@"))
              .select("src_file", "line_no", F.posexplode(T.split_tabs(F.col("value"))).alias("field", "f")))
    raw = fields.select("src_file", "line_no", F.col("field").cast("int").alias("field"),
                        F.explode(T.field_raw_mentions(F.col("f"))).alias("raw"))
    return raw.withColumn("handle", T.normalize_handle_text(F.col("raw")))


# ---------------------------------------------------------------------------- retweets


def retweet_handles(lines: DataFrame, col: str = "value") -> DataFrame:
    """One ``handle`` row per field starting with 'RT' that names a handle."""
    found = (lines.where(F.col(col).contains("RT"))
             .select(F.explode(T.line_retweet_handles(F.col(col))).alias("handle")))
    return found.where(F.col("handle") != "")


def retweet_counts_of_lines(lines: DataFrame) -> DataFrame:
    """Every handle credited by a retweet field of ``lines`` with its count."""
    return count_by(retweet_handles(lines), "handle")


def retweet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every retweeted handle with its count, with no cut."""
    return retweet_counts_of_lines(tweet_lines(spark, tables_dir))


def top_retweeted_users_of_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` handles most often credited by retweet fields of ``lines``."""
    return top_k(retweet_counts_of_lines(lines), "handle", k)


def top_retweeted_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` handles most often credited by a retweet field."""
    return top_retweeted_users_of_lines(tweet_lines(spark, tables_dir), k)


def extract_retweet_handles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each field starting with 'RT' that names a handle: its line, index and handle."""
    feed = load(spark, tables_dir, TWEET_FEED, "src_file", "line_no", "value")
    fields = (feed.where(F.col("value").contains("RT"))
              .select("src_file", "line_no", F.posexplode(T.split_tabs(F.col("value"))).alias("field", "f"))
              .where(F.col("f").startswith("RT")))
    out = fields.select("src_file", "line_no", F.col("field").cast("int").alias("field"),
                        T.retweet_handle_of_field(F.col("f")).alias("handle"))
    return out.where(F.col("handle") != "")


def handle_reach_of_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Mention and retweet counts per handle side by side, 0 where a handle is absent.

    One scan: each line yields its mention handles tagged (1, 0) and its retweet handles
    tagged (0, 1), and one grouped aggregate sums both, so no join of two rankings is needed.
    Both kinds of handle contain '@', which lets the scan skip every other line."""
    v = F.col(col)
    mentions = F.transform(T.line_raw_mentions(v), lambda raw: F.struct(
        T.normalize_handle_text(raw).alias("handle"), F.lit(1).alias("m"), F.lit(0).alias("r")))
    retweets = F.transform(F.filter(T.line_retweet_handles(v), lambda h: h != F.lit("")), lambda h: F.struct(
        h.alias("handle"), F.lit(0).alias("m"), F.lit(1).alias("r")))
    tagged = lines.where(v.contains("@")).select(F.explode(F.concat(mentions, retweets)).alias("t"))
    return (tagged.groupBy(F.col("t.handle").alias("handle"))
            .agg(F.sum("t.m").cast("bigint").alias("mentions"), F.sum("t.r").cast("bigint").alias("retweets")))


def handle_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per handle, its mention count and its retweet count."""
    return handle_reach_of_lines(tweet_lines(spark, tables_dir))


# ------------------------------------------------ result stated in SQL (DuckDB)

HASHTAG_COUNTS_SQL = f"""
SELECT tag AS hashtag, count(*)::BIGINT AS n
FROM (SELECT unnest({S.hashtag_list('value')}) AS tag FROM tweet_feed)
GROUP BY tag
"""

TOP_HASHTAGS_SQL = f"SELECT * FROM ({HASHTAG_COUNTS_SQL}) ORDER BY n DESC, hashtag LIMIT 10"

HASHTAG_COUNT_LEVELS_SQL = f"""
SELECT hashtag, n FROM (
  SELECT n, max(hashtag) AS hashtag FROM ({HASHTAG_COUNTS_SQL}) GROUP BY n ORDER BY n DESC LIMIT 10)
ORDER BY n
"""

EXTRACT_HASHTAGS_SQL = f"""
SELECT src_file, line_no, pos::INTEGER AS pos, tok AS hashtag
FROM (SELECT src_file, line_no, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
      FROM (SELECT src_file, line_no, {S.tokens('value')} AS toks FROM tweet_feed))
WHERE regexp_full_match(tok, {S.HASHTAG_FULL})
"""

DAY_COUNTS_SQL = f"""
SELECT day, count(*)::BIGINT AS n FROM (
  SELECT {S.jtrim('tok')} AS day FROM (
    SELECT unnest({S.tokens('f[4]')}) AS tok FROM (
      SELECT {S.fields_trailing_dropped('value')} AS f FROM tweet_feed WHERE NOT {S.is_blank('value')})
    WHERE len(f) >= 4))
WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
GROUP BY day
"""

TOP_DAYS_SQL = f"SELECT * FROM ({DAY_COUNTS_SQL}) ORDER BY n DESC, day LIMIT 20"

MENTION_COUNTS_SQL = f"""
SELECT {S.normalize_handle('raw')} AS handle, count(*)::BIGINT AS n
FROM (SELECT unnest({S.raw_mention_list('value')}) AS raw FROM tweet_feed)
GROUP BY 1
"""

TOP_MENTIONS_SQL = f"SELECT * FROM ({MENTION_COUNTS_SQL}) ORDER BY n DESC, handle LIMIT 20"

EXTRACT_MENTIONS_SQL = f"""
SELECT src_file, line_no, field, raw, {S.normalize_handle('raw')} AS handle FROM (
  SELECT src_file, line_no, field, unnest(list_distinct(regexp_extract_all(f, {S.RAW_MENTION}))) AS raw FROM (
    SELECT src_file, line_no, unnest(fs) AS f, (generate_subscripts(fs, 1) - 1)::INTEGER AS field
    FROM (SELECT src_file, line_no, string_split(value, chr(9)) AS fs FROM tweet_feed)))
"""

RETWEET_COUNTS_SQL = f"""
SELECT handle, count(*)::BIGINT AS n
FROM (SELECT unnest({S.retweet_handle_list('value')}) AS handle FROM tweet_feed)
GROUP BY handle
"""

TOP_RETWEETED_USERS_SQL = f"SELECT * FROM ({RETWEET_COUNTS_SQL}) ORDER BY n DESC, handle LIMIT 10"

EXTRACT_RETWEET_HANDLES_SQL = f"""
SELECT src_file, line_no, field, {S.retweet_handle('f')} AS handle FROM (
  SELECT src_file, line_no, unnest(fs) AS f, (generate_subscripts(fs, 1) - 1)::INTEGER AS field
  FROM (SELECT src_file, line_no, string_split(value, chr(9)) AS fs FROM tweet_feed))
WHERE starts_with(f, 'RT') AND {S.retweet_handle('f')} <> ''
"""

HANDLE_REACH_SQL = f"""
SELECT coalesce(m.handle, r.handle) AS handle, coalesce(m.n, 0)::BIGINT AS mentions,
       coalesce(r.n, 0)::BIGINT AS retweets
FROM ({MENTION_COUNTS_SQL}) m FULL JOIN ({RETWEET_COUNTS_SQL}) r ON m.handle = r.handle
"""

HASHTAG_CASE_VARIANTS_SQL = f"""
SELECT folded, hashtag, n, variants, total FROM (
  SELECT lower(hashtag) AS folded, hashtag, n, count(*) OVER (PARTITION BY lower(hashtag))::BIGINT AS variants,
         sum(n) OVER (PARTITION BY lower(hashtag))::BIGINT AS total
  FROM ({HASHTAG_COUNTS_SQL}))
WHERE variants > 1
"""
