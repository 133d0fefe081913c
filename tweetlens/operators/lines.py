"""Table transforms over raw lines and parsed fields, reusable across jobs.

Each takes and returns a DataFrame and is built from the column rules in
:mod:`tweetlens.functions`. ``lines`` means a DataFrame with a ``value`` string column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.functions.dates import leading_date


def drop_blank_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Drop lines that are empty after trimming U+0000..U+0020."""
    return lines.where(~T.is_blank(F.col(col)))


def split_fields(lines: DataFrame, names: list[str], col: str = "value") -> DataFrame:
    """Name tab-separated fields by position; lines with fewer fields than ``names`` (trailing
    empty fields not counted) are dropped and extra fields are ignored."""
    f = T.split_tabs_trailing_dropped(F.col(col))
    return (lines.select(f.alias("_f")).where(F.size("_f") >= len(names))
            .select(*[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(names)]))


def explode_fields(lines: DataFrame, col: str = "value") -> DataFrame:
    """One ``field`` row per non-empty tab-separated field."""
    return (lines.select(F.explode(T.split_tabs(F.col(col))).alias("field"))
            .where(F.col("field") != ""))


def explode_tokens(df: DataFrame, col: str, name: str = "token") -> DataFrame:
    """One row per token of ``col``, split on space, tab, LF, CR and form feed."""
    return df.select(F.explode(T.tokens(F.col(col))).alias(name))


def filter_matches(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows whose ``col`` matches the Java regular expression in full."""
    return df.where(F.col(col).rlike(rf"\A(?:{pattern})\z"))


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Case-sensitive substring test."""
    return df.where(F.col(col).contains(text))


def filter_prefix(df: DataFrame, col: str, prefix: str = "RT") -> DataFrame:
    """Case-sensitive prefix test, with no word boundary ('RTFM' starts with 'RT')."""
    return df.where(F.col(col).startswith(prefix))


def parse_dates(df: DataFrame, col: str, name: str = "day") -> DataFrame:
    """Add the leading calendar date of a timestamp string, or null."""
    return df.withColumn(name, leading_date(F.col(col)))


def filter_date_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Keep rows whose leading date of ``col`` lies in [start, end]; unparseable dates drop."""
    day = leading_date(F.col(col))
    return df.where(day.between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def project_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Keep and rename columns: ``{old: new}``."""
    return df.select(*[F.col(old).alias(new) for old, new in renames.items()])


def trim_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Trim U+0000..U+0020 from both ends of each of ``cols``."""
    return df.select(*[T.java_trim(F.col(c)).alias(c) if c in cols else F.col(c) for c in df.columns])


def normalize_text(df: DataFrame, col: str) -> DataFrame:
    """Delete , . ! ? : ; ) ( - from ``col``, then trim and lowercase it."""
    return df.withColumn(col, T.normalize_handle_text(F.col(col)))


def blank_numeric_cities(cities: DataFrame, col: str = "city") -> DataFrame:
    """An all-digit city (a postal code) becomes ''."""
    return cities.withColumn(col, T.blank_if_all_digits(F.col(col)))


def extract_hashtags(df: DataFrame, col: str = "value") -> DataFrame:
    """One ``hashtag`` row per hashtag token of ``col``."""
    return df.select(F.explode(T.hashtags_in(F.col(col))).alias("hashtag"))


def extract_days(lines: DataFrame, col: str = "value") -> DataFrame:
    """Date-shaped, trimmed tokens of field 3 of non-blank lines with four or more fields."""
    from tweetlens.plans.rankings import day_tokens

    return day_tokens(lines, col)


def extract_mentions(df: DataFrame, col: str) -> DataFrame:
    """The distinct raw mentions of each value of ``col`` (one field), with leading space."""
    return df.select(F.explode(T.field_raw_mentions(F.col(col))).alias("mention"))


def extract_first_mention(df: DataFrame, col: str) -> DataFrame:
    """The handle a retweet field credits; fields naming none are dropped."""
    handle = F.regexp_extract(F.col(col), T.RETWEET_HANDLE, 1)
    return df.select(handle.alias("handle")).where(F.col("handle") != "")
