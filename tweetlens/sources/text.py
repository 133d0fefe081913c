"""Readers for tweet and profile files as they land: text lines or headerless TSV records.

Lines end at LF only, so a stray carriage return stays part of its line. Compressed files
(``.gz``, ``.bz2``, ...) are decoded by the Hadoop codecs Spark picks from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: The four positional fields of a tweet record, all strings.
TWEET_SCHEMA = StructType([StructField(name, StringType(), True)
                           for name in ("user_id", "tweet_id", "text", "created_at")])

#: The two positional fields of a profile record, all strings.
USER_SCHEMA = StructType([StructField(name, StringType(), True) for name in ("user_id", "location")])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per LF-terminated line of every file under ``path``."""
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)


def _read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Split each non-empty line on tabs into the schema's fields, by position.

    Spark's CSV source also drops lines made only of white space, and may quote or escape;
    these files have neither quoting nor escapes, so the lines are split directly."""
    fields = F.split(F.col("value"), "\t", -1)
    cols = [F.when(F.get(fields, i) != "", F.get(fields, i)).cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]
    return read_lines(spark, path).where(F.col("value") != "").select(*cols)


def _read_quoted_tsv(spark: SparkSession, path: str, schema: StructType, quote: str) -> DataFrame:
    """Files written with CSV quoting: Spark's CSV source with the quote character."""
    return (spark.read.schema(schema).option("sep", "\t").option("header", "false").option("quote", quote)
            .option("lineSep", "\n").option("mode", "PERMISSIVE").option("recursiveFileLookup", "true").csv(path))


def read_tweets(spark: SparkSession, path: str, quote: str | None = None) -> DataFrame:
    """Tweet files as ``user_id, tweet_id, text, created_at`` strings.

    By default there is no quote handling, because tweet text can open a quote it never
    closes. Missing and empty fields are null, fields past the fourth are ignored and
    empty lines are skipped. Pass ``quote='"'`` for files written with CSV quoting; Spark's
    CSV source then also skips lines made only of white space."""
    if quote:
        return _read_quoted_tsv(spark, path, TWEET_SCHEMA, quote)
    return _read_tsv(spark, path, TWEET_SCHEMA)


def read_users(spark: SparkSession, path: str, quote: str | None = None) -> DataFrame:
    """Profile files as ``user_id, location`` strings, with the same rules as tweets."""
    if quote:
        return _read_quoted_tsv(spark, path, USER_SCHEMA, quote)
    return _read_tsv(spark, path, USER_SCHEMA)
