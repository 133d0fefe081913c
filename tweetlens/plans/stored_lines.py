"""Stored tweets, rejected lines and profile lines, and the jobs that correct them later.

The tables are published together, as versions that list the files of each table. A correction writes
anew only the files that hold rows it changes and publishes all tables at once, so readers see all of
it or nothing, and a run that stopped half-way can simply be run again.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.functions.dates import parse_created_at
from tweetlens.plans import ingest
from tweetlens.plans import sqltext as S
from tweetlens.session import fresh_dir, work_dir
from tweetlens.sources.releases import Releases
from tweetlens.sources.tables import PROFILE_DUMP, PROFILE_UPDATES, TWEET_FEED, load

#: The stored tables, each with its column in the report of erased lines.
REPORTED = {"tweets": "tweets", "quarantine": "quarantined", "profile_lines": "profile_lines"}


def _user(table: str) -> Column:
    """Whom a stored row belongs to."""
    return F.col("user_id") if table == "tweets" else T.java_trim(T.before_first_tab(F.col("value")))


def deleted_users(updates: DataFrame) -> DataFrame:
    """``user_id, deleted_at`` of the users whose latest edit, by the time they made it, deletes their profile."""
    last = F.max(F.struct("updated_at", "update_id", "op")).alias("last")
    return (updates.groupBy(T.java_trim(F.col("user_id")).alias("user_id")).agg(last)
            .where("last.op = 'delete'").select("user_id", F.col("last.updated_at").alias("deleted_at")))


def with_repairs(rejected: DataFrame) -> DataFrame:
    """Rejected lines with ``repaired``: the tweet in lines whose text holds tabs, else null.

    In these lines everything between the tweet id and the last field is text."""
    fields = T.split_tabs(F.col("value"))
    user_id, tweet_id = T.java_trim(F.get(fields, 0)), F.get(fields, 1)
    tweet = F.struct(user_id.alias("user_id"), F.when(tweet_id.rlike(T.ALL_DIGITS), tweet_id.try_cast("bigint")).alias("tweet_id"),
                     F.array_join(F.slice(fields, F.lit(3), F.greatest(F.size(fields) - 3, F.lit(0))), "\t").alias("text"),
                     parse_created_at(F.element_at(fields, -1)).alias("created_at"))
    usable = (F.size(fields) >= 5) & user_id.rlike(T.ALL_DIGITS) & tweet["tweet_id"].isNotNull() & tweet["created_at"].isNotNull()
    return rejected.withColumn("repaired", F.when(usable, tweet))


class StoredLines:
    """The tables under ``root``: ``tweets``, ``quarantine`` and, if given, ``profile_lines``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.releases = spark, Releases(spark, root)

    def table(self, name: str) -> DataFrame:
        """A table as the latest version has it."""
        return self.spark.read.parquet(*self.releases.current()[name])

    def _written(self, rows: DataFrame, name: str) -> DataFrame:
        return self.spark.read.parquet(self.releases.write(rows, name))

    def _replaced(self, files: list[str], touched: DataFrame, new: DataFrame) -> list[str]:
        """The list of a table's files with those named in ``touched`` replaced by the files of ``new``."""
        names = self._names(touched)
        return [f for f in files if f.rsplit("/", 1)[1] not in names] + _files(new)

    def _names(self, touched: DataFrame) -> set[str]:
        return {r.file_name for r in touched.select("file_name").distinct().collect()}

    def _read(self, files: list[str], names: set[str]) -> DataFrame:
        return self.spark.read.parquet(*(f for f in files if f.rsplit("/", 1)[1] in names))

    def fill(self, feed: DataFrame, profile_lines: DataFrame | None = None) -> None:
        """Publish the first version from landed tweet lines and the profile dump.

        Tweets are kept in the order of their authors, so that erasing one touches few files. A busy author spreads
        over several."""
        work_dir(self.spark)
        parsed = ingest.parse_lines(ingest.distinct_lines(feed)).checkpoint()
        tables = {"tweets": ingest.well_formed(parsed).repartitionByRange("user_id", "src_file", "line_no"),
                  "quarantine": parsed.where("reason IS NOT NULL").select("src_file", "line_no", "landed_at", "reason", "value")}
        if profile_lines is not None:
            tables["profile_lines"] = profile_lines.select("src_file", "line_no", "value")
        self.releases.publish({name: _files(self._written(rows, name)) for name, rows in tables.items()}, 0)

    def erase(self, updates: DataFrame) -> DataFrame:
        """Remove every stored line of users who deleted their profile. Returns one row per such user: ``user_id,
        deleted_at`` and the number of lines removed from each table.

        Publishes nothing if no line was found. Earlier versions still hold the lines: delete the files that the latest
        version doesn't list once nobody reads them."""
        after, version = self.releases.number(), self.releases.current()
        erased = self._written(deleted_users(updates), "erased")
        report, changed = erased, dict(version)
        for name, column in REPORTED.items():
            if name not in version:
                report = report.withColumn(column, F.lit(0).cast("bigint"))
                continue
            rows = self.spark.read.parquet(*version[name]).select(_user(name).alias("user_id"), "_metadata.file_name")
            found = self._written(rows.join(erased, "user_id", "left_semi").groupBy("user_id", "file_name")
                                  .agg(F.count(F.lit(1)).alias("n")), "found")
            report = (report.join(found.groupBy("user_id").agg(F.sum("n").alias(column)), "user_id", "left")
                      .withColumn(column, F.coalesce(column, F.lit(0).cast("bigint"))))
            if names := self._names(found):
                old = self._read(version[name], names)
                gone = erased.select(F.col("user_id").alias("erased_user"))
                new = self._written(old.join(gone, _user(name) == F.col("erased_user"), "left_anti"), name)
                if not new.join(gone, _user(name) == F.col("erased_user"), "left_semi").isEmpty():
                    raise RuntimeError(f"{name} still holds lines of erased users; nothing was published")
                changed[name] = self._replaced(version[name], found, new)
        report = self._written(report, "report")
        if changed != version:
            self.releases.publish(changed, after)
        return report

    def repair(self) -> DataFrame:
        """Move rejected lines that are tweets with tabs in their text to the tweets. Returns these tweets, with
        ``is_new`` where no stored tweet had their id before. Run again, it finds none."""
        after, version = self.releases.number(), self.releases.current()
        rejected = with_repairs(self.table("quarantine").select("*", "_metadata.file_name")).where("repaired IS NOT NULL")
        known = self.table("tweets").select("tweet_id").distinct().withColumn("known", F.lit(True))
        repaired = self._written(rejected.select("src_file", "line_no", "landed_at", "file_name", "repaired.*").join(known, "tweet_id", "left")
                                 .withColumn("is_new", F.col("known").isNull()).drop("known"), "repaired")
        if names := self._names(repaired):
            old = self._read(version["quarantine"], names)
            left = self._written(with_repairs(old).where("repaired IS NULL").drop("repaired"), "quarantine")
            if left.count() + repaired.count() != old.count():
                raise RuntimeError("repaired and remaining lines don't add up; nothing was published")
            added = self._written(repaired.select(*ingest.TWEET_COLUMNS), "tweets")
            self.releases.publish(version | {"tweets": version["tweets"] + _files(added),
                                             "quarantine": self._replaced(version["quarantine"], repaired, left)}, after)
        return repaired.select("src_file", "line_no", "user_id", "tweet_id", "text", "created_at", "is_new")


def _files(rows: DataFrame) -> list[str]:
    return sorted(unquote(f) for f in rows.inputFiles())


def erase_deleted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tweets, rejected lines and profile lines, erase the users who deleted their profile, and report what went."""
    stored = StoredLines(spark, fresh_dir(spark, "stored"))
    stored.fill(load(spark, tables_dir, TWEET_FEED, *ingest.FEED_COLUMNS), load(spark, tables_dir, PROFILE_DUMP, "src_file", "line_no", "value"))
    return stored.erase(load(spark, tables_dir, PROFILE_UPDATES, "update_id", "user_id", "op", "updated_at"))


def repair_tweet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the tweets and rejected lines, and recover the tweets that were rejected for tabs in their text."""
    stored = StoredLines(spark, fresh_dir(spark, "stored"))
    stored.fill(load(spark, tables_dir, TWEET_FEED, *ingest.FEED_COLUMNS))
    return stored.repair()


# ------------------------------------------------ result stated in SQL (DuckDB)

_LINE_USER = S.jtrim("split_part(value, chr(9), 1)")

ERASE_DELETED_USERS_SQL = f"""
WITH last AS (SELECT {S.jtrim('user_id')} AS user_id, max({{'updated_at': updated_at, 'update_id': update_id, 'op': op}}) AS e
              FROM profile_updates GROUP BY 1),
     t AS (SELECT user_id, count(*) AS n FROM ({ingest.INGEST_TWEET_LINES_SQL}) GROUP BY 1),
     q AS (SELECT {_LINE_USER} AS user_id, count(*) AS n FROM ({ingest.QUARANTINE_TWEET_LINES_SQL}) GROUP BY 1),
     p AS (SELECT {_LINE_USER} AS user_id, count(*) AS n FROM profile_dump GROUP BY 1)
SELECT last.user_id, e.updated_at AS deleted_at, coalesce(t.n, 0)::BIGINT AS tweets, coalesce(q.n, 0)::BIGINT AS quarantined,
       coalesce(p.n, 0)::BIGINT AS profile_lines
FROM last LEFT JOIN t ON t.user_id = last.user_id LEFT JOIN q ON q.user_id = last.user_id LEFT JOIN p ON p.user_id = last.user_id
WHERE e.op = 'delete'
"""

REPAIR_TWEET_LINES_SQL = f"""
WITH split AS (SELECT *, string_split(value, chr(9)) AS f FROM ({ingest.QUARANTINE_TWEET_LINES_SQL})),
     typed AS (SELECT src_file, line_no, {S.jtrim('f[1]')} AS user_id,
                      CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN try_cast(f[2] AS BIGINT) END AS tweet_id,
                      array_to_string(f[3:len(f) - 1], chr(9)) AS text,
                      CASE WHEN regexp_full_match(f[-1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}( \\+0000)?')
                           THEN try_strptime(replace(substr(f[-1], 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS created_at
               FROM split WHERE len(f) >= 5)
SELECT *, tweet_id NOT IN (SELECT tweet_id FROM ({ingest.INGEST_TWEET_LINES_SQL})) AS is_new
FROM typed WHERE regexp_full_match(user_id, '[0-9]+') AND tweet_id IS NOT NULL AND created_at IS NOT NULL
"""
