"""Hours for which a collector delivered no tweet file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetlens.sources.tables import TWEET_FEED, load

#: A delivered file: a day, an hour and the name of the collector.
FILE = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/h([01][0-9]|2[0-3])/([^/]+)\z"


def missing_hours(files: DataFrame) -> DataFrame:
    """``collector, gap_start, gap_end, hours`` for each unbroken run of hours without a file, from ``src_file`` names.

    A collector owes a file for every hour from its own first to the latest hour of any. Gaps show
    between neighbouring hours that have files, so the owed hours are never listed. Other names are ignored."""
    part = lambda n: F.regexp_extract("src_file", FILE, n)
    hour = F.expr("INTERVAL 1 HOUR")
    covered = (files.distinct().select(part(3).alias("collector"), F.concat(part(1), F.lit(" "), part(2), F.lit(":00:00"))
                                       .try_cast("timestamp_ntz").alias("hour"))
               .where("hour IS NOT NULL").distinct())
    latest = covered.agg(F.max("hour").alias("latest")).first()["latest"]
    after = F.lead("hour").over(Window.partitionBy("collector").orderBy("hour"))
    end = F.coalesce(after - hour, F.lit(str(latest)).try_cast("timestamp_ntz"))
    return (covered.select("collector", (F.col("hour") + hour).alias("gap_start"), end.alias("gap_end")).where("gap_start <= gap_end")
            .withColumn("hours", F.timestamp_diff("HOUR", F.col("gap_start"), F.col("gap_end")) + 1))


def feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gaps in the files of the tweet feed."""
    return missing_hours(load(spark, tables_dir, TWEET_FEED, "src_file"))


FEED_GAPS_SQL = r"""
WITH f AS (SELECT DISTINCT regexp_extract(src_file, '/([0-9-]{10})/h([0-9]{2})/([^/]+)$', 3) AS collector,
                  try_cast(regexp_extract(src_file, '/([0-9-]{10})/h([0-9]{2})/([^/]+)$', 1) AS DATE)
                  + to_hours(try_cast(regexp_extract(src_file, '/([0-9-]{10})/h([0-9]{2})/([^/]+)$', 2) AS INTEGER)) AS hour
           FROM tweet_feed WHERE regexp_matches(src_file, '/[0-9]{4}-[0-9]{2}-[0-9]{2}/h([01][0-9]|2[0-3])/[^/]+$')),
owed AS (SELECT collector, unnest(generate_series(min(hour), (SELECT max(hour) FROM f), INTERVAL 1 HOUR)) AS hour
         FROM f WHERE hour IS NOT NULL GROUP BY collector),
missing AS (SELECT *, hour - to_hours((row_number() OVER (PARTITION BY collector ORDER BY hour))::INTEGER) AS run
            FROM owed ANTI JOIN f USING (collector, hour))
SELECT collector, min(hour) AS gap_start, max(hour) AS gap_end, count(*)::BIGINT AS hours FROM missing GROUP BY collector, run
"""
