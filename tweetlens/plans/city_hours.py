"""At which hours each city tweets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetlens.plans.model import tweets_of_both_feeds
from tweetlens.plans.places import geotagged_profile_places, resolve_profile_places
from tweetlens.sources.tables import PLACE_NAMES, load


def author_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id, place_id`` of each profile that names a listed place or, failing that, gives coordinates."""
    named = resolve_profile_places(spark, tables_dir).select("user_id", F.col("place_id").alias("named"))
    nearest = geotagged_profile_places(spark, tables_dir).select("user_id", F.col("place_id").alias("nearest"))
    return (named.join(nearest, "user_id", "full").select("user_id", F.coalesce("named", "nearest").alias("place_id"))
            .where("place_id IS NOT NULL"))


def hour_profile(tweets: DataFrame, homes: DataFrame, places: DataFrame) -> DataFrame:
    """Tweets, authors and share of the city's tweets for every hour of day of each place with tweets.

    Tweets (``user_id, created_at``) are counted per author and hour before they meet the authors' ``homes``
    (``user_id, place_id``), so a busy author brings at most 24 rows to the join. Hours without tweets count 0."""
    per_author = tweets.groupBy("user_id", F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    active = (per_author.join(homes, "user_id").groupBy("place_id", "hour")
              .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("who")))
    # Each active hour also brings all 24 hours of its city, with no tweets.
    hours = active.select("place_id", F.explode(F.concat(
        F.array(F.struct("hour", "n", "who")),
        F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.struct(h.alias("hour"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("who")))
    )).alias("h")).groupBy("place_id", "h.hour").agg(F.sum("h.n").alias("tweets"), F.sum("h.who").alias("authors"))
    return (hours.join(places.select("place_id", "name", "region"), "place_id")
            .select("place_id", "name", "region", "hour", "tweets", "authors",
                    (F.col("tweets") / F.sum("tweets").over(Window.partitionBy("place_id"))).alias("share")))


def city_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweets per hour of day for each city, over both tweet feeds, to see whether posting hours tell cities apart."""
    return hour_profile(tweets_of_both_feeds(spark, tables_dir, "user_id", "created_at"), author_places(spark, tables_dir),
                        load(spark, tables_dir, PLACE_NAMES))
