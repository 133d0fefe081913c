"""Jobs that write rankings to files, and the all-rankings entry point.

``run_all_rankings`` scans the tweet files once and the profile files once. Each scan turns
a line into tagged keys for every ranking it feeds, and one grouped count per scan serves
all of them. The two count tables (one row per distinct key, far smaller than the input)
are checkpointed to the shared checkpoint folder, and the six rankings are derived from
them, so no ranking rescans the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.functions import text as T
from tweetlens.functions.dates import leading_date
from tweetlens.operators.relational import ranking_order, top_k_per_group
from tweetlens.plans import active_users as A
from tweetlens.plans.ingest import INGEST_TWEET_LINES_SQL, ingest_tweet_lines
from tweetlens.plans.rankings import HASHTAG_COUNTS_SQL, MENTION_COUNTS_SQL, hashtag_counts, mention_counts
from tweetlens.session import fresh_dir, work_dir
from tweetlens.sources import sinks
from tweetlens.sources.text import read_lines

RANKINGS = ("top_hashtags", "top_days", "top_cities", "top_mentions", "top_retweeted_users", "top_active_users")


def write_counts_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full hashtag count as ``hashtag<TAB>n`` lines to a new folder and return
    the folder read back as ``key, n``."""
    path = fresh_dir(spark, "hashtag_counts_tsv")
    sinks.write_counts_tsv(hashtag_counts(spark, tables_dir), path, key="hashtag")
    return sinks.read_counts_tsv(spark, path)


def write_count_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the full mention count as ``(handle,n)`` lines and return the lines read back."""
    path = fresh_dir(spark, "mention_count_tuples")
    sinks.write_count_tuples(mention_counts(spark, tables_dir), path, key="handle")
    return sinks.read_count_tuples(spark, path)


ARCHIVE_COLUMNS = ("src_file", "line_no", "tweet_id", "user_id", "created_at", "day")


def archive_tweets(spark: SparkSession, tweets: DataFrame, path: str) -> DataFrame:
    """Write parsed tweets to ``path`` partitioned by tweet day (only the days present are
    replaced) and return the archive as read back."""
    rows = tweets.select(*ARCHIVE_COLUMNS[:-1], F.col("created_at").cast("date").alias("day"))
    sinks.write_partitioned_by_day(rows, path)
    return spark.read.parquet(path).select(*ARCHIVE_COLUMNS)


def archive_tweets_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ingested tweet lines by day in a new folder and return the archive."""
    return archive_tweets(spark, ingest_tweet_lines(spark, tables_dir), fresh_dir(spark, "tweet_archive"))


def _tweet_keys(lines: DataFrame, place_start, place_end) -> DataFrame:
    """Every key a tweet line contributes to the line-based rankings, tagged by ranking."""
    v = F.col("value")

    def tagged(tag: str, keys):
        return F.transform(keys, lambda key: F.struct(F.lit(tag).alias("a"), key.alias("key")))

    nonblank = ~T.is_blank(v)
    fields = T.split_tabs_trailing_dropped(v)
    day_toks = F.when(nonblank & (F.size(fields) >= 4), T.tokens(F.get(fields, 3))).otherwise(F.array())
    days = F.filter(F.transform(day_toks, T.java_trim), lambda d: d.rlike(T.DAY_SHAPE))
    mentions = F.transform(T.line_raw_mentions(v), T.normalize_handle_text)
    retweets = F.filter(T.line_retweet_handles(v), lambda h: h != F.lit(""))
    city_user = F.when(nonblank, F.array(T.java_trim(T.before_first_tab(v)))).otherwise(F.array())
    records = T.split_tabs(v)
    raw_user = F.get(records, 0)
    day = leading_date(F.get(records, 3))
    in_range = (v != "") & (raw_user != "") & day.between(F.lit(A._as_date(place_start)), F.lit(A._as_date(place_end)))
    active_user = F.when(in_range, F.array(raw_user)).otherwise(F.array())
    keys = F.concat(tagged("top_hashtags", T.hashtags_in(v)), tagged("top_days", days),
                    tagged("top_mentions", mentions), tagged("top_retweeted_users", retweets),
                    tagged("city_user", city_user), tagged("active_user", active_user))
    return lines.select(F.explode(keys).alias("t")).select("t.a", "t.key")


def _profile_keys(lines: DataFrame, place: str) -> DataFrame:
    """Per profile line: its city under the city ranking's rule and whether it names the place."""
    v = F.col("value")
    fields = T.split_tabs_trailing_dropped(v)
    usable = ~T.is_blank(v) & (F.size(fields) >= 2)
    city = T.blank_if_all_digits(T.city_of_location(F.get(fields, 1)))
    city_row = F.when(usable, F.array(F.struct(F.lit("city").alias("a"), T.java_trim(F.get(fields, 0)).alias("key"),
                                               city.alias("city"))))
    records = T.split_tabs(v)
    names_place = (v != "") & (F.get(records, 0) != "") & F.get(records, 1).contains(place)
    place_row = F.when(names_place, F.array(F.struct(F.lit("place").alias("a"), F.get(records, 0).alias("key"),
                                                     F.lit(None).cast("string").alias("city"))))
    both = F.concat(F.coalesce(city_row, F.array()), F.coalesce(place_row, F.array()))
    return lines.select(F.explode(both).alias("t")).select("t.a", "t.key", "t.city")


def check_new_folders(spark: SparkSession, paths: list[str]) -> None:
    """Raise an error if one of the folders exists."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        if p.getFileSystem(conf).exists(p):
            raise FileExistsError(f"output folder already exists: {path}")


def run_all_rankings(spark: SparkSession, tweets_path: str, users_path: str, out_dir: str,
                     hashtags_k: int = 10, days_k: int = 20, cities_k: int = 11, mentions_k: int = 20,
                     retweets_k: int = 10, place: str = A.DEFAULT_PLACE, start=A.DEFAULT_START,
                     end=A.DEFAULT_END, active_k: int = 10) -> DataFrame:
    """Read tweet and profile files once, write the six rankings to ``out_dir/<ranking>``
    as ``key<TAB>n`` lines, and return them stacked as ``analysis, rank, key, n``."""
    targets = {name: f"{out_dir.rstrip('/')}/{name}" for name in RANKINGS}
    check_new_folders(spark, list(targets.values()))

    work_dir(spark)
    tweet_counts = (_tweet_keys(read_lines(spark, tweets_path), start, end)
                    .groupBy("a", "key").agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    profile_keys = (_profile_keys(read_lines(spark, users_path), place)
                    .groupBy("a", "key").agg(F.max("city").alias("city"), F.count(F.lit(1)).alias("n"))).checkpoint()

    def counts_of(tag: str) -> DataFrame:
        return tweet_counts.where(F.col("a") == tag).select("key", "n")

    users = counts_of("city_user").withColumnRenamed("key", "user_id")
    cities = profile_keys.where(F.col("a") == "city").select(F.col("key").alias("user_id"), "city")
    per_user = users.join(cities, "user_id", "full").select(
        F.coalesce("city", F.lit("")).alias("key"), F.coalesce("n", F.lit(0)).alias("n"))
    city_totals = per_user.groupBy("key").agg(F.sum("n").cast("bigint").alias("n"))
    places = profile_keys.where(F.col("a") == "place").select(F.col("key").alias("user_id"), F.col("n").alias("p"))
    active = (counts_of("active_user").withColumnRenamed("key", "user_id").join(places, "user_id")
              .select(F.col("user_id").alias("key"), (F.col("n") * F.col("p")).alias("n")))

    limits = {"top_hashtags": hashtags_k, "top_days": days_k, "top_cities": cities_k, "top_mentions": mentions_k,
              "top_retweeted_users": retweets_k, "top_active_users": active_k}
    line_based = (tweet_counts.where(F.col("a").isin("top_hashtags", "top_days", "top_mentions", "top_retweeted_users"))
                  .select(F.col("a").alias("analysis"), "key", "n"))
    stacked = (line_based.unionByName(city_totals.select(F.lit("top_cities").alias("analysis"), "key", "n"))
               .unionByName(active.select(F.lit("top_active_users").alias("analysis"), "key", "n")))
    limit = F.coalesce(*[F.when(F.col("analysis") == name, F.lit(k)) for name, k in limits.items()])
    ranked = top_k_per_group(stacked, "analysis", ranking_order("key"), max(limits.values()))
    ranked = (ranked.where(F.col("rank") <= limit)
              .select("analysis", F.col("rank").cast("int").alias("rank"), "key", F.col("n").cast("bigint").alias("n"))
              .checkpoint())
    for name in RANKINGS:
        ranking = ranked.where(F.col("analysis") == name).select("key", "n")
        if name in ("top_mentions", "top_retweeted_users"):
            sinks.write_count_tuples(ranking, targets[name])
        else:
            sinks.write_counts_tsv(ranking, targets[name])
    return ranked


# ------------------------------------------------ result stated in SQL (DuckDB)

WRITTEN_HASHTAG_COUNTS_SQL = f"SELECT hashtag AS key, n FROM ({HASHTAG_COUNTS_SQL})"

WRITTEN_MENTION_TUPLES_SQL = f"SELECT '(' || handle || ',' || n::VARCHAR || ')' AS line FROM ({MENTION_COUNTS_SQL})"

ARCHIVE_TWEETS_BY_DAY_SQL = f"""
SELECT src_file, line_no, tweet_id, user_id, created_at, CAST(created_at AS DATE) AS day
FROM ({INGEST_TWEET_LINES_SQL})
"""
