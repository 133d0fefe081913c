"""One ranking from files to a folder, with its own parameters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlens.operators.relational import ranking_order, with_rank
from tweetlens.plans import active_users, cities, rankings
from tweetlens.plans.outputs import check_new_folders
from tweetlens.sources import sinks
from tweetlens.sources.text import read_lines


def _active(tweets: DataFrame, users: DataFrame, **parameters) -> DataFrame:
    return active_users.top_active_users_of_records(active_users.tweet_records(tweets), active_users.profile_records(users), **parameters)


@dataclass(frozen=True)
class Ranking:
    """How to rank tweet lines and profile lines, the name of the ranked column, and how to write the result."""

    rank: Callable[..., DataFrame]
    key: str
    tuples: bool = False
    parameters: frozenset[str] = frozenset({"k"})


RANKINGS = {
    "top_hashtags": Ranking(lambda tweets, users, **p: rankings.top_hashtags_of_lines(tweets, **p), "hashtag"),
    "top_days": Ranking(lambda tweets, users, **p: rankings.top_days_of_lines(tweets, **p), "day"),
    "top_cities": Ranking(cities.top_cities_of_lines, "city"),
    "top_mentions": Ranking(lambda tweets, users, **p: rankings.top_mentions_of_lines(tweets, **p), "handle", True),
    "top_retweeted_users": Ranking(lambda tweets, users, **p: rankings.top_retweeted_users_of_lines(tweets, **p), "handle", True),
    "top_active_users": Ranking(_active, "user_id", False, frozenset({"k", "place", "start", "end"})),
}


def chosen(name: str, parameters: dict) -> Ranking:
    """The ranking called ``name``; an error if there is none or it can't take ``parameters``."""
    if name not in RANKINGS:
        raise ValueError(f"unknown ranking {name}; there are {', '.join(RANKINGS)}")
    unknown = set(parameters) - RANKINGS[name].parameters
    if unknown:
        raise ValueError(f"{name} has no parameter {', '.join(sorted(unknown))}")
    if parameters.get("k", 1) < 1:
        raise ValueError("k must be 1 or more")
    for day in (parameters[p] for p in ("start", "end") if p in parameters):
        dt.date.fromisoformat(str(day))
    return RANKINGS[name]


def run_ranking(spark: SparkSession, name: str, tweets_path: str, users_path: str, out_dir: str, **parameters) -> DataFrame:
    """Rank the lines of tweet and profile files, write the result to the new folder ``out_dir`` and
    return it as read back: ``rank, key, n``.

    Parameters left out take the ranking's defaults. Handles are written as ``(handle,count)`` lines,
    all else as ``key<TAB>count``. A parameter that is wrong, or a folder that exists, is an error before anything is written."""
    ranking = chosen(name, parameters)
    check_new_folders(spark, [out_dir])
    rows = ranking.rank(read_lines(spark, tweets_path), read_lines(spark, users_path), **parameters)
    write, read = ((sinks.write_count_tuples, sinks.read_counts_of_tuples) if ranking.tuples else
                   (sinks.write_counts_tsv, sinks.read_counts_tsv))
    write(rows, out_dir, ranking.key)
    return with_rank(read(spark, out_dir), ranking_order("key")).select(F.col("rank").cast("int").alias("rank"), "key", "n")
