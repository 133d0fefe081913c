"""Command line: ``python -m tweetlens <command> ...`` (or ``spark-submit`` of this module).

Commands:

- ``rankings TWEETS USERS OUT``: read tweet and profile files once and write the six
  rankings to ``OUT/<ranking>``.
- ``ranking NAME TWEETS USERS OUT [--k N] [--place P] [--start DAY] [--end DAY]``: run one ranking
  with its own parameters and write it to the new folder ``OUT``.
- ``ingest TABLES OUT``: parse the tweet feed and the profile dump into tables and
  quarantines under ``OUT``, and print the line counts.
- ``refresh TABLES OUT DAY``: bring the per-day tweet summary in ``OUT`` up to date with the lines that landed on
  ``DAY`` (yyyy-MM-dd).
- ``live-cities TWEETS EDITS PROFILES OUT [--once]``: keep tweets per city current in ``OUT`` while Parquet files of
  tweet lines and profile edits land, until stopped or, with ``--once``, until all present files are read.
- ``search TABLES INDEX WORD... [--k N]``: find tweets by words; the index is built first if ``INDEX`` has none.
- ``report NAME TABLES OUT``: run one report over the tables folder and write it as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from tweetlens.session import build_session

REPORTS = {
    "top_hashtags": ("rankings", "top_hashtags"),
    "top_days": ("rankings", "top_days"),
    "top_mentions": ("rankings", "top_mentions"),
    "top_retweeted_users": ("rankings", "top_retweeted_users"),
    "top_cities": ("cities", "top_cities"),
    "top_active_users": ("active_users", "top_active_users"),
    "hashtag_counts": ("rankings", "hashtag_counts"),
    "day_counts": ("rankings", "day_counts"),
    "city_totals": ("cities", "city_totals"),
    "dedupe_tweets": ("ingest", "dedupe_tweets"),
    "feed_quality_report": ("ingest", "feed_quality_report"),
    "profile_quality_report": ("ingest", "profile_quality_report"),
    "upsert_profile_updates": ("profiles", "upsert_profile_updates"),
    "profile_history": ("profiles", "profile_history"),
    "hashtag_daily_counts": ("hashtags", "hashtag_daily_counts"),
    "trending_hashtags": ("hashtags", "trending_hashtags"),
    "user_activity_summary": ("activity", "user_activity_summary"),
    "user_sessions": ("activity", "user_sessions"),
    "daily_active_users": ("activity", "daily_active_users"),
    "link_domains": ("words", "link_domains"),
    "word_counts": ("words", "word_counts"),
    "handle_pagerank": ("graph", "handle_pagerank"),
    "resolve_profile_places": ("places", "resolve_profile_places"),
    "tweets_per_region": ("places", "tweets_per_region"),
}


def _report(name: str):
    import importlib

    module, func = REPORTS[name]
    return getattr(importlib.import_module(f"tweetlens.plans.{module}"), func)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tweetlens", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("rankings", help="six rankings from tweet and profile files")
    r.add_argument("tweets")
    r.add_argument("users")
    r.add_argument("out")
    o = sub.add_parser("ranking", help="one ranking from tweet and profile files")
    o.add_argument("name")
    o.add_argument("tweets")
    o.add_argument("users")
    o.add_argument("out")
    o.add_argument("--k", type=int)
    for option in ("--place", "--start", "--end"):
        o.add_argument(option)
    i = sub.add_parser("ingest", help="tweet and profile tables with quarantines")
    i.add_argument("tables")
    i.add_argument("out")
    p = sub.add_parser("report", help="one report over the tables, written as Parquet")
    p.add_argument("name", choices=sorted(REPORTS))
    p.add_argument("tables")
    p.add_argument("out")
    f = sub.add_parser("refresh", help="take one landing day into the per-day summary")
    f.add_argument("tables")
    f.add_argument("out")
    f.add_argument("day", type=dt.date.fromisoformat)
    c = sub.add_parser("live-cities", help="tweets per city while files arrive")
    for path in ("tweets", "edits", "profiles", "out"):
        c.add_argument(path)
    c.add_argument("--once", action="store_true")
    s = sub.add_parser("search", help="find tweets by words")
    s.add_argument("tables")
    s.add_argument("index")
    s.add_argument("words", nargs="+")
    s.add_argument("--k", type=int, default=10)
    t = sub.add_parser("store", help="tables that can be corrected later: tweets, rejected lines, profile lines")
    t.add_argument("tables")
    t.add_argument("out")
    sub.add_parser("repair", help="move tweets with tabs in their text from the rejected lines to the tweets").add_argument("stored")
    e = sub.add_parser("erase", help="remove all stored lines of users who deleted their profile")
    e.add_argument("tables")
    e.add_argument("stored")
    args = parser.parse_args(argv)

    spark = build_session("tweetlens")
    if args.command == "rankings":
        from tweetlens.plans.outputs import run_all_rankings

        run_all_rankings(spark, args.tweets, args.users, args.out).show(100, truncate=False)
    elif args.command == "ranking":
        from tweetlens.plans.single_ranking import run_ranking

        given = {p: v for p in ("k", "place", "start", "end") if (v := getattr(args, p)) is not None}
        run_ranking(spark, args.name, args.tweets, args.users, args.out, **given).show(100, truncate=False)
    elif args.command == "ingest":
        from tweetlens.plans.ingest import write_profile_ingest, write_tweet_ingest
        from tweetlens.sources.tables import PROFILE_DUMP, TWEET_FEED, load

        feed = load(spark, args.tables, TWEET_FEED, "src_file", "line_no", "landed_at", "value")
        dump = load(spark, args.tables, PROFILE_DUMP, "src_file", "line_no", "value")
        counts = {"tweets": write_tweet_ingest(spark, feed, f"{args.out}/tweets"),
                  "profiles": write_profile_ingest(spark, dump, f"{args.out}/profiles")}
        print(json.dumps(counts))
    elif args.command == "refresh":
        from tweetlens.plans.daily import DailySummary
        from tweetlens.plans.ingest import FEED_COLUMNS
        from tweetlens.sources.tables import TWEET_FEED, load

        touched = DailySummary(spark, args.out).add_day(load(spark, args.tables, TWEET_FEED, *FEED_COLUMNS), args.day)
        print(json.dumps({"changed_days": touched}))
    elif args.command == "live-cities":
        from tweetlens.plans.ingest import ingest_profiles_of_dump
        from tweetlens.streaming.live_cities import LiveCityTotals

        profiles = ingest_profiles_of_dump(spark.read.parquet(args.profiles).select("src_file", "line_no", "value"))
        LiveCityTotals(spark, args.out).start(args.tweets, args.edits, profiles, available_now=args.once).awaitTermination()
    elif args.command == "search":
        from tweetlens.plans.ingest import tweets
        from tweetlens.plans.search import build_index, search
        from tweetlens.sources.releases import Releases

        if not Releases(spark, args.index).number():
            build_index(spark, tweets(spark, args.tables, "text"), args.index)
        search(spark, args.index, [" ".join(args.words)], args.k).show(args.k, truncate=False)
    elif args.command in ("store", "repair", "erase"):
        from tweetlens.plans.ingest import FEED_COLUMNS
        from tweetlens.plans.stored_lines import StoredLines
        from tweetlens.sources.tables import PROFILE_DUMP, PROFILE_UPDATES, TWEET_FEED, load

        if args.command == "store":
            StoredLines(spark, args.out).fill(load(spark, args.tables, TWEET_FEED, *FEED_COLUMNS), load(spark, args.tables, PROFILE_DUMP))
        elif args.command == "repair":
            print(json.dumps({"repaired": StoredLines(spark, args.stored).repair().count()}))
        else:
            print(json.dumps({"users": StoredLines(spark, args.stored).erase(load(spark, args.tables, PROFILE_UPDATES)).count()}))
    else:
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
