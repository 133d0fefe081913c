"""Per-key event sequences (sessions, sliding counts) without one window per key.

A window partitioned by user alone sends all of one user's rows to one task; an automated
account holding a tenth of all tweets would then hold a tenth of the data in a single task.
These operators partition by (key, time bucket) instead. What a row needs from outside its
bucket (the previous event, the events just after it) comes from a per-bucket summary, one
row per (key, bucket), whose per-key window holds at most one row per bucket of the time
span, or from copies of the next bucket's rows.

Times are taken as zone-free microseconds since 1970-01-01, so a session time zone or a
daylight-saving shift cannot reorder events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tweetlens.functions.dates import ntz_lit

_EPOCH = dt.datetime(1970, 1, 1)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a zone-free timestamp."""
    return F.timestamp_diff("MICROSECOND", ntz_lit(_EPOCH), ts.cast("timestamp_ntz"))


def sessionize(events: DataFrame, key: str, ts: str, tiebreak: str, gap_micros: int,
               bucket_micros: int = 3_600_000_000, name: str = "session_no") -> DataFrame:
    """Number each key's sessions 1, 2, ... in time order; a gap over ``gap_micros`` since the
    key's previous event (by ``ts`` then ``tiebreak``) starts a new session.

    One window pass per (key, bucket) finds the gaps inside each bucket. A per-bucket
    summary of that same pass (first and last time, gaps inside) decides whether each
    bucket's first event starts a session and how many sessions began in earlier buckets;
    it is joined back, and a running sum inside the bucket gives the session number."""
    e = (events.withColumn("_t", epoch_micros(F.col(ts)))
         .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros))))
    in_bucket = Window.partitionBy(key, "_b").orderBy("_t", tiebreak)
    e = e.withColumn("_lag", F.lag("_t").over(in_bucket))
    e = e.withColumn("_inner", (F.col("_lag").isNotNull() & ((F.col("_t") - F.col("_lag")) > gap_micros)).cast("int"))

    by_key = Window.partitionBy(key).orderBy("_b")
    buckets = e.groupBy(key, "_b").agg(F.min("_t").alias("_bmin"), F.max("_t").alias("_bmax"),
                                       F.sum("_inner").alias("_inner_n"))
    prev_max = F.lag("_bmax").over(by_key)
    buckets = buckets.withColumn("_first", (prev_max.isNull() | ((F.col("_bmin") - prev_max) > gap_micros)).cast("int"))
    buckets = buckets.withColumn("_offset", F.coalesce(
        F.sum(F.col("_first") + F.col("_inner_n")).over(by_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    out = e.join(buckets.select(key, "_b", "_first", "_offset"), [key, "_b"])
    start = F.when(F.col("_lag").isNull(), F.col("_first")).otherwise(F.col("_inner"))
    running = F.sum(start).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0))
    out = out.withColumn(name, (F.col("_offset") + running).cast("int"))
    return out.drop("_t", "_b", "_lag", "_inner", "_first", "_offset")


def count_in_following_window(events: DataFrame, key: str, ts: str, width_micros: int,
                              name: str = "window_count") -> DataFrame:
    """For each event, the number of the key's events with time in [t, t + width).

    Rows are bucketed by ``width``; each bucket also receives a copy of the next bucket's
    rows, which is all a window starting inside the bucket can reach."""
    e = (events.withColumn("_t", epoch_micros(F.col(ts)))
         .withColumn("_b", F.floor(F.col("_t") / F.lit(width_micros)))
         .withColumn("_own", F.lit(True)))
    copies = (e.select(*[c for c in e.columns if c not in ("_b", "_own")])
              .withColumn("_b", F.floor(F.col("_t") / F.lit(width_micros)) - 1)
              .withColumn("_own", F.lit(False)))
    both = e.unionByName(copies)
    frame = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(0, width_micros - 1)
    counted = both.withColumn(name, F.count(F.lit(1)).over(frame))
    return counted.where(F.col("_own")).drop("_t", "_b", "_own")


def with_next(events: DataFrame, key: str, ts: str, tiebreak: str, bucket_micros: int = 86_400_000_000,
              next_name: str = "next_ts", last_name: str = "is_last") -> DataFrame:
    """Add the time of each key's next event (by ``ts`` with nulls first, then ``tiebreak``)
    and whether the event is the key's last.

    Rows with a null ``ts`` share a bucket of their own that sorts before every other."""
    first_bucket = -(2 ** 62)
    e = (events.withColumn("_t", epoch_micros(F.col(ts)))
         .withColumn("_b", F.coalesce(F.floor(F.col("_t") / F.lit(bucket_micros)), F.lit(first_bucket))))
    in_bucket = Window.partitionBy(key, "_b").orderBy(F.col("_t").asc_nulls_first(), F.col(tiebreak).asc_nulls_first())
    e = (e.withColumn("_next", F.lead(F.col(ts)).over(in_bucket))
         .withColumn("_last_in_bucket", F.lead(F.lit(1)).over(in_bucket).isNull()))
    by_key = Window.partitionBy(key).orderBy("_b")
    buckets = (e.groupBy(key, "_b").agg(F.min(F.col(ts)).alias("_first"))
               .withColumn("_next_first", F.lead("_first").over(by_key))
               .withColumn("_has_next", F.lead(F.lit(True)).over(by_key).isNotNull())
               .select(key, "_b", "_next_first", "_has_next"))
    out = e.join(buckets, [key, "_b"])
    return (out.withColumn(next_name, F.when(F.col("_last_in_bucket"), F.col("_next_first")).otherwise(F.col("_next")))
            .withColumn(last_name, F.col("_last_in_bucket") & ~F.col("_has_next"))
            .drop("_t", "_b", "_next", "_last_in_bucket", "_next_first", "_has_next"))
