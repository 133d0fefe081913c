"""Event-time streams over landed tweet files with a watermark from earlier arrivals.

An arrival is a set of files sharing a ``landed_at``. The watermark an arrival sees is the
largest ``created_at`` of the well-formed lines of all earlier arrivals, minus a delay; a
line below it on arrival is late. A micro-batch may hold several arrivals, so each batch
computes the watermark per arrival: the running maximum over the batch's arrivals in
``landed_at`` order, combined with the maximum carried from earlier batches as state. The
result is the same however the files are grouped into micro-batches.

Two jobs use it: hashtag counts per one-hour window of tweet time (with late lines written
to their own sink), and author sessions closed by 30 minutes of silence.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tweetlens.functions import text as T
from tweetlens.functions.dates import ntz_lit
from tweetlens.operators.sequences import epoch_micros
from tweetlens.plans.activity import hour_of
from tweetlens.plans.ingest import parse_lines
from tweetlens.streaming.feed import start, tweet_feed_stream
from tweetlens.streaming.microbatch import latest_batch, read_batches, write_batch

STATE_SCHEMA = "max_created timestamp_ntz"
LATE_SCHEMA = ("src_file string, line_no long, created_at timestamp_ntz, landed_at timestamp_ntz, "
               "watermark timestamp_ntz")


def _seen_lines(spark: SparkSession, root: str, batch_id: int, days: list) -> DataFrame:
    """Lines stored by earlier batches, read only from the landing days in ``days`` (a line
    and its redelivered copies share ``landed_at``)."""
    seen = read_batches(spark, f"{root}/seen", "src_file string, line_no long, landed_day date", before=batch_id)
    return seen.where(F.col("landed_day").isin(days)).select("src_file", "line_no")


def remember_lines(marked: DataFrame, root: str, batch_id: int) -> None:
    write_batch(marked.select("src_file", "line_no", F.col("landed_at").cast("date").alias("landed_day")),
                f"{root}/seen", batch_id, "landed_day")


def arrivals_with_watermark(spark: SparkSession, batch: DataFrame, root: str, batch_id: int,
                            delay: dt.timedelta, *carry: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Well-formed, not yet seen lines of a batch with the watermark in force at their
    arrival (null before any line arrived), the batch's new state, and the parsed lines, which the caller unpersists.

    A line has its place, its times and the ``carry`` columns. It is parsed once, and only these columns are shuffled."""
    parsed = (parse_lines(batch).where(F.col("reason").isNull())
              .select("src_file", "line_no", "created_at", "landed_at", *carry)
              .dropDuplicates(["src_file", "line_no"]).persist())
    days = [r[0] for r in parsed.select(F.col("landed_at").cast("date")).distinct().collect()]
    lines = parsed.join(_seen_lines(spark, root, batch_id, days), ["src_file", "line_no"], "left_anti")
    carried = latest_batch(spark, f"{root}/state", STATE_SCHEMA, batch_id).first()
    carried_max = carried["max_created"] if carried else None
    per_arrival = lines.groupBy("landed_at").agg(F.max("created_at").alias("m"))
    earlier = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("m").over(earlier)
    if carried_max is not None:
        before = F.greatest(F.coalesce(before, ntz_lit(carried_max)), ntz_lit(carried_max))
    marks = per_arrival.select("landed_at", (before - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS"))
                               .alias("watermark"))
    marked = lines.join(F.broadcast(marks), "landed_at")
    batch_max = per_arrival.agg(F.max("m")).first()[0]
    new_max = max([m for m in (carried_max, batch_max) if m is not None], default=None)
    state = spark.createDataFrame([(new_max,)], STATE_SCHEMA)
    return marked, state, parsed


class HourlyHashtagCounts:
    """Hashtag counts per one-hour window of tweet time, with a two-hour watermark.

    Outputs under ``out_dir``: ``counts`` (per batch deltas), ``closed`` (windows whose end
    the watermark passed in that batch, with their final counts), ``late`` and ``state``."""

    def __init__(self, spark: SparkSession, out_dir: str, delay: dt.timedelta = dt.timedelta(hours=2)):
        self.spark = spark
        self.root = out_dir.rstrip("/")
        self.delay = delay

    def process(self, batch: DataFrame, batch_id: int) -> None:
        marked, state, parsed = arrivals_with_watermark(self.spark, batch, self.root, batch_id, self.delay, "text")
        marked = marked.persist()
        late = F.col("watermark").isNotNull() & (F.col("created_at") < F.col("watermark"))
        write_batch(marked.where(late).select("src_file", "line_no", "created_at", "landed_at", "watermark"),
                    f"{self.root}/late", batch_id)
        kept = marked.where(~late | F.col("watermark").isNull())
        deltas = (kept.where(F.col("text").contains("#"))
                  .select(hour_of(F.col("created_at")).alias("window_start"),
                          F.explode(T.hashtags_in(F.col("text"))).alias("hashtag"))
                  .groupBy("window_start", "hashtag").agg(F.count(F.lit(1)).alias("n")))
        write_batch(deltas.withColumn("window_day", F.col("window_start").cast("date")), f"{self.root}/counts",
                    batch_id, "window_day")
        remember_lines(marked, self.root, batch_id)
        previous = latest_batch(self.spark, f"{self.root}/state", STATE_SCHEMA, batch_id).first()
        old_mark = previous["max_created"] - self.delay if previous and previous["max_created"] else None
        new_max = state.first()["max_created"]
        if new_max is not None:
            new_mark = new_max - self.delay
            closing = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= ntz_lit(new_mark)
            days = None
            if old_mark is not None:
                closing = closing & (F.col("window_start") + F.expr("INTERVAL 1 HOUR") > ntz_lit(old_mark))
                first, last = (old_mark - dt.timedelta(hours=1)).date(), (new_mark - dt.timedelta(hours=1)).date()
                days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
            closed = self.counts(before=batch_id + 1, days=days).where(closing)
            write_batch(closed, f"{self.root}/closed", batch_id)
        write_batch(state, f"{self.root}/state", batch_id)
        marked.unpersist()
        parsed.unpersist()

    def start(self, landing_dir: str, checkpoint: str, files_per_batch: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        stream = tweet_feed_stream(self.spark, landing_dir, files_per_batch)
        return start(stream.writeStream.foreachBatch(self.process), checkpoint, available_now)

    def counts(self, before: int | None = None, days: list | None = None) -> DataFrame:
        """Counts per window and hashtag over all batches so far (windows starting on
        ``days`` only, if given)."""
        deltas = read_batches(self.spark, f"{self.root}/counts",
                              "window_start timestamp_ntz, hashtag string, n long, window_day date", before)
        if days is not None:
            deltas = deltas.where(F.col("window_day").isin(days))
        return deltas.groupBy("window_start", "hashtag").agg(F.sum("n").cast("bigint").alias("n"))

    def late_lines(self) -> DataFrame:
        return read_batches(self.spark, f"{self.root}/late", LATE_SCHEMA).select(
            "src_file", "line_no", "created_at", "landed_at", "watermark")


SESSION_SCHEMA = "user_id string, start_at timestamp_ntz, end_at timestamp_ntz, tweets long"


class StreamingSessions:
    """Author sessions closed by 30 minutes of silence, over tweets kept by a six-hour
    watermark and deduplicated by tweet id.

    State between batches: the open sessions (one row per session, never a user's tweets)
    and the ids of kept tweets still inside the watermark horizon. A session is emitted to
    ``closed`` once the watermark passes its end plus the gap, since no later tweet that is
    not late can join it; :meth:`sessions` adds the still open ones once the input has ended."""

    def __init__(self, spark: SparkSession, out_dir: str, delay: dt.timedelta = dt.timedelta(hours=6),
                 gap: dt.timedelta = dt.timedelta(minutes=30)):
        self.spark = spark
        self.root = out_dir.rstrip("/")
        self.delay = delay
        self.gap = gap

    def process(self, batch: DataFrame, batch_id: int) -> None:
        marked, state, parsed = arrivals_with_watermark(self.spark, batch, self.root, batch_id, self.delay, "user_id", "tweet_id")
        marked = marked.persist()
        remember_lines(marked, self.root, batch_id)
        on_time = marked.where(F.col("watermark").isNull() | (F.col("created_at") >= F.col("watermark")))
        first_copy = on_time.groupBy("tweet_id").agg(
            F.min(F.struct("landed_at", "src_file", "line_no", "user_id", "created_at")).alias("f"))
        # A copy of a tweet below the watermark is late anyway, so only ids at or above the
        # lowest watermark of this batch can still be matched.
        lowest = marked.agg(F.min("watermark")).first()[0]
        known = read_batches(self.spark, f"{self.root}/ids",
                             "tweet_id long, created_at timestamp_ntz, created_day date", batch_id)
        if lowest is not None:
            known = known.where((F.col("created_day") >= F.lit(lowest.date())) & (F.col("created_at") >= ntz_lit(lowest)))
        new_tweets = (first_copy.select("tweet_id", "f.user_id", "f.created_at")
                      .join(known.select("tweet_id"), "tweet_id", "left_anti")).persist()
        write_batch(new_tweets.select("tweet_id", "created_at", F.col("created_at").cast("date").alias("created_day")),
                    f"{self.root}/ids", batch_id, "created_day")

        open_before = latest_batch(self.spark, f"{self.root}/open", SESSION_SCHEMA, batch_id).drop("batch_id")
        points = new_tweets.select("user_id", F.col("created_at").alias("start_at"),
                                   F.col("created_at").alias("end_at"), F.lit(1).cast("long").alias("tweets"))
        merged = merge_sessions(open_before.unionByName(points), self.gap).persist()
        new_max = state.first()["max_created"]
        if new_max is not None:
            horizon = new_max - self.delay - self.gap
            done = F.col("end_at") < ntz_lit(horizon)
            write_batch(merged.where(done), f"{self.root}/closed", batch_id)
            write_batch(merged.where(~done), f"{self.root}/open", batch_id)
        else:
            write_batch(merged, f"{self.root}/open", batch_id)
        write_batch(state, f"{self.root}/state", batch_id)
        merged.unpersist()
        new_tweets.unpersist()
        marked.unpersist()
        parsed.unpersist()

    def start(self, landing_dir: str, checkpoint: str, files_per_batch: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        stream = tweet_feed_stream(self.spark, landing_dir, files_per_batch)
        return start(stream.writeStream.foreachBatch(self.process), checkpoint, available_now)

    def sessions(self) -> DataFrame:
        """Closed sessions, plus the open ones when the input has ended."""
        closed = read_batches(self.spark, f"{self.root}/closed", SESSION_SCHEMA)
        open_now = read_batches(self.spark, f"{self.root}/open", SESSION_SCHEMA)
        last_open = open_now.agg(F.max("batch_id")).first()[0]
        still_open = open_now.where(F.col("batch_id") == last_open) if last_open is not None else open_now.limit(0)
        return closed.unionByName(still_open).select("user_id", "start_at", "end_at", "tweets")


def merge_sessions(spans: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge ``user_id, start_at, end_at, tweets`` spans of one batch into sessions: a span
    starting more than ``gap`` after every earlier span of its user ended starts a new one.

    Only the open sessions and the batch's new tweets are merged, so the window per user
    holds at most one micro-batch of that user's tweets."""
    gap_s = int(gap.total_seconds())
    w = Window.partitionBy("user_id").orderBy("start_at", "end_at")
    reach = F.max("end_at").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "new", (reach.isNull() | (F.col("start_at") > reach + F.expr(f"INTERVAL {gap_s} SECONDS"))).cast("int"))
    numbered = flagged.withColumn("s", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "s").agg(
        F.min("start_at").alias("start_at"), F.max("end_at").alias("end_at"),
        F.sum("tweets").cast("long").alias("tweets")).drop("s")


ALERT_SCHEMA = ("hashtag string, window_start timestamp_ntz, window_end timestamp_ntz, n long, "
                "baseline double, ratio double")


class TrendingAlerts:
    """Alerts when a hashtag's count in a sliding one-hour window (sliding every ``slide``)
    rises far above its recent level: at least ``min_count`` and at least ``factor`` times
    (baseline + 1), where the baseline is the mean count of the six one-hour windows that
    end where this one starts.

    Lines are kept or dropped by the two-hour watermark as in :class:`HourlyHashtagCounts`.
    Each batch writes its count deltas and re-evaluates only the windows it touched; the
    latest evaluation of a window is its alert."""

    def __init__(self, spark: SparkSession, out_dir: str, slide: dt.timedelta = dt.timedelta(minutes=10),
                 min_count: int = 10, factor: float = 3.0, delay: dt.timedelta = dt.timedelta(hours=2)):
        self.spark = spark
        self.root = out_dir.rstrip("/")
        self.slide = slide
        self.min_count = min_count
        self.factor = factor
        self.delay = delay

    def _windows(self, ts):
        """Starts of the sliding one-hour windows containing ``ts`` (zone-free arithmetic)."""
        step = int(self.slide.total_seconds())
        per_hour = 3600 // step
        first = F.floor(epoch_micros(ts) / F.lit(step * 1_000_000)) * step
        starts = F.transform(F.sequence(F.lit(0), F.lit(per_hour - 1)), lambda k: first - k * step)
        origin = ntz_lit(dt.datetime(1970, 1, 1))
        return F.transform(starts, lambda s: F.timestamp_add("SECOND", s, origin))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        marked, state, parsed = arrivals_with_watermark(self.spark, batch, self.root, batch_id, self.delay, "text")
        remember_lines(marked, self.root, batch_id)
        kept = marked.where(F.col("watermark").isNull() | (F.col("created_at") >= F.col("watermark")))
        tags = (kept.where(F.col("text").contains("#"))
                .select("created_at", F.explode(T.hashtags_in(F.col("text"))).alias("hashtag")))
        deltas = (tags.select("hashtag", F.explode(self._windows(F.col("created_at"))).alias("window_start"))
                  .groupBy("hashtag", "window_start").agg(F.count(F.lit(1)).alias("n"))).persist()
        write_batch(deltas.withColumn("window_day", F.col("window_start").cast("date")), f"{self.root}/counts",
                    batch_id, "window_day")
        touched_days = [r[0] for r in deltas.select(F.col("window_start").cast("date")).distinct().collect()]
        days = sorted({d - dt.timedelta(days=k) for d in touched_days for k in (0, 1)})
        counts = self.counts(before=batch_id + 1, days=days)
        touched = counts.join(deltas.select("hashtag", "window_start"), ["hashtag", "window_start"], "left_semi")
        previous = counts.select("hashtag", F.col("window_start").alias("prev_start"), F.col("n").alias("prev_n"))
        lags = touched.select("hashtag", "window_start", "n",
                              F.explode(F.sequence(F.lit(1), F.lit(6))).alias("k"))
        lags = lags.withColumn("prev_start", F.col("window_start") - F.make_interval(hours=F.col("k")))
        baseline = (lags.join(previous, ["hashtag", "prev_start"], "left")
                    .groupBy("hashtag", "window_start", "n")
                    .agg((F.sum(F.coalesce("prev_n", F.lit(0))) / 6.0).alias("baseline")))
        alerts = (baseline.withColumn("ratio", (F.col("n") / (F.col("baseline") + 1.0)).cast("double"))
                  .where((F.col("n") >= self.min_count) & (F.col("ratio") >= self.factor))
                  .select("hashtag", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                          F.col("n").cast("long").alias("n"), "baseline", "ratio"))
        write_batch(alerts, f"{self.root}/alerts", batch_id)
        write_batch(state, f"{self.root}/state", batch_id)
        deltas.unpersist()
        parsed.unpersist()

    def start(self, landing_dir: str, checkpoint: str, files_per_batch: int | None = None,
              available_now: bool = True) -> StreamingQuery:
        stream = tweet_feed_stream(self.spark, landing_dir, files_per_batch)
        return start(stream.writeStream.foreachBatch(self.process), checkpoint, available_now)

    def counts(self, before: int | None = None, days: list | None = None) -> DataFrame:
        deltas = read_batches(self.spark, f"{self.root}/counts",
                              "hashtag string, window_start timestamp_ntz, n long, window_day date", before)
        if days is not None:
            deltas = deltas.where(F.col("window_day").isin(days))
        return deltas.groupBy("hashtag", "window_start").agg(F.sum("n").cast("long").alias("n"))

    def alerts(self) -> DataFrame:
        """The latest evaluation of every alerted window."""
        raw = read_batches(self.spark, f"{self.root}/alerts", ALERT_SCHEMA)
        latest = raw.groupBy("hashtag", "window_start").agg(F.max("batch_id").alias("batch_id"))
        return raw.join(latest, ["hashtag", "window_start", "batch_id"]).select(
            "hashtag", "window_start", "window_end", "n", "baseline", "ratio")
