"""Lines of a streamed batch with the watermark in force at their arrival."""

from __future__ import annotations

import datetime as dt

from tweetlens.streaming.watermarked import arrivals_with_watermark


def test_only_needed_columns_are_carried(spark, tmp_path):
    # Made-up lines; the first is delivered twice.
    at = dt.datetime(2009, 9, 17, 10)
    rows = [("a", 1, at, "1\t1\thello\t2009-09-17 09:00:00")] * 2 + [("b", 1, at + dt.timedelta(hours=1), "2\t2\tlate\t2009-09-17 01:00:00"), ("b", 2, at, "")]
    batch = spark.createDataFrame(rows, "src_file string, line_no long, landed_at timestamp_ntz, value string")
    marked, state, parsed = arrivals_with_watermark(spark, batch, str(tmp_path), 0, dt.timedelta(hours=6), "user_id")
    assert set(marked.columns) == {"src_file", "line_no", "created_at", "landed_at", "user_id", "watermark"}
    assert {r.user_id: r.watermark for r in marked.collect()} == {"1": None, "2": dt.datetime(2009, 9, 17, 3)}
    assert parsed.is_cached and state.first().max_created == dt.datetime(2009, 9, 17, 9)
    parsed.unpersist()
