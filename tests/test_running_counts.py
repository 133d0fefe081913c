"""Running counts over a stream."""

from __future__ import annotations

from tweetlens.streaming.running import running_day_counts


def test_continuous_counts_return_while_they_run(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    job = running_day_counts(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=False)
    try:
        assert job.query.isActive
    finally:
        job.query.stop()
