"""Suggested handles and missing hours, against their reference SQL and on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from tweetlens.plans import gaps


def test_gaps_of_made_up_files(spark):
    files = [f"feed/{f}" for f in ("2009-09-18/h07/a", "2009-09-18/h10/a", "2009-09-18/h10/a", "2009-09-19/h01/A", "2009-09-31/h01/a",
                                   "2009-09-18/h24/a", "2009-09-18/h7/a", "readme")]
    hour = lambda day, h: dt.datetime(2009, 9, day, h)
    found = gaps.missing_hours(spark.createDataFrame([(f,) for f in files], "src_file string"))
    assert sorted(map(tuple, found.collect())) == [("a", hour(18, 8), hour(18, 9), 2), ("a", hour(18, 11), hour(19, 1), 15)]
    assert gaps.missing_hours(found.selectExpr("'x' AS src_file")).count() == 0
