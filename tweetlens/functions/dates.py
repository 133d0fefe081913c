"""Date and timestamp rules for the ``created_at`` field of a tweet line.

Timestamps are zone-free (``timestamp_ntz``), so the session time zone can never move a
tweet to another day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tweetlens.functions.text import java_trim

#: A leading calendar day followed by nothing, a space or 'T'.
LEADING_DAY = r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?:\z|[ T])"

#: The accepted timestamp forms: 'yyyy-MM-dd HH:mm:ss', with 'T' instead of the space
#: allowed, and an optional trailing ' +0000'.
TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?: \+0000)?\z"


def leading_date(created_at: Column) -> Column:
    """The date at the start of ``created_at`` (white space around it ignored) if it is a
    real calendar date followed by nothing, a space or 'T'; otherwise null."""
    day = F.regexp_extract(java_trim(created_at), LEADING_DAY, 1)
    return F.when(day != F.lit(""), day.try_cast("date"))


def parse_created_at(created_at: Column) -> Column:
    """The timestamp of a well-formed ``created_at`` field, else null (no zone shift)."""
    body = F.translate(F.substring(created_at, 1, 19), "T", " ")
    return F.when(created_at.rlike(TIMESTAMP_SHAPE), body.try_cast("timestamp_ntz"))


def ntz_lit(value) -> Column:
    """A zone-free timestamp literal. A Python ``datetime`` passed to ``F.lit`` becomes a
    zoned timestamp and would shift with the session time zone when compared with a
    zone-free column; a string cast to ``timestamp_ntz`` does not."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
