"""Durations written as text: ``<n>s`` (seconds) or ``<n>m`` (minutes)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DURATION_PATTERN = r"^([0-9]+)([sm])$"


def is_duration(col: Column | str) -> Column:
    """True if the text is exactly ``<digits>s`` or ``<digits>m``."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(DURATION_PATTERN)


def duration_seconds(col: Column | str, default: int = 0, trim: bool = True) -> Column:
    """Seconds of a duration text; ``default`` for null or any other text."""
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = F.btrim(c, F.lit(" \t\n\x0b\f\r"))
    n = F.regexp_extract(c, DURATION_PATTERN, 1)
    unit = F.regexp_extract(c, DURATION_PATTERN, 2)
    secs = n.try_cast("bigint") * F.when(unit == "m", F.lit(60)).otherwise(F.lit(1))
    return F.when(c.rlike(DURATION_PATTERN), secs).otherwise(F.lit(default).cast("bigint"))


def interval_seconds(col: Column | str, default: int = 30) -> Column:
    """Seconds between evaluations; ``default`` also for a zero, which no evaluator can run at."""
    seconds = duration_seconds(col, default)
    return F.when(seconds > 0, seconds).otherwise(F.lit(default).cast("bigint"))
