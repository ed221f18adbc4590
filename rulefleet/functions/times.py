"""Time conversions used by deploys, ticks and saved series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annotation times below this are taken to be epoch seconds, not milliseconds.
SECONDS_CUTOFF = 100_000_000_000


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def note_time_ms(col: Column | str) -> Column:
    """Annotation time in epoch milliseconds; values sent in seconds are scaled."""
    c = _c(col)
    return F.when(c < SECONDS_CUTOFF, c * 1000).otherwise(c).cast("bigint")


def epoch_seconds(col: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (fraction dropped)."""
    return F.unix_seconds(_c(col))


def epoch_millis_whole_second(col: Column | str) -> Column:
    """Epoch milliseconds of a timestamp truncated to the whole second."""
    return F.unix_seconds(_c(col)) * F.lit(1000)


def from_epoch_seconds(col: Column | str) -> Column:
    """Timestamp from epoch seconds held in a double or integer column."""
    return F.timestamp_micros((_c(col) * F.lit(1_000_000)).cast("bigint"))


def tick_after(ts: Column | str, interval_s: Column | str | int) -> Column:
    """The tick a sample time belongs to.

    Ticks are multiples of the interval from the epoch; a sample in
    ``[t - interval, t)`` belongs to tick ``t``.
    """
    iv = F.lit(interval_s) if isinstance(interval_s, int) else _c(interval_s)
    us = F.unix_micros(_c(ts))
    step = iv.cast("bigint") * F.lit(1_000_000)
    return F.timestamp_micros((F.floor(us / step) + F.lit(1)) * step)
