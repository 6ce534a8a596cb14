"""Epoch seconds and zone-less timestamps without any session time-zone shift."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_to_ntz(seconds: Column | str) -> Column:
    """1970-01-01 00:00:00 plus that many seconds, as a zone-less timestamp."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add("SECOND", seconds, _epoch())


def ntz_to_epoch(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("SECOND", _epoch(), ts)
