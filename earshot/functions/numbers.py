"""Numeric expressions for the report totals.

The report shows hours and mean minutes to two decimals. Both are computed in
integer milliseconds and rounded half up, so every engine gives the same
digits: hours are ``floor((s + 18000) / 36000) / 100`` and the mean is
``floor((s + 300 n) / (600 n)) / 100``, for ``s`` total milliseconds over
``n`` plays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(a: Column, b: Column) -> Column:
    """Floor division of longs; ``a - pmod(a, b)`` divides exactly by ``b``."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def listening_hours(total_ms: Column) -> Column:
    """Total milliseconds as hours, rounded half up to two decimals."""
    return floor_div(total_ms + F.lit(18000), F.lit(36000)) / 100.0


def mean_minutes(total_ms: Column, plays: Column) -> Column:
    """Mean minutes per play, rounded half up to two decimals."""
    return floor_div(total_ms + plays * 300, plays * 600) / 100.0
