"""Time expressions: reading play times and deriving calendar parts.

Exports write play times as text in several shapes. ``play_time`` reads each
row on its own, keeps the wall clock and drops any zone suffix, so a play at
``10:00+02:00`` lands in the 10 o'clock cell, as the listener experienced it.
Everything stays a JVM expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape: date, then optionally 'T' or a space and HH:MM[:SS[.fraction]],
# then optionally 'Z' or a +HH:MM / -HH:MM offset, which is dropped.
PLAY_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?"
    r"(?:Z|[+-]\d{2}:\d{2})?$"
)

# Full English weekday names, Monday first, indexed by Spark's ``weekday``.
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The accepted shape with surrounding white space, capturing date and time,
# or else any text at all, which captures nothing.
_PLAY_TIME_TEXT = r"(?s)^\s*" + PLAY_TIME_PATTERN[1:-1] + r"\s*$|^.*$"


def play_time(text: str | Column) -> Column:
    """Text to ``timestamp_ntz``; unreadable text or an invalid date gives null.

    Surrounding white space is ignored. A zone suffix is dropped, not applied.
    Text laid out exactly as ``YYYY-MM-DDTHH:MM:SSZ`` or ``YYYY-MM-DD
    HH:MM:SS`` (checked by position, without a regex) goes straight to the
    cast, which rejects any non-digit in the remaining places. Other text
    takes one regex pass that rewrites text of the accepted shape to ``date
    time`` and anything else to a blank, which the cast rejects. The cast
    then checks the calendar (no 30 February, no hour 24).
    """
    raw = _col(text)
    n = F.length(raw)

    def at(i):
        return F.substring(raw, i, 1)

    laid_out = (
        (at(5) == "-") & (at(8) == "-") & (at(14) == ":") & (at(17) == ":")
        & at(18).between("0", "9") & at(19).between("0", "9")
        & (
            ((n == 20) & (at(11) == "T") & (at(20) == "Z"))
            | ((n == 19) & at(11).isin("T", " "))
        )
    )
    general = F.regexp_replace(raw, _PLAY_TIME_TEXT, "$1 $2").try_cast("timestamp_ntz")
    return F.when(laid_out, raw.try_cast("timestamp_ntz")).otherwise(general)


def weekday_index(ts: str | Column) -> Column:
    """0 for Monday to 6 for Sunday; null for a null time."""
    return F.weekday(_col(ts))


def weekday_name(ts: str | Column) -> Column:
    """Full English weekday name of a time, null for a null time."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.get(names, F.weekday(_col(ts)))


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the month as a ``date``; stays in wall-clock time."""
    return F.trunc(_col(ts).cast("date"), "month")


def days_before(as_of: str, days: int) -> Column:
    """``as_of`` minus a whole number of days, as a ``timestamp_ntz`` literal."""
    return F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(F.lit(days))
