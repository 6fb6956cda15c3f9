"""Column expressions shared by the operators; all run in the JVM."""

from earshot.functions.numbers import floor_div, listening_hours, mean_minutes
from earshot.functions.text import (
    contains_text,
    matches_pattern,
    stem_id,
    strip_spaces,
    title_key,
)
from earshot.functions.time import (
    PLAY_TIME_PATTERN,
    WEEKDAY_NAMES,
    days_before,
    hour_of_day,
    month_start,
    play_time,
    weekday_index,
    weekday_name,
)

__all__ = [
    "PLAY_TIME_PATTERN",
    "WEEKDAY_NAMES",
    "contains_text",
    "days_before",
    "floor_div",
    "hour_of_day",
    "listening_hours",
    "matches_pattern",
    "mean_minutes",
    "month_start",
    "play_time",
    "stem_id",
    "strip_spaces",
    "title_key",
    "weekday_index",
    "weekday_name",
]
