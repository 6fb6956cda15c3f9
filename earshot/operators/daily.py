"""A listener's log by day, and their sittings.

Days are ranked and summed per listener after plays were added up by day. Sittings
are built twice with the same rule, first within a listener's days and then across
them, so a listener with a third of all plays never sorts their plays in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_DAYS = 30
# Plays of one sitting lie at most so far apart.
SITTING_GAP_MINUTES = 30
# Longer plays are faulty records and belong to no sitting.
LONGEST_PLAY_MINUTES = 24 * 60


def daily_listening(plays: DataFrame, by: Sequence[str] = ("user_id",), recent_days: int = RECENT_DAYS) -> DataFrame:
    """Per day with plays: minutes, minutes over the last ``recent_days`` days, and days in a row with plays."""
    days = plays.where(F.col("ts").isNotNull()).groupBy(*by, F.col("ts").cast("date").alias("date")).agg(F.sum("minutes_played").alias("minutes_played"))
    day = F.unix_date("date")
    listener = Window.partitionBy(*by)
    # Days in a row keep the same distance from their place in the log.
    days = days.withColumn("streak", day - F.row_number().over(listener.orderBy("date")))
    recent = F.sum("minutes_played").over(listener.orderBy(day).rangeBetween(1 - recent_days, 0))
    streak = F.row_number().over(Window.partitionBy(*by, "streak").orderBy("date"))
    return days.select(*by, "date", "minutes_played", recent.alias(f"minutes_{recent_days}_days"), streak.alias("streak_days"))


def _joined(spans: DataFrame, within: Sequence[str], keep: Sequence[str], gap_minutes: int) -> DataFrame:
    """Joins spans of a group that overlap or lie at most ``gap_minutes`` apart."""
    ordered = Window.partitionBy(*within).orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    begins = reached.isNull() | (F.col("started_at") > reached + gap)
    numbered = spans.withColumn("begins", begins.cast("int")).withColumn("number", F.sum("begins").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy(*within, "number").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("plays").alias("plays"), F.sum("minutes_played").alias("minutes_played")
    )
    return joined.select(*keep, "started_at", "ended_at", "plays", "minutes_played")


def listening_sessions(plays: DataFrame, by: Sequence[str] = ("user_id",), gap_minutes: int = SITTING_GAP_MINUTES) -> DataFrame:
    """Sittings: plays that overlap or follow each other within ``gap_minutes``.

    A play lasts from its end time minus its length to its end time.
    """
    usable = plays.where(F.col("ts").isNotNull() & (F.col("minutes_played") <= LONGEST_PLAY_MINUTES))
    length = F.make_dt_interval(secs=F.col("ms_played").cast("decimal(18,3)") / 1000)
    spans = usable.select(*by, (F.col("ts") - length).alias("started_at"), F.col("ts").alias("ended_at"), F.lit(1).alias("plays"), "minutes_played")
    days = _joined(spans.withColumn("day", F.col("started_at").cast("date")), [*by, "day"], by, gap_minutes)
    return _joined(days, by, by, gap_minutes)
