"""Listening totals: titled plays, hours and mean minutes per play.

The three figures share one aggregate. Untitled plays count toward hours and
the mean but not toward ``amount_of_tracks``, which counts plays, not
distinct titles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions import listening_hours, mean_minutes


def totals_aggregate(plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """``amount_of_tracks``, ``total_ms`` and ``play_count`` per group."""
    return plays.groupBy(*by).agg(
        F.count("track").alias("amount_of_tracks"),
        F.sum("ms_played").cast("long").alias("total_ms"),
        F.count(F.lit(1)).alias("play_count"),
    )


def listening_totals(plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Titled plays, total hours (and whole hours) and mean minutes per group."""
    return totals_from_aggregate(totals_aggregate(plays, by), by)


def totals_from_aggregate(agg: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """The displayed totals from a ``totals_aggregate`` result."""
    hours = listening_hours(F.col("total_ms"))
    return agg.select(
        *by,
        "amount_of_tracks",
        hours.alias("total_listening_hours"),
        F.floor(hours).cast("long").alias("whole_hours"),
        mean_minutes(F.col("total_ms"), F.col("play_count")).alias("avg_track_duration"),
    )
