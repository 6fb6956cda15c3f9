"""Time profiles: the monthly trend and the weekday-by-hour heatmap.

Plays with no readable time are left out; untitled plays count. They are
dropped after aggregation, through a count of timed plays per group, so the
time is parsed once per play rather than again in a pushed-down filter.

The full 7 x 24 grid is built without a join: plays are counted per
``(group, cell)`` with ``cell = weekday * 24 + hour``, each group's at most
168 counts are gathered into one map, and the grid is generated from that map
with zeros for missing cells. The gathered map is bounded by the grid size,
however many plays a listener has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions import WEEKDAY_NAMES, month_start

HOURS = tuple(range(24))


def _timed_groups(agg: DataFrame) -> DataFrame:
    return agg.where(F.col("timed") > 0).drop("timed")


def listening_trend(plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Minutes per calendar month that has plays, unrounded."""
    agg = plays.groupBy(*by, month_start("ts").alias("date")).agg(
        F.sum("minutes_played").alias("minutes_played"),
        F.count("ts").alias("timed"),
    )
    return _timed_groups(agg)


def population_listening_trend(plays: DataFrame) -> DataFrame:
    """Minutes per month over everyone, with the number of distinct listeners."""
    agg = plays.groupBy(month_start("ts").alias("date")).agg(
        F.sum("minutes_played").alias("minutes_played"),
        F.count_distinct("user_id").alias("listeners"),
        F.count("ts").alias("timed"),
    )
    return _timed_groups(agg)


def weekday_hour_counts(plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Plays per observed weekday and hour; empty cells are absent."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    agg = plays.groupBy(*by, F.weekday("ts").alias("day_index"), F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays"), F.count("ts").alias("timed")
    )
    return _timed_groups(agg).select(
        *by, F.get(names, F.col("day_index")).alias("day"), "hour", "plays"
    )


def _cell_maps(plays: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group with a timed play, a map from ``weekday * 24 + hour`` to its plays."""
    cells = plays.groupBy(*by, (F.weekday("ts") * 24 + F.hour("ts")).alias("cell")).agg(
        F.count(F.lit(1)).alias("plays")
    )
    entry = F.when(F.col("cell").isNotNull(), F.struct("cell", "plays"))
    maps = cells.groupBy(*by).agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
    return maps.where(F.size("cells") > 0) if by else maps


def _day_name(day_index: Column) -> Column:
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), day_index)


def complete_week_grid(plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """168 rows per group, Monday to Sunday by hour 0-23, zeros for empty cells.

    With ``by=()`` the whole input is one group and the grid always exists.
    """
    maps = _cell_maps(plays, by)
    cell = F.col("cell")
    grid = maps.select(*by, "cells", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("cell"))
    return grid.select(
        *by,
        _day_name(F.floor(cell / 24).cast("int")).alias("day"),
        (cell % 24).cast("int").alias("hour"),
        F.coalesce(F.try_element_at("cells", cell), F.lit(0)).cast("long").alias("plays"),
    )


def listening_heatmap(plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Seven rows per group (Monday first) with play counts in ``h00``-``h23``."""
    maps = _cell_maps(plays, by)
    rows = maps.select(*by, "cells", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_index"))
    hours = [
        f"CAST(coalesce(try_element_at(cells, day_index * 24 + {h}), 0) AS BIGINT) AS h{h:02d}"
        for h in HOURS
    ]
    named = rows.withColumn("day", _day_name(F.col("day_index")))
    return named.selectExpr(*by, "day", "CAST(day_index AS INT) AS day_index", *hours)
