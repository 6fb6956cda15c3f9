"""Composed listening reports.

``listening_report`` gives one row per group (a listener, an uploaded file, a
listener and timeframe, ...) with the totals and four ranked lists, from one
scan of the plays and three shuffles of already-reduced rows, with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.plays import (
    MIN_PLAYS_FOR_SKIPS,
    SKIP_BELOW_MS,
    TIMEFRAME_DAYS,
    filter_artist,
    filter_timeframe,
)
from earshot.operators.rankings import DEFAULT_K
from earshot.functions import listening_hours, mean_minutes
from earshot.schemas import RANKED_LIST

REPORT_LISTS = ("top_10_artists", "top_10_songs", "most_skipped", "least_skipped")
REPORT_COLUMNS = (
    "timeframe",
    "artist_filter",
    "amount_of_tracks",
    "total_listening_hours",
    "avg_track_duration",
    *REPORT_LISTS,
)

# Timeframes of the multi-timeframe report, widest first.
ALL_TIMEFRAMES = ("lifetime", "1_year", "6_months", "30_days")


def _report_aggregate(plays: DataFrame, by: Sequence[str], skip_below_ms: int) -> DataFrame:
    """One scan, one shuffle: per group, per (group, artist) and per (group, title).

    Grouping sets expand each play into its three groups before the partial
    aggregation, so the three aggregates share a single scan and exchange.
    """
    return plays.groupingSets(
        [[*by, "artist"], [*by, "track"], list(by)], *by, "artist", "track"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("ms_played") < F.lit(skip_below_ms)).alias("skips"),
        F.count("track").alias("titled"),
        F.sum("ms_played").cast("long").alias("total_ms"),
        F.grouping("artist").alias("g_artist"),
        F.grouping("track").alias("g_track"),
    )


def _entries(agg: DataFrame, by: Sequence[str], min_plays: int) -> DataFrame:
    """Rows of every list and one ``totals`` row per group, with an ascending sort key.

    The candidates are one SQL expression: assembling the same tree from
    Column objects costs a round trip to the JVM per node when the job is
    built, which made building the report slower than running it on small
    inputs.
    """
    artist_row = "g_artist = 0 AND g_track = 1 AND artist IS NOT NULL"
    title_row = "g_artist = 1 AND g_track = 0 AND track IS NOT NULL"
    total_row = "g_artist = 1 AND g_track = 1"
    skipped = f"{title_row} AND n >= {int(min_plays)} AND skips > 0"

    none = "CAST(NULL AS BIGINT)"

    def entry(cond, name, label, count, key, titled=none, total_ms=none):
        return (
            f"CASE WHEN {cond} THEN named_struct('list', '{name}', 'label', CAST({label} AS STRING), "
            f"'count', {count}, 'sort_key', {key}, 'titled', {titled}, 'total_ms', {total_ms}) END"
        )

    candidates = ", ".join([
        entry(artist_row, "top_10_artists", "artist", "n", "-n"),
        entry(title_row, "top_10_songs", "track", "n", "-n"),
        entry(skipped, "most_skipped", "track", "skips", "-skips"),
        entry(skipped, "least_skipped", "track", "skips", "skips"),
        entry(total_row, "totals", "NULL", "n", "CAST(0 AS BIGINT)", "titled", "total_ms"),
    ])
    keys = [f"`{c}`" for c in by]
    return agg.selectExpr(
        *keys, f"explode(filter(array({candidates}), e -> e IS NOT NULL)) AS e"
    ).selectExpr(*keys, "e.*")


def listening_report(
    plays: DataFrame,
    by: Sequence[str] = ("user_id",),
    timeframe: str = "lifetime",
    artist_filter: str | None = None,
    k: int = DEFAULT_K,
    skip_below_ms: int = SKIP_BELOW_MS,
    min_plays: int = MIN_PLAYS_FOR_SKIPS,
) -> DataFrame:
    """One report row per group over already-filtered plays.

    ``timeframe`` and ``artist_filter`` are labels copied into the row; pass
    a ``timeframe`` column in ``by`` to report several timeframes at once.
    A skip is a play shorter than ``skip_below_ms`` (15 minutes by default,
    because the history report compares minutes against 15) of a title with
    at least ``min_plays`` plays in the same report.

    The plan scans the plays once: a grouping-sets aggregate gives the
    per-artist, per-title and per-group figures together, one window ranks
    every list at once (trimmed to ``k`` before its shuffle), and one
    aggregate packs the lists and the totals per group, with no join.
    """
    by = list(by)
    agg = _report_aggregate(plays, by, skip_below_ms)
    return _report_from_aggregate(agg, by, k, min_plays, timeframe, artist_filter)


def _report_from_aggregate(agg, by, k, min_plays, timeframe, artist_filter) -> DataFrame:
    entries = _entries(agg, by, min_plays)
    w = Window.partitionBy(*by, "list").orderBy(F.col("sort_key"), F.col("label"))
    ranked = entries.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

    def packed(name):
        return (
            f"sort_array(collect_list(CASE WHEN list = '{name}' THEN named_struct("
            f"'rank', CAST(rank AS INT), 'label', label, 'count', CAST(count AS BIGINT)) END)) AS {name}"
        )

    def total(col, alias):
        return f"max(CASE WHEN list = 'totals' THEN {col} END) AS {alias}"

    report = ranked.groupBy(*by).agg(
        F.expr(total("titled", "amount_of_tracks")),
        F.expr(total("total_ms", "total_ms")),
        F.expr(total("count", "play_count")),
        *[F.expr(packed(name)) for name in REPORT_LISTS],
    )
    labels = []
    if "timeframe" not in by:
        labels.append(F.lit(timeframe).cast("string").alias("timeframe"))
    labels.append(F.lit(artist_filter).cast("string").alias("artist_filter"))
    return report.select(
        *by,
        *labels,
        "amount_of_tracks",
        listening_hours(F.col("total_ms")).alias("total_listening_hours"),
        mean_minutes(F.col("total_ms"), F.col("play_count")).alias("avg_track_duration"),
        *[F.expr(f"CAST({n} AS {RANKED_LIST.simpleString()}) AS {n}") for n in REPORT_LISTS],
    )


def filtered_report(
    plays: DataFrame,
    timeframe: str = "lifetime",
    as_of: str | None = None,
    artist: str | None = None,
    by: Sequence[str] = ("user_id",),
    regex: bool = True,
    **options,
) -> DataFrame:
    """The upload form's report: timeframe filter, then artist filter, then report."""
    if timeframe in TIMEFRAME_DAYS and as_of is None:
        raise ValueError("a timeframe other than lifetime needs as_of")
    kept = filter_artist(filter_timeframe(plays, timeframe, as_of or ""), artist, regex)
    return listening_report(
        kept, by, timeframe=timeframe, artist_filter=artist or None, **options
    )


def timeframes_containing(as_of: str, timeframes=ALL_TIMEFRAMES) -> F.Column:
    """The timeframes whose window contains a play, as an array."""
    from earshot.operators.plays import timeframe_cutoff

    choices = []
    for name in timeframes:
        cutoff = timeframe_cutoff(name, as_of)
        cond = F.lit(True) if cutoff is None else F.coalesce(F.col("ts") >= cutoff, F.lit(False))
        choices.append(F.when(cond, F.lit(name)))
    return F.filter(F.array(*choices), lambda t: t.isNotNull())


def listening_report_all_timeframes(
    plays: DataFrame,
    as_of: str,
    by: Sequence[str] = ("user_id",),
    timeframes=ALL_TIMEFRAMES,
    k: int = DEFAULT_K,
    skip_below_ms: int = SKIP_BELOW_MS,
    min_plays: int = MIN_PLAYS_FOR_SKIPS,
) -> DataFrame:
    """Reports for every timeframe in one job, one row per group and timeframe.

    Plays are aggregated once by the set of timeframes that contain them (at
    most one more set than there are nested timeframes), and only the
    aggregated rows are repeated per timeframe and summed again, so the
    per-play work does not grow with the number of timeframes.
    """
    by = list(by)
    keyed = plays.withColumn("frames", timeframes_containing(as_of, timeframes))
    agg = _report_aggregate(keyed, [*by, "frames"], skip_below_ms)
    keys = [*by, "timeframe", "artist", "track", "g_artist", "g_track"]
    per_frame = (
        agg.withColumn("timeframe", F.explode("frames"))
        .groupBy(*keys)
        .agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "skips", "titled", "total_ms")])
    )
    return _report_from_aggregate(per_frame, [*by, "timeframe"], k, min_plays, None, None)
