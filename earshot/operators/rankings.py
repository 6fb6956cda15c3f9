"""Counts, top-k lists, skip rankings and leaderboards.

Every ranking aggregates first and ranks afterwards, so a heavy listener's
window holds their distinct titles or artists, never their plays. Ranking by
listener is ``row_number() <= k`` over a window partitioned by the listener;
Spark plans it as a ``WindowGroupLimit`` that also trims each partition before
the shuffle. Ranking the whole population takes the first k rows of a global
ordering (``TakeOrderedAndProject``) and numbers those k rows afterwards.

Ties always go to the smaller label in code-point order, so results are
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.plays import MIN_PLAYS_FOR_SKIPS, SKIP_BELOW_MS

DEFAULT_K = 10


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    k: int = DEFAULT_K,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group under ``order``, numbered from 1."""
    by = list(by)
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(
            F.col(rank_col) <= k
        )
    first = df.orderBy(*order).limit(k)
    # At most k rows remain, so a window without a partition key is bounded.
    return first.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def label_counts(
    plays: DataFrame, label: str, by: Sequence[str] = ("user_id",), count_col: str = "plays"
) -> DataFrame:
    """Plays per non-null label; null labels are dropped, not grouped."""
    return (
        plays.where(F.col(label).isNotNull())
        .groupBy(*by, label)
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def track_play_counts(plays: DataFrame, by: Sequence[str] = ("user_id",)) -> DataFrame:
    """Plays per title, titles keyed by name alone."""
    return label_counts(plays, "track", by)


def ranked_labels(
    counts: DataFrame,
    label: str,
    count: str,
    by: Sequence[str] = ("user_id",),
    k: int = DEFAULT_K,
    ascending: bool = False,
) -> DataFrame:
    """``(by..., rank, label, count)`` for the top ``k`` labels by count."""
    primary = F.col(count).asc() if ascending else F.col(count).desc()
    return top_k(counts, by, [primary, F.col(label).asc()], k).select(
        *by,
        F.col("rank"),
        F.col(label).alias("label"),
        F.col(count).cast("long").alias("count"),
    )


def top_artists(plays: DataFrame, by: Sequence[str] = ("user_id",), k: int = DEFAULT_K) -> DataFrame:
    """Artists by play count, highest first; null artists dropped."""
    return ranked_labels(label_counts(plays, "artist", by), "artist", "plays", by, k)


def top_songs(plays: DataFrame, by: Sequence[str] = ("user_id",), k: int = DEFAULT_K) -> DataFrame:
    """Titles by play count, highest first; the same title by two artists is one."""
    return ranked_labels(label_counts(plays, "track", by), "track", "plays", by, k)


def skip_counts(
    plays: DataFrame,
    by: Sequence[str] = ("user_id",),
    skip_below_ms: int = SKIP_BELOW_MS,
) -> DataFrame:
    """One aggregate per title: all plays and the skips among them."""
    return (
        plays.where(F.col("track").isNotNull())
        .groupBy(*by, "track")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count_if(F.col("ms_played") < F.lit(skip_below_ms)).alias("skips"),
        )
    )


def skip_summary(
    plays: DataFrame,
    by: Sequence[str] = ("user_id",),
    skip_below_ms: int = SKIP_BELOW_MS,
    min_plays: int = MIN_PLAYS_FOR_SKIPS,
) -> DataFrame:
    """Regularly played titles (``plays >= min_plays``) with at least one skip.

    This single aggregate replaces the semi-join of skips with title counts:
    both skip rankings order these rows by ``skips``.
    """
    return skip_counts(plays, by, skip_below_ms).where(
        (F.col("plays") >= min_plays) & (F.col("skips") > 0)
    )


def most_skipped(
    plays: DataFrame,
    by: Sequence[str] = ("user_id",),
    k: int = DEFAULT_K,
    skip_below_ms: int = SKIP_BELOW_MS,
    min_plays: int = MIN_PLAYS_FOR_SKIPS,
) -> DataFrame:
    """Regularly played titles by number of skips, highest first."""
    summary = skip_summary(plays, by, skip_below_ms, min_plays)
    return ranked_labels(summary, "track", "skips", by, k)


def least_skipped(
    plays: DataFrame,
    by: Sequence[str] = ("user_id",),
    k: int = DEFAULT_K,
    skip_below_ms: int = SKIP_BELOW_MS,
    min_plays: int = MIN_PLAYS_FOR_SKIPS,
) -> DataFrame:
    """Regularly played titles skipped at least once, fewest skips first."""
    summary = skip_summary(plays, by, skip_below_ms, min_plays)
    return ranked_labels(summary, "track", "skips", by, k, ascending=True)


def regular_track_skips(
    plays: DataFrame,
    by: Sequence[str] = ("user_id",),
    skip_below_ms: int = SKIP_BELOW_MS,
    min_plays: int = MIN_PLAYS_FOR_SKIPS,
) -> DataFrame:
    """The skip rows themselves, for titles with at least ``min_plays`` plays.

    A left-semi join of the skips with the regular titles. Both sides are
    partitioned on ``by + [track]`` by the aggregate, so the join adds no
    shuffle of the title side.
    """
    regular = (
        track_play_counts(plays, by)
        .where(F.col("plays") >= min_plays)
        .select(*by, "track")
    )
    skips = plays.where(
        F.col("track").isNotNull() & (F.col("ms_played") < F.lit(skip_below_ms))
    )
    return skips.join(regular, on=[*by, "track"], how="left_semi")


def leaderboard_rank(
    counts: DataFrame, label: str, count: str = "plays", by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Numbers every label by descending count (no shared positions), top-3 flag."""
    w = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(label).asc())
    return counts.withColumn("position", F.row_number().over(w)).withColumn(
        "is_top3", F.col("position") <= 3
    )


def share_of_leader(
    counts: DataFrame, count: str = "plays", by: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Count as a percentage of the group's largest count; 0 when that is 0."""
    leader = F.max(count).over(Window.partitionBy(*by))
    return counts.withColumn(
        "share", F.coalesce(F.try_divide(F.col(count), leader) * 100.0, F.lit(0.0))
    )


def top_leaderboard(
    plays: DataFrame, label: str, by: Sequence[str] = ("user_id",), k: int = DEFAULT_K
) -> DataFrame:
    """Top ``k`` of a label as the page shows it: rank, plays, top-3 flag, bar share.

    The leader's count is carried along the ranked rows (``max`` over the
    ranked window), so no second pass over the counts is needed.
    """
    ranked = top_k(
        label_counts(plays, label, by), by, [F.col("plays").desc(), F.col(label).asc()], k
    )
    leader = F.max("plays").over(Window.partitionBy(*by)) if by else F.max("plays").over(Window.partitionBy())
    return ranked.select(
        *by,
        "rank",
        label,
        F.col("plays"),
        (F.col("rank") <= 3).alias("is_top3"),
        (F.col("plays") / leader * 100.0).alias("share"),
    )


# Sketch size per label group, and the number of groups; more than 128 groups
# would make map tasks fall back to sorting raw plays.
APPROX_ITEMS_TRACKED = 10_000
APPROX_GROUPS = 64
# A sketch is off by at most this share of a group's plays, divided by the labels it tracks.
SKETCH_ERROR = 3.5
# Labels that each group proposes for every place in the ranking.
CANDIDATES_PER_PLACE = 5


def approx_top_labels(
    plays: DataFrame,
    label: str,
    k: int = DEFAULT_K,
    items_tracked: int = APPROX_ITEMS_TRACKED,
    groups: int = APPROX_GROUPS,
) -> DataFrame:
    """Top ``k`` labels over all plays: candidates from sketches, then their counts.

    Labels are split into ``groups`` by a hash, so groups never share a label;
    each group keeps a mergeable frequent-items sketch (``approx_top_k``)
    built partially in every task and merged in its own reduce task. The
    sketches propose candidates, at most ``5 * k`` for each group, and a second
    narrow scan counts those alone, so ``est_count`` is exact however many labels
    there are. A sketch cannot miss a label with more than ``3.5 / items_tracked``
    of its group's plays. Where the ``k``-th candidate has fewer, as with very
    many labels of few plays each, the group's labels are all counted.
    """
    known = plays.where(F.col(label).isNotNull()).select(label)
    group = F.pmod(F.xxhash64(F.col(label)), F.lit(groups))
    proposed = min(k * CANDIDATES_PER_PLACE, items_tracked)
    sketches = known.groupBy(group.alias("label_group")).agg(
        F.expr(f"approx_top_k(`{label}`, {int(proposed)}, {int(items_tracked)})").alias("top"),
        F.count("*").alias("group_plays"),
    )
    candidates = sketches.select(F.explode("top.item").alias(label))

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(label).agg(F.count("*").cast("double").alias("est_count"))

    counts = counted(known.join(candidates, label, "left_semi"))
    # The least count in the ranking so far, or 0 while it is not full.
    last = counts.orderBy(F.col("est_count").desc()).limit(k).agg(F.when(F.count("*") == k, F.min("est_count")).otherwise(0.0).alias("last"))
    unsafe = sketches.where(F.col("group_plays") * SKETCH_ERROR / items_tracked >= last.scalar()).select("label_group")
    # At most one row per group, and none in the usual case: the scan behind the join is then skipped.
    missed = counted(known.withColumn("label_group", group).join(F.broadcast(unsafe), "label_group", "left_semi"))
    every = counts.union(missed).groupBy(label).agg(F.max("est_count").alias("est_count"))
    return top_k(every, (), [F.col("est_count").desc(), F.col(label).asc()], k).select(
        F.col("rank").cast("int").alias("rank"), label, "est_count"
    )
