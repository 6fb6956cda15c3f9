"""Playback polls: what is playing, how far along, and the latest per listener.

A listener's polls are ordered by ``(polled_at, poll_seq, poll_id)``. The
latest-per-listener operators are one ``max_by`` aggregate each: repeated
deliveries and late rows cannot change a maximum, so the same expression is
exact in batch and as a streaming aggregate, with no dedupe.
A failed poll gets a null ordering key in the "last successful" maximum, so
it never replaces a successful snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLL_ORDER = ("polled_at", "poll_seq", "poll_id")


def poll_order() -> Column:
    return F.struct(*[F.col(c) for c in POLL_ORDER])


def joined_artists(item: str = "item") -> Column:
    """Artist names in array order joined with ', '; null names skipped; '' if none."""
    names = F.transform(F.col(f"{item}.artists"), lambda a: a.getField("name"))
    return F.coalesce(F.array_join(names, ", "), F.lit(""))


def cover_url(item: str = "item") -> Column:
    """First album image URL, or '' if there is none."""
    return F.coalesce(F.get(F.col(f"{item}.album.images"), 0).getField("url"), F.lit(""))


def now_playing_columns(item: str = "item") -> list[Column]:
    return [
        F.col(f"{item}.name").alias("title"),
        joined_artists(item).alias("artists"),
        cover_url(item).alias("cover"),
    ]


def progress_columns(item: str = "item") -> list[Column]:
    """Estimated position when the poll arrived, percent complete and ``m:ss`` label.

    Progress advances by 1000 ms per whole second between poll and arrival,
    capped at the duration, even while paused; it stays put when the
    duration is missing or 0, and the percentage is then 50.
    """
    p = F.coalesce(F.col("progress_ms"), F.lit(0)).cast("long")
    dur = F.col(f"{item}.duration_ms")
    waited = F.timestamp_diff("SECOND", F.col("polled_at"), F.col("arrived_at"))
    e = F.greatest(waited, F.lit(0)) * 1000
    no_duration = dur.isNull() | (dur == 0)
    position = (
        F.when(no_duration, p).when(e > 0, F.least(p + e, dur)).otherwise(p).cast("long")
    )
    percent = F.when(no_duration, F.lit(50.0)).otherwise(position / dur * 100.0)
    label = F.format_string(
        "%d:%02d", F.floor(position / 60000), F.pmod(F.floor(position / 1000), F.lit(60))
    )
    return [position.alias("position_ms"), percent.alias("percent"), label.alias("label")]


def shown_items(polls: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of every poll that shows an item; repeated deliveries of a ``poll_id`` count once.

    Repeats go after the columns are made, so the nested item is not shuffled.
    """
    return polls.where(F.col("item").isNotNull()).select("poll_id", *columns).dropDuplicates(["poll_id"])


def now_playing(polls: DataFrame) -> DataFrame:
    """Title, joined artists and cover of every poll that shows an item."""
    return shown_items(polls, "user_id", "polled_at", *now_playing_columns())


def playback_progress(polls: DataFrame) -> DataFrame:
    """Estimated position, percent and label of every poll that shows an item."""
    return shown_items(polls, "user_id", *progress_columns())


def latest_playback(polls: DataFrame) -> DataFrame:
    """Per listener: the last poll's time and status, and the last ``ok`` snapshot."""
    ok_order = F.when(F.col("status") == "ok", poll_order())
    snapshot = F.struct(
        F.col("polled_at").alias("ok_polled_at"),
        F.col("item.name").alias("track_name"),
        "progress_ms",
        "is_playing",
    )
    latest = F.struct(F.col("polled_at").alias("latest_polled_at"), F.col("status").alias("latest_status"))
    agg = polls.groupBy("user_id").agg(
        F.max_by(latest, poll_order()).alias("latest"),
        F.max_by(snapshot, ok_order).alias("ok"),
    )
    return agg.select(
        "user_id",
        "latest.latest_polled_at",
        "latest.latest_status",
        "ok.ok_polled_at",
        "ok.track_name",
        "ok.progress_ms",
        "ok.is_playing",
    )


def now_playing_board(polls: DataFrame) -> DataFrame:
    """Per listener: the last poll's status, and what the last poll showing an item shows."""
    shown = (F.col("status") == "ok") & F.col("item").isNotNull()
    card = F.struct(F.col("poll_id"), *now_playing_columns(), *progress_columns())
    agg = polls.groupBy("user_id").agg(
        F.max_by(F.col("status"), poll_order()).alias("latest_status"),
        F.max_by(card, F.when(shown, poll_order())).alias("s"),
    )
    return agg.select(
        "user_id",
        "latest_status",
        *[F.col(f"s.{n}").alias(n) for n in (
            "poll_id", "title", "artists", "cover", "position_ms", "percent", "label")],
    )
