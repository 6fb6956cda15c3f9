"""Plays read from playback polls, and what the player showed at a given moment.

Both follow a listener's polls in order. A listener may have any number of them, so
polls are first reduced hour by hour and the few rows left of each hour are then
followed across hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.operators.playback import POLL_ORDER, poll_order

# Time that one poll stands for.
POLL_INTERVAL_MS = 1000

_SO_FAR = (Window.unboundedPreceding, 0)
_BEFORE = (Window.unboundedPreceding, -1)


def _hourly(polls: DataFrame) -> DataFrame:
    """Each poll once, dealt to tasks by listener and hour."""
    hours = polls.withColumn("hour", F.date_trunc("hour", F.col("polled_at")))
    return hours.repartition("user_id", "hour").dropDuplicates(["user_id", "hour", "poll_id"])


def plays_from_polls(polls: DataFrame, interval_ms: int = POLL_INTERVAL_MS) -> DataFrame:
    """Plays in the form of history records: ``(first_poll_id, user_id, started_at, ts, ms_played, track, artist)``.

    A play is a run of polls that show the same track and artist; failed polls do
    not interrupt it. It ends where the player shows something else or nothing, and
    where the position falls back, since the track then starts again. Every poll that
    is playing adds ``interval_ms``, so pauses add nothing.
    """
    shown = (F.col("status") == "ok") & F.col("item").isNotNull()
    rows = _hourly(
        polls.where("status <> 'error'").select(
            "user_id",
            *POLL_ORDER,
            F.when(shown, F.struct(F.col("item.name").alias("track"), F.get("item.artists", 0)["name"].alias("artist"))).alias("title"),
            F.when(shown, F.col("progress_ms")).alias("progress_ms"),
            F.when(shown & F.col("is_playing"), interval_ms).otherwise(0).alias("ms"),
        )
    )
    hour = Window.partitionBy("user_id", "hour").orderBy(*POLL_ORDER)
    rows = rows.withColumn("first", F.row_number().over(hour) == 1)
    rows = rows.withColumn("changed", F.when(F.col("first"), 0).otherwise((~F.col("title").eqNullSafe(F.lag("title").over(hour))).cast("int")))
    rows = rows.withColumn("titles", F.sum("changed").over(hour.rowsBetween(*_SO_FAR)))
    same = Window.partitionBy("user_id", "hour", "titles").orderBy(*POLL_ORDER)
    rows = rows.withColumn("position", F.last("progress_ms", ignorenulls=True).over(same.rowsBetween(*_BEFORE)))
    # The hour's first title may go on from the hour before. Whether it does is only known
    # at its first poll and, for the position, at its first poll with one.
    undecided = F.col("first") | ((F.col("titles") == 0) & F.col("position").isNull() & F.col("progress_ms").isNotNull())
    begins = (F.col("changed") == 1) | F.coalesce(F.col("progress_ms") < F.col("position"), F.lit(False))
    rows = rows.withColumns({"undecided": undecided, "part": F.sum((begins | undecided).cast("int")).over(hour.rowsBetween(*_SO_FAR))})
    parts = rows.groupBy("user_id", "hour", "part").agg(
        F.min(poll_order()).alias("begin"),
        F.max("polled_at").alias("ts"),
        F.sum("ms").alias("ms"),
        F.first("title").alias("title"),
        F.min_by("undecided", poll_order()).alias("undecided"),
        F.min_by("progress_ms", F.when(F.col("progress_ms").isNotNull(), poll_order())).alias("from_ms"),
        F.max_by("progress_ms", F.when(F.col("progress_ms").isNotNull(), poll_order())).alias("to_ms"),
    )
    listener = Window.partitionBy("user_id").orderBy("begin")
    parts = parts.withColumn("changed", (F.lag("begin").over(listener).isNull() | ~F.col("title").eqNullSafe(F.lag("title").over(listener))).cast("int"))
    parts = parts.withColumn("titles", F.sum("changed").over(listener.rowsBetween(*_SO_FAR)))
    position = F.last("to_ms", ignorenulls=True).over(Window.partitionBy("user_id", "titles").orderBy("begin").rowsBetween(*_BEFORE))
    begins = ~F.col("undecided") | (F.col("changed") == 1) | F.coalesce(F.col("from_ms") < position, F.lit(False))
    parts = parts.withColumn("begins", begins.cast("int")).withColumn("play", F.sum("begins").over(listener.rowsBetween(*_SO_FAR)))
    plays = parts.where(F.col("title").isNotNull()).groupBy("user_id", "play").agg(
        F.min("begin").alias("begin"), F.max("ts").alias("ts"), F.sum("ms").alias("ms_played"), F.first("title").alias("title")
    )
    return plays.select(
        F.col("begin.poll_id").alias("first_poll_id"), "user_id", F.col("begin.polled_at").alias("started_at"), "ts", "ms_played", "title.track", "title.artist"
    )


def recent_play_context(recent_plays: DataFrame, polls: DataFrame) -> DataFrame:
    """Every recent play with the last poll of its listener at or before it.

    ``(play_seq, user_id, played_at, title, poll_id, polled_at, status, shown_title)``;
    the last four are null where the listener was not polled before.
    """
    poll = F.struct(*POLL_ORDER, "status", F.col("item.name").alias("shown_title"))
    plays = recent_plays.select("user_id", "play_seq", "played_at", F.col("track.name").alias("title"))
    # At the same time a poll comes before a play.
    events = polls.select("user_id", F.col("polled_at").alias("at"), F.lit(0).alias("kind"), poll.alias("poll")).unionByName(
        plays.select("user_id", F.col("played_at").alias("at"), F.lit(1).alias("kind"), F.struct("play_seq", "played_at", "title").alias("play")), allowMissingColumns=True
    )
    events = events.withColumn("hour", F.date_trunc("hour", F.col("at")))
    hour = Window.partitionBy("user_id", "hour").orderBy("at", "kind", "poll")
    found = events.withColumn("shown", F.last("poll", ignorenulls=True).over(hour.rowsBetween(*_SO_FAR))).where("kind = 1")
    hours = events.groupBy("user_id", "hour").agg(F.max("poll").alias("last"))
    before = F.last("last", ignorenulls=True).over(Window.partitionBy("user_id").orderBy("hour").rowsBetween(*_BEFORE))
    found = found.dropDuplicates(["user_id", "hour", "play"]).join(hours.select("user_id", "hour", before.alias("before")), ["user_id", "hour"])
    shown = F.coalesce("shown", "before")
    return found.select("play.play_seq", "user_id", "play.played_at", "play.title", *[shown[c].alias(c) for c in ("poll_id", "polled_at", "status", "shown_title")])
