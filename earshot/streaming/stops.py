"""Where listeners stopped playing, kept current over the stream of playback polls.

The state of a listener's day is its runs of playing polls that follow each other
within the gap, each with its first time and its last poll. A late poll lengthens a
run or joins two, and so takes back a stop that it disproves. Days are put together
when the result is read, so a late poll only touches the day that it belongs to.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STOP_SECONDS = 120
STOP_KEYS = ("user_id", "day")
_RUNS = "newest long, begins array<long>, ends array<long>, poll_seqs array<long>, poll_ids array<long>, tracks array<string>"
_START = "1970-01-01 00:00:00"


def joined_runs(runs: list[tuple], gap: int) -> list[tuple]:
    """Joins runs ``(begin, (end, poll_seq, poll_id), track)`` that lie at most ``gap`` apart."""
    out: list[tuple] = []
    for begin, last, track in sorted(runs, key=lambda run: run[:2]):
        if out and begin - out[-1][1][0] <= gap:
            if last > out[-1][1]:
                out[-1] = (out[-1][0], last, track)
        else:
            out.append((begin, last, track))
    return out


def playing_runs(polls: DataFrame, gap_seconds: int = STOP_SECONDS) -> DataFrame:
    """A stream of each changed listener's day with its runs; times are microseconds since 1970."""

    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        newest, runs = -sys.maxsize, []
        if state.exists:
            newest, begins, *last, tracks = state.get
            runs = list(zip(begins, zip(*last), tracks))
        for polls in batches:
            newest = max(newest, int(polls["at"].max()))
            playing = polls[polls["playing"]]
            polled = zip(playing["at"].tolist(), playing["poll_seq"].tolist(), playing["poll_id"].tolist())
            runs += [(poll[0], poll, track) for poll, track in zip(polled, playing["track"])]
        runs = joined_runs(runs, gap_seconds * 1_000_000)
        columns = [[run[0] for run in runs], *([run[1][i] for run in runs] for i in range(3)), [run[2] for run in runs]]
        state.update((newest, *columns))
        yield pd.DataFrame([(*key, newest, *columns)], columns=[*STOP_KEYS, *(c.split()[0] for c in _RUNS.split(", "))])

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    rows = polls.select(
        "user_id",
        F.date_format("polled_at", "yyyy-MM-dd").alias("day"),
        F.timestamp_diff("MICROSECOND", F.lit(_START).cast("timestamp_ntz"), F.col("polled_at")).alias("at"),
        "poll_seq",
        "poll_id",
        ((F.col("status") == "ok") & F.col("is_playing")).alias("playing"),
        F.col("item.name").alias("track"),
    )
    return rows.groupBy(*STOP_KEYS).applyInPandasWithState(update, f"user_id long, day string, {_RUNS}", _RUNS, "update", GroupStateTimeout.NoTimeout)


def playback_stops(current: DataFrame, gap_seconds: int = STOP_SECONDS) -> DataFrame:
    """``(poll_id, user_id, stopped_at, track)`` of every stop, from the newest runs of all days.

    A stop is a playing poll that no other follows within the gap; the newest poll of
    any listener tells how far time has come.
    """
    gap = gap_seconds * 1_000_000
    newest = current.agg(F.max("newest")).first()[0]
    runs = current.select("user_id", F.inline(F.arrays_zip("begins", "ends", "poll_ids", "tracks")))
    following = F.coalesce(F.lead("begins").over(Window.partitionBy("user_id").orderBy("begins")), F.lit(newest).cast("long"))
    stops = runs.withColumn("following", following).where(F.col("following") - F.col("ends") > gap)
    stopped_at = F.lit(_START).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("ends").cast("decimal(18,0)") / 1_000_000)
    return stops.select(F.col("poll_ids").alias("poll_id"), "user_id", stopped_at.alias("stopped_at"), F.col("tracks").alias("track"))
