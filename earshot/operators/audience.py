"""Who hears what: monthly highlights, how much of a track is heard, artists' audiences.

Plays are added up per listener before anything is joined to them or ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.functions import month_start
from earshot.operators.plays import MIN_PLAY_MS, keep_duration

# Distinct counts are off by 0.8 % and quantile ranks by 0.4 % in the usual case.
LISTENER_SKETCH_BITS = 14
LENGTH_SKETCH_SIZE = 800
AUDIENCE_MONTHS = 12
# Parts of the listeners for each shuffle partition of the session.
LISTENER_PARTS = 2


def artist_genres(top_items: DataFrame) -> DataFrame:
    """``(artist, genre)``: every genre that any top list gives an artist, once."""
    named = top_items.where((F.col("kind") == "artist") & F.col("name").isNotNull())
    return named.select(F.col("name").alias("artist"), F.explode("genres").alias("genre")).where("genre is not null").distinct()


def monthly_highlights(plays: DataFrame, top_items: DataFrame) -> DataFrame:
    """Per listener and month: plays, top artist and top genre, each with its change from the month before.

    A change is a percentage of the listener's count of the same thing in the
    calendar month before, null where that month has none.
    """
    rows = plays.where(F.col("ts").isNotNull()).select("user_id", month_start("ts").alias("date"), "artist")
    # Every later step counts or sorts within a listener. A fixed number of parts is not merged
    # by compressed size, which says little about the memory that counting and sorting take.
    parts = LISTENER_PARTS * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = rows.repartition(parts, "user_id").groupBy("user_id", "date", "artist").agg(F.count("*").alias("n"))
    genres = artist_genres(top_items).groupBy("artist").agg(F.collect_list("genre").alias("genres"))

    def label(kind, value) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("label"))

    own_genres = F.transform(F.coalesce("genres", F.array().cast("array<string>")), lambda genre: label("genre", genre))
    labels = F.concat(F.array(label("plays", F.lit("")), label("artist", F.col("artist"))), own_genres)
    labelled = months.join(genres, "artist", "left").select("user_id", "date", "n", F.inline(labels)).where("label is not null")
    counts = labelled.groupBy("user_id", "date", "kind", "label").agg(F.sum("n").alias("n"))
    own = Window.partitionBy("user_id", "kind", "label").orderBy("date")
    before = F.when(F.lag("date").over(own) == F.add_months("date", -1), F.lag("n").over(own))
    counts = counts.withColumn("change", 100.0 * (F.col("n") - before) / before)

    def top(kind) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("order"), "label", "n", "change"))).alias(kind)

    best = counts.groupBy("user_id", "date").agg(top("plays"), top("artist"), top("genre"))
    return best.select(
        "user_id",
        "date",
        F.col("plays.n").alias("plays"),
        F.col("plays.change").alias("plays_change"),
        *[F.col(f"{kind}.{c}").alias(name) for kind in ("artist", "genre") for c, name in (("label", f"top_{kind}"), ("n", f"top_{kind}_plays"), ("change", f"top_{kind}_change"))],
    )


def track_heard_share(history: DataFrame, catalog: DataFrame, min_ms: int = MIN_PLAY_MS) -> DataFrame:
    """Per catalog track with plays: plays, listeners and the mean share of the track that a play hears.

    Tracks are matched by their uri, so tracks that share a title stay apart. Only
    uri and length travel with the plays; names are added to the finished rows.
    """
    plays = history.where(keep_duration(min_ms) & F.col("track_uri").isNotNull()).select("track_uri", "user_id", "ms_played")
    lengths = catalog.where("duration_ms > 0").select("track_uri", "track_id", "duration_ms")
    heard = F.least(F.col("ms_played") / F.col("duration_ms"), F.lit(1.0))
    listeners = plays.join(lengths, "track_uri").groupBy("track_id", "user_id").agg(F.count("*").alias("n"), F.sum(heard).alias("heard"))
    tracks = listeners.groupBy("track_id").agg(F.sum("n").alias("plays"), F.count("*").alias("listeners"), (F.sum("heard") / F.sum("n")).alias("heard_share"))
    names = catalog.select("track_id", "name", F.get("artists", 0)["name"].alias("artist"))
    return tracks.join(names, "track_id").select("track_id", "name", "artist", "plays", "listeners", "heard_share")


def artist_summaries(plays: DataFrame) -> DataFrame:
    """``(artist, date, plays, listeners, lengths)``: one summary per artist and month, the last two as sketches.

    Sketches merge, so any span of months can be answered from the summaries alone.
    """
    known = plays.where(F.col("ts").isNotNull() & F.col("artist").isNotNull())
    return known.groupBy("artist", month_start("ts").alias("date")).agg(
        F.count("*").alias("plays"), F.hll_sketch_agg("user_id", LISTENER_SKETCH_BITS).alias("listeners"), F.kll_sketch_agg_bigint("ms_played", LENGTH_SKETCH_SIZE).alias("lengths")
    )


def artist_audience(summaries: DataFrame, months: int = AUDIENCE_MONTHS) -> DataFrame:
    """Per artist and month with plays, the audience of that month and the ``months`` - 1 before it.

    ``(artist, date, plays, listeners, median_ms, p90_ms)``; plays are exact, the
    others as near as the summaries' sketches.
    """
    number = F.year("date") * 12 + F.month("date")
    span = Window.partitionBy("artist").orderBy(number).rangeBetween(1 - months, 0)
    merged = summaries.select(
        "artist", "date", F.sum("plays").over(span).alias("plays"), F.hll_union_agg("listeners").over(span).alias("listeners"), F.kll_merge_agg_bigint("lengths").over(span).alias("lengths")
    )
    at = lambda share: F.kll_sketch_get_quantile_bigint("lengths", F.lit(share)).cast("double")
    return merged.select("artist", "date", "plays", F.hll_sketch_estimate("listeners").cast("double").alias("listeners"), at(0.5).alias("median_ms"), at(0.9).alias("p90_ms"))
