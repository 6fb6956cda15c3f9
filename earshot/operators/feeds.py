"""Operators over the streaming service's feeds: top items, recent plays, catalog.

Feed replies may be delivered twice. Exact repeats are removed on the columns
that identify a reply row (``user_id, time_range, kind, rank`` for top items,
``user_id, play_seq`` for recent plays), which the feeds guarantee to be
equal only for copies.

A feed holds a bounded number of rows per listener (at most 50 items per
range and kind, 50 recent plays), so no listener can skew a task. The feed
operators therefore hash-partition by listener once; the dedupe, the genre
aggregate and the per-listener window all reuse that partitioning, so each
feed job shuffles once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions import strip_spaces, title_key
from earshot.operators.rankings import top_k

TOP_ITEMS_KEY = ("user_id", "time_range", "kind", "rank")
RECENT_PLAYS_KEY = ("user_id", "play_seq")
TOP_ITEMS_LIMIT = 50
GENRES_K = 10
RECENT_K = 10


def by_listener(feed: DataFrame) -> DataFrame:
    """Hash-partitions a bounded-per-listener feed by ``user_id``."""
    return feed.repartition("user_id")


def distinct_top_items(top_items: DataFrame) -> DataFrame:
    return by_listener(top_items).dropDuplicates(list(TOP_ITEMS_KEY))


def top_item_names(
    top_items: DataFrame, time_range: str | None = "medium_term", k: int = TOP_ITEMS_LIMIT
) -> DataFrame:
    """Names of the top ``k`` tracks and artists in the service's order.

    The service's ``rank`` is taken as given; nothing is re-ranked. With
    ``time_range=None`` every range is kept and ``time_range`` is returned.
    """
    rows = top_items.where(F.col("rank").between(1, k))
    if time_range is not None:
        rows = rows.where(F.col("time_range") == time_range)
    rows = distinct_top_items(rows)
    if time_range is None:
        return rows.select("user_id", "time_range", "kind", "rank", "name")
    return rows.select("user_id", "kind", "rank", "name")


def _artist_genres(top_items: DataFrame, time_range: str | None, k: int) -> DataFrame:
    rows = top_items.where(
        (F.col("kind") == "artist") & F.col("rank").between(1, k)
    )
    if time_range is not None:
        rows = rows.where(F.col("time_range") == time_range)
    rows = distinct_top_items(rows.select(*TOP_ITEMS_KEY, "genres"))
    return rows.select(
        *TOP_ITEMS_KEY, F.posexplode("genres").alias("genre_pos", "genre")
    ).where(F.col("genre").isNotNull())


def genre_counts(
    top_items: DataFrame,
    time_range: str | None = "medium_term",
    k: int = TOP_ITEMS_LIMIT,
    by: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Per group and genre, how many top artists carry it, and where it is first seen.

    ``first_seen`` is the smallest ``(rank, position in genres)``.
    """
    genres = _artist_genres(top_items, time_range, k)
    return genres.groupBy(*by, "genre").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(F.struct("rank", "genre_pos")).alias("first_seen"),
    )


def top_genres(
    top_items: DataFrame,
    time_range: str | None = "medium_term",
    k: int = GENRES_K,
    by: Sequence[str] = ("user_id",),
) -> DataFrame:
    """The ``k`` most common genres among the top artists, ties in first-seen order."""
    counts = genre_counts(top_items, time_range, by=by)
    ranked = top_k(counts, by, [F.col("count").desc(), F.col("first_seen").asc()], k)
    return ranked.select(*by, "rank", "genre", "count")


def top_item_profile(
    top_items: DataFrame, time_range: str = "medium_term", items: int = TOP_ITEMS_LIMIT, genres: int = GENRES_K
) -> DataFrame:
    """``(user_id, top_tracks, top_artists, top_genres)`` of every listener, in one pass.

    The lists are those of ``top_item_names`` and ``top_genres``. A listener
    without items in the range has empty ones.
    """
    shown = (F.col("time_range") == time_range) & F.col("rank").between(1, items)
    # Rows that no list shows only tell that the listener exists.
    rows = top_items.select("user_id", *[F.when(shown, F.col(c)).alias(c) for c in ("kind", "rank", "name", "genres")])
    rows = by_listener(rows).dropDuplicates(["user_id", "kind", "rank"])

    def ranked(kind):
        return F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct("rank", "name", "genres"))))

    lists = rows.groupBy("user_id").agg(ranked("track").alias("tracks"), ranked("artist").alias("artists"))
    lists = lists.withColumn(
        "named", F.filter(F.flatten(F.filter(F.col("artists")["genres"], lambda g: g.isNotNull())), lambda g: g.isNotNull())
    )
    # array_distinct keeps the order of first sight, which settles ties.
    counted = F.transform(
        F.array_distinct("named"),
        lambda genre, seen: F.struct(
            (-F.size(F.filter("named", lambda g: g == genre))).alias("order"), seen.alias("seen"), genre.alias("genre")
        ),
    )
    return lists.select(
        "user_id",
        F.col("tracks")["name"].alias("top_tracks"),
        F.col("artists")["name"].alias("top_artists"),
        F.transform(
            F.slice(F.sort_array(counted), 1, genres),
            lambda g: F.struct(g["genre"].alias("genre"), (-g["order"]).cast("long").alias("count")),
        ).alias("top_genres"),
    )


def track_label(track: str = "track") -> Column:
    """``"<title> by <first artist>"``; null when either part is missing."""
    first = F.get(F.col(f"{track}.artists"), 0)
    return F.concat(F.col(f"{track}.name"), F.lit(" by "), first.getField("name"))


def recent_tracks(recent_plays: DataFrame, k: int = RECENT_K) -> DataFrame:
    """Each listener's ``k`` latest plays, latest first, labelled by title and artist."""
    labelled = recent_plays.select(*RECENT_PLAYS_KEY, "played_at", track_label().alias("label"))
    plays = by_listener(labelled).dropDuplicates(list(RECENT_PLAYS_KEY))
    ranked = top_k(
        plays,
        ["user_id"],
        [F.col("played_at").desc(), F.col("play_seq").desc()],
        k,
        rank_col="position",
    )
    return ranked.select("user_id", "position", "play_seq", "label")


def detail_columns(prefix: str = "") -> list[Column]:
    """A catalog track flattened to its detail card columns."""
    p = prefix

    def c(name):
        return F.col(f"{p}{name}")

    return [
        c("name").alias("name"),
        F.get(c("artists"), 0).getField("name").alias("artist"),
        c("album.name").alias("album"),
        c("album.release_date").alias("release_date"),
        F.get(c("album.images"), 0).getField("url").alias("image"),
        F.try_element_at(c("external_urls"), F.lit("web")).alias("web_url"),
        c("preview_url").alias("preview_url"),
    ]


def track_details(catalog: DataFrame) -> DataFrame:
    """Every catalog track as a detail card."""
    return catalog.select("track_id", *detail_columns())


def catalog_title_index(catalog: DataFrame, with_details: bool = False) -> DataFrame:
    """One row per normalised title: the lowest ``track_id`` and how many tracks share it.

    With ``with_details`` the chosen track's detail card rides along, so a
    lookup needs a single join.
    """
    aggs = [F.min("track_id").alias("track_id"), F.count(F.lit(1)).alias("tracks")]
    if with_details:
        card = F.struct(*detail_columns())
        aggs.append(F.min_by(card, F.col("track_id")).alias("card"))
    return catalog.groupBy(title_key("name").alias("title_key")).agg(*aggs)


def _with_query_key(searches: DataFrame) -> DataFrame:
    q = strip_spaces("query")
    return searches.withColumn(
        "query_key", F.when(q.isNotNull() & (q != ""), F.lower(q))
    )


def lookup_tracks(searches: DataFrame, catalog: DataFrame, with_details: bool = False) -> DataFrame:
    """At most one catalog track per search: ``(request_id, status, track_id[, card])``.

    ``no_query`` for a null or blank query, ``ok`` when a title matches after
    trimming spaces and lower-casing both sides, else ``not_found``. Blank
    queries bypass the join, so they never pile up in one join partition; the
    rest is an equi-join on the normalised title, which AQE broadcasts when
    the index's measured size allows and splits when one title is hot.
    """
    index = catalog_title_index(catalog, with_details).withColumnRenamed("title_key", "query_key")
    keyed = _with_query_key(searches)
    cols = ["request_id", "status", "track_id"] + (["card"] if with_details else [])
    found = (
        keyed.where(F.col("query_key").isNotNull())
        .join(index, on="query_key", how="left")
        .withColumn("status", F.when(F.col("track_id").isNull(), "not_found").otherwise("ok"))
        .select(*cols)
    )
    blank = keyed.where(F.col("query_key").isNull()).select(
        "request_id",
        F.lit("no_query").alias("status"),
        F.lit(None).cast("long").alias("track_id"),
        *([F.lit(None).cast(index.schema["card"].dataType).alias("card")] if with_details else []),
    )
    return found.unionByName(blank)


def track_details_lookup(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each search's status and, for a match, the track's detail card."""
    found = lookup_tracks(searches, catalog, with_details=True)
    return found.select(
        "request_id", "status", "track_id", *[F.col(f"card.{n}").alias(n) for n in (
            "name", "artist", "album", "release_date", "image", "web_url", "preview_url")]
    )
