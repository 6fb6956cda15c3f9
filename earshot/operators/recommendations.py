"""New artists for each listener, from artists that share listeners with their favourites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.operators.feeds import TOP_ITEMS_LIMIT
from earshot.operators.rankings import DEFAULT_K, top_k

NEIGHBOURS = 10


def favourite_artists(top_items: DataFrame, time_range: str = "medium_term") -> DataFrame:
    """``(user_id, artists)``: the distinct names in each listener's list, at most 50."""
    listed = top_items.where((F.col("time_range") == time_range) & (F.col("kind") == "artist") & F.col("rank").between(1, TOP_ITEMS_LIMIT))
    return listed.groupBy("user_id").agg(F.sort_array(F.collect_set("name")).alias("artists"))


def artist_neighbours(favourites: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``(artist, neighbour)``: the ``k`` artists closest to each.

    Closeness is the number of lists that hold both, divided by the number that
    hold at least one. A list has 50 names, so it adds at most 1225 pairs.
    """
    pairs = F.expr("flatten(transform(artists, (x, i) -> transform(slice(artists, i + 2, size(artists)), y -> struct(x as a, y as b))))")
    both = favourites.select(F.inline(pairs)).groupBy("a", "b").agg(F.count("*").alias("both"))
    lists = favourites.select(F.explode("artists").alias("artist")).groupBy("artist").agg(F.count("*").alias("lists"))
    sized = both.join(lists.select(F.col("artist").alias("a"), F.col("lists").alias("a_lists")), "a").join(lists.select(F.col("artist").alias("b"), F.col("lists").alias("b_lists")), "b")
    close = sized.select("a", "b", (F.col("both") / (F.col("a_lists") + F.col("b_lists") - F.col("both"))).alias("closeness"))
    directed = close.union(close.select("b", "a", "closeness")).toDF("artist", "neighbour", "closeness")
    return top_k(directed, ["artist"], [F.desc("closeness"), F.asc("neighbour")], k).select("artist", "neighbour")


def new_artist_recommendations(top_items: DataFrame, history: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """``(user_id, rank, artist, score)``: up to ``k`` artists that a listener neither lists nor ever played.

    The score is the number of the listener's favourites that have the artist as a neighbour.
    """
    favourites = favourite_artists(top_items)
    listed = favourites.select("user_id", F.explode("artists").alias("artist"))
    heard = history.select("user_id", F.col("master_metadata_album_artist_name").alias("artist")).where("artist is not null").distinct()
    near = listed.join(artist_neighbours(favourites), "artist").groupBy("user_id", F.col("neighbour").alias("artist")).agg(F.count("*").alias("score"))
    new = near.join(listed, ["user_id", "artist"], "left_anti").join(heard, ["user_id", "artist"], "left_anti")
    return top_k(new, ["user_id"], [F.desc("score"), F.asc("artist")], k).select("user_id", "rank", "artist", "score")
