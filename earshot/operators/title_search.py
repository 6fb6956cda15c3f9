"""Track lookup that forgives typing errors.

Searches that equal a title, or a title followed by its artist, are found by a plain
join. The rest go through an index of text pieces: every text is cut into three, and
two typing errors leave at least one piece whole and at most two places away. A
search therefore looks up its own pieces of the same size around each place, for
every length that a match can have, and only texts found that way are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions import title_key

MOST_EDITS = 2
# Characters of a search that allow one error.
CHARACTERS_PER_EDIT = 4


def _pieces(text: str, slack: str) -> Column:
    """Hashes of the pieces that a text has in common with texts up to ``slack`` errors away."""
    parts = MOST_EDITS + 1
    begin, end = f"int((i * n) div {parts})", f"int(((i + 1) * n) div {parts})"
    return F.expr(
        f"""array_distinct(flatten(transform(sequence(length({text}) - {slack}, length({text}) + {slack}), n ->
            flatten(transform(sequence(0, {parts - 1}), i ->
                transform(filter(sequence(-{slack}, {slack}), s -> {begin} + s >= 0 and {end} + s <= length({text})), s ->
                    xxhash64(n, i, substring({text}, {begin} + s + 1, {end} - {begin}))))))))"""
    )


def track_texts(catalog: DataFrame) -> DataFrame:
    """``(text, with_artist, track_id)``: what tracks answer to, and the first track that does."""
    artist = F.get("artists", 0)["name"]
    both = F.concat("name", F.lit(" "), artist)
    texts = F.array(F.struct(title_key("name").alias("text"), F.lit(0).alias("with_artist")), F.struct(title_key(both).alias("text"), F.lit(1).alias("with_artist")))
    return catalog.select("track_id", F.inline(texts)).where("text is not null").groupBy("text", "with_artist").agg(F.min("track_id").alias("track_id"))


def forgiving_track_lookup(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """``(request_id, status, track_id, edits)``: the track that each search comes nearest to.

    A search may differ by one character for every four it has, two at most. Fewer
    errors win, then a match by title alone, then the lowest ``track_id``. Status is
    ``ok``, ``not_found``, or ``no_query`` for a null or blank search.
    """
    asked = searches.select("request_id", F.nullif(title_key("query"), F.lit("")).alias("query"))
    texts = track_texts(catalog)
    best = F.min(F.struct("edits", "with_artist", "track_id")).alias("match")
    queries = asked.where("query is not null").select("query").distinct()
    equal = queries.join(texts.withColumnRenamed("text", "query").withColumn("edits", F.lit(0)), "query", "left").groupBy("query").agg(best)
    misspelt = equal.where(F.col("match.track_id").isNull()).select("query", F.least(F.length("query") / CHARACTERS_PER_EDIT, F.lit(MOST_EDITS)).cast("int").alias("allowed")).where("allowed > 0")
    index = texts.where(F.length("text") > MOST_EDITS).select("*", F.explode(_pieces("text", "0")).alias("piece"))
    near = misspelt.select("*", F.explode(_pieces("query", "allowed")).alias("piece")).join(index, "piece")
    near = near.withColumn("edits", F.levenshtein("query", "text", MOST_EDITS)).where("edits between 0 and allowed").groupBy("query").agg(best)
    found = equal.where(F.col("match.track_id").isNotNull()).unionByName(near)
    # Blank searches stay out of the join, where they would all meet in one task.
    answered = asked.where("query is not null").join(found, "query", "left")
    status = F.when(F.col("match").isNull(), "not_found").otherwise("ok")
    blank = asked.where("query is null").select("request_id", F.lit("no_query"), F.lit(None).cast("long"), F.lit(None).cast("int"))
    return answered.select("request_id", status.alias("status"), "match.track_id", "match.edits").union(blank)
