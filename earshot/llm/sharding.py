"""Placing documents in shards by descending a weighted hash tree.

A cluster is a tree of regions, racks and shards, each shard with a weight and
each inner node with the sum of its shards'. On every level a document draws a
random number for each child from its id and the child's name, stretched by the
child's weight, and goes to the lowest draw. A child's draw does not depend on
its siblings, so a change of weight moves documents only into or out of the
subtrees whose weight changed. A new shard is added as a region of its own: it
takes documents from everywhere and no other shard gains any.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.storage import saved


class Shard(NamedTuple):
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of equal weight, ``per_rack`` to a rack and ``racks`` to a region."""
    return [Shard(i, f"region-{i // (per_rack * racks)}", f"rack-{i // per_rack}") for i in range(shards)]


def grown(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a new region."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"added-{number}", f"added-{number}", weight)]


def _choice(key: Column, children: dict[str, tuple[float, Column]]) -> Column:
    """The value of the child with the lowest draw; each child has a weight and a value."""
    draws = []
    for name, (weight, value) in children.items():
        # 53 random bits as a number above 0 and up to 1; its logarithm makes draws comparable across weights.
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 1) / float(1 << 53)
        draws.append(F.struct((-F.log(unit) / weight).alias("draw"), F.lit(name).alias("name"), value.alias("value")))
    return F.array_min(F.array(*draws))["value"] if len(draws) > 1 else next(iter(children.values()))[1]


def place(documents: DataFrame, tree: list[Shard], into: str, key: str = "doc_id") -> DataFrame:
    """``documents`` with the shard number of each row in the column ``into``, in place of any of that name.

    Shards of weight 0 get nothing. Rows without a key all go to one shard.
    """
    levels: list[dict[str, dict[str, tuple[float, Column]]]] = [{}, {}, {}]
    for shard in tree:
        names = ["", shard.region, f"{shard.region}/{shard.rack}", f"{shard.region}/{shard.rack}/{shard.number}"]
        for level, parent, name in zip(levels, names, names[1:]):
            weight = level.get(parent, {}).get(name, (0.0, None))[0] + shard.weight
            value = F.lit(shard.number) if level is levels[-1] else F.lit(name)
            if weight > 0:
                level.setdefault(parent, {})[name] = (weight, value)
    at = f"{into}_node"
    id_text = F.coalesce(F.col(key).cast("string"), F.lit(""))
    documents = documents.withColumn(at, F.lit(""))
    for level in levels:
        options = [(F.col(at) == parent, _choice(id_text, children)) for parent, children in level.items()]
        documents = documents.withColumn(at, reduce(lambda chosen, option: chosen.when(*option), options[1:], F.when(*options[0])))
    return documents.withColumn(into, F.col(at)).drop(at)


def assign_shards(documents: DataFrame, tree: list[Shard], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot, grown_shard)``, one row per document.

    ``size`` is the text's UTF-8 bytes (none for a null) plus 8. ``slot`` numbers
    each shard's documents from 0 without gaps: rows are counted inside their
    task, and the counts of earlier tasks are added. ``grown_shard`` is the
    shard after one more is added.
    """
    rows = documents.select(
        F.col(doc_id).cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
    )
    rows = place(place(rows, tree, "shard"), grown(tree), "grown_shard")
    rows = saved(rows.withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "shards")
    counts = rows.groupBy("task", "shard").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    own = F.row_number().over(Window.partitionBy("task", "shard").orderBy("at")) - 1
    return (
        rows.withColumn("own", own)
        .join(counts.select("task", "shard", before.alias("before")), ["task", "shard"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("own")).alias("slot"), "grown_shard")
    )
