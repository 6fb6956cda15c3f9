"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group, and the groups' roots those of a last
tree. Every three nodes in a row have a parent, the hash of their digests. A
parent keeps a copy of its hash state before each child's slot, so a changed
child is folded in by going on from that state with the new digest and the
siblings to its right; what lies to the left is never hashed again.

Trees are cut into runs of 3^7 leaves, so no task holds more of a tree than one
run. Each run's top is a leaf of the next tier. On the way back, a run learns the
siblings on the path from its own top to the root.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.storage import saved

CHILDREN = 3
RUN_LEVELS = 7

_PATH = "lefts array<string>, rights array<string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values in order, each as ``-`` if null, else its byte count, a colon and its text."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Run:
    """Part of a tree: its levels of digests, and a hash state before each child's slot."""

    def __init__(self, leaves: list[str], tree_leaves: int, run_levels: int):
        self.levels = [leaves]
        self.states: list[list] = []
        # A run that is a part of its tree reaches the same height as the others.
        height = run_levels if tree_leaves > CHILDREN**run_levels else None
        while len(self.levels[-1]) > 1 if height is None else len(self.states) < height:
            parents, states = [], []
            for at in range(0, len(self.levels[-1]), CHILDREN):
                state = sha256()
                for child in self.levels[-1][at : at + CHILDREN]:
                    states.append(state.copy())
                    state.update(child.encode())
                parents.append(state.hexdigest())
            self.levels.append(parents)
            self.states.append(states)

    @property
    def top(self) -> str:
        return self.levels[-1][0]

    def siblings(self, leaf: int) -> tuple[list[str], list[str]]:
        """What lies left and right of the leaf and of each node above it, level by level."""
        lefts, rights = [], []
        for level in self.levels[:-1]:
            first = leaf - leaf % CHILDREN
            lefts.append("".join(level[first:leaf]))
            rights.append("".join(level[leaf + 1 : first + CHILDREN]))
            leaf //= CHILDREN
        return lefts, rights

    def fold(self, leaf: int, digest: str) -> str:
        """The run's top if the leaf had this digest."""
        for level, states in zip(self.levels, self.states):
            first = leaf - leaf % CHILDREN
            digest = _resume(states[leaf], digest, "".join(level[leaf + 1 : first + CHILDREN]))
            leaf //= CHILDREN
        return digest


def _resume(state, digest: str, right: str) -> str:
    state = state.copy()
    state.update((digest + right).encode())
    return state.hexdigest()


def _placed(nodes: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Adds each node's ``place`` in its ``tree`` and the tree's ``size``; also returns the largest size.

    Nodes are sorted over all tasks, so a large tree spans many. Only the sizes of
    its stretches are summed in order.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = saved(ordered.withColumn("number", F.monotonically_increasing_id()), "manifest-leaves")
    # The upper bits of a number are those of the task.
    rows = rows.withColumn("task", F.shiftright("number", 33))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    stretches = rows.groupBy("tree", "task").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    stretches = saved(stretches.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")), "manifest-stretches")
    placed = rows.join(stretches, ["tree", "task"]).withColumn("place", F.col("number") + F.col("shift"))
    return placed.drop("number", "task", "shift"), stretches.agg(F.max("size")).first()[0] or 0


def _in_runs(nodes: DataFrame, run_levels: int):
    return nodes.withColumn("run", F.expr(f"place div {CHILDREN**run_levels}")).groupBy("tree", "run")


def _run_of(nodes: pa.Table, run_levels: int) -> tuple[pa.Table, Run]:
    nodes = nodes.sort_by("place")
    return nodes, Run(nodes["digest"].to_pylist(), nodes["size"][0].as_py(), run_levels)


def _tops(nodes: DataFrame, run_levels: int) -> DataFrame:
    """The tops of all runs, as the nodes of the next tier."""

    def top(nodes: pa.Table) -> pa.Table:
        nodes, run = _run_of(nodes, run_levels)
        size = -(-nodes["size"][0].as_py() // CHILDREN**run_levels)
        return pa.table({"tree": nodes["tree"][:1], "place": nodes["run"][:1], "size": pa.array([size], pa.int64()), "digest": [run.top]})

    rows = _in_runs(nodes.select("tree", "place", "size", "digest"), run_levels)
    return saved(rows.applyInArrow(top, "tree string, place long, size long, digest string"), "manifest-run-tops")


def _tiers(nodes: DataFrame, largest: int, run_levels: int) -> list[DataFrame]:
    """The nodes, the tops of their runs, and so on until each tree has one top."""
    tiers = [nodes, _tops(nodes, run_levels)]
    while largest > CHILDREN**run_levels:
        largest = -(-largest // CHILDREN**run_levels)
        tiers.append(_tops(tiers[-1], run_levels))
    return tiers


def _downward(nodes: DataFrame, paths: DataFrame, keep: Sequence[str], run_levels: int) -> DataFrame:
    """The path to the root of every node, from those of the runs' tops ``paths(tree, run, lefts, rights)``."""

    def extend(nodes: pa.Table, paths: pa.Table) -> pa.Table:
        nodes, run = _run_of(nodes, run_levels)
        above = paths.to_pylist()[0]
        found = [run.siblings(i) for i in range(len(nodes))]
        kind = pa.list_(pa.string())
        sides = {"lefts": pa.array([x + above["lefts"] for x, _ in found], kind), "rights": pa.array([x + above["rights"] for _, x in found], kind)}
        return pa.table({**{c: nodes[c] for c in keep}, **sides})

    kinds = ", ".join(f"{c} {nodes.schema[c].dataType.simpleString()}" for c in keep)
    return _in_runs(nodes, run_levels).cogroup(paths.groupBy("tree", "run")).applyInArrow(extend, f"{kinds}, {_PATH}")


def _run_paths(tiers: list[DataFrame], paths: DataFrame, run_levels: int) -> DataFrame:
    """``(tree, run, lefts, rights)`` of the lowest tier's runs, from the paths of the trees' tops."""
    for tier in reversed(tiers[1:-1]):
        paths = saved(_downward(tier, paths, ["tree", "place"], run_levels).withColumnRenamed("place", "run"), "manifest-paths")
    return paths


class Manifest(NamedTuple):
    """The root over all groups, ``subroots(tree, subroot)`` and what proves each row."""

    root: str | None
    subroots: DataFrame
    proofs: DataFrame


def build_manifest(rows: DataFrame, key: Column, group: Column, digest: Column, changed: Column, run_levels: int = RUN_LEVELS) -> Manifest:
    """Digests of all rows and groups, and for each row its proof and the root after a change.

    ``digest`` is a row's leaf and ``changed`` the leaf it is checked with (null:
    the same). Leaves ascend by key within their group, nulls first and equal keys
    by digest; groups ascend by the bytes of their names, the null group first.
    ``proofs`` has ``(key, leaf, subroot, proof_sha256, folded_root)``, one row
    for each row of the table. An empty table has no root.
    """
    # A prefix keeps the null group apart from the one with an empty name, and before it.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))
    leaves = saved(rows.select(key.alias("key"), tree.alias("tree"), digest.alias("digest"), changed.alias("changed")), "manifest-digests")
    leaves, largest = _placed(leaves, ["key", "digest"])
    tiers = _tiers(leaves, largest, run_levels)
    subroots = tiers[-1].select("tree", F.col("digest").alias("subroot"))
    groups, largest = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("digest")), ["name"])
    group_tiers = _tiers(groups, largest, run_levels)
    root = group_tiers[-1].first()
    no_path = F.array().cast("array<string>")
    paths = _run_paths(group_tiers, group_tiers[-1].select("tree", F.col("place").alias("run"), no_path.alias("lefts"), no_path.alias("rights")), run_levels)
    paths = saved(_downward(groups, paths, ["name"], run_levels).select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("run"), "lefts", "rights"), "manifest-paths")
    paths = _run_paths(tiers, paths, run_levels).join(subroots, "tree")
    return Manifest(root and root["digest"], subroots, _proofs(leaves, paths, run_levels))


def _proofs(leaves: DataFrame, paths: DataFrame, run_levels: int) -> DataFrame:
    def prove(leaves: pa.Table, paths: pa.Table) -> pa.Table:
        leaves, run = _run_of(leaves, run_levels)
        above = paths.to_pylist()[0]
        states = [sha256(left.encode()) for left in above["lefts"]]
        siblings_above = "".join(map("".join, zip(above["lefts"], above["rights"])))
        proofs, roots = [], []
        for at, (leaf, changed) in enumerate(zip(leaves["digest"].to_pylist(), leaves["changed"].to_pylist())):
            siblings = "".join(map("".join, zip(*run.siblings(at))))
            proofs.append(sha256((siblings + siblings_above).encode()).hexdigest())
            node = run.fold(at, changed or leaf)
            for state, right in zip(states, above["rights"]):
                node = _resume(state, node, right)
            roots.append(node)
        text = pa.string()
        subroot = pa.array([above["subroot"]] * len(leaves), text)
        return pa.table({"key": leaves["key"], "leaf": leaves["digest"], "subroot": subroot, "proof_sha256": pa.array(proofs, text), "folded_root": pa.array(roots, text)})

    kind = leaves.schema["key"].dataType.simpleString()
    schema = f"key {kind}, leaf string, subroot string, proof_sha256 string, folded_root string"
    return _in_runs(leaves, run_levels).cogroup(paths.groupBy("tree", "run")).applyInArrow(prove, schema)
