"""Exact nearest vectors by inner product, with candidates eliminated by a pivot table.

The distances of every vector to a set of pivots are computed once and stored with
it. For a query, the triangle inequality turns each pivot into a lower bound of the
distance to a candidate, and the greatest one into an upper bound of their inner
product: ``(|q|^2 + |x|^2 - bound^2) / 2``. Candidates are evaluated in the order of
that bound, until no bound left reaches the k-th best product found so far.

Vectors are compared as integers, ``floor(scale * x)`` in each place.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.storage import saved

PIVOTS = 24
# Vectors that pivots are picked from and that give each query its first threshold.
SAMPLE_VECTORS = 2048
BLOCK_VECTORS = 4096
# Candidates that are evaluated before the threshold is looked at again.
STEP_VECTORS = 128
# Queries that one pass over the table answers; each task holds a ranking for each.
PASS_QUERIES = 50_000
# Places beyond this size could overflow an inner product.
LARGEST = 1 << 24
VECTORS = "vec_id long, size int, vector binary"
TABLE = "size int, vec_ids binary, vectors binary, norms binary, distances binary"
_LEAST = np.iinfo(np.int64).min


class Pivots(NamedTuple):
    """For one length of vectors: the pivots, and the sample that they are from."""

    points: np.ndarray
    sample: np.ndarray


def _scaled(scale: int):
    """Turns ``(vec_id, embedding)`` into integer vectors; unusable ones give no row."""

    def run(batches):
        for batch in batches:
            ids, lists = batch.columns
            lists = lists.cast(pa.list_(pa.float64()))
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            flat = pc.fill_null(lists.flatten(), np.nan).to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore", invalid="ignore"):
                flat = np.floor(flat * scale)
                usable = np.abs(flat) <= LARGEST
            ends = np.cumsum(sizes)
            bad = np.append(0, np.cumsum(~usable))
            keep = (sizes > 0) & (bad[ends] == bad[ends - sizes]) & ids.is_valid().to_numpy(zero_copy_only=False)
            numbers = np.where(usable, flat, 0).astype("<i4")
            found = np.flatnonzero(keep)
            vectors = [numbers[ends[i] - sizes[i] : ends[i]].tobytes() for i in found.tolist()]
            yield pa.record_batch([ids.take(pa.array(found)), pa.array(sizes[found], pa.int32()), pa.array(vectors, pa.binary())], ["vec_id", "size", "vector"])

    return run


def _by_size(sizes: np.ndarray, vectors: list[bytes]):
    """``(size, places, matrix)`` of the vectors of each length."""
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        yield size, at, np.frombuffer(b"".join(vectors[i] for i in at.tolist()), "<i4").reshape(-1, size).astype(np.int64)


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Euclidean distances, one row for each of ``others``."""
    points, others = points.astype(float), others.astype(float)
    square = (points**2).sum(axis=1) + (others**2).sum(axis=1)[:, None] - 2 * others @ points.T
    return np.sqrt(np.maximum(square, 0))


def pick_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far from each other."""
    chosen = [0]
    nearest = _distances(sample[:1], sample)[:, 0]
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample[chosen[-1:]], sample)[:, 0])
    return sample[chosen]


def _sampled_pivots(vectors: DataFrame, sample_vectors: int) -> dict[int, Pivots]:
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_vectors).toArrow()
    found = _by_size(rows["size"].to_numpy(), rows["vector"].to_pylist())
    return {size: Pivots(pick_pivots(sample), np.column_stack([rows["vec_id"].to_numpy()[at], sample])) for size, at, sample in found}


def pivot_table(vectors: DataFrame, pivots: dict[int, Pivots], block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """A saved table of blocks of vectors with their distances to the pivots."""

    def build(batches):
        for batch in batches:
            for begin in range(0, len(batch), block_vectors):
                part = batch.slice(begin, block_vectors)
                for size, at, matrix in _by_size(part.column(1).to_numpy(), part.column(2).to_pylist()):
                    distances = _distances(pivots[size].points, matrix).T if size in pivots else np.zeros((0, len(at)))
                    row = [part.column(0).to_numpy()[at].astype("<i8"), matrix.astype("<i4"), (matrix**2).sum(axis=1).astype("<i8"), distances.astype("<f4")]
                    yield pa.record_batch([pa.array([size], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in row)], [c.split()[0] for c in TABLE.split(", ")])

    return saved(vectors.mapInArrow(build, TABLE), "pivot-table")


class Queries(NamedTuple):
    """Queries of one length with what their bounds need."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    distances: np.ndarray
    thresholds: np.ndarray


def _prepared(ids: np.ndarray, vectors: np.ndarray, pivots: Pivots | None, k: int) -> Queries:
    """Adds distances to pivots, and as first threshold the k-th best product within the sample."""
    norms = (vectors**2).sum(axis=1)
    if pivots is None:
        return Queries(ids, vectors, norms, np.zeros((len(ids), 0)), np.full(len(ids), _LEAST))
    thresholds = np.full(len(ids), _LEAST)
    if len(pivots.sample) > k:
        for at in range(0, len(ids), STEP_VECTORS):
            products = vectors[at : at + STEP_VECTORS] @ pivots.sample[:, 1:].T
            products[ids[at : at + STEP_VECTORS, None] == pivots.sample[:, 0]] = _LEAST
            thresholds[at : at + STEP_VECTORS] = np.partition(products, -k, axis=1)[:, -k]
    return Queries(ids, vectors, norms, _distances(pivots.points, vectors), thresholds)


class Block:
    """A row of the pivot table."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["vec_ids"], "<i8")
        self.vectors = np.frombuffer(row["vectors"], "<i4").reshape(len(self.ids), -1)
        self.norms = np.frombuffer(row["norms"], "<i8")
        self.distances = np.frombuffer(row["distances"], "<f4").reshape(-1, len(self.ids))

    def bounds(self, norm: int, distances: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Vectors whose product with the query may reach the threshold, by falling upper bounds, and these."""
        total = self.norms.astype(float) + float(norm)
        # Stored distances are rounded, so bounds keep a margin.
        margin = 1e-6 * (np.sqrt(total.max()) + 1)
        nearest = np.sqrt(np.maximum(total - 2.0 * threshold, 0)) + 2 * margin
        left = np.arange(len(self.ids))
        greatest = np.zeros(len(left))
        for own, distance in zip(self.distances, distances.tolist()):
            greatest = np.maximum(greatest, np.abs(own[left] - distance))
            keep = greatest <= nearest[left]
            if not keep.all():
                left, greatest = left[keep], greatest[keep]
        reach = (total[left] - np.maximum(greatest - 2 * margin, 0) ** 2) / 2 + 1
        order = np.argsort(-reach)
        return left[order], reach[order]

    def nearest(self, query_id: int, query: np.ndarray, norm: int, distances: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int, threshold: int):
        """The ranking ``(ids, scores)`` with this block's vectors taken in."""
        places, reach = self.bounds(norm, distances, threshold)
        at = 0
        while at < len(places) and reach[at] >= threshold:
            step = places[at : at + STEP_VECTORS]
            step = step[self.ids[step] != query_id]
            products = self.vectors[step] @ query
            good = products >= threshold
            if good.any():
                ids, scores = np.append(ids, self.ids[step[good]]), np.append(scores, products[good])
                order = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[order], scores[order]
                if len(scores) == k:
                    threshold = max(threshold, int(scores[-1]))
            at += STEP_VECTORS
        return ids, scores


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, vec_id: str = "vec_id", embedding: str = "embedding", sample_vectors: int = SAMPLE_VECTORS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``k`` other rows with the greatest inner product.

    ``is_query`` is a condition on ``vec_id`` that says which rows are queries.
    Equal scores go to the smaller id. Vectors that are null or empty, or hold a
    null, a non-finite value or one beyond 2^24 / ``scale``, take no part, nor do rows
    without an id. Only vectors of the same length are compared. Of queries that
    share an id one counts; other rows are candidates as often as they occur.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    numbers = saved(rows.mapInArrow(_scaled(scale), VECTORS), "integer-vectors")
    pivots = _sampled_pivots(numbers, sample_vectors)
    table = pivot_table(numbers, pivots, block_vectors)
    asked = saved(numbers.where(is_query).groupBy("vec_id").agg(F.min(F.struct("size", "vector")).alias("query")).select("vec_id", "query.*"), "vector-queries")
    passes = max(1, -(-asked.count() // PASS_QUERIES))
    found = None
    for part in range(passes):
        share = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).toArrow()
        own = {
            size: _prepared(share["vec_id"].to_numpy()[at], matrix, pivots.get(size), k)
            for size, at, matrix in _by_size(share["size"].to_numpy(), share["vector"].to_pylist())
        }
        ranked = table.mapInArrow(_searcher(own, k), "query_id long, vec_id long, score long")
        found = ranked if found is None else found.union(ranked)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _searcher(queries: dict[int, Queries], k: int):
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def run(batches):
        held = {size: [nothing] * len(own.ids) for size, own in queries.items()}
        for batch in batches:
            for row in batch.to_pylist():
                own = queries.get(row["size"])
                if own is None:
                    continue
                block, best = Block(row), held[row["size"]]
                for at, (query_id, norm, threshold) in enumerate(zip(own.ids.tolist(), own.norms.tolist(), own.thresholds.tolist())):
                    ids, scores = best[at]
                    if len(scores) == k:
                        threshold = max(threshold, int(scores[-1]))
                    best[at] = block.nearest(query_id, own.vectors[at], norm, own.distances[at], ids, scores, k, threshold)
        for size, best in held.items():
            ids, scores = (np.concatenate(x) for x in zip(nothing, *best))
            asked = np.repeat(queries[size].ids, [len(x) for x, _ in best])
            yield pa.record_batch([pa.array(asked), pa.array(ids), pa.array(scores)], ["query_id", "vec_id", "score"])

    return run
