"""Near-duplicate documents by one-permutation MinHash.

One hash value per shingle fills the bins of a sketch with their minima; an
empty bin borrows from a full one picked by a fixed random order of its own.
Groups of bins form bands, and equal bands bring documents into a bucket. In
each bucket all members are compared with one centre, so candidates grow with
the bucket and not with its square. The centre is the member whose buckets are
fullest, the one nearest to what its group has in common: two copies that resemble
each other resemble it at least as much.

A link between two members that both differ from the centre would be lost that way.
Members of buckets that stay unconnected are therefore dealt anew, by longer keys
from fresh hashes: only closer texts meet then, each new bucket has a centre of its
own, and small buckets compare all their members. Every round adds a fixed number of
pairs to a document. Candidates are confirmed on whole shingle sets.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import hash_spans, lower_ascii, mix, signed, split_words, text_blocks, word_runs
from earshot.llm.components import connected_components
from earshot.llm.storage import saved

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
# 32 bands of 5 bins: a pair at 80 % similarity shares no band three times in 10^6, one at 85 % once in 10^8.
BANDS = 32
BAND_BINS = 5
# Later rounds: bins in a key, and keys for each document. A pair at 90 % similarity that lost its link
# shares no key of the second round once in 10^6.
ROUNDS = ((10, 32), (20, 96))
# Buckets of later rounds in which all members are compared.
SMALL_BUCKET = 8
# Rows that a task turns into shingles at a time.
PART_ROWS = 500
# Size of the bit set that spares rows without a partner a shuffle.
FILTER_BITS = 1 << 25


@lru_cache(maxsize=2)
def _donor_order(bins: int) -> np.ndarray:
    """For each bin, the random order in which it asks the others for a value."""
    return np.random.default_rng(7).permuted(np.tile(np.arange(bins, dtype=np.int16), (bins, 1)), axis=1)


def sketch(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The least hash in each bin of sorted distinct ``shingles``, empty bins filled."""
    where = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, where[1:] != where[:-1]))
    full = where[first].astype(np.int64)
    out = np.zeros(bins, np.uint64)
    out[full] = shingles[first]
    empty = np.ones(bins, bool)
    empty[full] = False
    empty = np.flatnonzero(empty)
    if len(empty):
        out[empty] = shingles[first][_donor_order(bins)[np.ix_(empty, full)].argmin(axis=1)]
    return out


def band_keys(shingles: np.ndarray, bands: int, band_bins: int) -> np.ndarray:
    """One bucket key per band."""
    values = mix(sketch(shingles, bands * band_bins)).reshape(bands, band_bins)
    odd = np.arange(1, 2 * band_bins, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix((values * odd).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


def fresh_keys(shingles: np.ndarray, keys: int, key_bins: int) -> np.ndarray:
    """``keys`` bucket keys of ``key_bins`` bins each, from as many new hash functions as they need."""
    at_once = BANDS * BAND_BINS // key_bins
    out = []
    for draw in range(-(-keys // at_once)):
        seed = np.uint64(key_bins << 32 | draw + 1)
        out.append(mix(band_keys(np.sort(mix(shingles ^ mix(np.array([seed])))), at_once, key_bins) + seed))
    return np.concatenate(out)[:keys]


def shingle_sets(texts: pa.Array, words: int):
    """The sorted distinct shingle hashes of each text, in order; empty without words."""
    for block in text_blocks(texts):
        raw = lower_ascii(block.raw)
        found = split_words(raw, block.bounds)
        at, runs = word_runs(hash_spans(raw, found.start, found.end), found.index, words)
        cut = np.searchsorted(at, found.index)
        for begin, end in zip(cut[:-1].tolist(), cut[1:].tolist()):
            yield np.unique(runs[begin:end])


def _parts(batches):
    """Batches of few rows, so that little besides the input is in memory at once."""
    return (batch.slice(at, PART_ROWS) for batch in batches for at in range(0, max(len(batch), 1), PART_ROWS))


def _set_id(shingles: np.ndarray) -> int:
    """One number for the whole set: equal sets are one node of the link graph."""
    return int(signed(mix(mix(shingles + np.uint64(1)).sum(keepdims=True, dtype=np.uint64)))[0])


def _bit(values: Column) -> Column:
    return F.pmod(F.xxhash64(values), F.lit(FILTER_BITS)) + 1


def _bit_set(rows: DataFrame, column: str) -> bytes:
    """A bit set that holds every value of the column and, by chance, a few others."""
    bits = rows.select(_bit(F.col(column)).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    out = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in bits.collect():
        out[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.tobytes()


def _in_set(bits: bytes, at: np.ndarray) -> np.ndarray:
    return (np.frombuffer(bits, np.uint8)[(at - 1) >> 3] >> ((at - 1) & 7) & 1).astype(bool)


def near_duplicates(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    least_percent: int = LEAST_PERCENT,
    bands: int = BANDS,
    band_bins: int = BAND_BINS,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``, one row per document.

    Documents whose sets of lower-cased word shingles have a Jaccard similarity
    of at least ``least_percent`` are linked; ``component_id`` is the smallest
    id that links reach, and that document is kept. A text of fewer words is
    one shingle. A null or wordless text has no shingles and no links, nor has a
    row without an id, which is kept with a null component.
    """

    def sketches(batches):
        for batch in _parts(batches):
            sizes, nodes, keys = [], [], []
            for found in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(found))
                nodes.append(_set_id(found) if len(found) else None)
                keys.append(signed(band_keys(found, bands, band_bins)) if len(found) else None)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "node", "buckets"])

    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = saved(texts.mapInArrow(sketches, "doc_id long, n_shingles long, node long, buckets array<long>"), "document-sketches")
    known = rows.where("node is not null and doc_id is not null")
    # One row per set, so that thousands of equal documents meet as one node.
    nodes = known.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets"))
    nodes = saved(nodes, "document-sets")
    groups = _similar_groups(texts, nodes, shingle_words, least_percent)
    nodes = nodes.select("node", "first_id")
    groups = groups.join(nodes, "node")
    groups = groups.join(groups.groupBy("root").agg(F.min("first_id").alias("least_id")), "root").select("node", "least_id")
    labels = nodes.join(groups, "node", "left").select("node", F.coalesce("least_id", "first_id").alias("component_id"))
    return rows.join(labels, "node", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """``(bucket, node, n, weight)`` of every bucket with several sets; weight is the size of the set's buckets."""
    shared = saved(nodes.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "shared-buckets")
    bits = _bit_set(shared, "bucket")
    positions = F.transform("buckets", _bit)

    def unfold(batches):
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            keep = _in_set(bits, batch.column(3).flatten().to_numpy())
            owner = np.repeat(np.arange(len(batch)), sizes)[keep]
            yield pa.record_batch([batch.column(0).take(pa.array(owner)), batch.column(1).take(pa.array(owner)), batch.column(2).flatten().filter(pa.array(keep))], ["node", "n", "bucket"])

    members = nodes.select("node", "n", "buckets", positions).mapInArrow(unfold, "node long, n long, bucket long").join(shared, "bucket")
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    return saved(members.drop("size").join(weight, "node"), "bucket-members")


def _whole_sets(texts: DataFrame, nodes: DataFrame, members: DataFrame, shingle_words: int) -> DataFrame:
    """``(node, shingles)`` of the sets that share a bucket, made anew from their first documents."""
    bits = _bit_set(nodes.join(members.select("node").distinct(), "node", "left_semi"), "first_id")

    def remake(batches):
        seen = set()  # repeated rows give one set
        for batch in _parts(batches):
            batch = batch.filter(pa.array(_in_set(bits, batch.column(2).to_numpy())))
            sets = {_set_id(x): x for x in shingle_sets(batch.column(1), shingle_words) if len(x)}
            found = [x for node, x in sets.items() if node not in seen]
            seen.update(sets)
            yield pa.record_batch([pa.array([_set_id(x) for x in found], pa.int64()), pa.array([signed(x) for x in found], pa.list_(pa.int64()))], ["node", "shingles"])

    rows = texts.where("doc_id is not null").select("doc_id", "text", _bit(F.col("doc_id")))
    return saved(rows.mapInArrow(remake, "node long, shingles array<long>"), "candidate-shingles")


def _fresh_buckets(whole: DataFrame, nodes: DataFrame, key_bins: int, keys: int) -> DataFrame:
    """``(bucket, node, n, weight)`` of ``nodes(node, n, weight)`` by new keys, where several share one."""

    def deal(batches):
        for part in _parts(batches):
            values, ends = part.column(3).flatten().to_numpy().view(np.uint64), part.column(3).offsets.to_numpy()
            found = [fresh_keys(values[a:b], keys, key_bins) for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0])]
            owner = pa.array(np.repeat(np.arange(len(part)), keys))
            yield pa.record_batch([*(part.column(i).take(owner) for i in range(3)), pa.array(signed(np.concatenate(found)))], ["node", "n", "weight", "bucket"])

    rows = nodes.join(whole, "node").select("node", "n", "weight", "shingles")
    dealt = saved(rows.mapInArrow(deal, "node long, n long, weight long, bucket long"), "fresh-buckets")
    return dealt.join(dealt.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket"), "bucket", "left_semi")


def _similar_groups(texts: DataFrame, nodes: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """``(node, root)`` of all sets with a similar one; links between similar sets lead from each to its root."""
    members = _shared_buckets(nodes)
    whole = _whole_sets(texts, nodes, members, shingle_words)
    groups = nodes.select("node", F.col("node").alias("root")).limit(0)
    for all_up_to, following in zip((2, SMALL_BUCKET, SMALL_BUCKET), (*ROUNDS, None)):
        grouped = saved(members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")), "bucket-groups")
        links = _links(grouped, whole, least_percent, all_up_to)
        if not links.isEmpty():
            groups = connected_components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))
        if following:
            left = members.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
            unconnected = left.groupBy("bucket").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high")).where(f"low < high and size > {all_up_to}")
            nodes_left = saved(members.join(unconnected.select("bucket"), "bucket", "left_semi").select("node", "n", "weight").distinct(), "unconnected-sets")
            if nodes_left.isEmpty():
                break
            members = _fresh_buckets(whole, nodes_left, *following)
    return groups


def _links(members: DataFrame, whole: DataFrame, least_percent: int, all_up_to: int) -> DataFrame:
    """``(a, b)``: similar sets, from comparing every member of a bucket with its centre, or with all others in small buckets."""
    centre = F.max(F.struct("weight", "node", "n", "root")).alias("centre")
    buckets = saved(members.groupBy("bucket").agg(centre, F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high"), "bucket-centres")
    small = members.join(buckets.where(F.col("size").between(3, all_up_to)), "bucket").where("node <> centre.node")
    kinds = [F.col(c).alias(f"centre_{c}") for c in ("node", "n", "root")]
    chosen = buckets.select("bucket", *[F.col(f"centre.{c}").alias(f"centre_{c}") for c in ("node", "n", "root")]).union(small.select("bucket", *kinds))
    near = members.join(chosen, "bucket").where("root <> centre_root").where(100 * F.least("n", "centre_n") >= least_percent * F.greatest("n", "centre_n"))
    pairs = saved(near.select(F.greatest("node", "centre_node").alias("a"), F.least("node", "centre_node").alias("b")).distinct(), "candidate-pairs")
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    total = F.size("x.shingles") + F.size("y.shingles")
    similar = (
        pairs.join(whole.alias("x"), F.col("a") == F.col("x.node"))
        .join(whole.alias("y"), F.col("b") == F.col("y.node"))
        .where(100 * common >= least_percent * (total - common))
        .select("a", "b")
    )
    return saved(similar, "confirmed-links")
