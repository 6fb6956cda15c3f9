"""The best documents for each query text, by Block-Max MaxScore over an index.

The index has segments of a few million words. A segment lists, for each term, the
documents that hold it, in blocks of neighbouring documents: one byte for a
document's place and one for how often it holds the term. Each block and each
list carries the greatest impact in it.

A query splits its lists of a segment by those bounds: lists that together cannot
lift a document into the ranking are non-essential. Documents from the other lists
are candidates. Non-essential lists only add to candidates, and a candidate whose
score with the block's greatest impact stays too low is dropped before the block is
unpacked. Every task keeps the best documents of each query over its segments, so
later segments start from a high threshold; the tasks' rankings are then merged.

Scores are integers. With N documents that hold terms, L terms in all, n terms in
a document, df documents with the term and tf occurrences in the document, a term
weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` and its impact in the document
is ``10^9 tf div (1000 tf + 8 (25 + 75 n N div L))``.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earshot.llm.arrays import ALPHANUMERIC, hash_spans, lower_ascii, split_words, text_blocks
from earshot.llm.storage import saved

SEGMENT_WORDS = 2_000_000
BLOCK_DOCUMENTS = 64
# Queries that one pass over the index answers; a task holds a ranking for each.
PASS_QUERIES = 10_000
# A count that does not fit in its byte is listed apart.
_MANY = 255
_ARRAYS = {
    "doc_ids": "<i8",  # of the segment's documents
    "lengths": "<i8",  # the documents' part of the impact's divisor
    "terms": "<u8",  # hashes, ascending
    "df": "<u4",
    "term_max": "<u4",  # greatest impact in each list
    "term_blocks": "<u4",  # where each term's blocks begin, and the last end
    "block_max": "<u4",
    "block_at": "<u4",  # which documents a block covers
    "block_start": "<u4",  # where each block's postings begin, and the last end
    "places": "u1",
    "counts": "u1",
    "many_at": "<u4",  # postings with a count of 255 or more, and the counts
    "many": "<i8",
}
INDEX = ", ".join(f"{name} binary" for name in _ARRAYS)


class Query(NamedTuple):
    """A query's distinct terms, as places in the list of all queries' terms, and how often it repeats them."""

    item: object
    terms: np.ndarray
    repeats: np.ndarray


def _hashed(texts: pa.Array):
    """``(first row, terms of each text, all terms' hashes)`` a few megabytes at a time."""
    for block in text_blocks(texts):
        raw = lower_ascii(block.raw)
        found = split_words(raw, block.bounds, ALPHANUMERIC)
        yield block.first_row, np.diff(found.index), hash_spans(raw, found.start, found.end)


def corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Documents with at least one term, and all terms, in the column ``text``."""

    def count(batches):
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                sizes = np.diff(split_words(block.raw, block.bounds, ALPHANUMERIC).index)
                yield pa.record_batch([pa.array([np.count_nonzero(sizes)]), pa.array([sizes.sum()])], ["documents", "terms"])

    found = texts.select("text").mapInArrow(count, "documents long, terms long").agg(F.sum("documents"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


def impacts(tf: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + lengths)


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    changes = np.zeros(len(columns[0]) - 1, bool)
    for column in columns:
        changes |= column[1:] != column[:-1]
    return np.flatnonzero(np.append(True, changes))


def index_segment(doc_ids: np.ndarray, sizes: np.ndarray, hashes: np.ndarray, documents: int, terms: int) -> dict[str, np.ndarray]:
    """The arrays of a segment from its documents' ids, term counts and hashed terms."""
    lengths = 8 * (25 + 75 * sizes.astype(np.int64) * documents // max(terms, 1))
    out = {name: np.zeros(0, kind) for name, kind in _ARRAYS.items()} | {"doc_ids": doc_ids, "lengths": lengths}
    if not len(hashes):
        return out | {"term_blocks": np.zeros(1, "<u4"), "block_start": np.zeros(1, "<u4")}
    order = np.argsort(hashes, kind="stable")
    term, doc = hashes[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    posting = _first_of_runs(term, doc)
    tf = np.diff(posting, append=len(term))
    term, doc = term[posting], doc[posting]
    impact = impacts(tf, lengths[doc])
    block = _first_of_runs(term, doc // BLOCK_DOCUMENTS)
    block_max = np.maximum.reduceat(impact, block)
    first = _first_of_runs(term[block])
    many = np.flatnonzero(tf >= _MANY)
    return out | {
        "terms": term[block[first]],
        "df": np.diff(np.append(block[first], len(term))),
        "term_max": np.maximum.reduceat(block_max, first),
        "term_blocks": np.append(first, len(block)),
        "block_max": block_max,
        "block_at": doc[block] // BLOCK_DOCUMENTS,
        "block_start": np.append(block, len(term)),
        "places": doc % BLOCK_DOCUMENTS,
        "counts": np.minimum(tf, _MANY),
        "many_at": many,
        "many": tf[many],
    }


def build_index(texts: DataFrame, documents: int, terms: int, segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """A saved table with one row per segment, from ``texts(doc_id, text)``."""

    def build(batches):
        ids, sizes, hashes, room = [], [], [], segment_words

        def segment():
            arrays = index_segment(*map(np.concatenate, (ids, sizes, hashes)), documents, terms)
            return pa.record_batch([pa.array([arrays[n].astype(k).tobytes()], pa.binary()) for n, k in _ARRAYS.items()], list(_ARRAYS))

        for batch in batches:
            for row, found, words in _hashed(batch.column(1)):
                ids.append(batch.column(0).slice(row, len(found)).to_numpy())
                sizes.append(found)
                hashes.append(words)
                room -= len(words)
                if room <= 0:
                    yield segment()
                    ids, sizes, hashes, room = [], [], [], segment_words
        if ids:
            yield segment()

    return saved(texts.mapInArrow(build, INDEX), "lexical-index", group_rows=1)


class Segment:
    """An index segment that unpacks only what a query asks for."""

    def __init__(self, row: dict[str, bytes]):
        for name, kind in _ARRAYS.items():
            setattr(self, name, np.frombuffer(row[name], kind))

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Where each of the terms stands in the segment, or -1."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def postings(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts in some blocks of a term."""
        start = self.block_start[blocks].astype(np.int64)
        sizes = self.block_start[blocks + 1] - start
        at = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
        docs = np.repeat(self.block_at[blocks].astype(np.int64) * BLOCK_DOCUMENTS, sizes) + self.places[at]
        tf = self.counts[at].astype(np.int64)
        for place in np.flatnonzero(tf == _MANY):
            tf[place] = self.many[np.searchsorted(self.many_at, at[place])]
        return docs, impacts(tf, self.lengths[docs])

    def search(self, lists: np.ndarray, weights: np.ndarray, k: int, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of documents that score at least ``threshold``; the best ``k`` are among them."""
        bounds = weights * self.term_max[lists]
        order = np.argsort(bounds, kind="stable")
        lists, weights, reach = lists[order], weights[order], np.cumsum(bounds[order])
        optional = int(np.searchsorted(reach, threshold))
        scores = np.zeros(len(self.doc_ids), np.int64)
        for term, weight in zip(lists[optional:].tolist(), weights[optional:].tolist()):
            docs, impact = self.postings(np.arange(self.term_blocks[term], self.term_blocks[term + 1]))
            scores[docs] += weight * impact
        found = np.flatnonzero(scores)
        for at in range(optional - 1, -1, -1):
            score = scores[found]
            if len(found) > k:
                threshold = max(threshold, int(np.partition(score, -k)[-k]))
            blocks = np.arange(self.term_blocks[lists[at]], self.term_blocks[lists[at] + 1])
            greatest = np.zeros(len(scores) // BLOCK_DOCUMENTS + 1, np.int64)
            greatest[self.block_at[blocks]] = self.block_max[blocks]
            here = found // BLOCK_DOCUMENTS
            below = reach[at - 1] if at else 0
            found = found[score + weights[at] * greatest[here] + below >= threshold]
            wanted = np.zeros(len(greatest), bool)
            wanted[found // BLOCK_DOCUMENTS] = True
            docs, impact = self.postings(blocks[wanted[self.block_at[blocks]]])
            scores[docs] += weights[at] * impact
        found = found[scores[found] >= threshold]
        return found, scores[found]


def _queries(rows: pa.Table) -> tuple[np.ndarray, list[Query]]:
    """All distinct terms of the queries, and each query in terms of them."""
    counted = []
    for items, texts in zip(rows["item"].chunks, rows["text"].chunks):
        for row, sizes, hashes in _hashed(texts):
            for at, own in enumerate(np.split(hashes, np.cumsum(sizes)[:-1])):
                counted.append((items[row + at].as_py(), *np.unique(own, return_counts=True)))
    terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(own for _, own, _ in counted)]))
    return terms, [Query(item, np.searchsorted(terms, own), repeats) for item, own, repeats in counted if len(own)]


def _document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    def count(batches):
        for batch in batches:
            for own, df in zip(*(c.to_pylist() for c in batch.columns)):
                own, df = np.frombuffer(own, "<u8"), np.frombuffer(df, "<u4").astype(np.int64)
                _, at, place = np.intersect1d(own, terms, assume_unique=True, return_indices=True)
                yield pa.record_batch([pa.array(place, pa.int64()), pa.array(df[at])], ["term", "df"])

    out = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "df").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        out[row[0]] = row[1]
    return out


def _best(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_ids, -scores))[:k]
    return doc_ids[order], scores[order]


def search(documents: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", query_text: str = "text", segment_words: int = SEGMENT_WORDS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents with a score above 0 for each query.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased;
    a query counts a term as often as it repeats it. Equal scores go to the
    smaller id. Null texts and texts without terms are never found and find
    nothing. Repeated documents are ranked one by one, repeated queries once, and
    queries that share an id but not the text together. Rows without an id are
    left out.
    """
    texts = documents.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    n_documents, n_terms = corpus_size(texts)
    index = build_index(texts, n_documents, n_terms, segment_words)
    asked = queries.where(F.col(item_id).isNotNull() & F.col(query_text).isNotNull()).select(F.col(item_id).alias("item"), F.col(query_text).alias("text")).distinct()
    asked = saved(asked.groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")), "lexical-queries")
    passes = max(1, -(-asked.count() // PASS_QUERIES))
    kind = asked.schema["item"].dataType.simpleString()
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = None
    for part in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == part).toArrow()
        terms, share = _queries(rows)
        df = _document_frequencies(index, terms)
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) if n else 0 for n in df.tolist()], np.int64)
        ranked = index.mapInArrow(_searcher(terms, weights, share, k, rows.schema.field("item").type), f"item_id {kind}, doc_id long, score long")
        found = ranked if found is None else found.union(ranked)
    rank = F.row_number().over(best)
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _searcher(terms: np.ndarray, weights: np.ndarray, queries: list[Query], k: int, item_type: pa.DataType):
    nothing = (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def run(batches):
        held = [nothing] * len(queries)
        for batch in batches:
            for at in range(len(batch)):
                segment = Segment(batch.slice(at, 1).to_pylist()[0])
                places = segment.find(terms)
                for number, query in enumerate(queries):
                    own = (places[query.terms] >= 0) & (weights[query.terms] > 0)
                    if not own.any():
                        continue
                    ids, scores = held[number]
                    threshold = int(scores[-1]) if len(scores) == k else 1
                    docs, more = segment.search(places[query.terms[own]], (weights[query.terms] * query.repeats)[own], k, threshold)
                    held[number] = _best(np.append(ids, segment.doc_ids[docs]), np.append(scores, more), k)
        items = [query.item for query, (ids, _) in zip(queries, held) for _ in ids]
        ids, scores = (np.concatenate(x) for x in zip(nothing, *held))
        yield pa.record_batch([pa.array(items, item_type), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return run
