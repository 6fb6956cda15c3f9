"""Benchmark passages in documents, by a prefix-filtered join of word runs.

Every run of ten words of a benchmark item is a window. All of a window's
shingles must occur in a document that contains it, so looking up its rarest one
is enough to find every candidate: shingles are ordered by how often documents
hold them, and each window is filed under its first. A document's shingle that
hits a file entry gives the only place where the window can start; windows that
would leave the document are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import ALPHANUMERIC, hash_spans, lower_ascii, signed, split_words, text_blocks, word_runs
from earshot.sources.tables import cut_lineage

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Windows that one pass over the documents looks for: about 100 MB in each task.
PASS_WINDOWS = 1_000_000


class Windows(NamedTuple):
    """Benchmark windows in the order of their rarest shingles."""

    shingle: np.ndarray
    place: np.ndarray  # of that shingle in the window
    size: np.ndarray
    words: np.ndarray  # hashes, one row per window, padded with 0
    items: np.ndarray  # ids of the items that hold each window, window after window
    first_item: np.ndarray  # where each window's items begin, and the end of the last


def _hashed(texts: pa.Array):
    for block in text_blocks(texts):
        raw = lower_ascii(block.raw)
        found = split_words(raw, block.bounds, ALPHANUMERIC)
        yield block, found.index, hash_spans(raw, found.start, found.end)


def _shingles(hashes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """At each word, the hash of the shingle that starts there; a text's last words start shorter ones."""
    padded = np.zeros(len(hashes), np.uint64)
    for size in range(1, SHINGLE_WORDS + 1):
        at, runs = word_runs(hashes, index, size, whole_short=False)
        padded[at] = runs
    return padded


def benchmark_windows(benchmark: DataFrame, documents: DataFrame, part: int, parts: int, item_id: str = "item_id", text: str = "text", window_words: int = WINDOW_WORDS) -> Windows:
    """The windows of one of ``parts`` shares of the items, filed under the shingle rarest in ``documents``.

    A window that several items hold is kept once, with all their ids.
    """
    share = benchmark.where(F.pmod(F.hash(text), F.lit(parts)) == part).where(F.col(item_id).isNotNull())
    rows = share.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).toArrow()
    sizes, words, shingles, items = [], [], [], []
    for column, names in zip(rows["text"].chunks, rows["item"].chunks):
        for block, index, hashes in _hashed(column):
            runs = {n: dict(zip(*map(np.ndarray.tolist, word_runs(hashes, index, n, False)))) for n in range(1, SHINGLE_WORDS + 1)}
            for text_at, (first, last) in enumerate(zip(index[:-1].tolist(), index[1:].tolist())):
                size = min(window_words, last - first)
                width = min(SHINGLE_WORDS, size)
                for at in range(first, last - size + 1) if size else ():
                    sizes.append(size)
                    words.append(np.pad(hashes[at : at + size], (0, window_words - size)))
                    own = [runs[width][x] for x in range(at, at + size - width + 1)]
                    shingles.append(own + [own[0]] * (window_words - len(own)))
                    items.append(names[block.first_row + text_at].as_py())
    words = np.array(words, np.uint64).reshape(-1, window_words)
    _, one, window = np.unique(words, axis=0, return_index=True, return_inverse=True)
    table = np.array(shingles, np.uint64).reshape(words.shape)[one]
    kinds, where = np.unique(table, return_inverse=True)
    rarest = _document_counts(documents, kinds)[where.reshape(table.shape)].argmin(axis=1) if len(one) else np.zeros(0, np.int64)
    shingle = table[np.arange(len(table)), rarest]
    order = np.argsort(shingle, kind="stable")
    window = np.argsort(order)[window.ravel()]
    by_window = np.argsort(window, kind="stable")
    first_item = np.searchsorted(window[by_window], np.arange(len(one) + 1))
    return Windows(shingle[order], rarest[order], np.array(sizes, np.int64)[one][order], words[one][order], np.array(items, object)[by_window], first_item)


def _document_counts(documents: DataFrame, kinds: np.ndarray) -> np.ndarray:
    """How often the column ``text`` of all documents holds each of the sorted shingles."""

    def count(batches):
        total = np.zeros(len(kinds) + 1, np.int64)
        for batch in batches:
            for _, index, hashes in _hashed(batch.column(0)):
                for size in range(1, SHINGLE_WORDS + 1):
                    _, runs = word_runs(hashes, index, size, whole_short=False)
                    at = np.minimum(np.searchsorted(kinds, runs), len(kinds) - 1)
                    total += np.bincount(np.where(kinds[at] == runs, at, len(kinds)), minlength=len(kinds) + 1)
        found = np.flatnonzero(total[:-1])
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["kind", "n"])

    out = np.zeros(len(kinds), np.int64)
    if len(kinds):
        for row in documents.select("text").mapInArrow(count, "kind long, n long").groupBy("kind").agg(F.sum("n")).collect():
            out[row[0]] = row[1]
    return out


def find_windows(hashes: np.ndarray, index: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """``(first word, window)`` of every occurrence in texts of hashed words."""
    starts, found = [], []
    last = np.repeat(index[1:], np.diff(index))
    first = np.repeat(index[:-1], np.diff(index))
    for width in range(1, SHINGLE_WORDS + 1):
        own = np.flatnonzero(np.minimum(windows.size, SHINGLE_WORDS) == width)
        if not len(own):
            continue
        at, runs = word_runs(hashes, index, width, whole_short=False)
        low = np.searchsorted(windows.shingle[own], runs, "left")
        many = np.searchsorted(windows.shingle[own], runs, "right") - low
        hit = np.flatnonzero(many)
        if not len(hit):
            continue
        many = many[hit]
        which = own[np.arange(many.sum()) + np.repeat(low[hit] - np.cumsum(many) + many, many)]
        word = np.repeat(at[hit], many)
        start = word - windows.place[which]
        inside = (start >= first[word]) & (start + windows.size[which] <= last[word])
        start, which = start[inside], which[inside]
        for place in range(windows.words.shape[1]):
            same = (place >= windows.size[which]) | (hashes[np.minimum(start + place, len(hashes) - 1)] == windows.words[which, place])
            start, which = start[same], which[same]
        starts.append(start)
        found.append(which)
    return (np.concatenate(starts), np.concatenate(found)) if starts else (np.zeros(0, np.int64),) * 2


RESULT = "struct<n_words: long, items: array<string>, spans: array<long>>"


def passages_in(text: Column, windows: Windows, earlier: Column) -> Column:
    """``struct(n_words, items, spans)`` of each text: items found and the words they cover.

    ``spans`` lists the first word of each covered stretch and the word after
    it. What ``earlier`` holds from another share of the benchmark is joined in.
    """
    kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(pa.int64()))])

    @F.arrow_udf(RESULT)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        out = []
        for block, index, hashes in _hashed(texts):
            start, which = find_windows(hashes, index, windows)
            owner = np.searchsorted(index, start, "right") - 1
            order = np.argsort(owner, kind="stable")
            start, which, owner = start[order], which[order], owner[order]
            cut = np.searchsorted(owner, np.arange(len(index)))
            for i, (low, high) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist())):
                old = before[block.first_row + i].as_py()
                items, spans = (old["items"], old["spans"]) if old else ([], [])
                if high > low:
                    held = [windows.items[windows.first_item[w] : windows.first_item[w + 1]] for w in np.unique(which[low:high])]
                    items = sorted({*items, *np.concatenate(held)})
                    begin = start[low:high] - index[i]
                    spans = _joined(np.concatenate([begin, spans[::2]]), np.concatenate([begin + windows.size[which[low:high]], spans[1::2]]))
                out.append({"n_words": int(index[i + 1] - index[i]), "items": items, "spans": spans})
        return pa.array(out, kind)

    return search(text, earlier)


def _joined(begin: np.ndarray, end: np.ndarray) -> list[int]:
    """The union of stretches as begin, end, begin, end ..."""
    order = np.argsort(begin, kind="stable")
    begin, reach = begin[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
    return np.stack([begin[new], reach[np.append(new[1:] - 1, len(begin) - 1)]], axis=1).ravel().astype(np.int64).tolist()


def mark_passages(documents: DataFrame, benchmark: DataFrame, into: str, text: str = "text", item_id: str = "item_id", item_text: str = "text", pass_windows: int = PASS_WINDOWS) -> DataFrame:
    """``documents`` with a column ``into``: the struct of ``passages_in`` over the whole benchmark.

    Items of fewer than ten words are one window; items without words or id, and
    null texts, match nothing. A benchmark of more than ``pass_windows`` words
    is looked up share by share, each in a pass of its own.
    """
    words = benchmark.agg(F.sum(F.size(F.split(item_text, r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+")))).first()[0] or 0
    parts = 1 + words // pass_windows
    texts = documents.select(F.col(text).alias("text"))
    marked = documents.withColumn(into, F.lit(None).cast(RESULT))
    for part in range(parts):
        windows = benchmark_windows(benchmark, texts, part, parts, item_id, item_text)
        marked = marked.withColumn(into, passages_in(F.col(text), windows, F.col(into)))
        if parts > 1:
            marked = cut_lineage(marked)
    return marked


def covered_words(found: str) -> Column:
    """How many words the stretches of a ``passages_in`` column cover."""
    return F.expr(f"aggregate({found}.spans, 0L, (x, y) -> y - x)")


def items_digest(items: str) -> Column:
    """Lower-case SHA-256 of the sorted item ids joined by commas."""
    return F.sha2(F.array_join(F.array_sort(items), ",").cast("binary"), 256)
