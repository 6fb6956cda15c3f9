"""Packing token ids into fixed-length sequences by concatenating and cutting.

A first pass encodes every document and writes its ids with the number of ids
its task wrote before it. The totals of the tasks, summed in order, place every
document in one endless stream of ids; a second pass cuts the stream at
multiples of the sequence length. Documents that cross a cut give one record on
each side of it. Only the last sequence is short.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.storage import saved, task_number, task_starts
from earshot.llm.token_ids import PieceEncoder, token_ids

SEQUENCE_TOKENS = 4096
# Documents that are cut at a time, so that few are in memory twice.
CUT_DOCUMENTS = 512
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, task, before, n_tokens, ids)``: ids as little-endian 32-bit numbers in a saved table."""

    def encode(batches):
        task, before, encoder = task_number(), 0, None
        for batch in batches:
            encoder = encoder or PieceEncoder(tokenizer)
            sizes, small = np.zeros(len(batch), np.int64), []
            for ids in token_ids(batch.column(1), encoder, end_id):
                sizes[len(small)] = len(ids)
                small.append(_narrow(ids))
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.record_batch(
                [batch.column(0), pa.array(np.full(len(sizes), task)), pa.array(starts), pa.array(sizes), pa.array(small, pa.binary())],
                ["doc_id", "task", "before", "n_tokens", "ids"],
            )

    rows = documents.select(F.col(doc_id).cast("long"), F.col(text))
    return saved(rows.mapInArrow(encode, "doc_id long, task long, before long, n_tokens long, ids binary"), "document-tokens")


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes for each id where all fit, else four."""
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def _widen(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, "<u2" if len(data) == 2 * count else "<u4").astype("<u4")


def pack(documents: DataFrame, tokenizer: str, end_id: int, sequence_tokens: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document: ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)``.

    ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's. Every document has at least its end id, also with a null or
    empty text; repeated documents are packed as often as they occur.
    """
    encoded = encode_documents(documents, tokenizer, end_id, doc_id, text)
    task_start = task_starts(encoded, "task", "n_tokens")

    def cut(batches):
        for part in (batch.slice(at, CUT_DOCUMENTS) for batch in batches for at in range(0, len(batch), CUT_DOCUMENTS)):
            rows: list[tuple] = []
            for row in part.to_pylist():
                ids, total = _widen(row["ids"], row["n_tokens"]), row["n_tokens"]
                place, start = task_start[row["task"]] + row["before"], 0
                while start < total:
                    sequence, offset = divmod(place + start, sequence_tokens)
                    length = min(total - start, sequence_tokens - offset)
                    rows.append((row["doc_id"], start, length, total, sequence, offset, ids[start : start + length].tobytes()))
                    start += length
            kinds = [pa.int64()] * 6 + [pa.binary()]
            yield pa.record_batch([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return encoded.mapInArrow(cut, PIECES)
