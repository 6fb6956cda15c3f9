"""Compact files of token ids that numpy decodes without a loop over ids.

A file is a Parquet table of blocks. Each block holds whole documents in
ascending order of their ids and is readable by itself: its distinct token ids
by falling frequency, two control bits for each token that say how many bytes
its rank takes (one to four), and the bytes of all ranks. Frequent ids thus take
one byte. Four control codes share a byte, and a table of 256 rows turns control
bytes into lengths.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.storage import saved, task_number, task_starts
from earshot.llm.token_ids import leave_encoder, take_encoder, token_ids

BLOCK_TOKENS = 1 << 20
LARGEST_COUNTED = 1 << 22
BLOCKS = "task long, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, vocabulary binary, control binary, data binary"
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.int64) + 1


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """``(vocabulary, control, data)`` of a run of ids."""
    # Ids of a vocabulary are counted in place; far larger ones are numbered first.
    numbers, places = (None, ids) if ids.max(initial=0) < LARGEST_COUNTED else np.unique(ids, return_inverse=True)
    counts = np.bincount(places)
    kinds = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank = np.zeros(len(counts), "<u4")
    rank[kinds] = np.arange(len(kinds))
    ranks = rank[places]
    kinds = kinds if numbers is None else numbers[kinds]
    lengths = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = lengths - 1
    control = codes.reshape(-1, 4) << np.arange(0, 8, 2, dtype=np.uint8)
    used = np.arange(4) < lengths[:, None]
    return kinds.astype("<u4").tobytes(), control.sum(axis=1, dtype=np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_block(vocabulary: bytes, control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ids that ``encode_block`` was given."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data, np.uint8)
    ranks = raw[at].astype(np.int64)
    for place in range(1, 4):
        more = np.flatnonzero(lengths > place)
        ranks[more] |= raw[at[more] + place].astype(np.int64) << (8 * place)
    return np.frombuffer(vocabulary, "<u4")[ranks]


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes all documents in ascending order of ids and returns the table of blocks.

    A null text is empty and has the end id only; rows without an id come
    first, and rows that share an id lie next to each other.
    """

    def encode(batches):
        task, before, encoder = task_number(), 0, None
        owners: list = []
        held: list[np.ndarray] = []
        room = BLOCK_TOKENS

        def block():
            nonlocal before
            ids = np.concatenate(held)
            sizes = [len(x) for x in held]
            row = [task, before, len(ids), owners, sizes, *encode_block(ids)]
            before += len(ids)
            kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()] * 3
            return pa.record_batch([pa.array([x], k) for x, k in zip(row, kinds)], [x.split()[0] for x in BLOCKS.split(", ")])

        for batch in batches:
            encoder = encoder or take_encoder(tokenizer)
            for owner, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), encoder, end_id)):
                owners.append(owner)
                held.append(ids)
                room -= len(ids)
                if room <= 0:
                    yield block()
                    owners, held, room = [], [], BLOCK_TOKENS
        if encoder:
            leave_encoder(tokenizer, encoder)
        if held:
            yield block()

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    return saved(ordered.mapInArrow(encode, BLOCKS), "token-files")


def read_token_files(blocks: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, decoded from its block.

    ``start`` counts the ids of all documents before it; the checksum is over
    its ids as little-endian 32-bit numbers.
    """
    task_start = task_starts(blocks, "task", "n_tokens")

    def decode(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["vocabulary"], row["control"], row["data"], row["n_tokens"]).astype("<u4")
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                starts = task_start[row["task"]] + row["before"] + ends - sizes
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(sizes), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
