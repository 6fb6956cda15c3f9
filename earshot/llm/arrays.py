"""Words, word runs and their hashes for whole Arrow text columns at once.

Texts are handled as UTF-8 bytes in numpy arrays, half a megabyte at a time, so
the cost per word is a few vector operations and memory does not depend on the
size of an Arrow batch. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

# Bytes inside a word: anything but a space and the controls 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

# Bytes inside a word of letters and digits: 0-9, A-Z, a-z and all non-ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_random = np.random.default_rng(20_240_501)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 2**64)


class Texts(NamedTuple):
    """Consecutive texts of a column: their joined bytes and where each begins."""

    first_row: int
    raw: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Where each word starts and ends in the bytes; text i has words index[i]:index[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    index: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The column's texts in blocks of about ``limit`` bytes; a longer text is a block of its own."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    _, offsets, data = column.buffers()
    size = len(column)
    bounds = np.frombuffer(offsets, np.int64, column.offset + size + 1)[column.offset :] if size else None
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < size:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
        yield Texts(row, raw[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row])
        row = end


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    return _LOWER[raw]


def split_words(raw: np.ndarray, bounds: np.ndarray, letters: np.ndarray = NOT_SPACE) -> Words:
    """Longest runs of ``letters`` inside each text."""
    if not len(raw):
        nothing = np.zeros(0, np.int64)
        return Words(nothing, nothing, np.zeros(len(bounds), np.int64))
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = letters[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return Words(start, end, np.searchsorted(start, bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges, equal wherever the bytes are equal."""
    size = 1 << max(BLOCK_BYTES.bit_length(), int(len(raw)).bit_length())
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * _powers(_BASE, size)[: len(raw)], dtype=np.uint64, out=total[1:])
    return mix((total[end] - total[start]) * _powers(_UNBASE, size)[start])


def word_runs(hashes: np.ndarray, index: np.ndarray, size: int, whole_short: bool = True):
    """Every run of ``size`` words inside a text: (first word, hash of the run).

    With ``whole_short``, a text of fewer words gives all of them as one run.
    """
    at = np.arange(len(hashes))
    last = np.repeat(index[1:], np.diff(index))
    keep = at + size <= last
    if whole_short:
        keep |= at == np.repeat(index[:-1], np.diff(index))
    at, last = at[keep], last[keep]
    total = np.zeros(len(at), np.uint64)
    for place in range(size):
        there = at + place < last
        total[there] += hashes[at[there] + place] * _PLACES[place]
    return at, mix(total)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values as the signed ones that Spark's ``long`` holds."""
    return x.view(np.int64)
