"""Token ids of whole texts, with each distinct piece of text encoded once.

Byte-pair encoding is the costly part, and words repeat. Texts are cut in their
bytes where both tokenizer families used here always begin a new word: before a
space that starts one, between an ASCII letter or digit and an ASCII sign, and
around a lone line end. Pieces are looked up by hash, a whole block of texts at
once; only new ones become strings for the tokenizer. A text that names one of the
tokenizer's added tokens, such as an end mark, is encoded whole.
"""

from __future__ import annotations

import os
from itertools import chain
from threading import Timer

import numpy as np
import pyarrow as pa

from earshot.llm.arrays import NOT_SPACE, hash_spans, text_blocks

BLOCK_BYTES = 1 << 20
# Slots for pieces, 12 bytes each; once half are taken, the encoder starts afresh.
PIECE_SLOTS = 1 << 21
# New words encoded in one call; a call for each costs more than the encoding.
JOINED_WORDS = 16_384
# How long a process keeps an encoder that no task uses.
IDLE_SECONDS = 10

_SPACE, _LINE_END = 32, 10
_ASCII = np.arange(256) < 128
_WORD_END = np.zeros(256, bool)
_WORD_END[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_SIGN = np.zeros(256, bool)
_SIGN[33:127] = ~_WORD_END[33:127]
# First bytes of the white space characters outside ASCII; no piece begins before such a character.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _begins_space(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a white space character outside ASCII begins at these bytes."""
    first, second, third = (raw[np.minimum(at + i, len(raw) - 1)] for i in range(3))
    return (
        (first == 0xC2) & ((second == 0xA0) | (second == 0x85))
        | (first == 0xE1) & (second == 0x9A) & (third == 0x80)
        | (first == 0xE2) & (second == 0x80) & ((third <= 0x8A) | (third == 0xA8) | (third == 0xA9) | (third == 0xAF))
        | (first == 0xE2) & (second == 0x81) & (third == 0x9F)
        | (first == 0xE3) & (second == 0x80) & (third == 0x80)
    )


def piece_starts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin in the joined bytes of texts; every text that is not empty begins one."""
    before, after = raw[:-1], raw[1:]
    # By place between two bytes.
    cut = (before == _SPACE) & NOT_SPACE[after]
    odd = np.flatnonzero(cut & _MAYBE_SPACE[after])
    cut[odd[_begins_space(raw, odd + 1)]] = False
    signs = np.flatnonzero(_WORD_END[before] & _SIGN[after]) + 1
    ends = np.flatnonzero(raw[1:-1] == _LINE_END) + 1
    alone = _ASCII & NOT_SPACE
    ends = ends[alone[raw[ends - 1]] & alone[raw[ends + 1]]]
    begins = np.append(cut, False)
    for at in (signs, ends, ends + 1, bounds[:-1][np.diff(bounds) > 0]):
        begins[at] = True
    return np.flatnonzero(begins)


class PieceTable:
    """Numbers of known hashes, in open addressing; 0 marks a free slot."""

    def __init__(self, slots: int = PIECE_SLOTS):
        self.keys = np.zeros(slots, np.uint64)
        self.numbers = np.zeros(slots, np.int32)
        self.last = np.uint64(slots - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        left, slot = np.arange(len(hashes)), hashes & self.last
        while len(left):
            held = self.keys[slot]
            same = held == hashes[left]
            out[left[same]] = self.numbers[slot[same]]
            on = ~same & (held != 0)
            left, slot = left[on], (slot[on] + np.uint64(1)) & self.last
        return out

    def add(self, hashes: np.ndarray, first: int) -> None:
        """Numbers new distinct hashes from ``first`` on."""
        left, slot = np.arange(len(hashes)), hashes & self.last
        while len(left):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[left[free]]
            # Of several hashes that took one slot, the last one has it.
            placed = free & (self.keys[slot] == hashes[left])
            self.numbers[slot[placed]] = first + left[placed]
            left, slot = left[~placed], (slot[~placed] + np.uint64(1)) & self.last


class PieceEncoder:
    """Encodes texts with a tokenizer file, to the ids that the tokenizer gives for each whole text.

    It knows the pieces of all texts it has encoded, so it gets faster with use.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Tokens at one edge of a word: the last with its end mark, or else the first with its space.
        self.end_mark = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.at_edge = np.zeros(max(vocabulary.values()) + 1, bool)
        self.at_edge[[i for token, i in vocabulary.items() if (token.endswith(self.end_mark) if self.end_mark else token[0] == "Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = PieceTable()
        self.ids = np.zeros(0, np.int32)
        self.start = np.zeros(1, np.int64)

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and how many each text has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64, len(found))

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_encoded``, for words with a space before each, joined where the ids show each word's edge."""
        ids, _ = self._encoded(["".join(words)])
        edges = np.flatnonzero(self.at_edge[ids])
        if len(edges) != len(words):
            return self._encoded(words)
        return ids, np.diff(edges, prepend=-1) if self.end_mark else np.diff(edges, append=len(ids))

    def _learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        is_word = np.fromiter((p[:1] == " " and p[1:].isalpha() for p in pieces), bool, len(pieces))
        ids, sizes, order = [self.ids], [], []
        for kind, encode in ((is_word, self._word_ids), (~is_word, self._encoded)):
            at = np.flatnonzero(kind)
            for begin in range(0, len(at), JOINED_WORDS):
                group = at[begin : begin + JOINED_WORDS]
                found, counts = encode([pieces[i] for i in group.tolist()])
                ids.append(found)
                sizes.append(counts)
                order.append(group)
        self.known.add(hashes[np.concatenate(order)], len(self.start) - 1)
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(np.concatenate(sizes))])
        self.ids = np.concatenate(ids)

    def encode(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts ``raw[bounds[i]:bounds[i + 1]]`` one after another, and where each text's ids begin (and the last end)."""
        if not len(raw):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        joined = raw.tobytes()
        starts = piece_starts(raw, bounds)
        if any(token in joined for token in self.added):
            # Texts that name an added token are one piece each.
            whole = [any(joined.find(token, a, b) >= 0 for token in self.added) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            inside = np.array(whole)[np.searchsorted(bounds, starts, "right") - 1] & ~np.isin(starts, bounds)
            starts = starts[~inside]
        ends = np.append(starts[1:], len(raw))
        hashes = np.maximum(hash_spans(raw, starts, ends), np.uint64(1))
        numbers = self.known.find(hashes)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            kinds, first = np.unique(hashes[new], return_index=True)
            if 2 * (len(self.start) + len(kinds)) > PIECE_SLOTS:
                self._forget()
                kinds, first = np.unique(hashes, return_index=True)
                new = np.arange(len(hashes))
            cuts = zip(starts[new[first]].tolist(), ends[new[first]].tolist())
            self._learn(kinds, [joined[a:b].decode() for a, b in cuts])
            numbers[new] = self.known.find(hashes[new])
        begin = self.start[numbers]
        sizes = self.start[numbers + 1] - begin
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(begin - before[:-1], sizes)]
        return ids, before[np.searchsorted(starts, bounds)]


_left: dict[str, tuple[PieceEncoder, Timer]] = {}


def take_encoder(path: str) -> PieceEncoder:
    """The encoder that the process's last task left, or a new one."""
    left = _left.pop(path, None)
    if left is None:
        return PieceEncoder(path)
    encoder, release = left
    release.cancel()
    return encoder


def leave_encoder(path: str, encoder: PieceEncoder) -> None:
    """Keeps an encoder for the process's next task; it is freed unless one takes it soon."""
    release = Timer(IDLE_SECONDS, _left.pop, (path, None))
    release.daemon = True
    _left[path] = encoder, release
    release.start()


def token_ids(texts: pa.Array, encoder: PieceEncoder, end_id: int):
    """The ids of each text in turn, ``end_id`` after them. A null is an empty text."""
    for block in text_blocks(texts, BLOCK_BYTES):
        ids, bounds = encoder.encode(block.raw, block.bounds)
        ids = np.insert(ids.astype(np.uint32), bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield ids[begin:end]
