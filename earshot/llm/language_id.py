"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent n-grams (one to three
characters, words padded with a space), most frequent first. A text gets its own
list, and the language whose profile puts those n-grams at the nearest ranks
wins: each n-gram adds how far it is out of place, and one that the profile
lacks adds the most possible.
"""

from __future__ import annotations

import sys
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PROFILE_SIZE = 400
BLOCK_CHARACTERS = 1 << 19
_BITS = np.uint64(21)  # a code point fits in 21 bits, so three fit in one number


class Profiles(NamedTuple):
    """Languages, and for each known n-gram its rank in every language's profile."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(p).isalpha() for p in range(sys.maxunicode + 1)], bool)


def _letters(text: str) -> np.ndarray:
    """Lower-case code points; each stretch of other characters becomes one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    letter = _is_letter()[points]
    points = np.where(letter, points, 32)
    keep = letter | np.append(letter[1:], False)
    return np.concatenate(([32], points[keep], [32])).astype(np.uint64) if letter.any() else points[:0]


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct n-grams and how often each occurs, in blocks of bounded memory."""
    points = _letters(text)
    kinds, counts = [], []
    for at in range(0, len(points), BLOCK_CHARACTERS):
        one = points[at : at + BLOCK_CHARACTERS + 2]
        two = one[:-1] | one[1:] << _BITS
        three = two[:-1] | one[2:] << (_BITS * np.uint64(2))
        own = [x[:BLOCK_CHARACTERS] for x in (one, two, three)]
        kind, count = np.unique(np.concatenate([own[0][own[0] != 32], own[1], own[2]]), return_counts=True)
        kinds.append(kind)
        counts.append(count)
    if len(kinds) < 2:
        return (kinds[0], counts[0]) if kinds else (points, points.astype(np.int64))
    kind, where = np.unique(np.concatenate(kinds), return_inverse=True)
    return kind, np.bincount(where, np.concatenate(counts)).astype(np.int64)


def _most_frequent(kinds: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Up to ``size`` n-grams by falling count; ties go to the smaller code."""
    if len(counts) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        kinds, counts = kinds[counts >= least], counts[counts >= least]
    return kinds[np.lexsort((kinds, -counts))][:size]


def _count_by_language(batches):
    for batch in batches:
        languages, texts = batch.column(0).to_pylist(), batch.column(1)
        at = 0
        while at < len(languages):
            joined: dict[str, list[str]] = {}
            room = BLOCK_CHARACTERS
            while at < len(languages) and room > 0:
                text = texts[at].as_py() or ""
                joined.setdefault(languages[at], []).append(text)
                room -= len(text)
                at += 1
            for language, parts in joined.items():
                kinds, counts = count_grams("\n".join(parts))
                yield pa.record_batch([pa.array([language] * len(kinds), pa.string()), pa.array(kinds.view(np.int64)), pa.array(counts)], ["language", "gram", "n"])


def learn_profiles(labelled: DataFrame, language: str = "lang", text: str = "text", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language in ``labelled``, counted over all its texts.

    Rows without a language are left out. Only the profiles reach the driver.
    """
    rows = labelled.where(F.col(language).isNotNull()).select(language, text)
    counts = rows.mapInArrow(_count_by_language, "language string, gram long, n long").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    best = counts.withColumn("rank", rank).where(F.col("rank") <= size).collect()
    languages = sorted({r["language"] for r in best})
    grams = np.unique(np.array([r["gram"] for r in best], np.int64).view(np.uint64))
    ranks = np.full((len(languages), len(grams) + 1), -1, np.int32)
    for r in best:
        ranks[languages.index(r["language"]), np.searchsorted(grams, np.uint64(r["gram"]))] = r["rank"] - 1
    return Profiles(languages, grams, ranks, size)


def identify(text: str | None, profiles: Profiles) -> tuple[str, float]:
    """The nearest language and how near it is: 1 with every n-gram in place, 0 with none known.

    ``und`` and 0 for a null, a text without letters, or without any profile.
    """
    kinds, counts = count_grams(text or "")
    if not len(kinds) or not profiles.languages:
        return UNDETERMINED, 0.0
    own = _most_frequent(kinds, counts, profiles.size)
    at = np.searchsorted(profiles.grams, own)
    known = profiles.grams[np.minimum(at, len(profiles.grams) - 1)] == own
    ranks = profiles.ranks[:, np.where(known, at, len(profiles.grams))]
    away = np.where(ranks >= 0, np.abs(ranks - np.arange(len(own))), profiles.size).sum(axis=1)
    best = int(away.argmin())
    return profiles.languages[best], float(1 - away[best] / (profiles.size * len(own)))


def language_of(text: str | Column, profiles: Profiles) -> Column:
    """``struct(lang_pred, score)`` of each text; equal distances go to the first language by name."""
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found = (identify(t.as_py(), profiles) for t in texts)
        return pa.array([{"lang_pred": a, "score": b} for a, b in found], kind)

    return predict(text)
