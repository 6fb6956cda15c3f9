"""Quality rules: counts that fail a text outright, and a classifier for the rest.

The classifier is a logistic regression over hashed words and hashed runs of
three bytes, trained on labelled texts. A second, one-variable regression on
labelled texts kept apart turns its scores into probabilities, which are compared
with a fixed threshold.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import NOT_SPACE, hash_spans, split_words, text_blocks, word_runs

FEATURES = 1 << 14
# Labelled texts that training reads, those with the smallest hashes of their ids.
TRAINING_TEXTS = 6_000
LEAST_PROBABILITY = 0.5
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class QualityModel(NamedTuple):
    weights: np.ndarray
    slope: float
    offset: float


def _features(raw: np.ndarray, bounds: np.ndarray, words: np.ndarray, index: np.ndarray):
    """``(text, feature)`` arrays: byte runs in the lower half of the features, words in the upper."""
    half = FEATURES // 2
    size = np.diff(bounds)
    grams = (raw[:-2].astype(np.uint32) << 16 | raw[1:-1].astype(np.uint32) << 8 | raw[2:]) if len(raw) > 2 else np.zeros(0, np.uint32)
    owner = np.repeat(np.arange(len(size)), size)
    inside = owner[:-2] == owner[2:] if len(raw) > 2 else np.zeros(0, bool)
    grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - half.bit_length() + 1)
    return (owner[: len(grams)][inside], grams[inside].astype(np.int64)), (np.repeat(np.arange(len(size)), np.diff(index)), (words % np.uint64(half)).astype(np.int64) + half)


def _scores(features, texts: int, weights: np.ndarray) -> np.ndarray:
    """Mean weight of a text's byte runs plus that of its words."""
    total = np.zeros(texts)
    for owner, kind in features:
        total += np.bincount(owner, weights[kind], texts) / np.maximum(np.bincount(owner, minlength=texts), 1)
    return total


def _repeats(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text holds it twice or more, and whether earlier."""
    order = np.lexsort((np.arange(len(keys)), keys, owner))
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    return twice, later


def _count(raw: np.ndarray, bounds: np.ndarray, found, hashes: np.ndarray) -> np.ndarray:
    """The columns of ``COUNTS`` for each text of a block."""
    texts = len(bounds) - 1
    owner = np.repeat(np.arange(texts), np.diff(found.index))
    points = np.concatenate([[0], np.cumsum(raw & 0xC0 != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[raw])])
    at, runs = word_runs(hashes, found.index, 3, whole_short=False)
    again = at[_repeats(runs, owner[at])[0]]
    repeated = np.zeros(len(hashes), bool)
    for place in range(3):
        repeated[again + place] = True
    lines = split_words(raw, bounds, np.arange(256) != 10)
    held = np.searchsorted(found.start, lines.end) > np.searchsorted(found.start, lines.start)
    start, end = lines.start[held], lines.end[held]
    line_owner = np.repeat(np.arange(texts), np.diff(lines.index))[held]
    dup = _repeats(hash_spans(raw, start, end), line_owner)[1]
    columns = [np.diff(found.index), np.bincount(owner, points[found.end] - points[found.start], texts), np.diff(symbols[bounds]), np.bincount(line_owner, dup, texts), np.bincount(owner, repeated, texts)]
    return np.stack(columns, axis=1).astype(np.int64)


def train_quality(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", quality: str = "quality", most: int = TRAINING_TEXTS) -> QualityModel:
    """Fits the classifier on up to ``most`` labelled texts; every fourth only sets the probabilities.

    Labels other than 0 and 1, and labels without a text, are left out. With
    fewer than two kinds of labels every text has probability 1.
    """
    known = labels.where(F.col(quality).isin(0, 1)).select(F.col(doc_id).alias("doc_id"), F.col(quality).cast("long").alias("good")).dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def featurise(batches):
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                found = split_words(block.raw, block.bounds)
                texts = len(block.bounds) - 1
                rows: list[list] = [[] for _ in range(texts)]
                for owner, kind in _features(block.raw, block.bounds, hash_spans(block.raw, found.start, found.end), found.index):
                    pairs, n = np.unique(owner * FEATURES + kind, return_counts=True)
                    total = np.bincount(owner, minlength=texts)
                    cut = np.searchsorted(pairs, np.arange(texts + 1) * FEATURES)
                    for i in range(texts):
                        own = slice(cut[i], cut[i + 1])
                        rows[i].append(((pairs[own] - i * FEATURES).astype(np.int32), (n[own] / max(total[i], 1)).astype(np.float32)))
                good = batch.column(0).slice(block.first_row, texts)
                kinds, values = ([np.concatenate([part[k] for part in row]) for row in rows] for k in (0, 1))
                yield pa.record_batch([good, pa.array(kinds, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))], ["good", "kinds", "shares"])

    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("text is not null")
    rows = texts.join(F.broadcast(known), "doc_id").select("good", "text").mapInArrow(featurise, "good long, kinds array<int>, shares array<float>").toArrow()
    model = _fit(rows)
    del rows
    pa.default_memory_pool().release_unused()
    return model


def _training_parts(rows: pa.Table):
    """``(texts, owner, kind, share)`` of each Arrow batch, so that fitting holds temporary arrays of one batch only."""
    first = 0
    for batch in rows.to_batches():
        kinds, shares = batch.column("kinds"), batch.column("shares")
        owner = np.repeat(np.arange(len(batch), dtype=np.int32), np.diff(kinds.offsets.to_numpy()))
        yield slice(first, first + len(batch)), owner, kinds.flatten().to_numpy(), shares.flatten().to_numpy()
        first += len(batch)


def _linear(parts: list, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of every text's features."""
    return np.concatenate([np.bincount(owner, weights[kind] * share, texts.stop - texts.start) for texts, owner, kind, share in parts])


def _fit(rows: pa.Table) -> QualityModel:
    good = rows["good"].to_numpy().astype(np.float64)
    if len(set(good)) < 2:
        return QualityModel(np.zeros(FEATURES), 0.0, 50.0)
    parts = list(_training_parts(rows))
    order = np.random.default_rng(3).permutation(len(good))
    apart = np.zeros(len(good), bool)
    apart[order[::4]] = True
    if len(set(good[apart])) < 2 or len(set(good[~apart])) < 2:
        apart[:] = False
    # Rare labels count as much as common ones while learning; probabilities come after.
    balance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) * ~apart
    weights, first, second, bias = np.zeros(FEATURES), np.zeros(FEATURES), np.zeros(FEATURES), 0.0
    for step in range(1, 151):
        score = _linear(parts, weights) + bias
        error = balance * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - good) / balance.sum()
        slope = sum(np.bincount(kind, error[texts][owner] * share, FEATURES) for texts, owner, kind, share in parts) + 1e-7 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.5 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
        bias -= 0.5 * error.sum()
    use = apart if apart.any() else ~apart
    return QualityModel(weights, *_calibrate(_linear(parts, weights)[use], good[use]))


def _calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from scores to probabilities, by Newton steps."""
    centre, spread = score.mean(), score.std() or 1.0
    x = np.stack([(score - centre) / spread, np.ones(len(score))], axis=1)
    # Targets short of 0 and 1 keep the curve finite where the classes separate.
    target = np.where(good == 1, (good.sum() + 1) / (good.sum() + 2), 1 / ((1 - good).sum() + 2))
    line = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        line += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p))
        line = np.clip(line, -50, 50)
    return float(line[0] / spread), float(line[1] - line[0] * centre / spread)


def quality_of(text: str | Column, model: QualityModel, least_probability: float = LEAST_PROBABILITY) -> Column:
    """``struct(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, probability)``.

    Texts fail outright with fewer than 50 words, as null and empty ones have, or
    when over half of the words lie in three-word windows that the text repeats.
    """
    kind = pa.struct([(c, pa.int64()) for c in COUNTS] + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("probability", pa.float64())])

    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ", base_failed: boolean, kept: boolean, probability: double>")
    def judge(texts: pa.Array) -> pa.Array:
        parts = []
        for block in text_blocks(texts):
            found = split_words(block.raw, block.bounds)
            hashes = hash_spans(block.raw, found.start, found.end)
            counts = _count(block.raw, block.bounds, found, hashes)
            score = _scores(_features(block.raw, block.bounds, hashes, found.index), len(counts), model.weights)
            probability = 1 / (1 + np.exp(-np.clip(model.slope * score + model.offset, -30, 30)))
            failed = (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED_PERCENT * counts[:, 0])
            columns = [*counts.T, failed, ~failed & (probability >= least_probability), probability]
            parts.append(pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return judge(text)
