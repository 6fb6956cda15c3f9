"""A log-bilinear language model that gives every text a normalised probability.

The model predicts the class of the next token from the classes of the four
before it. Each frequent word is a class of its own, and so is the end of a text;
other words share classes by their last two bytes. Within a class, a word has
its smoothed share of the class's training tokens, so the probabilities of all
words sum to one. Counts cover every training text. The weights are fitted by
noise-contrastive estimation, first on a bounded sample, then on all training
texts in parallel, one copy of the model per task, whose weights are averaged.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.llm.arrays import hash_spans, lower_ascii, signed, split_words, text_blocks
from earshot.llm.storage import saved, task_number

CLASSES = 256
SHARED_CLASSES = 64
FIRST_SHARED = CLASSES - SHARED_CLASSES  # classes below it are single words
CONTEXT = 4
WIDTH = 16
NOISE = 64
BATCH = 4096
# Texts in the first fit on the driver, those with the smallest hashes.
FIRST_TEXTS = 1_000
# Words whose counts every task holds; the counts of all others are joined.
HELD_WORDS = 1 << 18
SMOOTHING = 0.1
END = np.uint64(1)  # stands for the hash of the end of a text


class Vocabulary(NamedTuple):
    words: np.ndarray  # sorted hashes of the held words
    counts: np.ndarray
    classes: np.ndarray  # of the held words
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    kinds: int


class Weights(NamedTuple):
    context: np.ndarray  # CLASSES x WIDTH
    place: np.ndarray  # CONTEXT x WIDTH
    target: np.ndarray  # CLASSES x WIDTH
    bias: np.ndarray  # CLASSES


def _tokens(texts: pa.Array):
    """``(first row, hashes, shared classes, index)`` of blocks of texts, each ended by ``END``."""
    for block in text_blocks(texts):
        raw = lower_ascii(block.raw)
        found = split_words(raw, block.bounds)
        hashes = hash_spans(raw, found.start, found.end)
        tail = raw[found.end - 1].astype(np.int64) * 31 + raw[np.maximum(found.end - 2, found.start)]
        ends = found.index[1:]
        yield block.first_row, np.insert(hashes, ends, END), np.insert(tail % SHARED_CLASSES, ends, 0), found.index + np.arange(len(found.index))


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """``(word, class, n)``: every word of the texts by its hash, and the end token, in a saved table."""

    def count(batches):
        for batch in batches:
            for _, hashes, shared, _ in _tokens(batch.column(0)):
                words, first, n = np.unique(hashes, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(signed(words)), pa.array(shared[first].astype(np.int16)), pa.array(n.astype(np.int32))], ["word", "class", "n"])

    parts = texts.select(text).mapInArrow(count, "word long, class short, n int")
    return saved(parts.groupBy("word", "class").agg(F.sum("n").alias("n")), "word-counts")


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words with their counts, and the totals of every class."""
    held = counts.orderBy(F.desc("n"), "word").limit(HELD_WORDS).toArrow()
    words, n = held["word"].to_numpy().view(np.uint64), held["n"].to_numpy()
    classes = FIRST_SHARED + held["class"].to_numpy().astype(np.int64)
    own = np.flatnonzero(words != END)[: FIRST_SHARED - 1]
    classes[own] = 1 + np.arange(len(own))
    classes[words == END] = 0
    class_tokens, class_words = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        class_tokens[FIRST_SHARED + row[0]], class_words[FIRST_SHARED + row[0]] = row[1], row[2]
    tokens, kinds = int(class_tokens.sum()), int(class_words.sum())
    alone = np.flatnonzero(classes < FIRST_SHARED)
    shared = FIRST_SHARED + held["class"].to_numpy().astype(np.int64)
    np.subtract.at(class_tokens, shared[alone], n[alone])
    np.subtract.at(class_words, shared[alone], 1)
    class_tokens[classes[alone]] = n[alone]
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], classes[order], class_tokens, class_words, tokens, kinds)


def _lookup(vocabulary: Vocabulary, hashes: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(count, class)`` of each token; the count is -1 for words that are not held."""
    if not len(vocabulary.words):
        return np.full(len(hashes), -1), np.where(hashes == END, 0, FIRST_SHARED + shared)
    at = np.minimum(np.searchsorted(vocabulary.words, hashes), len(vocabulary.words) - 1)
    held = vocabulary.words[at] == hashes
    classes = np.where(held, vocabulary.classes[at], FIRST_SHARED + shared)
    return np.where(held, vocabulary.counts[at], -1), np.where(hashes == END, 0, classes)


def _contexts(classes: np.ndarray, index: np.ndarray) -> np.ndarray:
    """The classes of the tokens before each token; before a text begins there are only ends."""
    first = np.repeat(index[:-1], np.diff(index))
    at = np.arange(len(classes))[:, None] - np.arange(1, CONTEXT + 1)
    return np.where(at >= first[:, None], classes[np.maximum(at, 0)], 0)


def _new_weights(vocabulary: Vocabulary) -> Weights:
    draw = np.random.default_rng(11)
    small = lambda *shape: (0.1 * draw.standard_normal(shape)).astype(np.float32)
    return Weights(1 + 3 * small(CLASSES, WIDTH), 0.25 + small(CONTEXT, WIDTH), small(CLASSES, WIDTH), np.log(_noise(vocabulary)).astype(np.float32))


def _noise(vocabulary: Vocabulary) -> np.ndarray:
    """How often each class occurs, as the distribution that noise is drawn from."""
    mass = vocabulary.class_tokens + 1.0
    return mass / mass.sum()


class Trainer:
    """Noise-contrastive estimation with per-weight step sizes."""

    def __init__(self, weights: Weights, vocabulary: Vocabulary, rate: float, batch: int):
        self.weights = Weights(*(np.array(w) for w in weights))
        self.squares = [np.full(w.shape, 1e-2, np.float32) for w in weights]
        self.noise, self.rate, self.batch = _noise(vocabulary), rate, batch
        self.draw = np.random.default_rng(5)

    def learn(self, context: np.ndarray, target: np.ndarray) -> None:
        for at in range(0, len(target), self.batch):
            self._step(context[at : at + self.batch], target[at : at + self.batch])

    def _step(self, context: np.ndarray, target: np.ndarray) -> None:
        w = self.weights
        noise = self.draw.choice(CLASSES, NOISE, p=self.noise)
        level = np.log(NOISE * self.noise).astype(np.float32)
        before = w.context[context]
        state = np.einsum("mcw,cw->mw", before, w.place)
        own = w.target[target]
        real = 1 / (1 + np.exp(np.clip((state * own).sum(axis=1) + w.bias[target] - level[target], -30, 30)))
        false = -1 / (1 + np.exp(-np.clip(state @ w.target[noise].T + w.bias[noise] - level[noise], -30, 30)))
        pull = real[:, None] * own + false @ w.target[noise]
        slopes = [np.zeros_like(x) for x in w]
        slopes[0] = _summed((pull[:, None] * w.place).reshape(-1, WIDTH), context.ravel())
        slopes[1] = np.einsum("mcw,mw->cw", before, pull)
        slopes[2] = _summed(real[:, None] * state, target)
        np.add.at(slopes[2], noise, false.T @ state)
        slopes[3] = np.bincount(target, real, CLASSES)
        np.add.at(slopes[3], noise, false.sum(axis=0))
        for value, square, slope in zip(w, self.squares, slopes):
            slope = slope / len(target)
            square *= 0.99
            square += 0.01 * slope**2
            value += self.rate * slope / (np.sqrt(square) + 1e-4)


def _summed(rows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The sum of the rows of each class."""
    at = classes[:, None] * WIDTH + np.arange(WIDTH)
    return np.bincount(at.ravel(), rows.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH)


def fit(texts: DataFrame, vocabulary: Vocabulary, text: str = "text") -> Weights:
    """Weights learned from all ``texts``; the first fit reads ``FIRST_TEXTS`` of them on the driver."""
    first = Trainer(_new_weights(vocabulary), vocabulary, 0.01, 512)

    def classify(batches):
        for batch in batches:
            for _, hashes, shared, index in _tokens(batch.column(0)):
                classes = _lookup(vocabulary, hashes, shared)[1].astype(np.int16)
                yield pa.record_batch([pa.array([classes[a:b] for a, b in zip(index[:-1], index[1:])], pa.list_(pa.int16()))], ["classes"])

    few = texts.select(text).orderBy(F.xxhash64(text)).limit(FIRST_TEXTS).mapInArrow(classify, "classes array<short>").toArrow()["classes"]
    if not len(few):
        return first.weights
    sizes = np.array([len(x) for x in few])
    classes = few.combine_chunks().flatten().to_numpy().astype(np.int64)
    context = _contexts(classes, np.concatenate([[0], np.cumsum(sizes)]))
    for turn in range(4):
        order = np.random.default_rng(turn).permutation(len(classes))
        first.learn(context[order], classes[order])
    start = first.weights

    def refine(batches):
        trainer, seen = Trainer(start, vocabulary, 0.003, 1024), 0
        for batch in batches:
            for _, hashes, shared, index in _tokens(batch.column(0)):
                classes = _lookup(vocabulary, hashes, shared)[1]
                order = np.random.default_rng(seen).permutation(len(classes))
                trainer.learn(_contexts(classes, index)[order], classes[order])
                seen += len(classes)
        if seen:
            flat = np.concatenate([w.ravel() for w in trainer.weights]).astype(np.float64) * seen
            yield pa.record_batch([pa.array(np.arange(len(flat))), pa.array(flat), pa.array(np.full(len(flat), seen))], ["at", "total", "seen"])

    sums = texts.select(text).mapInArrow(refine, "at long, total double, seen long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("seen").alias("seen")).toArrow()
    flat = np.zeros(len(sums), np.float32)
    flat[sums["at"].to_numpy()] = sums["total"].to_numpy() / sums["seen"].to_numpy()
    cuts = np.cumsum([w.size for w in start])[:-1]
    return Weights(*(x.reshape(w.shape) for x, w in zip(np.split(flat, cuts), start)))


def class_log10(weights: Weights, context: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Normalised log10 probability of each target class after its context."""
    out = np.empty(len(target))
    for at in range(0, len(target), BATCH):
        own = slice(at, at + BATCH)
        state = np.einsum("mcw,cw->mw", weights.context[context[own]], weights.place)
        score = state @ weights.target.T + weights.bias
        score -= score.max(axis=1, keepdims=True)
        out[own] = score[np.arange(len(score)), target[own]] - np.log(np.exp(score).sum(axis=1))
    return out / np.log(10)


def score_texts(documents: DataFrame, training: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``, one row per document.

    ``training`` is a condition on ``documents``; the model learns from the rows
    that meet it. ``score`` is the model's log10 probability of the text,
    ``base_score`` that of smoothed word counts alone. A null or empty text is one
    end token. Without any training text all scores are those of an empty model.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.expr(training), F.lit(False)).alias("learn"))
    learned = rows.where("learn")
    counts = count_words(learned)
    vocabulary = build_vocabulary(counts)
    weights = fit(learned, vocabulary)
    total = np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.kinds + 1))
    inside = np.log10(vocabulary.class_tokens + SMOOTHING * (vocabulary.class_words + 1))

    def score(batches):
        row = task_number() << 40
        for batch in batches:
            for first, hashes, shared, index in _tokens(batch.column(1)):
                count, classes = _lookup(vocabulary, hashes, shared)
                held = count >= 0
                word = np.where(held, np.log10(np.maximum(count, 0) + SMOOTHING), 0.0)
                # An own class is a single word; in a shared one the word has its share.
                model = class_log10(weights, _contexts(classes, index), classes) + np.where(classes >= FIRST_SHARED, word - inside[classes], 0.0)
                sums = [np.add.reduceat(x, index[:-1]) for x in (held.astype(np.int64), word - total, model)]
                open_words = signed(hashes[~held])
                cut = np.searchsorted(np.flatnonzero(~held), index).astype(np.int32)
                size = len(index) - 1
                yield pa.record_batch(
                    [pa.array(row + np.arange(size)), batch.column(0).slice(first, size), batch.column(2).slice(first, size), pa.array(np.diff(index)), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(cut), pa.array(open_words))],
                    ["row", "doc_id", "learn", "n_tokens", "n_known", "base", "model", "open"],
                )
                row += size

    scored = saved(rows.mapInArrow(score, "row long, doc_id long, learn boolean, n_tokens long, n_known long, base double, model double, open array<long>"), "text-scores")
    rare = scored.select("row", F.explode("open").alias("word")).join(counts.select("word", "n"), "word", "left")
    share = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    rare = rare.groupBy("row").agg(F.sum(share).alias("share"), F.count("n").alias("more"))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("share", F.lit(0.0))).alias("base_score"),
        (F.col("model") + F.coalesce("share", F.lit(0.0))).alias("score"),
    )
