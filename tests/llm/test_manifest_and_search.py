"""Manifest, lexical search and vector search against plain-Python versions.

All texts and vectors are made up for the tests, odd rows included.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from earshot.llm import jobs, lexical_search, vector_search
from earshot.sources.tables import read_table
from tests.conftest import table_set


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_leaf(values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def siblings_of(levels, at):
    for level in levels[:-1]:
        first = at // 3 * 3
        yield "".join(level[first:at]), "".join(level[at + 1 : first + 3])
        at //= 3


def plain_manifest(rows):
    """Expected manifest of ``(doc_id, source, lang, n_chars, text)`` rows."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        own = sorted(((row[0], row_leaf(row)), row) for row in groups[name])
        trees[name] = ([row for _, row in own], levels_of([leaf for (_, leaf), _ in own]))
    top = levels_of([trees[name][1][-1][0] for name in names])
    out = set()
    for number, name in enumerate(names):
        own, levels = trees[name]
        for at, row in enumerate(own):
            path = [*siblings_of(levels, at), *siblings_of(top, number)]
            text = row[4].replace("\n", "") if row[4] and crc32(str(row[0]).encode()) % 2 == 0 else row[4]
            node = row_leaf((*row[:4], text))
            for left, right in path:
                node = digest(left, node, right)
            proof = digest(*(left + right for left, right in path))
            out.add((row[0], levels[0][at], levels[-1][0], top[-1][0], proof, node, node == top[-1][0]))
    return out


def written(spark, tmp_path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string"


@pytest.mark.parametrize("run_levels", [1, 7])
def test_manifest_matches_plain_trees(spark, tmp_path, run_levels):
    # Short runs make even small trees span several tiers.
    rows = [(i, "abç"[i % 3] if i % 7 else "a", "en", i * 2, f"line {i}\nnext\n" * (i % 4)) for i in range(90)]
    rows += [(100, None, None, None, None), (101, None, "x", 0, ""), (102, "", None, 1, "é\n"), (103, "alone", "en", 1, "a\nb")]
    found = jobs.document_manifest(spark, written(spark, tmp_path, "documents", rows, DOCUMENTS), run_levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {tuple(r) for r in found.collect()} == plain_manifest(rows)


@pytest.mark.parametrize("rows", [[], [(5, None, None, None, None)], [(7, "a", "b", 1, "x")] * 5])
def test_manifest_of_few_or_repeated_rows(spark, tmp_path, rows):
    found = [tuple(r) for r in jobs.document_manifest(spark, written(spark, tmp_path, "documents", rows, DOCUMENTS)).collect()]
    assert len(found) == len(rows)
    assert set(found) == plain_manifest(rows)


def test_manifest_of_whole_table(spark):
    base = table_set("sf0.01")
    rows = [tuple(r) for r in read_table(spark, base, "documents").select("doc_id", "source", "lang", "n_chars", "text").collect()]
    assert {tuple(r) for r in jobs.document_manifest(spark, base).collect()} == plain_manifest(rows)


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(documents, items, k=10):
    """Scores every document for every item."""
    counted = [(i, Counter(words_of(text))) for i, text in documents]
    counted = [(i, words, sum(words.values())) for i, words in counted if words]
    n, total = len(counted), sum(size for _, _, size in counted)
    df = Counter(word for _, words, _ in counted for word in words)
    out = set()
    for item, text in items:
        found = []
        for i, words, size in counted:
            m = 25 + 75 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * words[w] // (1000 * words[w] + 8 * m)) for w in words_of(text) if w in words)
            if score > 0:
                found.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:k], 1)}
    return out


@pytest.mark.parametrize("segment_words", [3000, 1_000_000])
def test_lexical_search_matches_full_scoring(spark, segment_words):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünit", "5a"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    documents = [(i, " ".join(draw.choices(vocabulary, weights, k=draw.choice([1, 5, 40, 200])))) for i in range(600)]
    documents += [(900 + i, "W3, w3! w7") for i in range(15)] + [(950, None), (951, ""), (952, " .,"), (953, "w5 " * 700)]
    items = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(30)] + [(40, "w3 w3 w7"), (41, "unknown"), (42, None), (43, ""), (44, "w5 w0")]
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumns({"score": F.lit(1), "rank": F.lit(2)})
    found = lexical_search.search(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"), segment_words=segment_words)
    assert {tuple(r) for r in found.collect()} == plain_search(documents, items)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_benchmark_search_of_whole_table(spark, tables):
    base = table_set(tables)
    documents = [tuple(r) for r in read_table(spark, base, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, base, "benchmark").select("item_id", "text").distinct().collect()]
    assert {tuple(r) for r in jobs.benchmark_search(spark, base).collect()} == plain_search(documents, items)


def test_index_segments_are_read_one_at_a_time(spark):
    texts = spark.createDataFrame([(i, "one two three " * 50_000) for i in range(6)], "doc_id long, text string").coalesce(1)
    index = lexical_search.build_index(texts, 6, 900_000, segment_words=100_000)
    files = [pq.ParquetFile(path.removeprefix("file:")).metadata for path in index.inputFiles()]
    assert [f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)] == [1] * 6


def test_search_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lexical_search.search(empty, spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0


def plain_nearest(rows, k=10):
    """The best inner products of every hundredth vector with all others."""
    usable = [(i, np.floor(1024 * np.array(v, float)).astype(np.int64)) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for query, vector in usable:
        if query % 100 == 0:
            found = sorted((-int(vector @ other), i) for i, other in usable if i != query and len(other) == len(vector))
            out |= {(query, rank, i, -score) for rank, (score, i) in enumerate(found[:k], 1)}
    return out


def test_vector_search_matches_all_products(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    rows = [(i, [float(x) for x in np.float32(centres[i % 6] * (1 + i % 3) + draw.normal(size=12) / 5)]) for i in range(900)]
    rows += [(1000 + i, rows[i % 3][1]) for i in range(40)]  # ties
    rows += [(2000, None), (2100, []), (2200, [1.0, None]), (2300, [float("nan")] * 12), (2400, [float("inf")] * 12), (2500, [1.0, 2.0]), (2501, [0.5, -1.0]), (2600, [0.0] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"score": F.lit(1), "rank": F.lit(2)})
    found = vector_search.nearest_vectors(table, "vec_id % 100 = 0", sample_vectors=60, block_vectors=100)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in found.collect()} == plain_nearest(rows)


def test_similar_vectors_of_whole_table(spark):
    base = table_set("sf0.1")
    rows = [tuple(r) for r in read_table(spark, base, "embeddings").select("vec_id", "embedding").collect()]
    assert {tuple(r) for r in jobs.similar_vectors(spark, base).collect()} == plain_nearest(rows)


def test_vector_search_of_nothing(spark, tmp_path):
    assert jobs.similar_vectors(spark, written(spark, tmp_path, "embeddings", [], "vec_id long, embedding array<float>")).count() == 0
