"""Named jobs over a folder of corpus tables; each takes ``(spark, base_dir)``.

``documents(doc_id, text, lang, ...)``, ``labels(doc_id, quality)``,
``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and
``embeddings(vec_id, embedding)`` are read as ``<name>.parquet``. Tokenizer files come from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import (
    decontamination,
    language_id,
    lexical_search,
    link_trust,
    merkle,
    near_duplicates,
    neural_lm,
    packing,
    quality,
    sharding,
    token_files,
    vector_search,
)
from earshot.llm.html_template import extract_main_text
from earshot.sources.tables import read_table

SHARDS = 24
BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 0
WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 2
URL_RULES = [
    link_trust.Rule("block", "net", "/"),
    link_trust.Rule("allow", "example.net", "/en/"),
    link_trust.Rule("block", "example.com", "/de/"),
    link_trust.Rule("allow", "org", "/fr/"),
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int, doc_id: str = "doc_id") -> Column:
    """A fixed random number from 0 to ``parts`` - 1 for each document id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; a fourth of the documents is kept out of the profiles."""
    documents = read_table(spark, base_dir, "documents")
    profiles = language_id.learn_profiles(documents.where(fold(4) != 2))
    found = documents.select("doc_id", (fold(4) == 2).alias("held_out"), language_id.language_of("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates, from 85 % similarity on, of every document, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, base_dir, "documents"), least_percent=85)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes every document's token ids to compact files; returns what reading them back gives."""
    blocks = token_files.write_token_files(read_table(spark, base_dir, "documents"), tokenizer_file(BYTE_TOKENIZER), BYTE_END)
    return token_files.read_token_files(blocks)


def document_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of every document under a model that a tenth of them is kept out of."""
    training = "crc32(cast(coalesce(cast(doc_id as string), '') as binary)) % 10 <> 0"
    return neural_lm.score_texts(read_table(spark, base_dir, "documents"), training)


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and which items."""
    marked = decontamination.mark_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "benchmark"), "found")
    n_hit = decontamination.covered_words("found")
    return marked.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        decontamination.items_digest("found.items").alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and place in it; the id and the number of shards decide alone."""
    shards = sharding.assign_shards(read_table(spark, base_dir, "documents"), sharding.even_tree(SHARDS))
    return shards.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block for every page, by url rules and the trust of its host."""
    return link_trust.judge_pages(read_table(spark, base_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    documents = read_table(spark, base_dir, "documents")
    model = quality.train_quality(documents, read_table(spark, base_dir, "labels"))
    found = documents.select("doc_id", quality.quality_of("text", model).alias("found"))
    return found.select("doc_id", *[f"found.{c}" for c in (*quality.COUNTS, "base_failed", "kept", "probability")])


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 4096 tokens."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"), tokenizer_file(WORD_TOKENIZER), WORD_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_manifest(spark: SparkSession, base_dir: str, run_levels: int = merkle.RUN_LEVELS) -> DataFrame:
    """Merkle proof of every document, checked against a copy without line ends for half of them."""
    documents = read_table(spark, base_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    stripped = F.replace("text", F.lit("\n"), F.lit(""))
    changed = F.when((fold(2) == 0) & (stripped != F.col("text")), merkle.row_digest(*fields, stripped))
    manifest = merkle.build_manifest(documents, F.col("doc_id"), F.col("source"), merkle.row_digest(*fields, F.col("text")), changed, run_levels)
    root = F.lit(manifest.root).cast("string")
    return manifest.proofs.select(
        F.col("key").alias("doc_id"), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return lexical_search.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return vector_search.nearest_vectors(read_table(spark, base_dir, "embeddings"), "vec_id % 100 = 0")
