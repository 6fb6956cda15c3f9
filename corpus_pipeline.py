"""Cleaning a document table for training, one stage after another.

Each stage takes ``(spark, docs, base_dir)``. Its result is written as Parquet
and read again as the next stage's ``docs``. All stages but the last return the
columns of ``documents``; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm import decontamination, jobs, language_id, near_duplicates, packing, quality
from earshot.sources.tables import output_path, read_table

# Nearness to the best language profile below which a text is in no known language.
LEAST_LANGUAGE_SCORE = 0.1


def known_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents without letters and those far from every language's profile."""
    profiles = language_id.learn_profiles(docs)
    found = language_id.language_of("text", profiles)
    return docs.where((found["lang_pred"] != language_id.UNDETERMINED) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that fail the quality counts or the classifier."""
    model = quality.train_quality(docs, read_table(spark, base_dir, "labels"))
    return docs.where(quality.quality_of("text", model)["kept"])


def without_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates.

    Of rows that repeat both id and text one stays. Rows without an id cannot be
    grouped and stay.
    """
    kept = near_duplicates.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    grouped = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return grouped.union(docs.where("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    found = "benchmark_passages_found"
    marked = decontamination.mark_passages(docs, read_table(spark, base_dir, "benchmark"), found)
    return marked.where(F.size(f"{found}.items") == 0).drop(found)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts the tokens of all documents into sequences of 4096."""
    return packing.pack(docs, jobs.tokenizer_file(jobs.WORD_TOKENIZER), jobs.WORD_END)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", without_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns what the last one wrote."""
    docs = read_table(spark, base_dir, "documents")
    root = output_path(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage-{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
