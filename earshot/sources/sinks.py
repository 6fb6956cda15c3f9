"""Writers: JSON documents with nulls kept, and Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows per written file; keeps files a reasonable size when
# one task holds a large share of a partition value.
MAX_RECORDS_PER_FILE = 5_000_000


def json_documents(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(keys..., document)``: each row as one JSON object, null fields written."""
    doc = F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
    return df.select(*keys, doc.alias("document"))


def write_json_documents(df: DataFrame, path: str) -> None:
    """Writes one JSON document per row (JSON Lines); a rerun replaces the folder."""
    json_documents(df).write.mode("overwrite").text(path)


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "document")


def write_reports(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Writes report rows as JSON documents (nulls kept) or as Parquet."""
    if fmt == "json":
        write_json_documents(df, path)
    elif fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> None:
    """Writes a Parquet table; with ``partition_by``, about one file per value.

    Rows are first dealt to tasks by value. Adaptive execution splits large values
    and merges small ones, and each task keeps one file open at a time.
    """
    writer_df = df.hint("rebalance", *partition_by).sortWithinPartitions(*partition_by) if partition_by else df
    writer = writer_df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table_and_documents(df: DataFrame, path: str, documents=None) -> DataFrame:
    """Computes ``df`` once into ``<path>/table`` and writes JSON documents from it.

    ``documents`` picks the rows to document from the written table (all rows
    by default). Returns the written table, so later reads reuse it rather
    than recompute the job.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{path}/table")
    table = spark.read.parquet(f"{path}/table")
    chosen = table if documents is None else documents(table)
    write_json_documents(chosen, f"{path}/documents")
    return table
