"""Reading the landed tables and choosing where job outputs go."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Names of the landed tables the jobs read, one Parquet dataset each.
TABLE_NAMES = (
    "play_history",
    "export_archives",
    "catalog_tracks",
    "top_items",
    "recent_plays",
    "playback_polls",
    "track_searches",
)

# Session setting naming a shared folder for job outputs; when it is unset the
# jobs write under the session's checkpoint folder.
OUTPUT_ROOT_SETTING = "earshot.output.root"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One landed table, read as Parquet so filters and projections push down."""
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # Local mode has a single machine, so its own folder is the shared one.
        root = tempfile.mkdtemp(prefix="earshot-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            f"or {OUTPUT_ROOT_SETTING} on the session"
        )
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write."""
    root = spark.conf.get(OUTPUT_ROOT_SETTING, None)
    return root.rstrip("/") if root else checkpoint_root(spark) + "/earshot-output"


def output_path(spark: SparkSession, name: str, fresh: bool = False, source: str | None = None) -> str:
    """Location of a named job output.

    ``source``, the folder of the input tables, gives each input an output of
    its own; ``fresh`` adds a folder unique to this run.
    """
    path = f"{output_root(spark)}/{name}"
    if source is not None:
        path += "/input-" + hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{path}/run-{uuid.uuid4().hex}" if fresh else path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and reads it back.

    A reliable checkpoint survives lost executors, unlike a local checkpoint.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def union_histories(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name: repeats stay, columns missing on one side are null."""
    if not dfs:
        raise ValueError("union_histories needs at least one DataFrame")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
