"""Intermediate tables in shared storage, and running totals over their tasks."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources.tables import output_path


def saved(df: DataFrame, name: str, group_rows: int | None = None) -> DataFrame:
    """Writes ``df`` to a new shared folder and returns the written table.

    Later steps read the files, whichever executors are lost meanwhile, and the
    planner knows the table's true size. A Parquet row group is held in memory
    whole, and its size is first looked at after a hundred rows; for rows of
    megabytes ``group_rows`` limits it.
    """
    path = output_path(df.sparkSession, name, fresh=True)
    df.write.options(**{"parquet.block.row.count.limit": group_rows} if group_rows else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_number() -> int:
    """The partition that the running task works on."""
    return TaskContext.get().partitionId()


def task_starts(table: DataFrame, task: str, amount: str) -> dict[int, int]:
    """For each task of a saved table, the sum of ``amount`` over all earlier tasks.

    One entry for each task that wrote rows, so its size follows the number of
    partitions and not of rows.
    """
    starts, total = {}, 0
    for row in sorted(table.groupBy(task).agg(F.sum(amount).alias("total")).collect()):
        starts[row[0]] = total
        total += row["total"]
    return starts
