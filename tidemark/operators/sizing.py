"""Broadcast only what is proven small, and give each task a bounded number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) shipped to every executor.
BROADCAST_ROW_LIMIT = 1_000_000
# Rows that one task groups.
TASK_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    Counting a dimension table is cheap next to the fact scan it saves a
    shuffle of. Larger tables are returned as is; the join then shuffles (and
    AQE may still pick a broadcast or split skewed partitions at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_if_few_keys(df: DataFrame, rows: DataFrame, key: str, max_keys: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df``, which has a row per ``key`` of ``rows``, for broadcast if there are at most ``max_keys`` of them.

    Counting the keys spares computing ``df`` for its size.
    """
    n = rows.select(key).distinct().limit(max_keys + 1).count()
    return F.broadcast(df) if n <= max_keys else df


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows evenly to all cores before costly work on each of them.

    One task reads a block of a file, and small files are often a single block, whatever their number of rows.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def dealt(df: DataFrame, *keys: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal rows by ``keys`` to so many tasks that each gets about ``task_rows``; a table that fits one task is returned as is.

    Grouping by these keys, or by more, then moves no rows again, and the memory of a task doesn't grow with the
    table. ``keys`` must not be floating-point columns, as Spark shuffles again to group by those.
    """
    tasks = -(-df.count() // task_rows)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys) if tasks > 1 else df
