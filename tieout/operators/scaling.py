"""Helpers for scaling joins: size-checked broadcasts, skew handling and partition sizing."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from tieout.operators.filters import filter_not_null

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Assumed ratio of in-memory size to compressed on-disk size.
DECOMPRESSION_FACTOR = 8

# Upper bound on the in-row size of a number, date or string header.
BYTES_PER_VALUE = 24

# This many ledger lines or lots can be aggregated and sorted in a few hundred megabytes.
ROWS_PER_TASK = 2**18


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame expected to be small, if it fits the size limit.

    Spark's file-based size estimate is free but unreliable for joins and tables without
    statistics. Those are measured with a scan, which is far cheaper than shuffling the ledger.
    """
    can_broadcast = (
        estimated_bytes(rows) <= BROADCAST_LIMIT_BYTES
        or _measure_size_bytes(rows) <= BROADCAST_LIMIT_BYTES
    )
    return broadcast(rows) if can_broadcast else rows


def join_on_hot_key(
    rows: DataFrame, summary: DataFrame, key: str, *other_keys: str, how: str = "inner"
) -> DataFrame:
    """Join rows that may be skewed on ``key`` to a summary aggregated by the join keys.

    AQE splits skewed partitions only when both join inputs come directly from a shuffle, but the
    summary is already partitioned. A null-safe comparison forces it to be shuffled again. Null
    keys still never match.
    """
    renames = {name: f"_{name}" for name in (key, *other_keys)}
    conditions = [col(key).eqNullSafe(col(renames[key]))]
    conditions += [col(name) == col(renames[name]) for name in other_keys]
    joined = rows.join(
        filter_not_null(summary, key).withColumnsRenamed(renames), conditions, how
    )
    return joined.drop(*renames.values())


def task_count(*tables: DataFrame) -> int | None:
    """Return the number of shuffle partitions for these tables, or ``None`` if they are small.

    Spark sizes partitions by compressed shuffle bytes, which overloads tasks that expand their rows.
    """
    if sum(map(estimated_bytes, tables)) <= BROADCAST_LIMIT_BYTES:
        return None
    parallelism = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(
        parallelism, math.ceil(sum(rows.count() for rows in tables) / ROWS_PER_TASK)
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], n_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` (coarse to fine) so later aggregations and joins share one shuffle."""
    if not keys:
        return rows
    # A sort-merge join sorts in this key order, which is faster with the most granular key first.
    return (
        rows.repartition(n_partitions, *keys[::-1])
        if n_partitions
        else rows.repartition(*keys[::-1])
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size from Spark's plan statistics, without scanning the data."""
    disk_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(disk_bytes) * DECOMPRESSION_FACTOR


def _measure_size_bytes(rows: DataFrame) -> int:
    string_cols = [
        name for name, dtype in rows.dtypes if dtype in ("string", "array<string>")
    ]
    concatenated = concat_ws("", *string_cols)
    row_bytes = octet_length(concatenated) + BYTES_PER_VALUE * len(rows.columns)
    return rows.agg(F.sum(row_bytes)).first()[0] or 0
