"""Distributed running totals for groups too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from tieout.functions.amounts import fill_missing
from tieout.sources.workspace import materialize


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amount: Column | str,
    peak: str | None = None,
) -> DataFrame:
    """Add an inclusive ``running_total`` and a ``group_total`` of ``amount`` per non-null key.

    If ``peak`` is set, also add ``running_peak``, the running maximum of that column.

    Rows are range-partitioned evenly. Each partition is summed independently, then offset by the
    total of the preceding partitions. ``order`` should be unique within a group, since ties cannot
    be split across partitions. Range boundaries are sampled, so the partitioned rows are
    materialized: both passes, and any retried task, must see the same boundaries.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    materialized = materialize(partitioned)
    partition_keys = [*keys, "_slice"]
    max_value = F.max(peak or lit(0))

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        materialized.groupBy(*partition_keys)
        .agg(F.sum(amount).alias("_total"), max_value.alias("_peak"))
        .select(
            *partition_keys,
            fill_missing(F.sum("_total").over(preceding_window)).alias("_total_before"),
            F.max("_peak").over(preceding_window).alias("_peak_before"),
            F.sum("_total").over(group_window).alias("group_total"),
        )
    )

    partition_window = Window.partitionBy(*partition_keys).orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_cols = {
        "running_total": col("_total_before") + F.sum(amount).over(running_window)
    }
    if peak:
        running_cols["running_peak"] = greatest(
            "_peak_before", max_value.over(running_window)
        )
    result = materialized.join(offsets, partition_keys).withColumns(running_cols)
    return result.drop("_slice", "_total_before", "_peak_before")
