"""Cross-period operations. The number of periods is bounded by the calendar, not by data volume."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
    when,
)

from tieout.functions.amounts import fill_missing
from tieout.functions.dates import is_month_end
from tieout.operators.filters import filter_not_null


def distinct_dates(df: DataFrame, column: str = "period") -> list[date]:
    """Collect a column's sorted, distinct dates, for choosing partitions to read or overwrite."""
    return sorted(
        day
        for (day,) in filter_not_null(df, column).select(column).distinct().collect()
    )


def cross_join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Repeat each row for every distinct ``period``, so reports include periods with no activity."""
    return df.withColumn("period", explode(periods.agg(collect_set("period")).scalar()))


def filter_month_ends(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Filter to the month ends in ``periods`` and add each row's position in that sequence.

    Adds ``previous_period``, ``next_period``, ``close_no`` (0-based) and ``later_closes``. Months
    missing from ``periods`` are skipped and leave no gap in the sequence.
    """
    period = col("period")
    close_no = col("close_no")
    month_ends = sort_array(collect_set(when(is_month_end(period), period)))
    calendar = (
        periods.agg(month_ends.alias("closes"))
        .select("closes", posexplode("closes").alias("close_no", "period"))
        .select(
            "period",
            "close_no",
            get("closes", close_no - 1).alias("previous_period"),
            get("closes", close_no + 1).alias("next_period"),
            (size("closes") - close_no - 1).alias("later_closes"),
        )
    )
    return df.join(broadcast(calendar), "period")


def opening_and_closing(
    df: DataFrame, step: str, keys: Sequence[str], amount: str
) -> DataFrame:
    """Sum ``amount`` per key for each step (``closing``) and its previous step (``opening``).

    Requires ``previous_<step>`` and ``next_<step>`` columns. Each row is emitted twice, as its own
    step's closing and the next step's opening, so one aggregation replaces a self-join. A balance
    with no rows is null, null amounts count as 0, and null keys are grouped together.
    """
    prev_step = f"previous_{step}"
    value = fill_missing(amount)
    null = lit(None)
    closing_row = (step, prev_step, null, value)
    opening_row = (f"next_{step}", step, value, null)
    stacked = stack(lit(2), *closing_row, *opening_row)
    return (
        filter_not_null(
            df.select(*keys, stacked.alias(step, prev_step, "opening", "closing")), step
        )
        .groupBy(step, prev_step, *keys)
        .agg(F.sum("opening").alias("opening"), F.sum("closing").alias("closing"))
    )
