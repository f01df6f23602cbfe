"""Row filters. Arguments become literals, allowing predicate pushdown and avoiding SQL injection."""

from collections.abc import Collection, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tieout.fields import EXCLUDED_FIELDS, RECONCILED_FIELDS
from tieout.functions.dates import (
    date_literal,
    epoch_micros,
    timestamp_literal,
    reporting_date,
)

# Values of most_recent_ind for the current and superseded versions of a lot.
LIVE = "Y"
SUPERSEDED = "N"


def for_period(df: DataFrame, column: str, period: date) -> DataFrame:
    """Filter to the snapshot for the exact date, with no fallback to an earlier one."""
    return df.filter(col(column) == date_literal(period))


def for_periods(
    df: DataFrame, column: str, periods: Collection[date | None]
) -> DataFrame:
    """Filter to the snapshots for the given dates. ``None`` matches rows with a null date."""
    in_periods = col(column).isin(
        [date_literal(period) for period in periods if period]
    )
    return df.filter(
        in_periods | col(column).isNull() if None in periods else in_periods
    )


def for_today(df: DataFrame, column: str, today: date | None = None) -> DataFrame:
    """Filter to the snapshot for ``today``, which defaults to the query execution date."""
    return df.filter(col(column) == reporting_date(today))


def for_keys(df: DataFrame, **keys: str | int | None) -> DataFrame:
    """Keep rows that exactly match all the given column values. ``None`` matches nothing."""
    for column, value in keys.items():
        df = df.filter(col(column) == lit(value))
    return df


def loaded_before(df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep rows loaded into the warehouse before ``cutoff``, or all rows if it is ``None``."""
    if cutoff is None:
        return df
    return df.filter(col("loaded_at") < timestamp_literal(epoch_micros(cutoff)))


def is_live() -> Column:
    """Return a predicate for current position rows. The match is exact, so ``y`` is excluded."""
    return col("most_recent_ind") == LIVE


def live_positions(positions: DataFrame) -> DataFrame:
    """Return the current version of every lot."""
    return positions.filter(is_live())


def include_fields(
    df: DataFrame, fields: Collection[str] = RECONCILED_FIELDS
) -> DataFrame:
    """Keep rows whose financial field exactly matches one of ``fields``."""
    return df.filter(col("financial_field").isin(*fields))


def exclude_fields(
    df: DataFrame, fields: Collection[str] = EXCLUDED_FIELDS
) -> DataFrame:
    """Drop rows whose financial field is in ``fields`` or is null."""
    return df.filter(~col("financial_field").isin(*fields))


def filter_classified(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null financial field, including empty strings."""
    return df.filter(col("financial_field").isNotNull())


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down."""
    for column in columns:
        df = df.filter(col(column).isNotNull())
    return df


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row. The limit also applies map-side, so large groups don't skew."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
