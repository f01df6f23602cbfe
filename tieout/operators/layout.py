"""Report layout helpers for selecting, unpivoting, unioning and sorting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asc_nulls_last, col, inline, lit, struct

from tieout.fields import FIELD_MEASURES


def select_report_columns(
    df: DataFrame, *names: str, **aliases: Column | str
) -> DataFrame:
    """Select ``names`` in order, then any remaining ``aliases``, which rename or add columns."""
    columns = {name: col(name) for name in names}
    for alias, value in aliases.items():
        columns[alias] = col(value) if isinstance(value, str) else value
    return df.select([column.alias(name) for name, column in columns.items()])


def measures_to_fields(
    totals: DataFrame,
    keys: Sequence[str] = (),
    mapping: Mapping[str, str] = FIELD_MEASURES,
) -> DataFrame:
    """Unpivot measures into ``position_total``, with one row per lowercased reconciled field."""
    field_structs = [
        struct(
            lit(field.lower()).alias("financial_field"),
            col(name).alias("position_total"),
        )
        for field, name in mapping.items()
    ]
    # Unlike unpivot(), inline() preserves the partitioning for a downstream join.
    return totals.select(*keys, inline(array(field_structs)))


def stack_measures(
    totals: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Unpivot measure columns into ``(measure, total)`` rows in a single scan."""
    return totals.unpivot(list(keys), list(measures), "measure", "total")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def order_by_portfolio(
    df: DataFrame, then_by: Sequence[str] = ("major_product", "currency")
) -> DataFrame:
    """Sort rows by portfolio number, nulls last."""
    return df.orderBy(asc_nulls_last("portfolio_number"), *then_by)
