"""Ledger totals in wide format, with one column per reconciled field, to reduce shuffle size.

One row holds all five fields for a key, so keys are shuffled once and field names are omitted.
Each ``other_field`` gets its own row, with its amount in the first column. ``booked`` is a bitmask
of the columns with ledger lines, distinguishing a field with no lines from one with all-null amounts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    col,
    expr,
    getbit,
    greatest,
    lit,
    stack,
    when,
    zeroifnull,
)

from tieout.fields import RECONCILED_FIELDS

_BALANCE_COLUMNS = [f"balance_{slot}" for slot in range(len(RECONCILED_FIELDS))]


def with_field_slots(accounts: DataFrame) -> DataFrame:
    """Add each account's ``slot`` (0-based balance column index), ``is_other`` and ``other_field``."""
    field = col("financial_field")
    field_pos = zeroifnull(array_position(lit(list(RECONCILED_FIELDS)), field)).cast(
        "int"
    )
    return accounts.withColumns(
        {
            "slot": greatest(field_pos - 1, lit(0)),
            "is_other": field_pos == 0,
            "other_field": when(field_pos == 0, field),
        }
    )


def pivot_fields(lines: DataFrame) -> DataFrame:
    """Pivot each line's ``balance`` into the column for its account's ``slot``."""
    slot, balance = col("slot"), col("balance")
    balances = {
        name: when(slot == i, balance) for i, name in enumerate(_BALANCE_COLUMNS)
    }
    return lines.withColumns({"booked": expr("shiftleft(1, slot)"), **balances})


def net_column_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each field's signed amounts per key. The total is null if all amounts are null."""
    totals = [F.sum(name).alias(name) for name in _BALANCE_COLUMNS]
    booked_mask = bit_or("booked").alias("booked")
    return df.groupBy(*keys, "is_other", "other_field").agg(booked_mask, *totals)


def unpivot_fields(totals: DataFrame) -> DataFrame:
    """Unpivot to one ``(financial_field, balance)`` row per field that has ledger lines."""
    stack_args = []
    for slot, (field, balance_col) in enumerate(
        zip(RECONCILED_FIELDS, _BALANCE_COLUMNS)
    ):
        field_name = when(col("is_other"), col("other_field")).otherwise(field)
        stack_args += [getbit("booked", lit(slot)) == 1, field_name, col(balance_col)]
    stacked = stack(lit(len(_BALANCE_COLUMNS)), *stack_args).alias(
        "_booked", "financial_field", "balance"
    )
    id_cols = totals.drop(
        "is_other", "other_field", "booked", *_BALANCE_COLUMNS
    ).columns
    return totals.select(*id_cols, stacked).filter("_booked").drop("_booked")
