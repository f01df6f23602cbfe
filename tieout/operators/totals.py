"""Grouped aggregations. Map-side partial aggregation keeps the shuffle small for skewed keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, xxhash64

from tieout.functions.amounts import exact_total, fill_missing, magnitude


def net_totals(
    rows: DataFrame, keys: Sequence[str], amount: str = "balance"
) -> DataFrame:
    """Sum the signed ``amount`` per key, keeping the column name; null if all values are null."""
    return rows.groupBy(*keys).agg(F.sum(amount).alias(amount))


def gross_totals(
    subtotals: DataFrame, keys: Sequence[str], amount: str = "balance"
) -> DataFrame:
    """Sum absolute subtotals per key, so amounts net within a subtotal but never across them."""
    return subtotals.groupBy(*keys).agg(F.sum(magnitude(amount)).alias(amount))


def measure_totals(
    lots: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Sum each measure per key, treating null as 0. Without keys, always return one row."""
    return lots.groupBy(*keys).agg(
        *[fill_missing(F.sum(name)).alias(name) for name in measures]
    )


def currency_totals(lots: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each measure per date, portfolio and currency, without currency conversion."""
    return measure_totals(
        lots, measures, ["position_date", "portfolio_number", "currency"]
    )


def control_totals(rows: DataFrame, amount: str, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``row_count`` and ``amount_total`` for validating a copy or a query result."""
    return rows.groupBy(*keys).agg(
        count("*").alias("row_count"), exact_total(amount).alias("amount_total")
    )


def with_line_counts(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``line_count``, the number of ledger lines for each account across all runs."""
    counts = ledger.groupBy("account_number").agg(count("*").alias("line_count"))
    return accounts.join(counts, "account_number", "left").fillna({"line_count": 0})


def checksum(rows: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent string checksum of the rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *[isnull(name) for name in rows.columns])
    return concat_ws(":", count("*"), F.sum(row_hash.cast("decimal(20,0)")))


def checksums_by_date(rows: DataFrame, date_column: str) -> dict[date | None, str]:
    """Collect one checksum per date. The number of dates bounds the result size on the driver."""
    return dict(rows.groupBy(date_column).agg(checksum(rows)).collect())


def differing_dates(
    rows: DataFrame, other_rows: DataFrame, date_column: str
) -> set[date | None]:
    """Return the dates whose rows differ between two DataFrames with the same columns."""
    left_checksums = checksums_by_date(rows, date_column)
    right_checksums = checksums_by_date(other_rows.select(rows.columns), date_column)
    return {day for day, _ in left_checksums.items() ^ right_checksums.items()}
