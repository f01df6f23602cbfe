"""Holdings jobs: totals, movements and the impact of pending corrections."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import corrections, holdings
from tieout.sources.books import Books


def currency_measure_totals(spark: SparkSession, data: str) -> DataFrame:
    """Sum live holdings by date, portfolio, currency and measure."""
    return holdings.currency_measure_totals(Books.open(spark, data).positions)


def unreconciled_positions(spark: SparkSession, data: str) -> DataFrame:
    """List live holdings excluded from the summary, with the exclusion reason."""
    return holdings.unreconciled_positions(Books.open(spark, data).preload())


def live_flag_audit(spark: SparkSession, data: str) -> DataFrame:
    """Find lots whose live flag is missing, duplicated or set on a superseded version."""
    return holdings.live_flag_audit(Books.open(spark, data).positions)


def holdings_after_close(spark: SparkSession, data: str) -> DataFrame:
    """Find live holdings that were loaded after their period's latest ledger run began."""
    books = Books.open(spark, data)
    return holdings.holdings_after_close(books.positions, books.ledger)


def lot_rollforward(spark: SparkSession, data: str) -> DataFrame:
    """Attribute each portfolio's change in book value to added, removed and revalued lots."""
    return holdings.lot_rollforward(Books.open(spark, data).positions)


def distinct_lot_estimates(spark: SparkSession, data: str) -> DataFrame:
    """Compute approximate distinct counts of lots and portfolios per month, quarter and year."""
    return holdings.distinct_lot_estimates(Books.open(spark, data).positions)


def correction_impact(spark: SparkSession, data: str) -> DataFrame:
    """Preview which breaks the pending lot corrections would clear, open or change."""
    books = Books.open(spark, data).preload()
    return corrections.correction_impact(books, books.table("position_corrections"))
