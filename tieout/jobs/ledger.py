"""Ledger jobs: load history, balance movements, audit sampling and outlier detection."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans import balances, reloads, sampling
from tieout.sources.books import LEDGER_TABLES, Books


def run_inventory(spark: SparkSession, data: str) -> DataFrame:
    """List all ledger runs with their control totals and flag those used for reporting."""
    return reloads.run_inventory(Books.open(spark, data).ledger)


def run_restatements(spark: SparkSession, data: str) -> DataFrame:
    """Diff each ledger reload against the run it replaced."""
    return reloads.run_restatements(Books.open(spark, data).ledger)


def dropped_products(spark: SparkSession, data: str) -> DataFrame:
    """Find products present in an earlier run but missing from the latest run."""
    books = Books.open(spark, data)
    return reloads.dropped_products(books.ledger, books.portfolios)


def reload_overstatement(spark: SparkSession, data: str) -> DataFrame:
    """Compute the difference between portfolio totals across all runs and latest-run balances."""
    books = Books.open(spark, data)
    return reloads.reload_overstatement(books.ledger, books.portfolios)


def monthly_movements(spark: SparkSession, data: str) -> DataFrame:
    """Convert year-to-date balances to period-over-period movements."""
    return balances.monthly_movements(Books.open(spark, data).ledger)


def portfolio_field_matrix(spark: SparkSession, data: str) -> DataFrame:
    """Pivot ledger balances by financial field, with one row per portfolio and period."""
    books = Books.open(spark, data).preload(*LEDGER_TABLES)
    return balances.portfolio_field_matrix(books)


def audit_line_sample(spark: SparkSession, data: str, draws: int = 100) -> DataFrame:
    """Draw a deterministic monetary-unit sample of each period's ledger lines."""
    return sampling.audit_line_sample(Books.open(spark, data).ledger, draws)


def unusual_balances(
    spark: SparkSession, data: str, min_periods: int = 6, threshold: int = 10
) -> DataFrame:
    """Flag account balances that are outliers relative to their own history."""
    return balances.find_balance_outliers(
        Books.open(spark, data).ledger, min_periods, threshold
    )
