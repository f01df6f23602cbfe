"""Reporting jobs: reconcile the ledger against holdings and drill down into differences."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.defaults import (
    ACCOUNT,
    FIELD,
    FIRST_CUTOFF,
    PERIOD,
    PERIOD_TEXT,
    PORTFOLIO,
    TODAY,
)
from tieout.plans import calls, groups, history, reports
from tieout.sources.books import LEDGER_TABLES, Books


def drill_down(
    spark: SparkSession,
    data: str,
    portfolio: str | None = None,
    date_text: str = PERIOD_TEXT,
    field: str | None = None,
    today: date | None = TODAY,
) -> DataFrame:
    """Return the summary, field comparison, ledger lines or failure result for one request."""
    return calls.drill_down(
        Books.open(spark, data).preload(), portfolio, date_text, field, today
    )


def portfolio_reconciliation(
    spark: SparkSession,
    data: str,
    date_text: str = PERIOD_TEXT,
    today: date | None = TODAY,
    require_run: bool = False,
) -> DataFrame:
    """Compare the gross ledger and holdings totals of every portfolio for one period."""
    books = Books.open(spark, data).preload()
    return calls.portfolio_reconciliation(books, date_text, today, require_run)


def field_reconciliation(
    spark: SparkSession,
    data: str,
    portfolio: str = PORTFOLIO,
    date_text: str = PERIOD_TEXT,
    today: date | None = TODAY,
    require_run: bool = False,
) -> DataFrame:
    """Compare ledger and holdings per financial field for one portfolio and period."""
    books = Books.open(spark, data).preload()
    return calls.field_reconciliation(books, portfolio, date_text, today, require_run)


def account_detail(
    spark: SparkSession,
    data: str,
    portfolio: str = PORTFOLIO,
    date_text: str = PERIOD_TEXT,
    field: str = FIELD,
    today: date | None = TODAY,
    require_run: bool = False,
) -> DataFrame:
    """List the latest-run ledger lines that make up one portfolio's total for one field."""
    books = Books.open(spark, data).preload(*LEDGER_TABLES)
    return calls.account_detail(books, portfolio, date_text, field, today, require_run)


def account_lookup(
    spark: SparkSession, data: str, account: str = ACCOUNT, date_text: str = PERIOD_TEXT
) -> DataFrame:
    """List the ledger lines for one account and period, across all runs and products."""
    return calls.account_lookup(Books.open(spark, data), account, date_text)


def portfolio_balance(
    spark: SparkSession,
    data: str,
    portfolio: str = PORTFOLIO,
    date_text: str = "2024-02-28",
    today: date | None = TODAY,
    require_run: bool = False,
) -> DataFrame:
    """Return one portfolio's signed ledger balance from a period's latest run."""
    books = Books.open(spark, data)
    return calls.portfolio_balance(books, portfolio, date_text, today, require_run)


def portfolio_totals(
    spark: SparkSession, data: str, date_text: str = PERIOD_TEXT
) -> DataFrame:
    """Return each portfolio's signed ledger total for one period, across all runs."""
    return calls.portfolio_totals(Books.open(spark, data), date_text)


def latest_account_balances(spark: SparkSession, data: str) -> DataFrame:
    """List the classified ledger lines from each period's latest run."""
    return reports.latest_account_balances(Books.open(spark, data))


def current_client_balances(
    spark: SparkSession, data: str, today: date | None = PERIOD
) -> DataFrame:
    """List today's ledger lines with their account and portfolio attributes."""
    books = Books.open(spark, data).preload(*LEDGER_TABLES)
    return reports.current_client_balances(books, today)


def current_portfolio_reconciliation(
    spark: SparkSession, data: str, today: date | None = PERIOD
) -> DataFrame:
    """Compare today's gross totals for every portfolio, across all runs."""
    return reports.current_portfolio_reconciliation(
        Books.open(spark, data).preload(), today
    )


def portfolio_reconciliation_history(spark: SparkSession, data: str) -> DataFrame:
    """Compare gross ledger and holdings totals for every portfolio and period."""
    return history.portfolio_reconciliation_history(Books.open(spark, data).preload())


def field_reconciliation_history(spark: SparkSession, data: str) -> DataFrame:
    """Compare ledger and holdings per financial field for every portfolio and period."""
    return history.field_reconciliation_history(Books.open(spark, data).preload())


def reconciliation_as_of(
    spark: SparkSession, data: str, moment: datetime = FIRST_CUTOFF
) -> DataFrame:
    """Reconstruct the summary history as of the given timestamp."""
    return history.reconciliation_as_of(Books.open(spark, data).preload(), moment)


def reconciliation_by_run(spark: SparkSession, data: str) -> DataFrame:
    """Report whether each reload reduced the difference between ledger and holdings."""
    return history.reconciliation_by_run(Books.open(spark, data).preload())


def summary_field_bridge(spark: SparkSession, data: str) -> DataFrame:
    """Explain why a portfolio that reconciles at field level still differs in the summary."""
    return history.summary_field_bridge(Books.open(spark, data).preload())


def reconciliation_groups(spark: SparkSession, data: str) -> DataFrame:
    """Find connected components of portfolios linked by shared products."""
    return groups.reconciliation_groups(Books.open(spark, data).portfolios)


def group_reconciliation(spark: SparkSession, data: str) -> DataFrame:
    """Compare ledger and holdings per group of linked portfolios."""
    return groups.group_reconciliation(Books.open(spark, data).preload())
