"""Request jobs: validate, route and process request logs in batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.defaults import TODAY
from tieout.plans import answers, requests
from tieout.sources.books import LEDGER_TABLES, Books
from tieout.sources.workspace import generate_workspace_path
from tieout.workflows.request_desk import serve_requests

CHECKED_DATE_COLUMNS = ("request_id", "date_text", "period", "status", "reason")


def validate_dates(spark: SparkSession, data: str) -> DataFrame:
    """Strictly validate each account request's date without correcting invalid values."""
    requests_df = Books.open(spark, data).table("account_requests")
    return requests.validate_dates(requests_df).select(*CHECKED_DATE_COLUMNS)


def normalize_periods(
    spark: SparkSession, data: str, today: date | None = TODAY
) -> DataFrame:
    """Normalize each drill-down request's date string to an accounting period."""
    requests_df = Books.open(spark, data).table("requests")
    return requests.normalize_periods(requests_df, today=today).select(
        *CHECKED_DATE_COLUMNS
    )


def resolve_runs(
    spark: SparkSession, data: str, today: date | None = TODAY
) -> DataFrame:
    """Look up the latest ledger run for each drill-down request's period."""
    books = Books.open(spark, data)
    resolved_df = requests.resolve_runs(books.table("requests"), books.ledger, today)
    return resolved_df.select("request_id", "period", "run_id", "status", "reason")


def rejected_requests(
    spark: SparkSession, data: str, today: date | None = TODAY
) -> DataFrame:
    """Return rejected requests from both request logs, with their rejection reasons."""
    books = Books.open(spark, data).preload("requests", "account_requests", "ledger")
    return requests.get_rejected_requests(
        requests=requests.resolve_runs(books.table("requests"), books.ledger, today),
        account_requests=requests.validate_dates(books.table("account_requests")),
    )


def route_requests(spark: SparkSession, data: str) -> DataFrame:
    """Route each drill-down request to the appropriate report level."""
    routed_df = requests.route_requests(Books.open(spark, data).table("requests"))
    return routed_df.select(
        "request_id", "drill_level", "portfolio_number", "financial_field"
    )


def serve_drill_requests(
    spark: SparkSession,
    data: str,
    store_dir: str | None = None,
    today: date | None = TODAY,
) -> DataFrame:
    """Process pending drill-down requests, store the responses and return each outcome."""
    books = Books.open(spark, data).preload()
    store_dir = store_dir or generate_workspace_path(spark, "answers")
    return serve_requests(books, books.table("requests"), store_dir, today)


def answer_detail_requests(
    spark: SparkSession, data: str, today: date | None = TODAY
) -> DataFrame:
    """Return results for all line-level requests, deduplicated by request parameters."""
    books = Books.open(spark, data).preload("requests", *LEDGER_TABLES)
    return answers.answer_detail_requests(books, books.table("requests"), today)


def answer_field_requests(
    spark: SparkSession, data: str, today: date | None = TODAY
) -> DataFrame:
    """Return the portfolio's field comparison for each field-level request."""
    books = Books.open(spark, data).preload()
    return answers.answer_field_requests(books, books.table("requests"), today)


def answer_balance_requests(
    spark: SparkSession, data: str, today: date | None = TODAY
) -> DataFrame:
    """Return the signed latest-run balance for each request that specifies a portfolio."""
    books = Books.open(spark, data).preload("requests", "ledger", "portfolios")
    return answers.answer_balance_requests(books, books.table("requests"), today)


def answer_account_lookups(spark: SparkSession, data: str) -> DataFrame:
    """Return results for all account requests, deduplicated by account and date."""
    books = Books.open(spark, data).preload("account_requests", "ledger", "accounts")
    return answers.answer_account_lookups(books, books.table("account_requests"))


def stale_answers(
    spark: SparkSession, data: str, today: date | None = TODAY
) -> DataFrame:
    """Find requests made before their period's latest run was fully loaded."""
    books = Books.open(spark, data)
    return answers.stale_answers(books.ledger, books.table("requests"), today)
