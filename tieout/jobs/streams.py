"""Streaming jobs: process available data or run on a trigger interval, then return the output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.defaults import TODAY
from tieout.operators.layout import union_by_name
from tieout.sources.books import Books
from tieout.sources.store import Store
from tieout.sources.workspace import generate_workspace_path
from tieout.streaming import holdings, ledger, reconciliation, requests
from tieout.streaming.sinks import await_all


def stream_enriched_ledger(
    spark: SparkSession,
    data: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich the ledger stream with account and portfolio data, quarantining unmatched lines."""
    books = Books.open(spark, data)
    output_dir = output_dir or generate_workspace_path(spark, "enriched-ledger")
    await_all(
        ledger.start_enriched_ledger(
            books.stream("ledger"),
            books.accounts,
            books.portfolios,
            output_dir,
            interval,
        )
    )
    return Store(spark, output_dir).read(ledger.LABELLED_LINES)


def stream_latest_run_totals(
    spark: SparkSession,
    data: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each product's latest-run balance from the ledger stream."""
    books = Books.open(spark, data)
    store_dir = store_dir or generate_workspace_path(spark, "run-totals")
    await_all(
        ledger.start_latest_run_totals(books.stream("ledger"), store_dir, interval)
    )
    return Store(spark, store_dir).read(ledger.RUN_TOTALS)


def stream_load_waves(
    spark: SparkSession,
    data: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Sessionize ledger loads to track inactivity gaps and late-arriving lines."""
    books = Books.open(spark, data)
    store_dir = store_dir or generate_workspace_path(spark, "load-waves")
    await_all(ledger.start_load_sessions(books.stream("ledger"), store_dir, interval))
    return Store(spark, store_dir).read(ledger.LOAD_SESSIONS)


def stream_corrected_holdings(
    spark: SparkSession,
    data: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update live holdings totals from the stream of lot corrections."""
    books = Books.open(spark, data)
    store_dir = store_dir or generate_workspace_path(spark, "holdings")
    corrections_stream = books.stream("position_corrections")
    await_all(
        holdings.start_corrected_holdings(
            books.positions, corrections_stream, store_dir, interval
        )
    )
    return Store(spark, store_dir).read(holdings.HOLDINGS_TOTALS)


def stream_portfolio_reconciliation(
    spark: SparkSession,
    data: str,
    store_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the summary for all portfolios from the ledger and positions streams."""
    books = Books.open(spark, data)
    store_dir = store_dir or generate_workspace_path(spark, "comparison")
    ledger_stream = books.stream("ledger")
    positions_stream = books.stream("positions")
    await_all(
        reconciliation.start_portfolio_reconciliation(
            ledger_stream,
            positions_stream,
            books.accounts,
            books.portfolios,
            store_dir,
            interval,
        )
    )
    return Store(spark, store_dir).read(reconciliation.COMPARISON)


def stream_request_checks(
    spark: SparkSession,
    data: str,
    output_dir: str | None = None,
    today: date | None = TODAY,
    interval: str | None = None,
) -> DataFrame:
    """Validate and route incoming requests, writing accepted and failed ones to separate tables."""
    books = Books.open(spark, data)
    output_dir = output_dir or generate_workspace_path(spark, "request-checks")
    requests_stream = books.stream("requests")
    await_all(
        requests.start_request_checks(
            requests_stream, books.ledger, output_dir, today, interval
        )
    )
    tables = (requests.ACCEPTED_REQUESTS, requests.FAILED_REQUESTS)
    results_df = union_by_name(map(Store(spark, output_dir).read, tables))
    return results_df.select("request_id", *requests.VALIDATION_SCHEMA.names)


def stream_request_failure_rates(
    spark: SparkSession,
    data: str,
    store_dir: str | None = None,
    today: date | None = TODAY,
    interval: str | None = None,
) -> DataFrame:
    """Compute hourly counts of requests with invalid or corrected dates."""
    books = Books.open(spark, data)
    store_dir = store_dir or generate_workspace_path(spark, "failure-rates")
    await_all(
        requests.start_failure_rates(
            books.stream("requests"), store_dir, today, interval
        )
    )
    return Store(spark, store_dir).read(requests.HOURLY_RATES).drop("day")
