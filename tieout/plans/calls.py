"""Entry points that accept raw user input and return validation failures instead of raising.

An invalid call returns a single ``(status, reason)`` row. Because this determines the output
schema, the date and its run are validated eagerly; the report itself is evaluated lazily.

``today`` defaults to the current date. With ``require_run=False``, a period with no run yet returns
an empty DataFrame with the report's schema, which suits jobs that may run before the load.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.runs import max_run
from tieout.plans import reports
from tieout.plans.requests import (
    FAILED,
    NO_RUN_REASON,
    normalize_periods,
    validate_dates,
)
from tieout.sources.books import Books


@dataclass(frozen=True)
class CallValidationResult:
    """The resolved period and run for a call, or the ``reason`` it failed validation."""

    period: date | None
    run_id: int | None = None
    reason: str | None = None


def validate_call(
    books: Books,
    date_text: str | None,
    today: date | None = None,
    require_run: bool = True,
) -> CallValidationResult:
    """Normalize ``date_text`` to a period and look up its latest run, scanning only that period."""
    request = normalize_periods(
        _create_request_df(books.spark, date_text), today=today
    ).first()
    if request.reason:
        return CallValidationResult(None, reason=request.reason)
    run_id = max_run(books.ledger, request.period).first().run_id
    if run_id is None and require_run:
        return CallValidationResult(
            request.period, reason=NO_RUN_REASON % request.period.isoformat()
        )
    return CallValidationResult(request.period, run_id)


def failure_row(spark: SparkSession, reason: str) -> DataFrame:
    """Build the single-row ``(status, reason)`` result for a failed call."""
    return spark.sql("VALUES (?, ?) AS failure(status, reason)", [FAILED, reason])


def drill_down(
    books: Books,
    portfolio: str | None,
    date_text: str | None,
    field: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Dispatch to a report based on the arguments provided; an empty string counts as provided.

    Without a portfolio, return the summary of all portfolios and ignore the field. With only a
    portfolio, return its field comparison. With both, return the underlying ledger lines.
    """
    if portfolio is None:
        return portfolio_reconciliation(books, date_text, today)
    if field is None:
        return field_reconciliation(books, portfolio, date_text, today)
    return account_detail(books, portfolio, date_text, field, today)


def portfolio_reconciliation(
    books: Books,
    date_text: str | None,
    today: date | None = None,
    require_run: bool = True,
) -> DataFrame:
    """Return the summary of all portfolios for the period resolved from ``date_text``."""
    validation = validate_call(books, date_text, today, require_run)
    if validation.reason:
        return failure_row(books.spark, validation.reason)
    return reports.portfolio_reconciliation(books, validation.period, validation.run_id)


def field_reconciliation(
    books: Books,
    portfolio: str | None,
    date_text: str | None,
    today: date | None = None,
    require_run: bool = True,
) -> DataFrame:
    """Return a portfolio's field comparison for the period resolved from ``date_text``."""
    validation = validate_call(books, date_text, today, require_run)
    if validation.reason:
        return failure_row(books.spark, validation.reason)
    return reports.field_reconciliation(
        books, portfolio, validation.period, validation.run_id
    )


def account_detail(
    books: Books,
    portfolio: str | None,
    date_text: str | None,
    field: str | None,
    today: date | None = None,
    require_run: bool = True,
) -> DataFrame:
    """Return the lines for a portfolio and field in the period resolved from ``date_text``."""
    validation = validate_call(books, date_text, today, require_run)
    if validation.reason:
        return failure_row(books.spark, validation.reason)
    return reports.account_detail(
        books, portfolio, validation.period, field, validation.run_id
    )


def portfolio_balance(
    books: Books,
    portfolio: str | None,
    date_text: str | None,
    today: date | None = None,
    require_run: bool = True,
) -> DataFrame:
    """Return a portfolio's signed balance for the period resolved from ``date_text``."""
    validation = validate_call(books, date_text, today, require_run)
    if validation.reason:
        return failure_row(books.spark, validation.reason)
    return reports.portfolio_balance(
        books, portfolio, validation.period, validation.run_id
    )


def account_lookup(
    books: Books, account: str | None, date_text: str | None
) -> DataFrame:
    """Return an account's ledger lines for the exact date given. Future dates are allowed."""
    request = validate_dates(_create_request_df(books.spark, date_text)).first()
    if request.reason:
        return failure_row(books.spark, request.reason)
    return reports.account_lookup(books, account, request.period)


def portfolio_totals(books: Books, date_text: str | None) -> DataFrame:
    """Return each portfolio's total for the exact date given. Future dates are allowed."""
    request = validate_dates(_create_request_df(books.spark, date_text)).first()
    if request.reason:
        return failure_row(books.spark, request.reason)
    return reports.portfolio_totals(books, request.period)


def _create_request_df(spark: SparkSession, date_text: str | None) -> DataFrame:
    return spark.sql("VALUES (CAST(? AS STRING)) AS request(date_text)", [date_text])
