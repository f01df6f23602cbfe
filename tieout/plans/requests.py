"""Validate and route request tables. Invalid requests are flagged instead of raising errors.

Validation adds ``period``, ``status`` and ``reason`` and preserves every row. Streams and single
calls use the same functions, so the rules are defined in one place.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    format_string,
    lit,
    substring,
    when,
)

from tieout.functions.dates import (
    clamped_date,
    has_date_shape,
    has_year_zero,
    period_text,
    reporting_date,
    snap_month_end,
    strict_date,
)
from tieout.operators.filters import filter_not_null
from tieout.operators.layout import union_by_name
from tieout.operators.runs import latest_runs

OK = "OK"
FAILED = "FAILED"

# Request failure reasons. Callers match on these exact strings; %s is a date.
EMPTY_DATE_REASON = "Input date is NULL or empty"
INVALID_FORMAT_REASON = "Invalid date format, expected YYYY-MM-DD"
INVALID_DATE_REASON = "Invalid date"
INVALID_MONTH_REASON = "Invalid month value"
INVALID_YEAR_REASON = "Invalid date: year 0 is out of range"
INVALID_DAY_REASON = "Invalid date: day is out of range for month"
FUTURE_DATE_REASON = "Date %s is later than allowed maximum (MAX_DATE)"
NO_RUN_REASON = "No runid found for period %s"

# Drill-down levels, from the portfolio summary to individual ledger lines.
PORTFOLIO_LEVEL = "portfolio"
FIELD_LEVEL = "field"
ACCOUNT_LEVEL = "account"


def validate_dates(requests: DataFrame, column: str = "date_text") -> DataFrame:
    """Require valid YYYY-MM-DD calendar dates, without coercion. Future dates are allowed."""
    date_text = col(column)
    parsed = requests.withColumn("period", strict_date(date_text))
    return _with_status(
        parsed,
        _check_date_format(date_text).when(col("period").isNull(), INVALID_DATE_REASON),
    )


def normalize_periods(
    requests: DataFrame, column: str = "date_text", today: date | None = None
) -> DataFrame:
    """Parse date strings into accounting periods, mapping days 28 to 99 to the month end.

    The period must not be after ``today``, which defaults to the current date. This is checked
    after normalization, so requesting today's date on the 29th of a 30-day month fails.
    """
    date_text, period = col(column), col("period")
    is_future = period > reporting_date(today)
    reason = (
        _check_date_format(date_text)
        .when(~substring(date_text, 6, 2).between("01", "12"), INVALID_MONTH_REASON)
        .when(has_year_zero(date_text), INVALID_YEAR_REASON)
        .when(period.isNull(), INVALID_DAY_REASON)
        .when(is_future, format_string(FUTURE_DATE_REASON, period_text(period)))
    )
    clamped = requests.withColumn("period", clamped_date(date_text))
    adjusted = clamped.withColumn("period", snap_month_end(period))
    return _with_status(adjusted, reason).withColumn("period", when(~is_future, period))


def resolve_runs(
    requests: DataFrame, ledger: DataFrame, today: date | None = None
) -> DataFrame:
    """Normalize each request's period and add its latest ``run_id``; fail it if there is none."""
    normalized = normalize_periods(requests, today=today)
    with_run = normalized.join(broadcast(latest_runs(ledger)), "period", "left")
    no_run_reason = when(
        col("run_id").isNull(), format_string(NO_RUN_REASON, period_text(col("period")))
    )
    return _with_status(with_run, coalesce("reason", no_run_reason))


def get_accepted_requests(
    requests: DataFrame, ledger: DataFrame, today: date | None = None
) -> DataFrame:
    """Return the requests that pass :func:`resolve_runs`, with their ``period`` and ``run_id``."""
    normalized = normalize_periods(requests, today=today).drop("status", "reason")
    return normalized.join(broadcast(latest_runs(ledger)), "period")


def get_rejected_requests(**validated_logs: DataFrame) -> DataFrame:
    """Union the failed rows of validated logs, using each log's keyword as ``source_table``."""
    return union_by_name(
        filter_not_null(df, "reason").select(
            lit(name).alias("source_table"),
            "request_id",
            "date_text",
            "status",
            "reason",
        )
        for name, df in validated_logs.items()
    )


def route_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``drill_level`` and set ``financial_field`` to null where it is unused.

    Only null counts as missing: an empty string is a value, and a missing field gets no default.
    """
    has_portfolio = col("portfolio_number").isNotNull()
    field = col("financial_field")
    level = (
        when(~has_portfolio, PORTFOLIO_LEVEL)
        .when(field.isNull(), FIELD_LEVEL)
        .otherwise(ACCOUNT_LEVEL)
    )
    return requests.withColumns(
        {"drill_level": level, "financial_field": when(has_portfolio, field)}
    )


def _check_date_format(date_text: Column) -> Column:
    is_empty = date_text.isNull() | (date_text == "")
    return when(is_empty, EMPTY_DATE_REASON).when(
        ~has_date_shape(date_text), INVALID_FORMAT_REASON
    )


def _with_status(requests: DataFrame, reason: Column) -> DataFrame:
    status = when(col("reason").isNull(), OK).otherwise(FAILED)
    return requests.withColumn("reason", reason).withColumn("status", status)
