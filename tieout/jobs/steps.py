"""Step jobs: run each report transformation in isolation to trace how a figure is derived."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_diff

from tieout.fields import MEASURES, SUMMARY_MEASURES
from tieout.functions import amounts, dates, keys
from tieout.jobs.defaults import FIELD, PERIOD, PORTFOLIO, TODAY
from tieout.operators import filters, joins, layout, runs, totals
from tieout.plans import comparisons
from tieout.plans.comparisons import PORTFOLIO_PERIOD
from tieout.plans.history import latest_ledger_by_field
from tieout.plans.holdings import HOLDING_GROUP
from tieout.schemas import TOTAL
from tieout.sources.books import Books


def read_ledger(spark: SparkSession, data: str) -> DataFrame:
    """Read the ledger used by the reports."""
    return Books.open(spark, data).ledger


def read_positions(spark: SparkSession, data: str) -> DataFrame:
    """Read the lot history used by the reports."""
    return Books.open(spark, data).positions


def read_accounts(spark: SparkSession, data: str) -> DataFrame:
    """Read the chart of accounts and add the count of matching ledger lines to each row."""
    books = Books.open(spark, data)
    return totals.with_line_counts(books.accounts, books.ledger)


def read_portfolios(spark: SparkSession, data: str) -> DataFrame:
    """Read the portfolio mapping used by the reports."""
    return Books.open(spark, data).portfolios


def for_period(spark: SparkSession, data: str, period: date = PERIOD) -> DataFrame:
    """Filter ledger lines to one period, across all runs."""
    return filters.for_period(read_ledger(spark, data), "period", period)


def for_today(spark: SparkSession, data: str, today: date | None = PERIOD) -> DataFrame:
    """Filter positions to today's date."""
    return filters.for_today(read_positions(spark, data), "position_date", today)


def live_positions(spark: SparkSession, data: str) -> DataFrame:
    """Return the current version of each lot."""
    return filters.live_positions(read_positions(spark, data))


def for_keys(
    spark: SparkSession, data: str, portfolio: str = PORTFOLIO, field: str = FIELD
) -> DataFrame:
    """Filter enriched ledger lines to one portfolio and field, across all periods and runs."""
    enriched_df = enriched_ledger(spark, data)
    return filters.for_keys(
        enriched_df, portfolio_number=portfolio, financial_field=field
    )


def include_fields(spark: SparkSession, data: str) -> DataFrame:
    """Filter ledger lines to the fields included in the summary."""
    return filters.include_fields(with_accounts(spark, data))


def exclude_fields(spark: SparkSession, data: str) -> DataFrame:
    """Filter out ledger lines whose field is excluded from the field comparison."""
    return filters.exclude_fields(with_accounts(spark, data))


def classified_only(spark: SparkSession, data: str) -> DataFrame:
    """Return the ledger lines that have a financial field."""
    return filters.filter_classified(with_accounts(spark, data))


def report_columns(spark: SparkSession, data: str) -> DataFrame:
    """Select the detail report columns for all ledger lines with a known account."""
    ledger_df = with_accounts(spark, data)
    return layout.select_report_columns(
        ledger_df, "account_number", "account_description", value="balance"
    )


def with_accounts(spark: SparkSession, data: str) -> DataFrame:
    """Join ledger lines to accounts to add the description and financial field."""
    books = Books.open(spark, data)
    return joins.with_accounts(books.ledger, books.accounts)


def with_portfolios(spark: SparkSession, data: str) -> DataFrame:
    """Join each ledger line to every portfolio mapped to its product."""
    books = Books.open(spark, data)
    return joins.with_portfolios(books.ledger, books.portfolios)


def enriched_ledger(spark: SparkSession, data: str) -> DataFrame:
    """Enrich ledger lines with account and portfolio attributes."""
    books = Books.open(spark, data)
    return joins.enrich_ledger(books.ledger, books.accounts, books.portfolios)


def known_portfolios_only(spark: SparkSession, data: str) -> DataFrame:
    """Return positions whose portfolio number has an exact match in the portfolio mapping."""
    books = Books.open(spark, data)
    return joins.filter_known_portfolios(books.positions, books.portfolios)


def match_fields(spark: SparkSession, data: str) -> DataFrame:
    """Join unrounded ledger and holdings totals by field, with null for a missing side."""
    books = Books.open(spark, data).preload()
    holdings_df = comparisons.holdings_by_portfolio(books.positions)
    field_totals_df = layout.measures_to_fields(holdings_df, PORTFOLIO_PERIOD)
    return _widen_total_types(
        joins.match_fields(
            latest_ledger_by_field(books), field_totals_df, PORTFOLIO_PERIOD
        )
    )


def match_portfolios(spark: SparkSession, data: str) -> DataFrame:
    """Join mapped portfolios to holdings totals on the trimmed portfolio number."""
    books = Books.open(spark, data)
    holdings_df = comparisons.holdings_by_currency(books.positions)
    return _widen_total_types(
        joins.match_portfolios(joins.distinct_portfolios(books.portfolios), holdings_df)
    )


def latest_run(spark: SparkSession, data: str, period: date = PERIOD) -> DataFrame:
    """Return the ledger lines from one period's latest run."""
    return runs.latest_run(read_ledger(spark, data), period)


def latest_run_per_period(spark: SparkSession, data: str) -> DataFrame:
    """Return the ledger lines from each period's latest run."""
    return runs.latest_run_per_period(read_ledger(spark, data))


def max_run(spark: SparkSession, data: str, period: date = PERIOD) -> DataFrame:
    """Return the run ID that the reports use for a period."""
    return runs.max_run(read_ledger(spark, data), period)


def net_totals(spark: SparkSession, data: str) -> DataFrame:
    """Sum signed balances by run and product."""
    return _widen_total_types(
        totals.net_totals(read_ledger(spark, data), [*runs.RUN_KEY, "major_product"])
    )


def measure_totals(spark: SparkSession, data: str) -> DataFrame:
    """Sum each measure over live lots by position date."""
    return _widen_total_types(
        totals.measure_totals(live_positions(spark, data), MEASURES, ["position_date"])
    )


def currency_totals(spark: SparkSession, data: str) -> DataFrame:
    """Aggregate the three summary measures by date, portfolio and currency."""
    return _widen_total_types(
        totals.currency_totals(live_positions(spark, data), SUMMARY_MEASURES)
    )


def gross_totals(spark: SparkSession, data: str) -> DataFrame:
    """Compute the gross total of the reconciled fields by run and product."""
    books = Books.open(spark, data)
    return _widen_total_types(
        comparisons.ledger_by_product(books.ledger, books.accounts, runs.RUN_KEY)
    )


def measures_to_fields(spark: SparkSession, data: str) -> DataFrame:
    """Map holdings totals to the financial fields they are reconciled against."""
    holdings_df = comparisons.holdings_by_portfolio(read_positions(spark, data))
    return _widen_total_types(layout.measures_to_fields(holdings_df, PORTFOLIO_PERIOD))


def stack_measures(spark: SparkSession, data: str) -> DataFrame:
    """Unpivot the summary's holdings totals to one row per measure."""
    return layout.stack_measures(
        currency_totals(spark, data), HOLDING_GROUP, SUMMARY_MEASURES
    )


def order_by_portfolio(spark: SparkSession, data: str) -> DataFrame:
    """Sort holdings totals in summary report order."""
    return layout.order_by_portfolio(
        currency_totals(spark, data), ("currency", "position_date")
    )


def fill_missing(spark: SparkSession, data: str) -> DataFrame:
    """Fill nulls in each lot's currency and accrued income with the report defaults."""
    return _select_lot_columns(
        read_positions(spark, data),
        currency=amounts.fill_missing("currency", ""),
        accrued_income=amounts.fill_missing("accrued_income"),
    )


def magnitude(spark: SparkSession, data: str) -> DataFrame:
    """Add the absolute balance to each ledger line."""
    return read_ledger(spark, data).withColumn("size", amounts.magnitude("balance"))


def round_money(spark: SparkSession, data: str) -> DataFrame:
    """Add the balance rounded to two decimal places to each ledger line."""
    return read_ledger(spark, data).withColumn(
        "rounded", amounts.round_money("balance")
    )


def magnitude_difference(spark: SparkSession, data: str) -> DataFrame:
    """Compute the difference in magnitude between each lot's book value and IFRS book value."""
    difference = amounts.magnitude_difference("book_value", "ifrs_book_value")
    return _select_lot_columns(read_positions(spark, data), basis_difference=difference)


def fold_case(spark: SparkSession, data: str) -> DataFrame:
    """Add the case-normalized field join key to each ledger line with a known account."""
    return with_accounts(spark, data).withColumn(
        "label", keys.fold_case("financial_field")
    )


def trim_key(spark: SparkSession, data: str) -> DataFrame:
    """Return each lot's trimmed portfolio number, used as the summary's join key."""
    return _select_lot_columns(
        read_positions(spark, data), matched_as=keys.trim_key("portfolio_number")
    )


def reporting_date(
    spark: SparkSession, data: str, today: date | None = TODAY
) -> DataFrame:
    """Compute each position's age in days as of the reporting date."""
    age_days = date_diff(dates.reporting_date(today), "position_date")
    return _select_lot_columns(read_positions(spark, data), days_old=age_days)


def has_date_shape(spark: SparkSession, data: str) -> DataFrame:
    """Check whether each request's date string matches the expected format."""
    return _select_request_columns(
        spark, data, is_shaped=dates.has_date_shape(col("date_text"))
    )


def clamped_date(spark: SparkSession, data: str) -> DataFrame:
    """Parse each request's date, clamping an overflowing day to the last day of the month."""
    return _select_request_columns(
        spark, data, clamped=dates.clamped_date(col("date_text"))
    )


def snap_month_end(spark: SparkSession, data: str) -> DataFrame:
    """Parse each request's date, rounding dates in the last days of a month up to month end."""
    snapped_date = dates.snap_month_end(dates.clamped_date(col("date_text")))
    return _select_request_columns(spark, data, snapped=snapped_date)


def period_text(spark: SparkSession, data: str) -> DataFrame:
    """Add the period, formatted as a request date string, to each ledger line."""
    return read_ledger(spark, data).withColumn(
        "date_text", dates.period_text(col("period"))
    )


def _select_lot_columns(lots: DataFrame, **columns: Column) -> DataFrame:
    return layout.select_report_columns(
        lots, "lot_id", "position_date", "portfolio_number", **columns
    )


def _select_request_columns(
    spark: SparkSession, data: str, **columns: Column
) -> DataFrame:
    requests_df = Books.open(spark, data).table("requests")
    return layout.select_report_columns(
        requests_df, "request_id", "date_text", **columns
    )


def _widen_total_types(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to ``TOTAL`` so precision does not depend on prior aggregations."""
    decimal_cols = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.withColumns({name: col(name).cast(TOTAL) for name in decimal_cols})
