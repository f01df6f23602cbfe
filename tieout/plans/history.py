"""Reconciliations across all periods, with variants for audit and operations."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, lag, lead, lit, rank

from tieout.fields import MEASURES, SUMMARY_MEASURES
from tieout.functions.amounts import cents_total, magnitude
from tieout.operators.filters import LIVE, include_fields, live_positions, loaded_before
from tieout.operators.joins import (
    filter_known_portfolios,
    distinct_portfolios,
    with_portfolios,
)
from tieout.operators.layout import union_by_name
from tieout.operators.periods import cross_join_periods
from tieout.operators.runs import (
    RUN_KEY,
    all_runs,
    in_periods_with_run,
    has_run_key,
    latest_run_per_period,
    latest_runs,
)
from tieout.operators.scaling import broadcast_if_small, task_count
from tieout.operators.totals import currency_totals, measure_totals
from tieout.plans.comparisons import (
    PORTFOLIO_PERIOD,
    SUMMARY_SCHEMA,
    compare_fields,
    compare_portfolios,
    gross_holdings,
    holdings_by_currency,
    holdings_by_portfolio,
    ledger_by_field,
    ledger_by_product,
    product_field_totals,
)
from tieout.schemas import DATE, LONG, TOTAL, build_schema
from tieout.sources.books import Books
from tieout.sources.workspace import materialize

HISTORY_SCHEMA = build_schema(build_schema(period=DATE, run_id=LONG), SUMMARY_SCHEMA)


def portfolio_reconciliation_history(books: Books) -> DataFrame:
    """Return the summary of all portfolios for the latest run of every period."""
    ledger = ledger_by_product(
        latest_run_per_period(books.ledger), books.accounts, RUN_KEY
    )
    holdings = filter_known_portfolios(
        holdings_by_currency(books.positions), books.portfolios
    )
    return compare_portfolios(ledger, holdings, books.portfolios, RUN_KEY)


def field_reconciliation_history(
    books: Books, runs: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """Return the field comparison for every known portfolio and every period with a run.

    If omitted, ``runs`` and ``tasks`` (the partition count) are derived by scanning the inputs.
    """
    holdings = _portfolio_periods(books, runs).join(
        holdings_by_portfolio(books.positions), list(PORTFOLIO_PERIOD), "left"
    )
    tasks = tasks or task_count(books.ledger, books.positions)
    return compare_fields(
        latest_ledger_by_field(books, tasks, runs), holdings, tasks=tasks
    )


def booked_field_history(books: Books) -> DataFrame:
    """Return the field history without all-zero rows for portfolios with no holdings in a period.

    Analyses that ignore empty rows use this to avoid generating them.
    """
    holdings = in_periods_with_run(holdings_by_portfolio(books.positions), books.ledger)
    known_holdings = filter_known_portfolios(holdings, books.portfolios)
    tasks = task_count(books.ledger, books.positions)
    return compare_fields(
        latest_ledger_by_field(books, tasks), known_holdings, tasks=tasks
    )


def latest_ledger_by_field(
    books: Books, tasks: int | None = None, runs: DataFrame | None = None
) -> DataFrame:
    """Return unrounded latest-run ledger totals per period, portfolio and field."""
    lines = latest_run_per_period(books.ledger, runs)
    tasks = tasks or task_count(books.ledger)
    return ledger_by_field(lines, books.accounts, books.portfolios, tasks=tasks)


def reconciliation_as_of(books: Books, as_of: datetime) -> DataFrame:
    """Return the summary history using only ledger and position rows loaded before ``as_of``.

    Current live flags reflect later loads, so each lot's latest rows at that time are used
    instead. Accounts and portfolios are not versioned, so their current state is used.
    """
    lot_keys = ["lot_id", "position_date"]
    # Sum duplicates first. Spark prunes each lot's older versions before the window shuffle.
    versions = measure_totals(
        loaded_before(books.positions, as_of),
        SUMMARY_MEASURES,
        [*lot_keys, "loaded_at", "portfolio_number", "currency"],
    )
    version_window = Window.partitionBy(lot_keys).orderBy(desc("loaded_at"))
    latest_versions = (
        versions.withColumn("age", rank().over(version_window))
        .filter(col("age") == 1)
        .withColumn("most_recent_ind", lit(LIVE))
    )
    return portfolio_reconciliation_history(
        books.replace(
            ledger=loaded_before(books.ledger, as_of), positions=latest_versions
        )
    )


def reconciliation_by_run(books: Books) -> DataFrame:
    """Summarize breaks per run, reconciling each run as if it were the only one in its period."""
    runs = materialize(all_runs(books.ledger))
    lines = books.ledger.filter(has_run_key())
    tasks = task_count(books.ledger, books.positions)
    ledger = ledger_by_field(lines, books.accounts, books.portfolios, RUN_KEY, tasks)
    holdings = filter_known_portfolios(
        holdings_by_portfolio(books.positions), books.portfolios
    )
    holdings_per_run = holdings.join(broadcast_if_small(runs), "period")
    comparison = compare_fields(
        ledger, holdings_per_run, [*RUN_KEY, "portfolio_number"], tasks
    )
    breaks = comparison.filter(col("difference") != 0).select(
        *RUN_KEY, "portfolio_number", "difference"
    )

    run_window = Window.partitionBy("period").orderBy("run_id")
    return (
        union_by_name([breaks, runs])
        .groupBy(*RUN_KEY)
        .agg(
            count("difference").alias("break_count"),
            count_distinct("portfolio_number").alias("broken_portfolios"),
            cents_total(F.abs("difference")).alias("gross_difference"),
        )
        .withColumns(
            {
                "break_change": col("break_count")
                - lag("break_count").over(run_window),
                "is_latest": lead("run_id").over(run_window).isNull(),
            }
        )
    )


def summary_field_bridge(books: Books) -> DataFrame:
    """Decompose the variance between a portfolio's field comparison and summary into four effects.

    The summary uses IFRS book value (``basis_effect``), counts accruals and unrealized gains twice
    in the ledger but once in the holdings (``double_count_effect``), and takes absolute values per
    product (``product_effect``) and per currency (``currency_effect``). No rounding is applied.
    """
    subtotals = product_field_totals(
        latest_run_per_period(books.ledger), include_fields(books.accounts)
    )
    keys = list(PORTFOLIO_PERIOD)
    ledger = (
        with_portfolios(subtotals, books.portfolios)
        .groupBy(*keys, "financial_field")
        .agg(F.sum("balance").alias("net"), F.sum(F.abs("balance")).alias("gross"))
        .groupBy(keys)
        .agg(F.sum(F.abs("net")).alias("by_field"), F.sum("gross").alias("by_product"))
    )
    currency_subtotals = currency_totals(
        live_positions(books.positions), MEASURES
    ).withColumns({"period": col("position_date"), "by_currency": gross_holdings()})
    holdings = measure_totals(currency_subtotals, ["by_currency", *MEASURES], keys)
    totals = (
        _portfolio_periods(books)
        .join(ledger, keys, "left")
        .join(holdings, keys, "left")
    )

    (
        by_field,
        by_product,
        by_currency,
        book_value,
        ifrs_book_value,
        accrued,
        unrealized,
    ) = (
        magnitude(name).cast(TOTAL)
        for name in ("by_field", "by_product", "by_currency", *MEASURES)
    )
    double_counted = accrued + unrealized
    return totals.select(
        *PORTFOLIO_PERIOD,
        (by_field - book_value - 2 * double_counted).alias("field_difference"),
        (book_value - ifrs_book_value).alias("basis_effect"),
        double_counted.alias("double_count_effect"),
        (by_product - by_field).alias("product_effect"),
        (ifrs_book_value + double_counted - by_currency).alias("currency_effect"),
        (by_product - by_currency).alias("summary_difference"),
    )


def _portfolio_periods(books: Books, runs: DataFrame | None = None) -> DataFrame:
    periods = latest_runs(books.ledger if runs is None else runs)
    return cross_join_periods(distinct_portfolios(books.portfolios), periods)
