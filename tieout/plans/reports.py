"""Single-period reports, built as lazy plans from an already validated date.

:mod:`tieout.plans.calls` provides the same reports for raw date strings. Reports that use the
latest run resolve it within the plan, unless ``run_id`` is given.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.fields import COMPARED_MEASURES
from tieout.operators.filters import (
    filter_classified,
    for_keys,
    for_period,
    for_today,
    live_positions,
)
from tieout.operators.joins import (
    enrich_ledger,
    filter_known_portfolios,
    with_accounts,
    with_portfolios,
)
from tieout.operators.layout import order_by_portfolio, select_report_columns
from tieout.operators.runs import latest_run, latest_run_per_period
from tieout.operators.scaling import broadcast_if_small
from tieout.operators.totals import measure_totals, net_totals
from tieout.plans.comparisons import (
    compare_fields,
    compare_portfolios,
    holdings_by_currency,
    ledger_by_field,
    ledger_by_product,
)
from tieout.schemas import AMOUNT, TEXT, TOTAL, build_schema
from tieout.sources.books import Books

DETAIL_SCHEMA = build_schema(
    account_number=TEXT, account_description=TEXT, value=AMOUNT
)


def portfolio_reconciliation(
    books: Books, period: date, run_id: int | None = None
) -> DataFrame:
    """Compare gross ledger and holdings totals for every portfolio, sorted by portfolio."""
    ledger = ledger_by_product(latest_run(books.ledger, period, run_id), books.accounts)
    holdings = holdings_by_currency(
        for_period(books.positions, "position_date", period)
    )
    mapped_holdings = filter_known_portfolios(holdings, books.portfolios)
    return order_by_portfolio(
        compare_portfolios(ledger, mapped_holdings, books.portfolios)
    )


def field_reconciliation(
    books: Books, portfolio: str | None, period: date, run_id: int | None = None
) -> DataFrame:
    """Compare ledger and holdings totals per financial field for one portfolio.

    The five reconciled fields are always included, with zeros for an unmapped portfolio.
    A period without a run returns no rows.
    """
    mappings = _get_portfolio_mappings(books, portfolio)
    lines = latest_run(books.ledger, period, run_id)
    ledger = ledger_by_field(lines, books.accounts, mappings, keys=())

    lots = for_period(live_positions(books.positions), "position_date", period)
    is_mapped = for_keys(books.portfolios, portfolio_number=portfolio).exists()
    portfolio_lots = for_keys(lots, portfolio_number=portfolio).filter(is_mapped)
    comparison = compare_fields(
        ledger, measure_totals(portfolio_lots, COMPARED_MEASURES), keys=()
    )
    if run_id is None:
        run_lines = for_period(books.ledger, "period", period).filter(
            col("run_id").isNotNull()
        )
        return comparison.filter(run_lines.exists())
    return comparison


def account_detail(
    books: Books,
    portfolio: str | None,
    period: date,
    field: str | None,
    run_id: int | None = None,
) -> DataFrame:
    """Return the latest-run ledger lines that make up one portfolio's total for one field."""
    mappings = _get_portfolio_mappings(books, portfolio)
    lines = with_portfolios(latest_run(books.ledger, period, run_id), mappings)
    return _select_detail_columns(
        with_accounts(lines, for_keys(books.accounts, financial_field=field))
    )


def account_lookup(books: Books, account: str | None, period: date) -> DataFrame:
    """Return every ledger line for one account and period, across all runs and products."""
    lines = for_keys(for_period(books.ledger, "period", period), account_number=account)
    return _select_detail_columns(with_accounts(lines, books.accounts))


def portfolio_balance(
    books: Books, portfolio: str | None, period: date, run_id: int | None = None
) -> DataFrame:
    """Return one portfolio's signed balance in the latest run, including unknown accounts."""
    mappings = _get_portfolio_mappings(books, portfolio)
    return _sum_signed_balances(
        latest_run(books.ledger, period, run_id), mappings, "total_balance"
    )


def portfolio_totals(books: Books, period: date) -> DataFrame:
    """Sum each portfolio's signed balances over all runs of the period, even superseded ones."""
    lines = for_period(books.ledger, "period", period)
    return _sum_signed_balances(lines, books.portfolios, "total_value")


def latest_account_balances(books: Books) -> DataFrame:
    """Return each period's latest-run lines for accounts that have a financial field."""
    lines = with_accounts(
        latest_run_per_period(books.ledger), filter_classified(books.accounts)
    )
    return _select_detail_columns(lines, "period", "run_id")


def current_client_balances(books: Books, today: date | None = None) -> DataFrame:
    """Return today's lines from all runs, enriched with account and portfolio details.

    ``today`` defaults to the current date.
    """
    lines = for_today(books.ledger, "period", today)
    enriched = enrich_ledger(lines, books.accounts, books.portfolios)
    return _select_detail_columns(enriched, "portfolio_number", "portfolio_description")


def current_portfolio_reconciliation(
    books: Books, today: date | None = None
) -> DataFrame:
    """Return the portfolio summary for ``today``, which defaults to the current date.

    Unlike :func:`portfolio_reconciliation`, this sums all runs and includes holdings whose
    portfolio number is padded differently than in the mapping table.
    """
    ledger = ledger_by_product(for_today(books.ledger, "period", today), books.accounts)
    holdings = holdings_by_currency(for_today(books.positions, "position_date", today))
    return order_by_portfolio(compare_portfolios(ledger, holdings, books.portfolios))


def _get_portfolio_mappings(books: Books, portfolio: str | None) -> DataFrame:
    """Return one portfolio's mappings, marked for broadcast if small enough.

    The size is measured because Spark cannot estimate the filter's selectivity on a large table.
    """
    return broadcast_if_small(for_keys(books.portfolios, portfolio_number=portfolio))


def _select_detail_columns(lines: DataFrame, *extra_cols: str) -> DataFrame:
    return select_report_columns(
        lines, *DETAIL_SCHEMA.names, *extra_cols, value="balance"
    )


def _sum_signed_balances(
    lines: DataFrame, mappings: DataFrame, label: str
) -> DataFrame:
    keys = ["portfolio_number", "portfolio_description"]
    product_totals = with_portfolios(
        net_totals(lines, ["period", "major_product"]), mappings
    )
    return net_totals(product_totals, keys).select(
        *keys, col("balance").cast(TOTAL).alias(label)
    )
