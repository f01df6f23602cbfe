"""Ledger-only analyses of the latest runs: monthly movements, a pivot by field and outliers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    inline,
    nullifzero,
    size,
    sort_array,
    struct,
    transform,
    year,
)

from tieout.functions.amounts import exact_total, fill_missing
from tieout.operators.filters import filter_not_null
from tieout.operators.joins import with_portfolios
from tieout.operators.periods import filter_month_ends, opening_and_closing
from tieout.operators.runs import latest_run_per_period, latest_runs
from tieout.operators.totals import net_totals
from tieout.plans.comparisons import PORTFOLIO_PERIOD, product_field_totals
from tieout.schemas import TOTAL
from tieout.sources.books import Books

ACCOUNT_PRODUCT = ("account_number", "major_product")

# Maps each field matrix column to the financial field it aggregates.
MATRIX_COLUMNS = {
    "book_value": "Book Value",
    "accrued_income": "Accrued Interest - Income",
    "accrued_asset": "Accrued Interest - Asset",
    "unrealized_income": "Unrealized Gain/Loss - Income",
    "unrealized_asset": "Unrealized Gain/Loss - Asset",
    "interest_income": "Interest Income",
    "realized_gain_loss": "Realized Gain/Loss",
    "cash": "Cash",
}


def monthly_movements(ledger: DataFrame) -> DataFrame:
    """Compute the change in ending balance per account and product between month-end closes.

    Year-to-date balances may reset in January; those rows are flagged but not adjusted.
    """
    lines = filter_month_ends(latest_run_per_period(ledger), latest_runs(ledger))
    balances = opening_and_closing(lines, "period", ACCOUNT_PRODUCT, "balance")
    opening = fill_missing("opening").cast(TOTAL)
    closing = fill_missing("closing").cast(TOTAL)
    return filter_not_null(balances, "previous_period").select(
        "period",
        "previous_period",
        *ACCOUNT_PRODUCT,
        opening.alias("opening_balance"),
        closing.alias("closing_balance"),
        (closing - opening).alias("movement"),
        (year("period") != year("previous_period")).alias("crosses_year"),
    )


def portfolio_field_matrix(books: Books) -> DataFrame:
    """Pivot balances by field per period and portfolio, and net the fields that should offset."""
    subtotals = product_field_totals(
        latest_run_per_period(books.ledger), books.accounts
    )
    field = col("financial_field")
    filters = {name: field == value for name, value in MATRIX_COLUMNS.items()}
    filters["other_fields"] = field.isNull() | ~field.isin(*MATRIX_COLUMNS.values())
    return (
        with_portfolios(
            subtotals, filter_not_null(books.portfolios, "portfolio_number")
        )
        .groupBy(*PORTFOLIO_PERIOD)
        .agg(
            *[
                exact_total("balance", where=cond).alias(name)
                for name, cond in filters.items()
            ]
        )
        .withColumns(
            {
                "accrued_net": col("accrued_income") + col("accrued_asset"),
                "unrealized_net": col("unrealized_income") + col("unrealized_asset"),
            }
        )
    )


def find_balance_outliers(
    ledger: DataFrame, min_periods: int = 6, threshold: int = 10
) -> DataFrame:
    """Find balances more than ``threshold`` median absolute deviations from their series median.

    Each account and product forms a series with one total per period, so the number of periods
    bounds its collected array. The check uses exact decimals; only reported statistics are doubles.
    """
    lines = filter_not_null(latest_run_per_period(ledger), *ACCOUNT_PRODUCT, "balance")
    balances = col("history.balance")
    median = col("median")
    mad = col("spread")
    observations = (
        net_totals(lines, ["period", *ACCOUNT_PRODUCT])
        .repartition(*ACCOUNT_PRODUCT)
        .groupBy(*ACCOUNT_PRODUCT)
        .agg(collect_list(struct("period", "balance")).alias("history"))
        .filter(size("history") >= min_periods)
        .withColumn("median", _median(balances))
        .withColumn(
            "spread", _median(transform(balances, lambda value: F.abs(value - median)))
        )
        .select(*ACCOUNT_PRODUCT, median, mad, inline("history"))
    )
    deviation = col("balance") - median
    return observations.filter(F.abs(deviation) > threshold * nullifzero(mad)).select(
        "period",
        *ACCOUNT_PRODUCT,
        col("balance").cast(TOTAL).alias("total_balance"),
        median.cast("double").alias("median_balance"),
        (deviation.cast("double") / mad.cast("double")).alias("score"),
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    count = size(values)
    lower = get(sorted_values, ((count - 1) / 2).cast("int"))
    upper = get(sorted_values, (count / 2).cast("int"))
    return (lower + upper) * Decimal("0.5")
