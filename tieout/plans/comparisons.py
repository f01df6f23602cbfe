"""Field and summary comparisons of ledger and holdings, shared by reports, histories and streams.

Each side is pre-aggregated before the two are joined, and ledger lines are summed per product
before joining the portfolio map. Every join therefore sees only a few rows per product or
portfolio, regardless of skew in lines or lots. Fields stay in wide format and are unpivoted only
after the last shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tieout.fields import COMPARED_MEASURES, SUMMARY_MEASURES
from tieout.functions.amounts import (
    fill_missing,
    magnitude,
    magnitude_difference,
    round_money,
)
from tieout.operators.field_columns import (
    unpivot_fields,
    pivot_fields,
    net_column_totals,
    with_field_slots,
)
from tieout.operators.filters import (
    exclude_fields,
    include_fields,
    live_positions,
    filter_not_null,
)
from tieout.operators.joins import (
    match_fields,
    match_portfolios,
    with_accounts,
    with_portfolios,
)
from tieout.operators.layout import measures_to_fields
from tieout.operators.scaling import repartition_by_keys
from tieout.operators.totals import (
    currency_totals,
    gross_totals,
    measure_totals,
    net_totals,
)
from tieout.schemas import CENTS, TEXT, build_schema

PORTFOLIO_PERIOD = ("period", "portfolio_number")

_COMPARISON_SCHEMA = build_schema(
    ledger_total=CENTS, position_total=CENTS, difference=CENTS
)
FIELD_SCHEMA = build_schema(build_schema(financial_field=TEXT), _COMPARISON_SCHEMA)
SUMMARY_SCHEMA = build_schema(
    build_schema(
        portfolio_number=TEXT,
        portfolio_description=TEXT,
        major_product=TEXT,
        currency=TEXT,
    ),
    _COMPARISON_SCHEMA,
)


def product_subtotals(
    lines: DataFrame, accounts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return signed totals per key and product, with fields pivoted into columns."""
    enriched_lines = with_accounts(lines, with_field_slots(accounts))
    return net_column_totals(pivot_fields(enriched_lines), [*keys, "major_product"])


def product_field_totals(
    lines: DataFrame, accounts: DataFrame, keys: Sequence[str] = ("period",)
) -> DataFrame:
    """Return the signed ``balance`` per key, product and financial field."""
    return unpivot_fields(product_subtotals(lines, accounts, keys))


def ledger_by_field(
    lines: DataFrame,
    accounts: DataFrame,
    portfolios: DataFrame,
    keys: Sequence[str] = ("period",),
    tasks: int | None = None,
) -> DataFrame:
    """Sum the ledger ``balance`` per key, portfolio and field for the field comparison."""
    subtotals = product_subtotals(lines, exclude_fields(accounts), keys)
    return portfolio_field_totals(subtotals, portfolios, keys, tasks)


def portfolio_field_totals(
    subtotals: DataFrame,
    portfolios: DataFrame,
    keys: Sequence[str],
    tasks: int | None = None,
) -> DataFrame:
    """Roll up :func:`product_subtotals` to a ``balance`` per key, portfolio and field."""
    portfolio_keys = [*keys, "portfolio_number"]
    mapped = with_portfolios(subtotals, filter_not_null(portfolios, "portfolio_number"))
    unpivoted = unpivot_fields(repartition_by_keys(mapped, portfolio_keys, tasks))
    return net_totals(unpivoted, [*portfolio_keys, "financial_field"])


def holdings_by_portfolio(positions: DataFrame) -> DataFrame:
    """Sum live position measures per period and portfolio for the field comparison."""
    lots = live_positions(positions).withColumnRenamed("position_date", "period")
    return measure_totals(lots, COMPARED_MEASURES, PORTFOLIO_PERIOD)


def compare_fields(
    ledger: DataFrame,
    holdings: DataFrame,
    keys: Sequence[str] = PORTFOLIO_PERIOD,
    tasks: int | None = None,
) -> DataFrame:
    """Compare signed totals field by field, keeping fields found on one side only.

    Each spelling of a ledger field gets its own row and is compared with the full holdings total.
    ``tasks`` is the partition count used for the ledger side.
    """
    matched = match_fields(
        ledger,
        measures_to_fields(repartition_by_keys(holdings, keys, tasks), keys),
        keys,
    )
    return matched.select(*keys, "financial_field", *_comparison_columns())


def ledger_by_product(
    lines: DataFrame, accounts: DataFrame, keys: Sequence[str] = ("period",)
) -> DataFrame:
    """Return the gross ledger ``balance`` of the reconciled fields per product for the summary."""
    subtotals = product_field_totals(lines, include_fields(accounts), keys)
    return gross_totals(subtotals, [*keys, "major_product"])


def holdings_by_currency(positions: DataFrame) -> DataFrame:
    """Sum live position measures per date, portfolio and currency for the summary."""
    return currency_totals(live_positions(positions), SUMMARY_MEASURES)


def gross_holdings() -> Column:
    """Return the summary's holdings total: the sum of the absolute values of its three measures."""
    return reduce(add, map(magnitude, SUMMARY_MEASURES))


def compare_portfolios(
    ledger: DataFrame,
    holdings: DataFrame,
    portfolios: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compare gross totals per portfolio, product and currency, with ``keys`` as leading columns.

    A portfolio's totals repeat across its products and currencies, so they are not additive.
    Holdings without ledger lines are excluded.
    """
    mappings = portfolios.groupBy(
        "portfolio_number", "portfolio_description", "major_product"
    ).agg(count("*").alias("times_listed"))
    ledger_totals = with_portfolios(ledger, mappings).withColumn(
        "balance", col("balance") * col("times_listed")
    )
    position_totals = holdings.select(
        col("position_date").alias("period"),
        "portfolio_number",
        "currency",
        gross_holdings().alias("position_total"),
    )
    return match_portfolios(ledger_totals, position_totals, ["period"]).select(
        *keys,
        "portfolio_number",
        "portfolio_description",
        "major_product",
        fill_missing("currency", "").alias("currency"),
        *_comparison_columns(),
    )


def _comparison_columns() -> list[Column]:
    return [
        round_money("balance").alias("ledger_total"),
        round_money("position_total").alias("position_total"),
        magnitude_difference("balance", "position_total").alias("difference"),
    ]
