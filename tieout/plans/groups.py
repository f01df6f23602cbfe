"""Connected components of portfolios that share products and must be reconciled as a group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct

from tieout.fields import COMPARED_MEASURES, RECONCILED_FIELDS
from tieout.operators.components import component_roots
from tieout.operators.filters import include_fields, filter_not_null
from tieout.operators.periods import cross_join_periods
from tieout.operators.runs import latest_run_per_period, latest_runs
from tieout.operators.scaling import join_on_hot_key
from tieout.operators.totals import measure_totals, net_totals
from tieout.plans.comparisons import (
    compare_fields,
    holdings_by_portfolio,
    product_field_totals,
)
from tieout.sources.books import Books
from tieout.sources.workspace import materialize

GROUP_PERIOD = ("period", "group_key")


def assign_portfolio_groups(portfolios: DataFrame) -> DataFrame:
    """Return distinct portfolio-product pairs with ``group_key``, the group's minimum portfolio.

    Each portfolio gets an edge to its product's minimum portfolio, which avoids all-pairs edges.
    """
    pairs = filter_not_null(portfolios, "portfolio_number").select(
        "portfolio_number", "major_product"
    )
    min_portfolios = pairs.groupBy("major_product").agg(
        F.min("portfolio_number").alias("first_owner")
    )
    edges = join_on_hot_key(pairs, min_portfolios, "major_product")
    roots = component_roots(edges, "portfolio_number", "first_owner")
    return (
        pairs.distinct()
        .join(roots, col("portfolio_number") == col("node"), "left")
        .select(*pairs.columns, coalesce("root", "portfolio_number").alias("group_key"))
    )


def reconciliation_groups(portfolios: DataFrame) -> DataFrame:
    """Return each portfolio with its group key and the group's portfolio and product counts."""
    group_mapping = materialize(assign_portfolio_groups(portfolios))
    group_sizes = group_mapping.groupBy("group_key").agg(
        count_distinct("portfolio_number").alias("portfolio_count"),
        count_distinct("major_product").alias("product_count"),
    )
    members = group_mapping.select("portfolio_number", "group_key").distinct()
    return join_on_hot_key(members, group_sizes, "group_key")


def group_totals(
    group_mapping: DataFrame, subtotals: DataFrame, holdings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ledger and holdings totals per period and group, counting each product once."""

    def with_group_key(totals: DataFrame, join_key: str) -> DataFrame:
        return totals.join(
            group_mapping.select(join_key, "group_key").distinct(), join_key
        )

    return (
        net_totals(
            with_group_key(subtotals, "major_product"),
            [*GROUP_PERIOD, "financial_field"],
        ),
        measure_totals(
            with_group_key(holdings, "portfolio_number"),
            COMPARED_MEASURES,
            GROUP_PERIOD,
        ),
    )


def group_reconciliation(books: Books) -> DataFrame:
    """Compare the five reconciled fields per period and group.

    Each line counts once per field, so shared products and duplicate account or portfolio rows
    do not cause false breaks.
    """
    group_mapping = materialize(assign_portfolio_groups(books.portfolios))
    accounts = (
        include_fields(books.accounts)
        .select("account_number", "financial_field")
        .distinct()
    )
    subtotals = product_field_totals(latest_run_per_period(books.ledger), accounts)
    ledger, holdings = group_totals(
        group_mapping, subtotals, holdings_by_portfolio(books.positions)
    )

    spine = cross_join_periods(
        group_mapping.select("group_key").distinct(), latest_runs(books.ledger)
    )
    comparison = compare_fields(
        ledger, spine.join(holdings, list(GROUP_PERIOD), "left"), GROUP_PERIOD
    )
    canonical_names = {field.lower(): field for field in RECONCILED_FIELDS}
    return comparison.replace(canonical_names, subset="financial_field")
