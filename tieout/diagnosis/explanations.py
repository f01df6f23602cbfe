"""Trace breaks to the ledger lines, lots and other breaks whose amounts would explain them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from tieout.fields import COMPARED_MEASURES, FIELD_MEASURES
from tieout.functions.amounts import CENT, fill_missing
from tieout.functions.keys import fold_case
from tieout.operators.filters import live_positions, filter_not_null
from tieout.operators.joins import with_accounts
from tieout.operators.layout import union_by_name
from tieout.operators.running import with_running_total
from tieout.operators.runs import latest_run_per_period
from tieout.plans.answers import join_latest_ledger_lines, with_products
from tieout.plans.breaks import BREAK_KEY, field_breaks
from tieout.plans.reports import DETAIL_SCHEMA
from tieout.sources.books import Books
from tieout.sources.workspace import materialize


def break_ledger_lines(books: Books) -> DataFrame:
    """Return the latest-run ledger lines that contribute to each break."""
    breaks = field_breaks(books).select(*BREAK_KEY, "difference")
    lines = join_latest_ledger_lines(books, with_products(breaks, books.portfolios))
    return lines.select(*breaks.columns, "major_product", *DETAIL_SCHEMA.names)


def with_measure(breaks: DataFrame) -> DataFrame:
    """Add the name of the lot ``measure`` that each break's field is compared with, if any."""
    labels = lit([field.lower() for field in FIELD_MEASURES])
    measure_by_label = map_from_arrays(labels, lit(list(FIELD_MEASURES.values())))
    return breaks.withColumn(
        "measure", try_element_at(measure_by_label, fold_case("financial_field"))
    )


def measure_value(within: str | None = None) -> Column:
    """Return the value of the column named by ``measure``, from the ``within`` struct if given."""
    measure = col("measure")
    prefix = f"{within}." if within else ""
    cases = [when(measure == name, col(prefix + name)) for name in COMPARED_MEASURES]
    return coalesce(*cases)


def break_single_causes(books: Books) -> DataFrame:
    """Return the breaks whose difference matches a single ledger line or lot to within a cent."""
    return find_single_causes(
        books, materialize(field_breaks(books).select(*BREAK_KEY, "difference"))
    )


def find_single_causes(books: Books, breaks: DataFrame) -> DataFrame:
    """Return breaks matching a line or lot, with match counts and the lowest account and lot IDs."""
    breaks = breaks.select(*BREAK_KEY, "difference")
    return (
        union_by_name(
            [_find_matching_lines(books, breaks), _find_matching_lots(books, breaks)]
        )
        .groupBy(*breaks.columns)
        .agg(
            fill_missing(F.sum("line_count")).alias("line_count"),
            fill_missing(F.sum("lot_count")).alias("lot_count"),
            F.min("account_number").alias("account_number"),
            F.min("lot_id").alias("lot_id"),
        )
    )


def offsetting_breaks(books: Books) -> DataFrame:
    """Return pairs of equal and opposite breaks, which suggest a posting to the wrong portfolio.

    Within each period, field and amount, the nth overstated portfolio pairs with the nth
    understated one. This is linear in the number of breaks, however many share an amount.
    """
    group_keys = ["period", "financial_field", "amount"]
    is_overstated = col("is_over")
    portfolio = col("portfolio_number")
    breaks = field_breaks(books).select(
        *BREAK_KEY,
        F.abs("difference").alias("amount"),
        (col("difference") > 0).alias("is_over"),
    )
    return (
        with_running_total(breaks, [*group_keys, "is_over"], [portfolio], lit(1))
        .groupBy(*group_keys, "running_total")
        .agg(
            F.max(when(is_overstated, portfolio)).alias("over_portfolio"),
            F.max(when(~is_overstated, portfolio)).alias("under_portfolio"),
            (F.max("group_total") == 1).alias("is_unambiguous"),
        )
        .dropna(subset=["over_portfolio", "under_portfolio"])
        .select(
            "period",
            "financial_field",
            "over_portfolio",
            "under_portfolio",
            "amount",
            "is_unambiguous",
        )
    )


def _find_matching_lines(books: Books, breaks: DataFrame) -> DataFrame:
    """Join lines to breaks on amount, so a shared product's lines do not fan out per portfolio.

    Differences are in whole cents, so a line can only match its absolute amount rounded down or
    up to a cent.
    """
    # A unit is a hundredth of a cent, the smallest increment of an amount.
    units = (F.abs("balance") * 10_000).cast("bigint").alias("units")
    nearest_cents = expr("sequence(units div 100, (units + 99) div 100)")
    join_keys = ["cents", "major_product", "period", "financial_field"]
    breaks_with_cents = breaks.withColumn(
        "cents", (F.abs("difference") * 100).try_cast("bigint")
    )
    break_products = with_products(breaks_with_cents, books.portfolios)
    # Very few lines match, so filter with a hash semi-join before any sort or aggregation.
    lines = (
        with_accounts(latest_run_per_period(books.ledger), books.accounts)
        .select("*", units)
        .withColumn("cents", explode(nearest_cents))
        .join(
            break_products.select(join_keys).hint("shuffle_hash"),
            join_keys,
            "left_semi",
        )
        .select(*join_keys, "account_number")
    )
    aggregations = [
        count("*").alias("line_count"),
        F.min("account_number").alias("account_number"),
    ]
    matches = materialize(lines).groupBy(join_keys).agg(*aggregations)
    return matches.join(break_products, join_keys).select(
        *breaks.columns, "line_count", "account_number"
    )


def _find_matching_lots(books: Books, breaks: DataFrame) -> DataFrame:
    """Compare each live lot with all of its portfolio's breaks, as there are few per period."""
    lots = live_positions(books.positions).withColumnRenamed("position_date", "period")
    return (
        lots.join(
            filter_not_null(with_measure(breaks), "measure"),
            ["portfolio_number", "period"],
        )
        .filter(F.abs(F.abs(measure_value()) - F.abs("difference")) < CENT)
        .select(*breaks.columns, lit(1).alias("lot_count"), "lot_id")
    )
