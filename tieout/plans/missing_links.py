"""Infer missing product-to-portfolio mappings from totals that match across multiple periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    desc,
    greatest,
    inline,
    row_number,
    size,
    struct,
)

from tieout.functions.amounts import magnitude, round_money
from tieout.functions.keys import fold_case
from tieout.operators.filters import include_fields, filter_not_null
from tieout.operators.layout import measures_to_fields
from tieout.operators.runs import latest_run_per_period
from tieout.operators.scaling import join_on_hot_key
from tieout.plans.comparisons import (
    PORTFOLIO_PERIOD,
    holdings_by_portfolio,
    product_field_totals,
)
from tieout.sources.books import Books
from tieout.sources.workspace import materialize, run_concurrently

LINK_KEY = ["major_product", "portfolio_number"]
AMOUNT_JOIN_KEY = ["size", "period", "label"]


def suggest_portfolio_links(books: Books, min_periods: int = 2) -> DataFrame:
    """Pair unlinked products with unlinked portfolios that match in ``min_periods`` or more.

    A match means a reconciled field in the latest run and its measure in the live holdings have
    the same non-zero absolute amount, rounded to cents. Duplicate account rows do not cause join
    fan-out here. A pair ``is_unambiguous`` if neither side appears in another pair.
    """
    accounts = (
        include_fields(books.accounts)
        .select("account_number", "financial_field")
        .distinct()
    )
    product_totals = product_field_totals(latest_run_per_period(books.ledger), accounts)
    holdings = measures_to_fields(
        holdings_by_portfolio(books.positions), PORTFOLIO_PERIOD
    )
    links = filter_not_null(books.portfolios, *LINK_KEY)
    ledger_amounts, holding_amounts = run_concurrently(
        books.spark,
        lambda: _get_unlinked_amounts(
            product_totals, "major_product", "balance", links
        ),
        lambda: _get_unlinked_amounts(
            holdings, "portfolio_number", "position_total", links
        ),
    )
    candidates = (
        _drop_skewed_periods(ledger_amounts, holding_amounts, min_periods)
        .join(holding_amounts, AMOUNT_JOIN_KEY)
        .select(LINK_KEY)
    )
    pairs = materialize(
        candidates.distinct()
        .join(ledger_amounts, "major_product")
        .join(holding_amounts, ["portfolio_number", *AMOUNT_JOIN_KEY])
        .groupBy(LINK_KEY)
        .agg(
            size(collect_set("period")).cast("long").alias("period_count"),
            count("*").alias("match_count"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .filter(col("period_count") >= min_periods)
    )
    pairs_with_counts = pairs
    for key in LINK_KEY:
        pair_counts = pairs.groupBy(key).agg(count("*").alias(f"{key}_pairs"))
        pairs_with_counts = join_on_hot_key(pairs_with_counts, pair_counts, key)
    is_unambiguous = greatest(*[f"{key}_pairs" for key in LINK_KEY]) == 1
    return pairs_with_counts.select(
        *pairs.columns, is_unambiguous.alias("is_unambiguous")
    )


def _get_unlinked_amounts(
    totals: DataFrame, key: str, amount_col: str, links: DataFrame
) -> DataFrame:
    abs_amount = round_money(magnitude(amount_col))
    label = fold_case("financial_field")
    amounts = (
        filter_not_null(totals, key)
        .select(key, abs_amount, "period", label)
        .toDF(key, *AMOUNT_JOIN_KEY)
    )
    return materialize(amounts.filter(col("size") != 0).join(links, key, "left_anti"))


def _drop_skewed_periods(
    ledger_amounts: DataFrame, holding_amounts: DataFrame, min_periods: int
) -> DataFrame:
    """Drop each product's ``min_periods - 1`` periods with the highest join fan-out.

    No valid pair is lost, since it must also match in a remaining period. This prevents an amount
    that is very common in one period, such as a standard opening balance, from creating candidates.
    """
    key_counts = holding_amounts.groupBy(AMOUNT_JOIN_KEY).agg(count("*").alias("crowd"))
    per_period = (
        join_on_hot_key(ledger_amounts, key_counts, *AMOUNT_JOIN_KEY)
        .groupBy("major_product", "period")
        .agg(
            F.sum("crowd").alias("crowd"),
            collect_list(struct("size", "label")).alias("own"),
        )
    )
    fanout_window = Window.partitionBy("major_product").orderBy(desc("crowd"), "period")
    return (
        per_period.withColumn("place", row_number().over(fanout_window))
        .filter(col("place") >= min_periods)
        .select("major_product", "period", inline("own"))
    )
