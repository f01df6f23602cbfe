"""Counts, sizes and aging of breaks: field history rows with a non-zero difference."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    max_by,
    row_number,
    try_divide,
    when,
)

from tieout.functions.amounts import cents_total
from tieout.functions.keys import fold_case
from tieout.operators.periods import filter_month_ends, opening_and_closing
from tieout.operators.running import with_running_total
from tieout.operators.runs import latest_runs
from tieout.plans.history import booked_field_history, field_reconciliation_history
from tieout.sources.books import Books
from tieout.sources.workspace import materialize

BREAK_KEY = ("period", "portfolio_number", "financial_field")
BREAK_COLUMNS = (*BREAK_KEY, "ledger_total", "position_total", "difference")
SERIES_KEY = ("portfolio_number", "financial_field")


def field_breaks(books: Books) -> DataFrame:
    """Return the field history rows with a non-zero difference."""
    return booked_field_history(books).filter(_is_break())


def break_series(books: Books) -> DataFrame:
    """Return the ``size`` of each month-end break per portfolio and lowercased field.

    A series has few rows per period, so later windows can reuse the single shuffle by series key.
    """
    amount_columns = ("size", "ledger_total", "position_total")
    sizes = (
        _breaks_with_size(books)
        .repartition(*SERIES_KEY)
        .groupBy(*BREAK_KEY)
        .agg(*[cents_total(name).alias(name) for name in amount_columns])
    )
    return filter_month_ends(sizes, latest_runs(books.ledger))


def break_scorecard(books: Books) -> DataFrame:
    """Count tied, empty and break rows per period and field; a null field is the period total."""
    is_ledger_zero = col("ledger_total") == 0
    is_position_zero = col("position_total") == 0
    count_conditions = {
        "tied_count": ~_is_break() & ~(is_ledger_zero & is_position_zero),
        "empty_count": is_ledger_zero & is_position_zero,
        "break_count": _is_break(),
        "one_sided_count": _is_break() & (is_ledger_zero != is_position_zero),
    }
    amounts = {
        "net_difference": col("difference"),
        "gross_difference": F.abs("difference"),
    }
    field_metrics = (
        field_reconciliation_history(books)
        .groupBy("period", fold_case("financial_field").alias("financial_field"))
        .agg(
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            *[F.sum(amount).alias(name) for name, amount in amounts.items()],
        )
    )
    grouping_sets = [["period", "financial_field"], ["period"]]
    return (
        field_metrics.groupingSets(grouping_sets, "period", "financial_field")
        .agg(
            *[F.sum(name).alias(name) for name in count_conditions],
            *[cents_total(name).alias(name) for name in amounts],
        )
        .withColumn(
            "tie_rate", try_divide("tied_count", col("tied_count") + col("break_count"))
        )
    )


def top_breaks(books: Books, limit: int = 25) -> DataFrame:
    """Return the ``limit`` largest breaks per period, with portfolio and field as tiebreakers.

    Spark keeps only ``limit`` rows per period in each partition before the shuffle, for limits
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    rank_window = Window.partitionBy("period").orderBy(
        F.abs("difference").desc(), *SERIES_KEY
    )
    return (
        field_breaks(books)
        .withColumn("break_rank", row_number().over(rank_window))
        .filter(col("break_rank") <= limit)
        .select(
            "period",
            "break_rank",
            *SERIES_KEY,
            "ledger_total",
            "position_total",
            "difference",
        )
    )


def break_aging(books: Books) -> DataFrame:
    """Return one row per streak of consecutive closes with a break in a portfolio's field."""
    # Gaps and islands: the close number minus the row number is constant within a streak.
    streak_id = col("close_no") - row_number().over(
        Window.partitionBy(*SERIES_KEY).orderBy("period")
    )
    return (
        break_series(books)
        .withColumn("stretch", streak_id)
        .groupBy(*SERIES_KEY, "stretch")
        .agg(
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            count("*").cast("int").alias("close_count"),
            F.max("size").alias("peak_size"),
            max_by("size", "period").alias("last_size"),
            (F.min("later_closes") == 0).alias("is_open"),
        )
        .drop("stretch")
    )


def break_rollforward(books: Books) -> DataFrame:
    """Return counts and sizes of opening, new, cleared and closing breaks per close and field."""
    sizes = filter_month_ends(_breaks_with_size(books), latest_runs(books.ledger))
    opening = col("opening")
    closing = col("closing")
    return (
        opening_and_closing(sizes, "period", SERIES_KEY, "size")
        .groupBy("period", "financial_field")
        .agg(
            count(opening).alias("opening_count"),
            count_if(opening.isNull()).alias("new_count"),
            count_if(closing.isNull()).alias("cleared_count"),
            count(closing).alias("closing_count"),
            cents_total(opening).alias("opening_size"),
            cents_total(closing, where=opening.isNull()).alias("new_size"),
            cents_total(opening, where=closing.isNull()).alias("cleared_size"),
            cents_total(closing - opening).alias("carried_change"),
            cents_total(closing).alias("closing_size"),
        )
    )


def break_size_quantiles(
    books: Books, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact nearest-rank percentiles of break size per period and field."""
    keys = ["period", "financial_field"]
    size_counts = (
        _breaks_with_size(books).groupBy(*keys, "size").agg(count("*").alias("copies"))
    )
    ranked = with_running_total(materialize(size_counts), keys, ["size"], "copies")
    threshold = greatest(col("group_total") * col("percent_point"), lit(1))
    cum_count = col("running_total")
    return (
        ranked.withColumn("percent_point", explode(lit(list(percentiles))))
        .filter(
            (100 * (cum_count - col("copies")) < threshold)
            & (threshold <= 100 * cum_count)
        )
        .select(
            *keys,
            "percent_point",
            col("group_total").alias("break_count"),
            col("size").alias("size_estimate"),
        )
    )


def masked_sign_mismatches(books: Books) -> DataFrame:
    """Find rows that match in absolute value but differ from their field's usual sign relation."""
    ledger_total = col("ledger_total")
    position_total = col("position_total")
    reconciled = materialize(
        booked_field_history(books)
        .filter(~_is_break() & (ledger_total != 0) & (position_total != 0))
        .select(
            *BREAK_KEY,
            ledger_total,
            position_total,
            when((ledger_total > 0) == (position_total > 0), 1)
            .otherwise(-1)
            .alias("agreement"),
        )
    ).withColumn("label", fold_case("financial_field"))
    # Only the five reconciled fields have a holdings total, so at most five rows are broadcast.
    majority_votes = broadcast(
        reconciled.groupBy("label").agg(F.sum("agreement").alias("vote"))
    )
    sign_relation = when(col("agreement") > 0, "same").otherwise("opposite")
    return (
        reconciled.join(majority_votes, "label")
        .filter(col("agreement") * col("vote") < 0)
        .select(
            *BREAK_KEY,
            ledger_total,
            position_total,
            sign_relation.alias("sign_relation"),
        )
    )


def _is_break() -> Column:
    return col("difference") != 0


def _breaks_with_size(books: Books) -> DataFrame:
    return field_breaks(books).withColumns(
        {"financial_field": fold_case("financial_field"), "size": F.abs("difference")}
    )
