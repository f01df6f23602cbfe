"""Deduplicate lot corrections, apply them to position history and assess the impact on breaks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, when

from tieout.fields import COMPARED_MEASURES
from tieout.functions.amounts import magnitude_difference
from tieout.operators.filters import (
    LIVE,
    SUPERSEDED,
    first_per_group,
    is_live,
    live_positions,
    filter_not_null,
)
from tieout.operators.joins import filter_known_portfolios, match_fields
from tieout.operators.layout import measures_to_fields, union_by_name
from tieout.operators.runs import in_periods_with_run
from tieout.plans.comparisons import PORTFOLIO_PERIOD
from tieout.plans.history import latest_ledger_by_field
from tieout.schemas import POSITIONS_SCHEMA
from tieout.sources.books import Books
from tieout.sources.workspace import materialize

LOT_DATE = ("lot_id", "position_date")

# The cancel_ind value that cancels a lot; any other value restates it.
CANCEL = "Y"


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each lot and date, breaking ties by highest ID."""
    valid_rows = filter_not_null(corrections, "position_date")
    return first_per_group(
        valid_rows, LOT_DATE, [desc("issued_at"), desc("correction_id")]
    )


def restated_lots(latest_corrections: DataFrame) -> DataFrame:
    """Convert the latest corrections to live position rows, excluding cancellations."""
    return (
        latest_corrections.filter(~col("cancel_ind").eqNullSafe(CANCEL))
        .withColumns({"most_recent_ind": lit(LIVE), "loaded_at": col("issued_at")})
        .select(POSITIONS_SCHEMA.names)
    )


def corrected_positions(
    positions: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Apply the latest corrections to position history, keeping old versions as superseded.

    The added ``was_live`` column is true for rows that were live before the corrections.
    """
    corrected_keys = latest_corrections.select(
        *LOT_DATE, lit(True).alias("is_corrected")
    )
    flag = when(is_live() & col("is_corrected"), SUPERSEDED).otherwise(
        col("most_recent_ind")
    )
    existing_positions = (
        positions.join(corrected_keys, list(LOT_DATE), "left")
        .withColumns({"was_live": is_live(), "most_recent_ind": flag})
        .select(*POSITIONS_SCHEMA.names, "was_live")
    )
    return union_by_name([existing_positions, restated_lots(latest_corrections)])


def correction_impact(books: Books, corrections: DataFrame) -> DataFrame:
    """Return the field differences that the pending corrections would clear, open or change.

    Holdings before and after correction are aggregated in one pass and joined to the ledger once.
    """
    latest_corrections = materialize(get_latest_corrections(corrections))
    before_after_aggs = [
        struct(
            F.sum(when(col("was_live"), col(name))).alias("before"),
            F.sum(when(is_live(), col(name))).alias("after"),
        ).alias(name)
        for name in COMPARED_MEASURES
    ]
    holdings = (
        corrected_positions(live_positions(books.positions), latest_corrections)
        .withColumnRenamed("position_date", "period")
        .groupBy(*PORTFOLIO_PERIOD)
        .agg(*before_after_aggs)
    )
    reportable = filter_known_portfolios(
        in_periods_with_run(holdings, books.ledger), books.portfolios
    )
    total_before = col("position_total.before")
    total_after = col("position_total.after")
    field_totals = measures_to_fields(reportable, PORTFOLIO_PERIOD)
    changed_totals = field_totals.filter(~total_before.eqNullSafe(total_after))

    diff_before = magnitude_difference("balance", total_before)
    diff_after = magnitude_difference("balance", total_after)
    effect = (
        when(diff_after == 0, "cleared")
        .when(diff_before == 0, "opened")
        .otherwise("changed")
    )
    matched = match_fields(
        latest_ledger_by_field(books), changed_totals, PORTFOLIO_PERIOD
    )
    return matched.filter(
        col("position_total").isNotNull() & (diff_before != diff_after)
    ).select(
        *PORTFOLIO_PERIOD,
        "financial_field",
        diff_before.alias("difference_before"),
        diff_after.alias("difference_after"),
        effect.alias("effect"),
    )
