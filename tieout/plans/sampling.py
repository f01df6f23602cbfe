"""Monetary-unit sampling of ledger lines for audit.

Each line covers an interval of its period's cumulative absolute balance, and draws are evenly
spaced over that range. A line's selection probability is thus proportional to its share of the
period's gross total, a large line can be drawn several times, and the sample is deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    col,
    explode,
    sequence,
)

from tieout.operators.running import with_running_total
from tieout.operators.runs import latest_run_per_period

LINE_COLUMNS = ("run_id", "major_product", "account_number", "balance")


def audit_line_sample(ledger: DataFrame, draws: int = 100) -> DataFrame:
    """Return the sampled latest-run ledger line for each period and draw.

    Draws are first assigned to product totals, so only the lines of sampled products are sorted.
    Identical lines are adjacent and indistinguishable, so they are merged into one interval.
    """
    lines = latest_run_per_period(ledger).filter(col("balance") != 0)
    # Safe to broadcast: there is at most one sampled product per draw and period.
    sampled_products = broadcast(_sample_products(lines, draws))
    join_condition = (col("period") == col("day")) & col("major_product").eqNullSafe(
        col("drawn")
    )
    candidates = (
        lines.join(sampled_products, join_condition)
        .groupBy("period", "gross", "product_start", *LINE_COLUMNS)
        .agg(_sum_absolute_balance())
    )
    sort_cols = [asc_nulls_last("account_number"), "balance"]
    intervals = with_running_total(
        candidates, ["period", "product_start"], sort_cols, "length"
    )
    sampled = _filter_sampled_intervals(
        intervals, col("product_start") + col("running_total"), draws
    )
    draw_no = explode(sequence("first_draw", "last_draw"))
    return sampled.select("period", draw_no.alias("draw_no"), *LINE_COLUMNS)


def _sample_products(lines: DataFrame, draws: int) -> DataFrame:
    product_totals = lines.groupBy("period", "major_product").agg(
        _sum_absolute_balance()
    )
    sort_cols = [asc_nulls_last("major_product")]
    intervals = with_running_total(product_totals, ["period"], sort_cols, "length")
    end = col("running_total")
    return _filter_sampled_intervals(
        intervals.withColumnRenamed("group_total", "gross"), end, draws
    ).select(
        col("period").alias("day"),
        col("major_product").alias("drawn"),
        "gross",
        (end - col("length")).alias("product_start"),
    )


def _sum_absolute_balance() -> Column:
    return F.sum(F.abs("balance")).alias("length")


def _filter_sampled_intervals(
    intervals: DataFrame, end: Column, draws: int
) -> DataFrame:
    """Keep the intervals that contain a draw, adding their ``first_draw`` and ``last_draw``."""
    gross = col("gross")

    # Draw k is at offset (2k - 1) * gross / (2 * draws). Integer division keeps the count exact.
    def count_draws_up_to(offset: Column) -> Column:
        return call_function("div", 2 * draws * offset + gross, 2 * gross).cast("int")

    first = count_draws_up_to(end - col("length")) + 1
    last = count_draws_up_to(end)
    return intervals.filter(first <= last).withColumns(
        {"first_draw": first, "last_draw": last}
    )
