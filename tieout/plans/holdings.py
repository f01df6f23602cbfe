"""Holdings reports: measure totals, live flag checks and positions excluded from the summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    trunc,
    when,
)

from tieout.fields import MEASURES
from tieout.functions.amounts import exact_total
from tieout.functions.keys import trim_key
from tieout.operators.filters import (
    LIVE,
    SUPERSEDED,
    include_fields,
    is_live,
    live_positions,
    filter_not_null,
)
from tieout.operators.joins import with_accounts, with_portfolios
from tieout.operators.layout import stack_measures
from tieout.operators.periods import filter_month_ends, opening_and_closing
from tieout.operators.runs import RUN_KEY, latest_run_per_period, with_latest_run_id
from tieout.sources.books import Books

HOLDING_GROUP = ("position_date", "portfolio_number", "currency")

# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def currency_measure_totals(positions: DataFrame) -> DataFrame:
    """Return each measure's live total and non-null count per date, portfolio and currency."""
    agg_exprs = [
        struct(
            exact_total(name).alias("measure_total"), count(name).alias("filled_count")
        ).alias(name)
        for name in MEASURES
    ]
    totals = live_positions(positions).groupBy(*HOLDING_GROUP).agg(*agg_exprs)
    stacked = stack_measures(totals, HOLDING_GROUP, MEASURES)
    return stacked.select(*HOLDING_GROUP, "measure", "total.*")


def unreconciled_positions(books: Books) -> DataFrame:
    """Return live holdings excluded from the portfolio summary, with the first matching cause."""
    trimmed_key = trim_key("portfolio_number").alias("trimmed")
    holdings = (
        live_positions(books.positions)
        .groupBy(col("position_date").alias("period"), "portfolio_number")
        .agg(
            count("*").alias("row_count"),
            exact_total("ifrs_book_value").alias("ifrs_book_total"),
        )
        .select("*", trimmed_key)
    )
    lines = with_accounts(
        latest_run_per_period(books.ledger), include_fields(books.accounts)
    )
    ledger_portfolios = with_portfolios(
        lines.select("period", "major_product").distinct(), books.portfolios
    )
    lookups = {
        "listed": books.portfolios.select("portfolio_number"),
        "listed_trimmed": books.portfolios.select(trimmed_key),
        "booked": ledger_portfolios.select("period", trimmed_key),
    }
    for flag_col, keys in lookups.items():
        holdings = holdings.join(
            keys.distinct().withColumn(flag_col, lit(True)), keys.columns, "left"
        )

    cause = (
        when(col("latest_run_id").isNull(), "no_run")
        .when(col("listed").isNull() & col("listed_trimmed"), "padded_key")
        .when(col("listed").isNull(), "unlisted")
        .when(col("booked").isNull(), "no_ledger_lines")
    )
    classified = with_latest_run_id(holdings, books.ledger).select(
        col("period").alias("position_date"),
        "portfolio_number",
        cause.alias("cause"),
        "row_count",
        "ifrs_book_total",
    )
    return filter_not_null(classified, "cause")


def live_flag_audit(positions: DataFrame) -> DataFrame:
    """Find lots whose live flag for a date is duplicated, invalid, missing or on an old version."""
    version_stats = (
        filter_not_null(positions, "position_date")
        .groupBy("lot_id", "position_date")
        .agg(
            count("*").alias("version_count"),
            count_if(is_live()).alias("live_count"),
            count_if(col("most_recent_ind").isin(LIVE, SUPERSEDED)).alias(
                "well_flagged"
            ),
            F.max("loaded_at").alias("newest_loaded_at"),
            F.max(when(is_live(), col("loaded_at"))).alias("live_loaded_at"),
        )
    )
    issue = (
        when(col("live_count") > 1, "several_live")
        .when(col("well_flagged") < col("version_count"), "odd_flag")
        .when(col("live_count") == 0, "none_live")
        .when(col("live_loaded_at") < col("newest_loaded_at"), "stale_live")
    )
    return filter_not_null(version_stats.withColumn("issue", issue), "issue").select(
        "lot_id",
        "position_date",
        "issue",
        "version_count",
        "live_count",
        "newest_loaded_at",
    )


def holdings_after_close(positions: DataFrame, ledger: DataFrame) -> DataFrame:
    """Summarize live holdings loaded after the latest ledger run began, per period and portfolio.

    This is a cut-off control: a sign-off given when the run arrived did not cover these versions.
    """
    run_starts = (
        latest_run_per_period(ledger)
        .groupBy(*RUN_KEY)
        .agg(F.min("loaded_at").alias("closed_at"))
    )
    is_late = col("loaded_at") > col("closed_at")
    return (
        live_positions(positions)
        .withColumnRenamed("position_date", "period")
        # Safe to broadcast: there is only one latest run per period.
        .join(broadcast(run_starts), "period")
        .groupBy(*RUN_KEY, "closed_at", "portfolio_number")
        .agg(
            count("*").alias("row_count"),
            count_if(is_late).alias("late_count"),
            exact_total("book_value", where=is_late).alias("late_book_value"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .filter(col("late_count") > 0)
    )


def lot_rollforward(positions: DataFrame) -> DataFrame:
    """Roll portfolio book values forward between month ends by added, removed and revalued lots.

    A lot that changes portfolio or currency is removed from one group and added to the other.
    """
    lots = live_positions(positions).withColumnRenamed("position_date", "period")
    snapshots = filter_month_ends(lots, lots.select("period").distinct())
    lot_keys = ["lot_id", "portfolio_number", "currency"]
    balances = opening_and_closing(snapshots, "period", lot_keys, "book_value")
    opening = col("opening")
    closing = col("closing")
    return (
        filter_not_null(balances, "previous_period")
        .withColumnRenamed("period", "position_date")
        .groupBy(*HOLDING_GROUP)
        .agg(
            exact_total(opening).alias("opening_value"),
            count_if(opening.isNull()).alias("added_count"),
            exact_total(closing, where=opening.isNull()).alias("added_value"),
            count_if(closing.isNull()).alias("removed_count"),
            exact_total(opening, where=closing.isNull()).alias("removed_value"),
            exact_total(closing - opening).alias("kept_change"),
            exact_total(closing).alias("closing_value"),
        )
    )


def distinct_lot_estimates(positions: DataFrame) -> DataFrame:
    """Estimate distinct lot and portfolio counts per month, quarter and year.

    A single scan builds monthly HyperLogLog sketches, which are merged into quarters and years.
    """
    # Append a suffix because the sketch ignores empty strings, which are valid portfolio numbers.
    portfolio_key = concat("portfolio_number", lit("."))
    monthly_sketches = (
        filter_not_null(live_positions(positions), "position_date")
        .groupBy(trunc("position_date", "month").alias("first_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("lot_id", SKETCH_BITS).alias("lots"),
            hll_sketch_agg(portfolio_key, SKETCH_BITS).alias("portfolios"),
        )
    )
    span_starts = [
        trunc("first_day", span).alias(span) for span in ("month", "quarter", "year")
    ]
    return (
        monthly_sketches.unpivot(
            ["row_count", "lots", "portfolios"], span_starts, "span", "span_start"
        )
        .groupBy("span", "span_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("lots")).alias("lot_estimate"),
            hll_sketch_estimate(hll_union_agg("portfolios")).alias(
                "portfolio_estimate"
            ),
        )
    )
