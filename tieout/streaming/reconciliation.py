"""Incremental reconciliation summary for all portfolios, from ledger and position streams."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, stack, when
from pyspark.sql.streaming import StreamingQuery

from tieout.fields import RECONCILED_FIELDS, SUMMARY_MEASURES
from tieout.operators.filters import (
    filter_classified,
    for_periods,
    include_fields,
    live_positions,
    filter_not_null,
)
from tieout.operators.joins import filter_known_portfolios, with_accounts
from tieout.operators.layout import union_by_name
from tieout.operators.periods import distinct_dates
from tieout.operators.runs import RUN_KEY, for_runs, has_run_key
from tieout.operators.totals import (
    currency_totals,
    gross_totals,
    measure_totals,
    net_totals,
)
from tieout.plans.comparisons import compare_portfolios
from tieout.plans.history import HISTORY_SCHEMA
from tieout.plans.holdings import HOLDING_GROUP
from tieout.schemas import DATE, LEDGER_LINE_SCHEMA, LONG, TEXT, TOTAL, build_schema
from tieout.sources.store import Store, Table
from tieout.sources.workspace import cached, run_concurrently
from tieout.streaming.sinks import merge_into_store
from tieout.workflows.current_ledger import RunChanges, update_latest_runs

PRODUCT_KEY = (*RUN_KEY, "major_product")
PRODUCT_FIELD_KEY = (*PRODUCT_KEY, "financial_field")

COMPARISON = Table("comparison", HISTORY_SCHEMA, ("period",))
LEDGER_SUBTOTALS = Table(
    "ledger_subtotals",
    build_schema(
        period=DATE,
        run_id=LONG,
        major_product=TEXT,
        financial_field=TEXT,
        balance=TOTAL,
    ),
    ("period",),
)
HOLDINGS_SUBTOTALS = Table(
    "holdings_subtotals",
    build_schema(
        position_date=DATE,
        portfolio_number=TEXT,
        currency=TEXT,
        **dict.fromkeys(SUMMARY_MEASURES, TOTAL),
    ),
    ("position_date",),
)


def start_portfolio_reconciliation(
    lines: DataFrame,
    lots: DataFrame,
    accounts: DataFrame,
    portfolios: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain each period's reconciliation summary from streams of ledger lines and positions.

    Both streams feed one query, so the store has one writer and one commit per batch. Each batch is
    scanned once and aggregated into subtotals. These are merged into the stored subtotals of the
    affected periods, so the cost of a batch does not grow with the number of earlier batches.
    Subtotals for a new or reloaded period need no merge and are stored and compared directly.
    """

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        with cached(_compute_subtotals(batch_df, accounts)) as batch_subtotals:
            run_changes = update_latest_runs(store, batch_subtotals)
            dates = set(distinct_dates(batch_subtotals, "position_date"))
            periods = {*run_changes.accepted, *dates}
            ledger, holdings = run_concurrently(
                store.spark,
                lambda: _merge_ledger_subtotals(
                    store, batch_subtotals, run_changes, periods
                ),
                lambda: _merge_holdings_subtotals(
                    store, batch_subtotals, dates, periods
                ),
            )
            store.replace(COMPARISON, _compare(ledger, holdings, portfolios), periods)

    combined_stream = union_by_name(
        [
            lines.filter(has_run_key()).select(LEDGER_LINE_SCHEMA.names),
            live_positions(lots).select(*HOLDING_GROUP, *SUMMARY_MEASURES),
        ]
    )
    return [merge_into_store(combined_stream, store_dir, merge_batch, interval)]


def _compute_subtotals(batch_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Aggregate a batch into one wide row per run and product, or per holdings group.

    ``amount_<n>`` is a product's nth reconciled field, or a holdings group's nth measure.
    ``lines_<n>`` distinguishes a field with no lines from one that nets to zero. Lines outside the
    reconciled fields retain only their run key, since that run may supersede another.
    """
    financial_field = col("financial_field")
    pivot_columns = {}
    for i, name in enumerate(RECONCILED_FIELDS):
        pivot_columns[f"amount_{i}"] = when(financial_field == name, col("balance"))
        pivot_columns[f"lines_{i}"] = when(financial_field == name, 1)
    for i, measure in enumerate(SUMMARY_MEASURES):
        pivot_columns[f"amount_{i}"] = coalesce(pivot_columns[f"amount_{i}"], measure)

    enriched_df = with_accounts(batch_df, include_fields(accounts), how="left")
    product = when(financial_field.isNotNull(), col("major_product"))
    wide_df = enriched_df.withColumns({"major_product": product, **pivot_columns})
    return measure_totals(wide_df, list(pivot_columns), [*PRODUCT_KEY, *HOLDING_GROUP])


def _merge_ledger_subtotals(
    store: Store,
    batch_subtotals: DataFrame,
    run_changes: RunChanges,
    periods: set[date],
) -> DataFrame:
    stack_args = []
    for i, name in enumerate(RECONCILED_FIELDS):
        stack_args += [when(col(f"lines_{i}") > 0, name), col(f"amount_{i}")]
    unpivot_expr = stack(lit(len(RECONCILED_FIELDS)), *stack_args).alias(
        "financial_field", "balance"
    )
    subtotals = filter_classified(
        for_runs(batch_subtotals, run_changes.accepted).select(
            *PRODUCT_KEY, unpivot_expr
        )
    )

    dates = set(run_changes.accepted)
    new_dates = {
        day
        for day in dates
        if day in run_changes.superseded or not store.holds(LEDGER_SUBTOTALS, day)
    }
    agg_fn = partial(net_totals, keys=PRODUCT_FIELD_KEY)
    return _merge_subtotals(
        store,
        LEDGER_SUBTOTALS,
        subtotals,
        agg_fn,
        new_dates,
        dates - new_dates,
        periods,
    )


def _merge_holdings_subtotals(
    store: Store, batch_subtotals: DataFrame, dates: set[date], periods: set[date]
) -> DataFrame:
    measures = [
        col(f"amount_{i}").alias(name) for i, name in enumerate(SUMMARY_MEASURES)
    ]
    subtotals = filter_not_null(batch_subtotals, "position_date").select(
        *HOLDING_GROUP, *measures
    )

    new_dates = {day for day in dates if not store.holds(HOLDINGS_SUBTOTALS, day)}
    agg_fn = partial(currency_totals, measures=SUMMARY_MEASURES)
    return _merge_subtotals(
        store,
        HOLDINGS_SUBTOTALS,
        subtotals,
        agg_fn,
        new_dates,
        dates - new_dates,
        periods,
    )


def _merge_subtotals(
    store: Store,
    table: Table,
    subtotals: DataFrame,
    agg_fn: Callable[[DataFrame], DataFrame],
    new_dates: set[date],
    existing_dates: set[date],
    periods: set[date],
) -> DataFrame:
    """Overwrite the subtotals for ``new_dates`` and add to those stored for ``existing_dates``.

    Returns the table's rows for ``periods``, without rereading the new dates from storage.
    """
    date_column = table.partition_by[0]
    new_df = for_periods(subtotals, date_column, new_dates)
    partial_totals = union_by_name(
        [
            store.read(table, existing_dates),
            for_periods(subtotals, date_column, existing_dates),
        ]
    )
    store.replace(
        table,
        union_by_name([agg_fn(partial_totals), new_df]),
        new_dates | existing_dates,
    )
    return union_by_name([store.read(table, periods - new_dates), new_df])


def _compare(
    ledger: DataFrame, holdings: DataFrame, portfolios: DataFrame
) -> DataFrame:
    matched_holdings = filter_known_portfolios(holdings, portfolios)
    return compare_portfolios(
        gross_totals(ledger, PRODUCT_KEY), matched_holdings, portfolios, RUN_KEY
    )
