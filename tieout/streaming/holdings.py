"""Incremental live holdings totals that tolerate late, duplicate and out-of-order corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tieout.fields import MEASURES
from tieout.operators.filters import for_periods, live_positions, filter_not_null
from tieout.operators.layout import union_by_name
from tieout.operators.periods import distinct_dates
from tieout.operators.scaling import join_on_hot_key
from tieout.operators.totals import measure_totals
from tieout.plans.corrections import LOT_DATE, restated_lots, get_latest_corrections
from tieout.plans.holdings import HOLDING_GROUP
from tieout.schemas import (
    DATE,
    LONG,
    POSITION_CORRECTIONS_SCHEMA,
    TEXT,
    TOTAL,
    build_schema,
)
from tieout.sources.store import Store, Table
from tieout.sources.workspace import cached, run_concurrently
from tieout.streaming.sinks import merge_into_store

HOLDINGS_TOTALS = Table(
    "holdings_totals",
    build_schema(
        position_date=DATE,
        portfolio_number=TEXT,
        currency=TEXT,
        row_count=LONG,
        **dict.fromkeys(MEASURES, TOTAL),
    ),
    ("position_date",),
)
RECEIVED_CORRECTIONS = Table(
    "received_corrections", POSITION_CORRECTIONS_SCHEMA, ("position_date",)
)


def start_corrected_holdings(
    positions: DataFrame,
    corrections: DataFrame,
    store_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Aggregate the live ``positions`` once, then apply each batch of corrections as deltas.

    For each lot and date in a batch, the previous values are retracted and the latest correction
    is applied. ``positions`` must not change for the lifetime of the store.
    """
    base_positions = filter_not_null(live_positions(positions), "position_date")
    store = Store(positions.sparkSession, store_dir)
    if not store.has(HOLDINGS_TOTALS):
        store.replace(
            HOLDINGS_TOTALS,
            _aggregate_holdings([_to_signed_deltas(base_positions, +1)]),
        )
        store.commit()

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        with cached(get_latest_corrections(batch_df)) as incoming_df:
            dates = distinct_dates(incoming_df, "position_date")
            deltas = _compute_correction_deltas(
                for_periods(base_positions, "position_date", dates),
                store.read(RECEIVED_CORRECTIONS, dates),
                incoming_df,
            )
            totals = _aggregate_holdings([store.read(HOLDINGS_TOTALS, dates), *deltas])
            run_concurrently(
                store.spark,
                lambda: store.replace(HOLDINGS_TOTALS, totals, dates),
                lambda: store.append(RECEIVED_CORRECTIONS, incoming_df),
            )

    return [merge_into_store(corrections, store_dir, merge_batch, interval)]


def _compute_correction_deltas(
    base_positions: DataFrame, existing_df: DataFrame, incoming_df: DataFrame
) -> list[DataFrame]:
    join_keys = list(LOT_DATE)
    prior_corrections = existing_df.join(incoming_df, join_keys, "left_semi")
    first_corrections = incoming_df.join(existing_df, join_keys, "left_anti")
    superseded_positions = join_on_hot_key(
        base_positions, first_corrections, *join_keys, how="left_semi"
    )
    return [
        _to_signed_deltas(superseded_positions, -1),
        _to_signed_deltas(restated_lots(get_latest_corrections(prior_corrections)), -1),
        _to_signed_deltas(
            restated_lots(
                get_latest_corrections(union_by_name([prior_corrections, incoming_df]))
            ),
            +1,
        ),
    ]


def _to_signed_deltas(lots: DataFrame, sign: int) -> DataFrame:
    measures = [(sign * col(name)).alias(name) for name in MEASURES]
    return lots.select(*HOLDING_GROUP, lit(sign).alias("row_count"), *measures)


def _aggregate_holdings(dfs: list[DataFrame]) -> DataFrame:
    totals = measure_totals(union_by_name(dfs), ["row_count", *MEASURES], HOLDING_GROUP)
    return totals.filter(col("row_count") > 0)
