"""Store the ledger and positions partitioned by snapshot, so a report reads only its own period."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tieout.operators.filters import for_periods
from tieout.operators.layout import union_by_name
from tieout.operators.periods import distinct_dates
from tieout.operators.runs import RUN_KEY
from tieout.operators.totals import control_totals, differing_dates
from tieout.plans.corrections import (
    LOT_DATE,
    corrected_positions,
    get_latest_corrections,
)
from tieout.schemas import LEDGER_SCHEMA, POSITION_CORRECTIONS_SCHEMA, POSITIONS_SCHEMA
from tieout.sources.books import Books
from tieout.sources.store import Store, Table
from tieout.sources.workspace import materialize, run_concurrently

STORED_LEDGER = Table("ledger", LEDGER_SCHEMA, RUN_KEY)
STORED_POSITIONS = Table("positions", POSITIONS_SCHEMA, ("position_date",))
APPLIED_CORRECTIONS = Table("applied_corrections", POSITION_CORRECTIONS_SCHEMA)
UNDATED_CORRECTIONS = Table("quarantined_corrections", POSITION_CORRECTIONS_SCHEMA)


def store_books(books: Books, store_dir: str) -> Books:
    """Sync both fact tables to the store as exact copies and return books backed by the store.

    A rerun rewrites only the dates whose rows differ from the stored ones.
    """
    store = Store(books.spark, store_dir)
    run_concurrently(
        books.spark,
        lambda: _sync_table(store, STORED_LEDGER, books.ledger),
        lambda: _sync_table(store, STORED_POSITIONS, books.positions),
    )
    # Syncing resets positions to match the source, which reverts any applied corrections.
    store.clear(APPLIED_CORRECTIONS, UNDATED_CORRECTIONS)
    store.commit()
    return books.replace(
        ledger=store.read(STORED_LEDGER), positions=store.read(STORED_POSITIONS)
    )


def compute_control_totals(books: Books) -> DataFrame:
    """Return the row count and amount total per ledger run and position date, to verify a copy."""
    ledger = books.ledger.withColumnRenamed("period", "snapshot_date")
    positions = books.positions.withColumnRenamed("position_date", "snapshot_date")
    totals = {
        "ledger": control_totals(ledger, "balance", ["snapshot_date", "run_id"]),
        "positions": control_totals(positions, "book_value", ["snapshot_date"]),
    }
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*") for name, df in totals.items()
    )


def apply_position_corrections(
    positions: DataFrame, corrections: DataFrame, store_dir: str
) -> DataFrame:
    """Merge corrections into the stored position history and return the updated history.

    ``positions`` initializes the history if the store has none. Only corrected dates are rewritten.
    Applied corrections are tracked, so a correction has no effect if it is redelivered or
    arrives after a newer one for the same lot and date.
    """
    store = Store(positions.sparkSession, store_dir)
    if not store.has(STORED_POSITIONS):
        store.replace(STORED_POSITIONS, positions)
        store.commit()
    stage_corrections(store, corrections)
    store.commit()
    return store.read(STORED_POSITIONS)


def stage_corrections(
    store: Store, corrections: DataFrame, initial_positions: DataFrame | None = None
) -> list[date]:
    """Stage the changes from new corrections and return the affected dates. The caller must commit.

    If given, ``initial_positions`` seeds the history in a single write, with corrections applied.
    """
    applied_corrections = store.read(APPLIED_CORRECTIONS)
    prior_corrections = applied_corrections.join(
        corrections.select(*LOT_DATE).distinct(), list(LOT_DATE), "left_semi"
    )
    latest_corrections = get_latest_corrections(
        union_by_name([corrections, prior_corrections])
    )
    new_corrections = materialize(
        latest_corrections.join(prior_corrections, "correction_id", "left_anti")
    )
    dates = distinct_dates(new_corrections, "position_date")
    positions = (
        store.read(STORED_POSITIONS, dates)
        if initial_positions is None
        else initial_positions
    )
    updated_positions = corrected_positions(positions, new_corrections)
    undated_corrections = (
        corrections.filter(col("position_date").isNull())
        .distinct()
        .join(store.read(UNDATED_CORRECTIONS), "correction_id", "left_anti")
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(
            STORED_POSITIONS,
            updated_positions,
            dates if initial_positions is None else None,
        ),
        lambda: store.append(APPLIED_CORRECTIONS, new_corrections),
        lambda: store.append(UNDATED_CORRECTIONS, undated_corrections),
    )
    return dates


def _sync_table(store: Store, table: Table, source_df: DataFrame) -> None:
    if not store.has(table):
        store.replace(table, source_df)
        return
    partition_column = table.partition_by[0]
    changed_dates = differing_dates(store.read(table), source_df, partition_column)
    store.replace(
        table, for_periods(source_df, partition_column, changed_dates), changed_dates
    )
