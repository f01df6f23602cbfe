"""Storage jobs: load, merge and persist tables. Output defaults to a new workspace directory."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs.defaults import FIRST_CUTOFF, PERIOD_TEXT, SECOND_CUTOFF, TODAY
from tieout.sources.books import Books
from tieout.sources.workspace import generate_workspace_path
from tieout.workflows import (
    close,
    close_pack,
    current_ledger,
    extract_load,
    stored_books,
    stored_history,
)


def load_ledger_extract(
    spark: SparkSession, data: str, store_dir: str | None = None
) -> DataFrame:
    """Load the raw trial balance extract into typed rows and quarantine malformed lines."""
    extract_df = Books.open(spark, data).table("ledger_extract")
    return extract_load.load_ledger_extract(
        extract_df, store_dir or generate_workspace_path(spark, "extract")
    )


def store_books(
    spark: SparkSession, data: str, store_dir: str | None = None
) -> DataFrame:
    """Write ledger and positions by snapshot and return control totals for the stored tables."""
    store_dir = store_dir or generate_workspace_path(spark, "books")
    persisted_books = stored_books.store_books(Books.open(spark, data), store_dir)
    return stored_books.compute_control_totals(persisted_books)


def merge_ledger_runs(
    spark: SparkSession,
    data: str,
    store_dir: str | None = None,
    cutoffs: Sequence[datetime] = (FIRST_CUTOFF, SECOND_CUTOFF),
    delivery_id: str | None = None,
) -> DataFrame:
    """Merge new lines into the stored current ledger, at each cutoff or as one named delivery."""
    ledger_df = Books.open(spark, data).ledger
    store_dir = store_dir or generate_workspace_path(spark, "current-ledger")
    if delivery_id:
        current_ledger.merge_delivery(ledger_df, delivery_id, store_dir)
    else:
        for cutoff in (*sorted(cutoffs), None):
            current_ledger.merge_new_lines(ledger_df, store_dir, before=cutoff)
    return current_ledger.read_current_ledger(spark, store_dir)


def apply_position_corrections(
    spark: SparkSession, data: str, store_dir: str | None = None
) -> DataFrame:
    """Merge pending lot corrections into the stored position history."""
    books = Books.open(spark, data)
    store_dir = store_dir or generate_workspace_path(spark, "books")
    corrections_df = books.table("position_corrections")
    return stored_books.apply_position_corrections(
        books.positions, corrections_df, store_dir
    )


def refresh_reconciliation(
    spark: SparkSession,
    data: str,
    store_dir: str | None = None,
    cutoffs: Sequence[datetime] = (FIRST_CUTOFF,),
) -> DataFrame:
    """Refresh the stored summary history, committing at each cutoff."""
    books = Books.open(spark, data).preload()
    store_dir = store_dir or generate_workspace_path(spark, "history")
    for cutoff in (*sorted(cutoffs), None):
        stored_history.refresh_history(books, store_dir, before=cutoff)
    return stored_history.read_history(spark, store_dir)


def period_close_pack(
    spark: SparkSession,
    data: str,
    output_dir: str | None = None,
    date_text: str = PERIOD_TEXT,
    today: date | None = TODAY,
    require_run: bool = False,
) -> DataFrame:
    """Write all three drill-down levels for a period and return the sign-off index."""
    books = Books.open(spark, data).preload()
    output_dir = output_dir or generate_workspace_path(spark, "close-packs")
    return close_pack.write_close_pack(books, date_text, output_dir, today, require_run)


def close_from_deliveries(
    spark: SparkSession, data: str, store_dir: str | None = None
) -> DataFrame:
    """Load the trial balance extract, apply lot corrections and reconcile the updated books."""
    store_dir = store_dir or generate_workspace_path(spark, "close")
    return close.close_from_deliveries(Books.open(spark, data).preload(), store_dir)
