"""End-to-end close: ingest deliveries into the stored books, then reconcile the affected periods.

Deliveries are committed atomically with the list of periods pending reconciliation. The result is
committed afterwards with the ``complete`` flag, so an interrupted job resumes from the pending
periods. The opening books are committed with the first deliveries so that positions are written
only once.
"""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, current_timestamp

from tieout.operators.periods import distinct_dates
from tieout.operators.runs import latest_runs
from tieout.operators.scaling import task_count
from tieout.plans.breaks import BREAK_KEY
from tieout.plans.comparisons import FIELD_SCHEMA
from tieout.plans.history import field_reconciliation_history
from tieout.schemas import CENTS, DATE, LONG, TEXT, build_schema
from tieout.sources.books import Books
from tieout.sources.extract import parse_ledger_extract
from tieout.sources.store import Store, Table
from tieout.sources.workspace import materialize, run_concurrently
from tieout.workflows.extract_load import stage_extract
from tieout.workflows.stored_books import (
    STORED_LEDGER,
    STORED_POSITIONS,
    stage_corrections,
)

OPENING_DIFFERENCES = Table(
    "opening_differences",
    build_schema(
        period=DATE,
        portfolio_number=TEXT,
        financial_field=TEXT,
        previous_difference=CENTS,
    ),
    ("period",),
)
CLOSE_RESULT = Table(
    "close_result",
    build_schema(
        build_schema(period=DATE, run_id=LONG, portfolio_number=TEXT),
        FIELD_SCHEMA,
        previous_difference=CENTS,
    ),
    ("period",),
)


def close_from_deliveries(books: Books, store_dir: str) -> DataFrame:
    """Ingest ``ledger_extract`` and ``position_corrections``, and return the field history.

    The first call initializes the store from ``ledger`` and ``positions`` and records their
    differences as ``previous_difference``. Later calls ingest further deliveries, in any order, and
    rewrite only the affected periods. Invalid lines and undated corrections are quarantined.
    """
    store = Store(books.spark, store_dir)
    ingest_deliveries = (
        _update_books if store.has(OPENING_DIFFERENCES) else _initialize_books
    )
    _commit_result(store, ingest_deliveries(store, books))
    return store.read(CLOSE_RESULT)


def is_complete(store: Store) -> bool:
    """Return whether the stored result reflects every ingested delivery."""
    return store.notes.get("complete", False)


def _initialize_books(store: Store, books: Books) -> DataFrame:
    """Commit the opening books with their first deliveries, and return the updated history.

    The source ledger is read only to copy it into the store. The copy's partition metadata then
    provides its periods and runs, and lets both reconciliations prune superseded runs.
    """
    _, corrected_periods = run_concurrently(
        books.spark,
        lambda: store.replace(STORED_LEDGER, books.ledger),
        lambda: stage_corrections(
            store, books.table("position_corrections"), books.positions
        ),
    )
    opening_books = books.replace(ledger=store.read(STORED_LEDGER))
    opening_runs = store.partitions(STORED_LEDGER)

    _ingest_extract(store, books.table("ledger_extract"))
    runs = store.partitions(STORED_LEDGER)
    periods = {*distinct_dates(runs), *corrected_periods}
    updated_books = _read_stored_books(store, books, periods)
    # Deliveries only add rows, so this task count is also sufficient for the opening books.
    num_tasks = task_count(updated_books.ledger, updated_books.positions)

    opening_history = field_reconciliation_history(
        opening_books, opening_runs, num_tasks
    )
    differences = opening_history.withColumnRenamed("difference", "previous_difference")
    store.replace(OPENING_DIFFERENCES, differences)
    _commit_as_pending(store, periods)
    return field_reconciliation_history(updated_books, runs, num_tasks)


def _update_books(store: Store, books: Books) -> DataFrame:
    """Commit further deliveries, and return the updated history of the pending periods."""
    posted_periods, corrected_periods = run_concurrently(
        books.spark,
        lambda: distinct_dates(_ingest_extract(store, books.table("ledger_extract"))),
        lambda: stage_corrections(store, books.table("position_corrections")),
    )
    _commit_as_pending(store, posted_periods + corrected_periods)
    return field_reconciliation_history(
        _read_stored_books(store, books, _get_pending_periods(store))
    )


def _ingest_extract(store: Store, extract: DataFrame) -> DataFrame:
    lines = stage_extract(store, materialize(parse_ledger_extract(extract)))
    store.append(STORED_LEDGER, lines.withColumn("loaded_at", current_timestamp()))
    return lines


def _commit_as_pending(store: Store, periods: Iterable[date]) -> None:
    pending = {*store.notes.get("pending", []), *map(date.isoformat, periods)}
    store.commit(pending=sorted(pending), complete=is_complete(store) and not pending)


def _get_pending_periods(store: Store) -> list[date]:
    return list(map(date.fromisoformat, store.notes["pending"]))


def _read_stored_books(store: Store, books: Books, periods: Collection[date]) -> Books:
    ledger = store.read(STORED_LEDGER, periods)
    positions = store.read(STORED_POSITIONS, periods)
    return books.replace(ledger=ledger, positions=positions)


def _commit_result(store: Store, history: DataFrame) -> None:
    periods = _get_pending_periods(store)
    result_df = history.join(
        store.read(OPENING_DIFFERENCES, periods), list(BREAK_KEY), "left"
    )
    runs = latest_runs(store.partitions(STORED_LEDGER))
    store.replace(CLOSE_RESULT, result_df.join(broadcast(runs), "period"), periods)
    store.commit(pending=[], complete=True)
