"""Incrementally refresh the stored summary history, recomputing only the periods that changed."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.functions.dates import epoch_micros
from tieout.operators.filters import for_periods, loaded_before
from tieout.operators.totals import checksum, checksums_by_date
from tieout.plans.history import HISTORY_SCHEMA, portfolio_reconciliation_history
from tieout.schemas import FLAG, build_schema
from tieout.sources.books import Books
from tieout.sources.store import Store, Table
from tieout.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

HISTORY = Table("history", build_schema(HISTORY_SCHEMA, refreshed=FLAG), ("period",))

# Maps each fact table to the date column that determines which period a row affects.
DATE_COLUMNS = {"ledger": "period", "positions": "position_date"}


def refresh_history(
    books: Books, store_dir: str, before: datetime | None = None
) -> list[date]:
    """Refresh the stored history from the rows loaded before the cutoff.

    Returns the rewritten periods: those whose source checksums changed since they were stored,
    regardless of when the rows were loaded. A change to accounts or portfolios recomputes every
    period. ``refreshed`` is false for the initial load and true for periods written by later
    calls. A cutoff earlier than the stored watermark is a no-op.
    """
    store = Store(books.spark, store_dir)
    watermark = epoch_micros(before or datetime.max)
    if watermark < store.notes.get("horizon", watermark):
        return []

    facts = {name: loaded_before(books.table(name), before) for name in DATE_COLUMNS}
    source_checksums = _compute_period_checksums(books.replace(**facts))
    changes = source_checksums.items() ^ store.notes.get("sources", {}).items()
    periods = sorted({date.fromisoformat(day) for day, _ in changes})
    log.info("Redoing periods: %s", ", ".join(map(str, periods)))

    is_refresh = store.has(HISTORY)
    if periods or not is_refresh:
        affected_facts = {
            name: for_periods(facts[name], DATE_COLUMNS[name], periods)
            for name in facts
        }
        history = portfolio_reconciliation_history(books.replace(**affected_facts))
        store.replace(
            HISTORY, history.withColumn("refreshed", lit(is_refresh)), periods
        )
        store.commit(horizon=watermark, sources=source_checksums)
    return periods


def read_history(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the stored summary history for all periods."""
    return Store(spark, store_dir).read(HISTORY)


def _compute_period_checksums(books: Books) -> dict[str, str]:
    """Return the combined checksums of all inputs to each period's summary."""
    ledger, positions, accounts, portfolios = run_concurrently(
        books.spark,
        lambda: checksums_by_date(books.ledger, "period"),
        lambda: checksums_by_date(books.positions, "position_date"),
        lambda: books.accounts.agg(checksum(books.accounts)).first()[0],
        lambda: books.portfolios.agg(checksum(books.portfolios)).first()[0],
    )
    return {
        day.isoformat(): f"{ledger.get(day)} {positions.get(day)} {accounts} {portfolios}"
        for day in ledger.keys() | positions.keys()
        if day
    }
