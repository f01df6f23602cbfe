"""Incrementally merge deliveries into a stored ledger that keeps only each period's latest run."""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.filters import for_periods, loaded_before
from tieout.operators.runs import RUN_KEY, collect_latest_runs, for_runs, has_run_key
from tieout.operators.totals import differing_dates
from tieout.schemas import LEDGER_SCHEMA
from tieout.sources.store import Store, Table
from tieout.sources.workspace import run_concurrently

log = logging.getLogger(__name__)

CURRENT_LEDGER = Table("ledger", LEDGER_SCHEMA, RUN_KEY)
QUARANTINED_LINES = Table("quarantine", LEDGER_SCHEMA)


@dataclass(frozen=True)
class RunChanges:
    """The result of comparing a delivery's runs with the latest stored run of each period.

    Attributes:
        accepted: The delivery's highest run ID per period, unless it is lower than the stored one.
        superseded: The accepted periods whose stored run ID is lower and must be overwritten.
    """

    accepted: dict[date, int]
    superseded: list[date]


def update_latest_runs(store: Store, delivery: DataFrame) -> RunChanges:
    """Compare incoming and stored runs and record each period's highest in the store metadata."""
    stored = {
        date.fromisoformat(day): run for day, run in store.notes.get("runs", {}).items()
    }
    incoming = collect_latest_runs(delivery)
    accepted = {
        day: run for day, run in incoming.items() if run >= stored.get(day, run)
    }
    store.notes["runs"] = {
        day.isoformat(): run for day, run in (stored | accepted).items()
    }
    superseded = [day for day, run in accepted.items() if run > stored.get(day, run)]
    log.info(
        "Taking %d of %d runs, %d as reloads",
        len(accepted),
        len(incoming),
        len(superseded),
    )
    return RunChanges(accepted, superseded)


def merge_delivery(delivery: DataFrame, delivery_id: str, store_dir: str) -> None:
    """Merge a delivery unless its ID was already merged. Deliveries may arrive in any order.

    For each period, a higher run overwrites the stored lines, an equal run is appended and a lower
    run is ignored. Lines with a null period or run ID are quarantined. No stored lines are read.
    """
    store = Store(delivery.sparkSession, store_dir)
    merged_ids = store.notes.get("deliveries", [])
    if delivery_id in merged_ids:
        log.info("Delivery %s has been merged before", delivery_id)
        return
    runs = update_latest_runs(store, delivery)
    _write(
        store,
        for_runs(delivery, runs.accepted),
        delivery.filter(~has_run_key()),
        runs.superseded,
    )
    store.commit(deliveries=[*merged_ids, delivery_id])


def merge_new_lines(
    ledger: DataFrame, store_dir: str, before: datetime | None = None
) -> None:
    """Merge the lines loaded before the cutoff that are missing from the store.

    Lines are compared on all columns rather than against a watermark, so the merge is idempotent
    and the source can be a growing table or individual deliveries in any order.
    Duplicates within a single input are preserved. If separate deliveries can contain identical
    lines (including ``loaded_at``), use :func:`merge_delivery` with a distinct ID for each.
    """
    store = Store(ledger.sparkSession, store_dir)
    incoming_lines = loaded_before(ledger, before).select(LEDGER_SCHEMA.names)
    stored_periods = set(map(date.fromisoformat, store.notes.get("runs", {})))
    runs = update_latest_runs(store, incoming_lines)
    same_run_periods = stored_periods.intersection(runs.accepted).difference(
        runs.superseded
    )

    lines = for_runs(incoming_lines, runs.accepted)
    new_lines = for_periods(lines, "period", runs.accepted.keys() - same_run_periods)
    if same_run_periods:
        stored_lines = loaded_before(
            store.read(CURRENT_LEDGER, same_run_periods), before
        )
        new_lines = new_lines.union(
            _find_missing_lines(
                for_periods(lines, "period", same_run_periods), stored_lines
            )
        )
    invalid_lines = incoming_lines.filter(~has_run_key()).exceptAll(
        store.read(QUARANTINED_LINES)
    )
    _write(store, new_lines, invalid_lines, runs.superseded)
    store.commit()


def read_current_ledger(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the lines of the highest run delivered so far for each period."""
    return Store(spark, store_dir).read(CURRENT_LEDGER)


def _find_missing_lines(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming lines not yet stored, comparing only periods whose checksums differ."""
    periods = differing_dates(incoming, stored, "period")
    return for_periods(incoming, "period", periods).exceptAll(
        for_periods(stored, "period", periods)
    )


def _write(
    store: Store, lines: DataFrame, invalid_lines: DataFrame, superseded: list[date]
) -> None:
    run_concurrently(
        store.spark,
        lambda: store.replace(CURRENT_LEDGER, lines, superseded),
        lambda: store.append(QUARANTINED_LINES, invalid_lines),
    )
