"""Ledger run selection. The highest run ID in a period supersedes all its earlier runs.

The latest run is always determined from all lines in the period, before any other filter, so a
product missing from that run does not fall back to an older one.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    map_from_arrays,
    try_element_at,
)

from tieout.functions.dates import date_literal
from tieout.operators.filters import for_keys, for_period, filter_not_null

RUN_KEY = ("period", "run_id")
MIN_RUN_ID = -(2**63)


def has_run_key() -> Column:
    """Return a predicate for ledger lines with a non-null ``period`` and ``run_id``."""
    return col("period").isNotNull() & col("run_id").isNotNull()


def max_run(ledger: DataFrame, period: date) -> DataFrame:
    """Return one row with the period's maximum ``run_id``, which is null if there are no runs."""
    return for_period(ledger, "period", period).agg(F.max("run_id").alias("run_id"))


def latest_runs(ledger: DataFrame) -> DataFrame:
    """Return the latest ``(period, run_id)`` for each period that has a run.

    There is at most one 12-byte row per calendar day, so it is safe to broadcast at any ledger size.
    """
    latest = (
        filter_not_null(ledger, "period")
        .groupBy("period")
        .agg(F.max("run_id").alias("run_id"))
    )
    # Acts as a null check. Dynamic partition pruning needs a comparison to skip superseded runs.
    return latest.filter(col("run_id") >= MIN_RUN_ID)


def collect_latest_runs(ledger: DataFrame) -> dict[date, int]:
    """Collect :func:`latest_runs` into a dict, for jobs that pin runs across multiple writes."""
    return dict(latest_runs(ledger).collect())


def latest_run_per_period(
    ledger: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Filter to each period's latest run without shuffling the ledger lines.

    Pass the ledger's ``(period, run_id)`` pairs as ``runs`` if they are known, to save a scan.
    """
    latest = latest_runs(ledger if runs is None else runs)
    return ledger.join(broadcast(latest), list(RUN_KEY), "left_semi")


def latest_run(ledger: DataFrame, period: date, run_id: int | None = None) -> DataFrame:
    """Filter to one period's latest run. Pass ``run_id``, if known, to skip the lookup."""
    lines = for_period(ledger, "period", period)
    return (
        latest_run_per_period(lines)
        if run_id is None
        else for_keys(lines, run_id=run_id)
    )


def for_runs(df: DataFrame, runs: Mapping[date, int]) -> DataFrame:
    """Keep rows that match a ``(period, run_id)`` pair in ``runs``."""
    if not runs:
        return df.limit(0)
    periods = array([date_literal(period) for period in runs])
    run_map = map_from_arrays(periods, lit(list(runs.values())))
    run_id = col("run_id")
    # The map lookup makes isin() logically redundant, but only isin() is pushed down to the scan.
    return df.filter(
        run_id.isin(*runs.values()) & (run_id == try_element_at(run_map, "period"))
    )


def with_latest_run_id(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the ``latest_run_id`` of each row's period, or null if the period has no run."""
    latest = latest_runs(ledger).withColumnRenamed("run_id", "latest_run_id")
    return df.join(broadcast(latest), "period", "left")


def in_periods_with_run(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Keep rows whose period has a ledger run."""
    return df.join(broadcast(latest_runs(ledger)), "period", "left_semi")


def all_runs(ledger: DataFrame) -> DataFrame:
    """Return the ledger's distinct non-null ``(period, run_id)`` pairs."""
    return ledger.filter(has_run_key()).select(*RUN_KEY).distinct()
