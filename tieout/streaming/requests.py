"""Streaming jobs for drill-down requests. ``today`` defaults to each batch's processing date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    floor,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.dates import period_text
from tieout.operators.filters import for_keys
from tieout.operators.periods import distinct_dates
from tieout.operators.runs import latest_runs
from tieout.plans.requests import (
    FAILED,
    OK,
    normalize_periods,
    resolve_runs,
    route_requests,
)
from tieout.schemas import (
    DATE,
    TIMESTAMP,
    LONG,
    RATIO,
    REQUESTS_SCHEMA,
    TEXT,
    build_schema,
)
from tieout.sources.store import Store, Table
from tieout.sources.workspace import cached, materialize
from tieout.streaming.sinks import merge_into_store

VALIDATION_SCHEMA = build_schema(
    drill_level=TEXT, period=DATE, run_id=LONG, status=TEXT, reason=TEXT
)
ACCEPTED_REQUESTS = Table(
    "accepted", build_schema(REQUESTS_SCHEMA, VALIDATION_SCHEMA), ("drill_level",)
)
FAILED_REQUESTS = Table("quarantine", build_schema(REQUESTS_SCHEMA, VALIDATION_SCHEMA))
HOURLY_RATES = Table(
    "hourly_rates",
    build_schema(
        hour_start=TIMESTAMP,
        request_count=LONG,
        failed_count=LONG,
        repaired_count=LONG,
        failure_rate=RATIO,
        day=DATE,
    ),
    ("day",),
)


def start_request_checks(
    requests: DataFrame,
    ledger: DataFrame,
    output_dir: str,
    today: date | None = None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Validate and route each request, appending it to the accepted or quarantine table.

    Each batch is validated once and both tables are committed atomically, so a request is written
    to exactly one of them, even if the stream stops and its inputs change before the restart. The
    ledger's latest runs are looked up once at startup rather than for every batch.
    """

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        with cached(batch_df):
            store.append(ACCEPTED_REQUESTS, for_keys(batch_df, status=OK))
            store.append(FAILED_REQUESTS, for_keys(batch_df, status=FAILED))

    validated_df = route_requests(
        resolve_runs(requests, materialize(latest_runs(ledger)), today)
    )
    return [merge_into_store(validated_df, output_dir, merge_batch, interval)]


def start_failure_rates(
    requests: DataFrame,
    store_dir: str,
    today: date | None = None,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Maintain counts of requests with invalid dates and with repaired dates per UTC hour.

    State is three counters per hour regardless of request volume, and each batch rewrites only the
    affected UTC day partitions.
    """
    hourly_rates = (
        normalize_periods(requests, today=today)
        .groupBy(window("requested_at", "1 hour"))
        .agg(
            count("*").alias("request_count"),
            count_if(col("period").isNull()).alias("failed_count"),
            count_if(period_text(col("period")) != col("date_text")).alias(
                "repaired_count"
            ),
        )
        .withColumns(
            {
                "hour_start": col("window.start"),
                "day": date_from_unix_date(
                    floor(unix_seconds("window.start") / 86_400)
                ),
                "failure_rate": col("failed_count") / col("request_count"),
            }
        )
    )

    def upsert_hourly_rates(store: Store, batch_df: DataFrame) -> None:
        with cached(batch_df.drop("window")) as updates_df:
            days = distinct_dates(updates_df, "day")
            unchanged_df = store.read(HOURLY_RATES, days).join(
                updates_df, "hour_start", "left_anti"
            )
            store.replace(HOURLY_RATES, unchanged_df.unionByName(updates_df), days)

    return [
        merge_into_store(
            hourly_rates, store_dir, upsert_hourly_rates, interval, output_mode="update"
        )
    ]
