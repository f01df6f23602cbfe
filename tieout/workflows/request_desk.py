"""Process a log of drill-down requests in batches and persist the responses for later retrieval.

Many requests share the same query, and one response can contain a row for every portfolio. Each
batch therefore stores one response per query key, which each request's outcome references.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, struct, when
from pyspark.sql.types import StructType

from tieout.functions.amounts import fill_missing
from tieout.operators.filters import for_keys, for_periods
from tieout.operators.layout import union_by_name
from tieout.operators.runs import collect_latest_runs, for_runs
from tieout.operators.totals import control_totals
from tieout.plans.answers import get_requested_field_comparisons, get_requested_lines
from tieout.plans.calls import failure_row
from tieout.plans.comparisons import FIELD_SCHEMA, SUMMARY_SCHEMA
from tieout.plans.history import portfolio_reconciliation_history
from tieout.plans.reports import DETAIL_SCHEMA
from tieout.plans.requests import (
    ACCOUNT_LEVEL,
    FIELD_LEVEL,
    OK,
    PORTFOLIO_LEVEL,
    resolve_runs,
    route_requests,
)
from tieout.schemas import DATE, LONG, REQUESTS_SCHEMA, TEXT, TOTAL, build_schema
from tieout.sources.books import Books
from tieout.sources.store import Store, Table
from tieout.sources.workspace import materialize, run_concurrently


@dataclass(frozen=True)
class Level:
    """A drill-down level: its query arguments (besides period), row schema and amount column."""

    name: str
    arguments: tuple[str, ...]
    row: StructType
    amount: str

    @property
    def table(self) -> Table:
        """The table that stores this level's responses."""
        key_schema = build_schema(
            batch_no=LONG, period=DATE, **dict.fromkeys(self.arguments, TEXT)
        )
        return Table(
            f"{self.name}_answers", build_schema(key_schema, self.row), ("period",)
        )


DRILL_LEVELS = {
    level.name: level
    for level in (
        Level(PORTFOLIO_LEVEL, (), SUMMARY_SCHEMA, "difference"),
        Level(FIELD_LEVEL, ("portfolio_number",), FIELD_SCHEMA, "difference"),
        Level(
            ACCOUNT_LEVEL,
            ("portfolio_number", "financial_field"),
            DETAIL_SCHEMA,
            "value",
        ),
    )
}
OUTCOME_SCHEMA = build_schema(
    drill_level=TEXT,
    period=DATE,
    status=TEXT,
    reason=TEXT,
    answer_rows=LONG,
    answer_total=TOTAL,
)
OUTCOMES = Table(
    "outcomes",
    build_schema(REQUESTS_SCHEMA, OUTCOME_SCHEMA, run_id=LONG, batch_no=LONG),
    ("status",),
)
QUERY_KEY = ("period", "portfolio_number", "financial_field")


def serve_requests(
    books: Books, requests: DataFrame, store_dir: str, today: date | None = None
) -> DataFrame:
    """Process the requests that have not been served yet and return all stored outcomes."""
    store = Store(books.spark, store_dir)
    batch_no = store.notes.get("batch_no", 0) + 1
    pending_requests = requests.join(store.read(OUTCOMES), "request_id", "left_anti")
    routed_requests = materialize(
        route_requests(resolve_runs(pending_requests, books.ledger, today))
    )

    responses = _build_responses(books, for_keys(routed_requests, status=OK))
    writes = [
        partial(
            store.append,
            level.table,
            responses[name].withColumn("batch_no", lit(batch_no)),
        )
        for name, level in DRILL_LEVELS.items()
    ]
    run_concurrently(books.spark, *writes)
    store.append(OUTCOMES, _build_outcomes(routed_requests, store, batch_no))
    store.commit(batch_no=batch_no)
    return store.read(OUTCOMES).select("request_id", *OUTCOME_SCHEMA.names)


def fetch_response(spark: SparkSession, store_dir: str, request_id: int) -> DataFrame:
    """Return a served request's stored response, or its ``(status, reason)`` row if it failed."""
    store = Store(spark, store_dir)
    outcome = for_keys(store.read(OUTCOMES), request_id=request_id).first()
    if outcome is None:
        raise KeyError(f"Request {request_id} has not been served")
    if outcome.reason:
        return failure_row(spark, outcome.reason)
    level = DRILL_LEVELS[outcome.drill_level]
    filters = {name: outcome[name] for name in ("batch_no", *level.arguments)}
    return for_keys(store.read(level.table, [outcome.period]), **filters).select(
        level.row.names
    )


def _build_responses(
    books: Books, accepted_requests: DataFrame
) -> dict[str, DataFrame]:
    runs = collect_latest_runs(accepted_requests)
    books = books.replace(
        ledger=for_runs(books.ledger, runs),
        positions=for_periods(books.positions, "position_date", runs),
    )
    queries = {
        name: for_keys(accepted_requests, drill_level=name)
        .select("period", *level.arguments)
        .distinct()
        for name, level in DRILL_LEVELS.items()
    }
    # Summary queries are keyed only by period, so there are few enough to broadcast.
    summary_periods = broadcast(queries[PORTFOLIO_LEVEL])
    return {
        PORTFOLIO_LEVEL: portfolio_reconciliation_history(books).join(
            summary_periods, "period"
        ),
        FIELD_LEVEL: get_requested_field_comparisons(books, queries[FIELD_LEVEL]),
        ACCOUNT_LEVEL: get_requested_lines(books, queries[ACCOUNT_LEVEL]),
    }


def _build_outcomes(
    routed_requests: DataFrame, store: Store, batch_no: int
) -> DataFrame:
    totals = union_by_name(
        control_totals(
            for_keys(store.read(level.table), batch_no=batch_no),
            level.amount,
            ["period", *level.arguments],
        )
        for level in DRILL_LEVELS.values()
    )
    # A level's unused arguments are null on both sides, so use a struct as a null-safe join key.
    join_key = struct(*QUERY_KEY).alias("question")
    is_accepted = col("status") == OK
    return (
        routed_requests.select("*", join_key)
        .join(totals.select(join_key, "row_count", "amount_total"), "question", "left")
        .withColumns(
            {
                "batch_no": lit(batch_no),
                "answer_rows": when(is_accepted, fill_missing("row_count")),
                "answer_total": when(is_accepted, fill_missing("amount_total")),
            }
        )
    )
