"""Streaming jobs that enrich, aggregate and sessionize ledger lines."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros, when, window
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.amounts import exact_total
from tieout.operators.filters import filter_not_null
from tieout.operators.joins import with_accounts
from tieout.operators.layout import union_by_name
from tieout.operators.periods import distinct_dates
from tieout.operators.runs import RUN_KEY, for_runs, has_run_key
from tieout.operators.scaling import broadcast_if_small, join_on_hot_key
from tieout.schemas import (
    AMOUNT,
    DATE,
    TIMESTAMP,
    LEDGER_SCHEMA,
    LONG,
    TEXT,
    TOTAL,
    build_schema,
)
from tieout.sources.store import Store, Table
from tieout.sources.workspace import cached
from tieout.streaming.sinks import merge_into_store
from tieout.workflows.current_ledger import update_latest_runs

LABELLED_LINES = Table(
    "labelled",
    build_schema(
        period=DATE,
        run_id=LONG,
        account_number=TEXT,
        account_description=TEXT,
        financial_field=TEXT,
        major_product=TEXT,
        portfolio_number=TEXT,
        portfolio_description=TEXT,
        balance=AMOUNT,
    ),
    ("period",),
)
UNMATCHED_LINES = Table("quarantine", build_schema(LEDGER_SCHEMA, reason=TEXT))
RUN_TOTALS = Table(
    "latest_run_totals",
    build_schema(
        period=DATE,
        major_product=TEXT,
        run_id=LONG,
        line_count=LONG,
        total_balance=TOTAL,
    ),
    ("period",),
)
LOAD_SESSIONS = Table(
    "waves",
    build_schema(
        period=DATE,
        run_id=LONG,
        first_loaded_at=TIMESTAMP,
        last_loaded_at=TIMESTAMP,
        line_count=LONG,
        total_balance=TOTAL,
    ),
    ("period",),
)

SESSION_GAP = timedelta(minutes=30)


def start_enriched_ledger(
    lines: DataFrame,
    accounts: DataFrame,
    portfolios: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append lines enriched with account and portfolio details; quarantine unmatched lines once."""

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        with cached(enrich_lines(batch_df, accounts, portfolios)) as enriched_df:
            matched_df = with_accounts(
                enriched_df.filter(col("reason").isNull()), accounts
            )
            store.append(LABELLED_LINES, matched_df)
            store.append(UNMATCHED_LINES, filter_not_null(enriched_df, "reason"))

    return [merge_into_store(lines, output_dir, merge_batch, interval)]


def enrich_lines(
    lines: DataFrame, accounts: DataFrame, portfolios: DataFrame
) -> DataFrame:
    """Join each line to its product's portfolios. Unmatched lines appear once with a ``reason``."""
    known_accounts = (
        accounts.select("account_number")
        .distinct()
        .withColumn("has_account", lit(True))
    )
    portfolio_lookup = portfolios.withColumnRenamed("major_product", "listed_product")
    join_condition = col("has_account") & (
        col("major_product") == col("listed_product")
    )
    reason = when(col("has_account").isNull(), "unknown_account").when(
        col("listed_product").isNull(), "unknown_product"
    )
    return (
        join_on_hot_key(
            lines, broadcast_if_small(known_accounts), "account_number", how="left"
        )
        .join(portfolio_lookup, join_condition, "left")
        .withColumn("reason", reason)
        .drop("has_account", "listed_product")
    )


def start_latest_run_totals(
    lines: DataFrame, store_dir: str, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain product balances for each period's latest run.

    A higher run ID replaces all totals for its period. The stored totals are the only state, so no
    state is retained for superseded runs.
    """

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        line_totals = batch_df.withColumns(
            {"line_count": lit(1), "total_balance": col("balance")}
        )
        with cached(_aggregate_product_totals(line_totals)) as batch_totals:
            runs = update_latest_runs(store, batch_totals).accepted
            latest_totals = for_runs(
                union_by_name([store.read(RUN_TOTALS, runs), batch_totals]), runs
            )
            store.replace(RUN_TOTALS, _aggregate_product_totals(latest_totals), runs)

    keyed_lines = lines.filter(has_run_key()).select(
        *RUN_KEY, "major_product", "balance"
    )
    return [merge_into_store(keyed_lines, store_dir, merge_batch, interval)]


def start_load_sessions(
    lines: DataFrame,
    store_dir: str,
    interval: str | None = None,
    gap: timedelta = SESSION_GAP,
) -> list[StreamingQuery]:
    """Sessionize each run's lines by load time. Inactivity longer than ``gap`` ends a session.

    A session window would shuffle an entire run to one task. Lines in the same tumbling window of
    length ``gap`` always share a session, so they are pre-aggregated by window and only the
    windows are merged into sessions.
    """
    gap_micros = gap // timedelta(microseconds=1)

    def merge_batch(store: Store, batch_df: DataFrame) -> None:
        window_totals = batch_df.groupBy(
            *RUN_KEY, window("loaded_at", f"{gap_micros} microseconds")
        ).agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            count("*").alias("line_count"),
            exact_total("balance").alias("total_balance"),
        )
        with cached(window_totals.drop("window")) as batch_spans:
            periods = distinct_dates(batch_spans)
            spans = union_by_name([store.read(LOAD_SESSIONS, periods), batch_spans])
            store.replace(
                LOAD_SESSIONS, _merge_spans_into_sessions(spans, gap_micros), periods
            )

    keyed_lines = lines.filter(has_run_key()).select(*RUN_KEY, "balance", "loaded_at")
    return [merge_into_store(keyed_lines, store_dir, merge_batch, interval)]


def _aggregate_product_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(*RUN_KEY, "major_product").agg(
        F.sum("line_count").alias("line_count"),
        exact_total("total_balance").alias("total_balance"),
    )


def _merge_spans_into_sessions(spans: DataFrame, gap_micros: int) -> DataFrame:
    span_start = col("first_loaded_at")
    span_end = col("last_loaded_at")
    run_window = Window.partitionBy(*RUN_KEY).orderBy(span_start)
    max_prior_end = F.max(span_end).over(
        run_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = unix_micros(span_start) - unix_micros(max_prior_end) <= gap_micros
    return (
        spans.withColumn(
            "wave_start", when(is_same_session, None).otherwise(span_start)
        )
        .withColumn("first_loaded_at", F.max("wave_start").over(run_window))
        .groupBy(*RUN_KEY, "first_loaded_at")
        .agg(
            F.max(span_end).alias("last_loaded_at"),
            F.sum("line_count").alias("line_count"),
            F.sum("total_balance").alias("total_balance"),
        )
    )
