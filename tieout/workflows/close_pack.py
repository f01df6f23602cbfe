"""Write the close pack: all three drill-down levels of a period, for sign-off."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tieout.functions.amounts import cents_total, exact_total
from tieout.operators.filters import filter_classified, for_period, filter_not_null
from tieout.operators.joins import enrich_ledger, distinct_portfolios
from tieout.operators.layout import union_by_name
from tieout.operators.runs import latest_run
from tieout.plans.calls import validate_call, failure_row
from tieout.plans.comparisons import (
    FIELD_SCHEMA,
    SUMMARY_SCHEMA,
    compare_fields,
    holdings_by_portfolio,
    ledger_by_field,
)
from tieout.plans.reports import DETAIL_SCHEMA, portfolio_reconciliation
from tieout.schemas import TEXT, build_schema
from tieout.sources.books import Books
from tieout.sources.store import Store, Table, create_empty_df
from tieout.sources.workspace import run_concurrently

SUMMARY = Table("summary", SUMMARY_SCHEMA)
FIELDS = Table(
    "fields", build_schema(build_schema(portfolio_number=TEXT), FIELD_SCHEMA)
)
DETAIL = Table(
    "detail",
    build_schema(
        build_schema(portfolio_number=TEXT, financial_field=TEXT), DETAIL_SCHEMA
    ),
)
OUTPUTS = (SUMMARY, FIELDS, DETAIL)


def open_close_pack(
    spark: SparkSession, output_dir: str, period: date, run_id: int
) -> Store:
    """Open the pack for a period and run. Its metadata records both, plus a ``complete`` flag."""
    return Store(
        spark, f"{output_dir.rstrip('/')}/close-{period.isoformat()}-run-{run_id}"
    )


def write_close_pack(
    books: Books,
    date_text: str | None,
    output_dir: str,
    today: date | None = None,
    require_run: bool = True,
) -> DataFrame:
    """Write any outputs missing from the period's close pack and return its sign-off index.

    Each pack belongs to one run, so a reload creates a new pack and a complete pack is immutable.
    Nothing is written if the call fails validation (see :mod:`tieout.plans.calls`).
    """
    call = validate_call(books, date_text, today, require_run)
    if call.reason:
        return failure_row(books.spark, call.reason)
    if call.run_id is None:
        return build_sign_off_index(
            *[create_empty_df(books.spark, table.schema) for table in OUTPUTS]
        )

    pack = open_close_pack(books.spark, output_dir, call.period, call.run_id)
    if not pack.notes.get("complete"):
        output_dfs = _build_pack_outputs(books, call.period, call.run_id)
        missing_tables = [table for table in OUTPUTS if not pack.has(table)]
        writes = [
            partial(pack.replace, table, output_dfs[table.name])
            for table in missing_tables
        ]
        try:
            run_concurrently(books.spark, *writes)
        finally:
            is_complete = all(map(pack.has, OUTPUTS))
            pack.commit(
                period=call.period.isoformat(), run_id=call.run_id, complete=is_complete
            )
    return build_sign_off_index(*map(pack.read, OUTPUTS))


def build_sign_off_index(
    summary: DataFrame, fields: DataFrame, detail: DataFrame
) -> DataFrame:
    """Return each portfolio's row count per output, break count, totals and tie-out status."""
    level = col("level")
    difference = col("difference")
    combined_df = union_by_name(
        [
            summary.select("portfolio_number", lit(SUMMARY.name).alias("level")),
            fields.select(
                "portfolio_number", lit(FIELDS.name).alias("level"), difference
            ),
            detail.select("portfolio_number", lit(DETAIL.name).alias("level"), "value"),
        ]
    )
    return (
        filter_not_null(combined_df, "portfolio_number")
        .groupBy("portfolio_number")
        .agg(
            count_if(level == SUMMARY.name).alias("summary_rows"),
            count_if(level == FIELDS.name).alias("field_rows"),
            count_if(level == DETAIL.name).alias("detail_rows"),
            count_if(difference != 0).alias("break_count"),
            cents_total(F.abs(difference)).alias("gross_difference"),
            exact_total("value").alias("detail_total"),
        )
        .withColumn("is_tied", col("break_count") == 0)
    )


def _build_pack_outputs(
    books: Books, period: date, run_id: int
) -> dict[str, DataFrame]:
    lines = latest_run(books.ledger, period, run_id)
    portfolios = filter_not_null(books.portfolios, "portfolio_number")
    holdings = holdings_by_portfolio(
        for_period(books.positions, "position_date", period)
    )
    fields = compare_fields(
        ledger_by_field(lines, books.accounts, portfolios).drop("period"),
        distinct_portfolios(portfolios).join(holdings, "portfolio_number", "left"),
        keys=["portfolio_number"],
    )
    detail = enrich_ledger(lines, filter_classified(books.accounts), portfolios)
    return {
        SUMMARY.name: portfolio_reconciliation(books, period, run_id),
        FIELDS.name: fields,
        DETAIL.name: detail.withColumnRenamed("balance", "value"),
    }
