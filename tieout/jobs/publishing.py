"""Publishing jobs: deploy reports for SQL users and compute control totals for verification."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.catalog import publish
from tieout.jobs.defaults import (
    ACCOUNT,
    FIELD,
    FIRST_CUTOFF,
    PERIOD,
    PERIOD_TEXT,
    PORTFOLIO,
    TODAY,
    YEAR_END,
)
from tieout.operators.filters import loaded_before
from tieout.operators.layout import union_by_name
from tieout.operators.totals import control_totals
from tieout.sources.books import Books
from tieout.sources.readers import Source
from tieout.sources.workspace import (
    materialize,
    generate_workspace_path,
    run_concurrently,
)
from tieout.workflows.stored_books import store_books

_VIEW_READS = {name: name for name in publish.VIEWS}
_FUNCTION_READS = {
    name: f"{name}(:{', :'.join(params)})" for name, params in publish.FUNCTIONS.items()
}


def publish_views(
    spark: SparkSession,
    data: str,
    today: date | None = PERIOD,
    schema: str | None = None,
) -> DataFrame:
    """Publish the three parameterless reports as views and return their control totals."""
    publish.publish_views(Books.open(spark, data), today, schema)
    return _collect_control_totals(spark, schema, _VIEW_READS, {}).withColumnRenamed(
        "report_name", "view_name"
    )


def publish_functions(
    spark: SparkSession,
    data: str,
    schema: str | None = None,
    period: date = YEAR_END,
    portfolio: str = PORTFOLIO,
    field: str = "Accrued Interest - Asset",
    account: str = ACCOUNT,
) -> DataFrame:
    """Publish the six parameterized reports as SQL table functions and return control totals."""
    publish.publish_functions(Books.open(spark, data), schema)
    arguments = {
        "report_date": period,
        "portfolio": portfolio,
        "field": field,
        "account": account,
    }
    return _collect_control_totals(spark, schema, _FUNCTION_READS, arguments)


def sql_report_calls(
    spark: SparkSession,
    data: str,
    schema: str | None = None,
    portfolio: str | None = None,
    date_text: str = PERIOD_TEXT,
    field: str | None = None,
    today: date | None = TODAY,
) -> DataFrame:
    """Publish the SQL functions that accept date strings and use them to run one drill-down."""
    publish.publish_calls(Books.open(spark, data), today, schema)
    with publish.using_schema(spark, schema):
        return spark.sql(
            "SELECT * FROM call_drill_down(?, ?, ?)", [portfolio, date_text, field]
        )


def publish_stored_books(
    spark: SparkSession,
    data: str,
    store_dir: str | None = None,
    schema: str | None = None,
    cutoffs: Sequence[datetime] = (FIRST_CUTOFF,),
    today: date | None = PERIOD,
    period: date = PERIOD,
    portfolio: str = PORTFOLIO,
    field: str = FIELD,
    account: str = ACCOUNT,
) -> DataFrame:
    """Publish all reports once over the stored books and return control totals per load stage."""
    books = Books.open(spark, data)
    fact_tables = ("ledger", "positions")
    store_dir = store_dir or generate_workspace_path(spark, "books")
    stored_books = books.replace(
        **dict.fromkeys(fact_tables, Source(store_dir, format="store"))
    )
    arguments = {
        "report_date": period,
        "portfolio": portfolio,
        "field": field,
        "account": account,
    }
    stage_totals = []
    for stage, cutoff in enumerate((*sorted(cutoffs), None), start=1):
        loaded_tables = {
            name: loaded_before(books.table(name), cutoff) for name in fact_tables
        }
        store_books(books.replace(**loaded_tables), store_dir)
        if stage == 1:
            publish.publish_views(stored_books, today, schema)
            publish.publish_functions(stored_books, schema)
        totals_df = _collect_control_totals(
            spark, schema, _VIEW_READS | _FUNCTION_READS, arguments
        )
        stage_totals.append(
            materialize(totals_df.select(lit(stage).alias("stage"), "*"))
        )
    return union_by_name(stage_totals)


def _collect_control_totals(
    spark: SparkSession, schema: str | None, reads: Mapping[str, str], arguments: dict
) -> DataFrame:
    def compute_totals(name: str) -> DataFrame:
        report_df = spark.sql(f"SELECT * FROM {reads[name]}", arguments)
        amount_col = "value" if "value" in report_df.columns else report_df.columns[-1]
        return control_totals(report_df, amount_col).select(
            lit(name).alias("report_name"), "*"
        )

    with publish.using_schema(spark, schema):
        return union_by_name(
            run_concurrently(spark, *[partial(compute_totals, name) for name in reads])
        )
