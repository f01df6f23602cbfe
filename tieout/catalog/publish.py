"""Register the reports as views and table functions, either temporary or persisted in a schema.

Reports are defined as SQL text that references the sources, rather than as stored DataFrames. A
DataFrame caches its initial file listing, whereas SQL text is resolved on every query, so a
published report always reflects the current source data.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.catalog.definitions import render_sql_definition
from tieout.schemas import PORTFOLIOS_SCHEMA
from tieout.sources.books import Books
from tieout.sources.readers import quote_identifier
from tieout.sources.workspace import materialize, run_concurrently

VIEWS = (
    "latest_account_balances",
    "current_client_balances",
    "current_portfolio_reconciliation",
)

# Table functions and their parameter types. report_date must already be validated.
FUNCTIONS = {
    "account_detail": {"portfolio": "STRING", "report_date": "DATE", "field": "STRING"},
    "field_reconciliation": {"portfolio": "STRING", "report_date": "DATE"},
    "portfolio_reconciliation": {"report_date": "DATE"},
    "account_lookup": {"account": "STRING", "report_date": "DATE"},
    "portfolio_balance": {"portfolio": "STRING", "report_date": "DATE"},
    "portfolio_totals": {"report_date": "DATE"},
}

# Functions that take a raw date string: name -> (date-parsing SQL definition, string parameters).
CALLS = {
    "check_date": ("exact_date", ["date_text"]),
    "check_period": ("repaired_date", ["date_text"]),
    "check_call": ("repaired_date", ["portfolio", "date_text", "field"]),
    "call_drill_down": ("repaired_date", ["portfolio", "date_text", "field"]),
    "call_portfolio_balance": ("repaired_date", ["portfolio", "date_text"]),
    "call_account_lookup": ("exact_date", ["account", "date_text"]),
    "call_portfolio_totals": ("exact_date", ["date_text"]),
}


def publish_views(
    books: Books, today: date | None = None, schema: str | None = None
) -> None:
    """Create or replace the three report views. ``today`` defaults to the date at query time."""
    statements = [
        f"{_build_create_clause('VIEW', name, schema)} AS {render_sql_definition(name, books, _today_setting(today))}"
        for name in VIEWS
    ]
    _execute(books, statements)


def publish_functions(books: Books, schema: str | None = None) -> None:
    """Create or replace the six parameterized reports as SQL table functions.

    Spark rejects schema-qualified table function calls, so call permanent ones after ``USE schema``.
    """
    settings = {"report_date": "report_date"}
    statements = [
        _build_function_ddl(
            name, parameters, schema, render_sql_definition(name, books, settings)
        )
        for name, parameters in FUNCTIONS.items()
    ]
    _execute(books, statements)


def publish_calls(
    books: Books, today: date | None = None, schema: str | None = None
) -> None:
    """Create or replace the table functions that take a raw date string and never raise an error.

    A ``check_`` function returns one row with the ``status`` and ``reason``. A ``call_`` function
    returns that row, with ``row_type`` 'call', followed by the report rows, with ``row_type``
    'answer', so that a failure cannot be mistaken for an empty result. ``today`` defaults to the
    date at query time.
    """
    statements = []
    for name, (date_parser, parameters) in CALLS.items():
        settings = _today_setting(today)
        settings["report_date"] = (
            f"({render_sql_definition(date_parser, books, settings)})"
        )
        param_types = dict.fromkeys(parameters, "STRING")
        statements.append(
            _build_function_ddl(
                name, param_types, schema, render_sql_definition(name, books, settings)
            )
        )
    _execute(books, statements)


@contextmanager
def using_schema(spark: SparkSession, schema: str | None) -> Iterator[None]:
    """Set the current schema, if one is given, and restore the previous one on exit."""
    previous_schema = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(
        quote_identifier(schema) if schema else previous_schema
    )
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_schema)


def snapshot_portfolios(portfolios: DataFrame, name: str) -> DataFrame:
    """Snapshot the portfolio mapping as the temp view ``name``, unless that name already exists.

    The snapshot is materialized rather than cached, since a cache would reread the live mapping
    after an executor loss. Use it in reports through ``books.replace(portfolios=name)``.
    """
    spark = portfolios.sparkSession
    if not spark.catalog.tableExists(name):
        materialize(portfolios.select(PORTFOLIOS_SCHEMA.names)).createTempView(name)
    return spark.table(name)


def _today_setting(today: date | None) -> dict[str, str]:
    return {"today": f"DATE '{today.isoformat()}'" if today else "current_date()"}


def _build_create_clause(object_type: str, name: str, schema: str | None) -> str:
    target = (
        f"{object_type} {quote_identifier(schema)}.{name}"
        if schema
        else f"TEMPORARY {object_type} {name}"
    )
    return f"CREATE OR REPLACE {target}"


def _build_function_ddl(
    name: str, param_types: Mapping[str, str], schema: str | None, query: str
) -> str:
    parameters = ", ".join(map(" ".join, param_types.items()))
    return f"{_build_create_clause('FUNCTION', name, schema)}({parameters}) RETURNS TABLE RETURN {query}"


def _execute(books: Books, statements: list[str]) -> None:
    run_concurrently(
        books.spark, *[partial(books.spark.sql, statement) for statement in statements]
    )
