"""Render the SQL definitions of the published reports from the templates in ``sql``."""

from collections.abc import Mapping
from importlib.resources import files
from string import Template

from tieout.fields import EXCLUDED_FIELDS, FIELD_MEASURES, RECONCILED_FIELDS
from tieout.functions.dates import DATE_PATTERN, FIRST_MONTH_END_DAY
from tieout.plans import requests
from tieout.schemas import INPUT_SCHEMAS
from tieout.sources.books import Books
from tieout.sources.readers import Source, quote_identifier
from tieout.sources.store import NULL_PARTITION
from tieout.workflows.stored_books import STORED_LEDGER, STORED_POSITIONS

STORED_PARTITIONS = {
    table.name: table.partition_by for table in (STORED_LEDGER, STORED_POSITIONS)
}


def to_sql_literals(*values: str) -> str:
    """Format the values as escaped, comma-separated Spark SQL string literals."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )


CONSTANTS = {
    "reconciled_fields": to_sql_literals(*RECONCILED_FIELDS),
    "excluded_fields": to_sql_literals(*EXCLUDED_FIELDS),
    "measure_by_label": ", ".join(
        f"{to_sql_literals(field.lower())}, {measure}"
        for field, measure in FIELD_MEASURES.items()
    ),
    "date_shape": to_sql_literals(DATE_PATTERN),
    "first_month_end_day": str(FIRST_MONTH_END_DAY),
    "empty_date": to_sql_literals(requests.EMPTY_DATE_REASON),
    "bad_format": to_sql_literals(requests.INVALID_FORMAT_REASON),
    "bad_date": to_sql_literals(requests.INVALID_DATE_REASON),
    "bad_month": to_sql_literals(requests.INVALID_MONTH_REASON),
    "bad_year": to_sql_literals(requests.INVALID_YEAR_REASON),
    "bad_day": to_sql_literals(requests.INVALID_DAY_REASON),
    "future_date": to_sql_literals(requests.FUTURE_DATE_REASON),
    "no_run": to_sql_literals(requests.NO_RUN_REASON),
}


def render_sql_definition(name: str, books: Books, settings: Mapping[str, str]) -> str:
    """Render ``sql/<name>.sql``, resolving each placeholder to a setting, input table or template."""
    substitutions = {**CONSTANTS, **settings}
    template = Template(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
    for placeholder in set(template.get_identifiers()) - substitutions.keys():
        if placeholder in INPUT_SCHEMAS:
            substitutions[placeholder] = (
                f"({_build_select_sql(placeholder, books.source(placeholder))})"
            )
        else:
            substitutions[placeholder] = (
                f"({render_sql_definition(placeholder, books, settings)})"
            )
    return template.substitute(substitutions)


def _build_select_sql(table: str, source: Source) -> str:
    if source.options:
        raise ValueError(
            f"SQL cannot name the source of {table}; put it in the catalog first"
        )
    if not source.is_path:
        relation = source.location
    elif source.format == "store":
        relation = _build_committed_rows_sql(table, source.location.rstrip("/"))
    else:
        relation = f"{source.format}.{quote_identifier(source.location)}"
    return f"SELECT {', '.join(source.select_list(table))} FROM {relation}"


def _build_committed_rows_sql(table: str, store_dir: str) -> str:
    """Build SQL that reads only the directories in the store's latest manifest at query time.

    The filter uses only partition columns, so partition pruning skips replaced and uncommitted data.
    """
    partition_path_exprs = ", ".join(
        f"'{column}=' || coalesce(string({column}), '{NULL_PARTITION}')"
        for column in (*STORED_PARTITIONS.get(table, ()), "write_id")
    )
    return f"""parquet.{quote_identifier(f"{store_dir}/{table}")}
        WHERE array_contains(
            (
                SELECT from_json(
                    max_by(value, _metadata.file_name), 'folders MAP<STRING, ARRAY<STRING>>'
                ).folders['{table}']
                FROM text.{quote_identifier(f"{store_dir}/_commits/*.json")}
            ),
            concat_ws('/', {partition_path_exprs})
        )"""
