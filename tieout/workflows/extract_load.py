"""Load raw trial balance extracts into typed ledger rows and quarantine invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tieout.operators.layout import union_by_name
from tieout.operators.runs import RUN_KEY
from tieout.schemas import (
    LEDGER_EXTRACT_SCHEMA,
    LEDGER_LINE_SCHEMA,
    LONG,
    TEXT,
    build_schema,
)
from tieout.sources.extract import HEADER, LOADED, parse_ledger_extract
from tieout.sources.store import Store, Table
from tieout.sources.workspace import materialize, run_concurrently

LOADED_LINES = Table(
    "loaded", build_schema(LEDGER_LINE_SCHEMA, line_id=LONG, file_name=TEXT), RUN_KEY
)
INVALID_LINES = Table("quarantine", build_schema(LEDGER_EXTRACT_SCHEMA, outcome=TEXT))


def load_ledger_extract(extract: DataFrame, store_dir: str) -> DataFrame:
    """Load the extract lines that are not yet stored and return the outcome of every line."""
    store = Store(extract.sparkSession, store_dir)
    parsed_lines = materialize(parse_ledger_extract(extract))
    stage_extract(store, parsed_lines)
    store.commit()
    return parsed_lines.select(
        "line_id", "file_name", "outcome", *LEDGER_LINE_SCHEMA.names
    )


def stage_extract(store: Store, parsed_lines: DataFrame) -> DataFrame:
    """Stage new parsed lines and return the valid ones. The caller must commit."""
    new_lines = _filter_new_lines(parsed_lines, store)
    outcome = col("outcome")
    valid_lines = new_lines.filter(outcome == LOADED)
    run_concurrently(
        store.spark,
        lambda: store.append(LOADED_LINES, valid_lines),
        lambda: store.append(
            INVALID_LINES, new_lines.filter(~outcome.isin(LOADED, HEADER))
        ),
    )
    return valid_lines


def _filter_new_lines(lines: DataFrame, store: Store) -> DataFrame:
    if not store.has(LOADED_LINES):
        return lines
    # Filter on the incoming ID range so Parquet predicate pushdown can skip earlier extracts.
    min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
    stored_ids = union_by_name(
        store.read(table).select("line_id") for table in (LOADED_LINES, INVALID_LINES)
    )
    ids_in_range = stored_ids.filter(col("line_id").between(min_id, max_id))
    return lines.join(ids_in_range, "line_id", "left_anti")
