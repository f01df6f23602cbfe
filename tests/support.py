"""Helpers for building test tables and comparing results."""

from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tieout import Books
from tieout.jobs.cross_checks import cross_check_sql
from tieout.schemas import INPUT_SCHEMAS
from tieout.sources.store import Store


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_arrow_table(name, rows):
    """Create an Arrow input table from tuples in column order. Amounts may be integers or strings."""
    schema = to_arrow_schema(INPUT_SCHEMAS[name])

    def coerce_value(value, column):
        return (
            Decimal(value)
            if value is not None and pa.types.is_decimal(column.type)
            else value
        )

    records = [
        {
            column.name: coerce_value(value, column)
            for value, column in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_input_df(spark, name, rows):
    return spark.createDataFrame(create_arrow_table(name, rows))


def create_books(spark, **tables):
    return Books(
        spark,
        **{name: create_input_df(spark, name, rows) for name, rows in tables.items()},
    )


def write_tables(data_dir, tables):
    """Write each input table as a single Parquet file. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def append_data_file(data_dir, name, rows):
    """Atomically add a Parquet part file to a table directory."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    final_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    staging_path = table_dir / "_arriving"
    pq.write_table(create_arrow_table(name, rows), staging_path)
    staging_path.rename(final_path)


def row_multiset(result, columns=None):
    """Return DataFrame or Arrow table rows as a multiset, with doubles rounded to 12 significant digits."""
    table = result if isinstance(result, pa.Table) else result.toArrow()

    def normalize_value(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    values = (
        map(normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    )
    return Counter(zip(*values, strict=True))


def run_sql(query, data_dir):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(result, expected):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    assert sorted(table.column_names) == sorted(expected.column_names)
    assert row_multiset(table) == row_multiset(expected, table.column_names)


def assert_matches_sql(result, name, data_dir):
    assert_same_rows(result, run_sql(cross_check_sql(name), data_dir))


def list_data_files(data_dir):
    """Return the relative paths of all Parquet files under ``data_dir``."""
    return {
        str(path.relative_to(data_dir)) for path in Path(data_dir).rglob("*.parquet")
    }


@contextmanager
def settings(spark, values):
    """Temporarily override Spark SQL configuration values."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def stopped_before_commit():
    """Inject a failure between writing and committing files, and assert that the job raises it."""

    def fail_commit(store, **metadata):
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", fail_commit)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
