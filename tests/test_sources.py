"""Test reading tables from files, the catalog and source configs, and resolving the workspace."""

import json
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.small_tables import PERIOD, TODAY
from tests.support import row_multiset, settings
from tieout import Books, Source, drill_down
from tieout.operators.runs import all_runs
from tieout.schemas import LEDGER_SCHEMA, LEDGER_LINE_SCHEMA
from tieout.sources.readers import MissingColumnsError, read_table
from tieout.sources.workspace import materialize, run_concurrently, get_workspace_dir


def test_source_columns_are_renamed_and_cast_to_schema(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    header = "Day,LOAD,GL no.,major_product,balance,note"
    csv_path.write_text(f"{header}\n2023-10-01,2,007, MP1 ,1.2345,x\n")
    source = Source(
        str(csv_path),
        format="csv",
        options={"header": "true"},
        renames={"Day": "period", "load": "run_id", "GL no.": "account_number"},
        without=["loaded_at"],
    )
    ledger = read_table(spark, "ledger", source)
    assert ledger.schema == LEDGER_LINE_SCHEMA
    assert ledger.collect() == [(PERIOD, 2, "007", " MP1 ", Decimal("1.2345"))]


def test_reads_catalog_table(spark, small_books):
    small_books.ledger.write.format("orc").saveAsTable("ledger_in_catalog")
    assert row_multiset(
        read_table(spark, "ledger", "default.ledger_in_catalog")
    ) == row_multiset(small_books.ledger)


def test_partition_columns_are_read_with_declared_types(spark, small_books, tmp_path):
    small_books.ledger.write.partitionBy("period", "run_id").parquet(
        f"{tmp_path}/ledger"
    )
    ledger = read_table(spark, "ledger", f"{tmp_path}/ledger")
    assert ledger.schema == LEDGER_SCHEMA
    assert row_multiset(ledger) == row_multiset(small_books.ledger)


def test_missing_columns_raise_error_with_column_names(spark, small_books, tmp_path):
    small_books.ledger.drop("run_id", "balance").write.parquet(
        f"{tmp_path}/ledger.parquet"
    )
    books = Books.open(spark, str(tmp_path))
    with pytest.raises(MissingColumnsError, match="lacks: run_id, balance"):
        books.preload("ledger")
    with pytest.raises(MissingColumnsError, match="lacks: run_id, balance"):
        books.stream("ledger")


def test_loads_sources_from_json_config(spark, small_dir, small_books, tmp_path):
    small_books.accounts.toDF("number", "label", "financial_field").createTempView(
        "own_chart"
    )
    renames = {"number": "account_number", "label": "account_description"}
    source_config = {
        "ledger": {"location": f"{small_dir}/ledger.parquet", "without": ["loaded_at"]},
        "portfolios": {"location": f"{small_dir}/portfolios.parquet"},
        "accounts": {"location": "own_chart", "renames": renames},
    }
    (tmp_path / "sources.json").write_text(json.dumps(source_config))
    books = Books.open(spark, f"{tmp_path}/sources.json")
    args = ("Portfolio123", "2023-10-01", "Book Value", TODAY)
    assert row_multiset(drill_down(books, *args)) == row_multiset(
        drill_down(small_books, *args)
    )


def test_rejects_unknown_table_name(spark):
    with pytest.raises(ValueError, match="legder"):
        Books(spark, legder="anywhere")


def mock_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_workspace_requires_configured_checkpoint_dir():
    assert get_workspace_dir(mock_cluster_session("hdfs:///work")) == "hdfs:///work"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_workspace_dir(mock_cluster_session(None))


def test_local_session_falls_back_to_temp_dir():
    session = mock_cluster_session(None)
    session.sparkContext.master = "local[2]"
    assert Path(get_workspace_dir(session)).is_dir()


def test_materialize_resets_join_size_estimate(spark, capsys):
    df = spark.range(10_000)
    materialized_df = materialize(df.join(df, "id").join(df, "id"))
    spark.range(10**9).join(materialized_df, "id").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_materialized_dataframe_can_be_joined_to_its_source(spark, small_books):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        runs = materialize(all_runs(small_books.ledger))
        assert (
            small_books.ledger.join(runs, runs.columns).count()
            == small_books.ledger.count()
        )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
