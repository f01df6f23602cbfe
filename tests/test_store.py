"""Tests for atomic commits and partition management in the store."""

import pytest

from tests.small_tables import LOADED_AT, MONTH_END, PERIOD
from tests.support import row_multiset, list_data_files, create_input_df
from tieout.schemas import LEDGER_SCHEMA
from tieout.sources.store import Store, Table

LINES_TABLE = Table("lines", LEDGER_SCHEMA, ("period", "run_id"))


def create_ledger_df(spark, *dated_amounts):
    rows = [
        (period, None, "1", "MP", amount, LOADED_AT) for period, amount in dated_amounts
    ]
    return create_input_df(spark, "ledger", rows)


def read_balances(store, dates=None):
    return sorted(row.balance for row in store.read(LINES_TABLE, dates).collect())


def test_uncommitted_writes_are_visible_only_to_writer(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append(LINES_TABLE, create_ledger_df(spark, (PERIOD, 1)))
    assert read_balances(store) == [1]
    assert read_balances(Store(spark, str(tmp_path))) == []

    store.commit(step="first")
    reader = Store(spark, str(tmp_path))
    assert (read_balances(reader), reader.notes) == ([1], {"step": "first"})
    assert reader.read(LINES_TABLE).schema == LEDGER_SCHEMA


def test_replace_preserves_other_partitions_and_existing_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "with space"))
    store.append(
        LINES_TABLE, create_ledger_df(spark, (PERIOD, 1), (MONTH_END, 2), (None, 3))
    )
    files_before = list_data_files(tmp_path)
    assert read_balances(store, [None, PERIOD]) == [1, 3]

    store.replace(LINES_TABLE, create_ledger_df(spark, (PERIOD, 10)), [PERIOD, None])
    assert read_balances(store) == [2, 10]
    assert files_before < list_data_files(tmp_path)
    assert len(store.unused_folders(LINES_TABLE)) == 2


def test_lists_partitions_without_scanning_files(spark, awkward_books, tmp_path):
    store = Store(spark, str(tmp_path))
    store.append(LINES_TABLE, awkward_books.ledger.limit(0))
    assert store.partitions(LINES_TABLE).collect() == []

    for _ in range(2):
        store.append(LINES_TABLE, awkward_books.ledger)
    partitions_df = store.partitions(LINES_TABLE)
    runs_df = awkward_books.ledger.select("period", "run_id")
    assert (partitions_df.dtypes, row_multiset(partitions_df)) == (
        runs_df.dtypes,
        row_multiset(runs_df.distinct()),
    )
    assert partitions_df.inputFiles() == []


def test_rejects_conflicting_concurrent_commit(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit(writer="first")
    with pytest.raises(FileExistsError):
        second_writer.commit(writer="second")
    assert Store(spark, str(tmp_path)).notes == {"writer": "first"}


def test_repeated_appends_trigger_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tieout.sources.store.FOLDERS_PER_MERGE", 3)
    store = Store(spark, str(tmp_path))
    store.append(LINES_TABLE, create_ledger_df(spark, (MONTH_END, 99)))
    month_end_files = store.read(LINES_TABLE).inputFiles()
    for amount in range(10):
        store.append(LINES_TABLE, create_ledger_df(spark, (PERIOD, amount)))
    assert read_balances(store) == [*range(10), 99]
    assert len(store.read(LINES_TABLE, [PERIOD]).inputFiles()) == 2
    assert store.read(LINES_TABLE, [MONTH_END]).inputFiles() == month_end_files
