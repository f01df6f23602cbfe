"""Tests that streaming jobs match batch results in any arrival order and recover from failures."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.small_tables import LOADED_AT, MONTH_END, PERIOD, SMALL_TABLES
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    row_multiset,
    append_data_file,
    stopped_before_commit,
)
from tieout import Books, Source
from tieout.jobs import streams
from tieout.schemas import INPUT_SCHEMAS
from tieout.sources.store import Store
from tieout.streaming import ledger, reconciliation, requests
from tieout.streaming.sinks import await_all

# Maps each streaming job to the tables it reads as streams.
STREAMED_TABLES_BY_JOB = {
    "stream_enriched_ledger": ["ledger"],
    "stream_latest_run_totals": ["ledger"],
    "stream_load_waves": ["ledger"],
    "stream_corrected_holdings": ["position_corrections"],
    "stream_portfolio_reconciliation": ["ledger", "positions"],
    "stream_request_checks": ["requests"],
    "stream_request_failure_rates": ["requests"],
}


def split_into_batches(table, rows):
    """Split rows into three batches. For the ledger: lower runs, the highest run, then a mix."""
    if table != "ledger":
        return [rows[start::3] for start in range(3)]
    sorted_rows = sorted(rows, key=lambda line: line[1] or 0)
    return [
        sorted_rows[100:300],
        sorted_rows[300:700],
        sorted_rows[:100] + sorted_rows[700:],
    ]


def simulate_uncommitted_batch(output_dir, batch_id):
    """Simulate a failure after a batch is stored but before Spark commits it to the checkpoint."""
    commit_files = [
        path
        for path in Path(output_dir, "_progress").rglob("commits/*")
        if path.name in (f"{batch_id}", f".{batch_id}.crc")
    ]
    assert commit_files
    for path in commit_files:
        path.unlink()


@pytest.mark.parametrize("name", STREAMED_TABLES_BY_JOB)
def test_stream_matches_sql_after_batch_replay(
    spark, awkward_rows, awkward_dir, tmp_path, name
):
    for table in awkward_rows.keys() - set(STREAMED_TABLES_BY_JOB[name]):
        pq.write_table(
            create_arrow_table(table, awkward_rows[table]),
            tmp_path / f"{table}.parquet",
        )
    output_dir = str(tmp_path / "output")

    for batch_id in range(3):
        for table in STREAMED_TABLES_BY_JOB[name]:
            append_data_file(
                tmp_path,
                table,
                split_into_batches(table, awkward_rows[table])[batch_id],
            )
        result_df = getattr(streams, name)(spark, str(tmp_path), output_dir)
        if batch_id == 1:
            simulate_uncommitted_batch(output_dir, 1)

    assert_matches_sql(result_df, name, awkward_dir)


def test_uncommitted_batch_is_applied_exactly_once_after_restart(spark, tmp_path):
    def run_totals_stream():
        totals_df = streams.stream_latest_run_totals(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
        return row_multiset(totals_df, ["major_product", "run_id", "total_balance"])

    append_data_file(tmp_path, "ledger", [(PERIOD, 1, "1", "MP1", 5, LOADED_AT)])
    append_data_file(tmp_path, "ledger", [(PERIOD, 1, "1", "MP2", 6, LOADED_AT)])
    assert run_totals_stream() == {("MP1", 1, 5): 1, ("MP2", 1, 6): 1}
    append_data_file(tmp_path, "ledger", [(PERIOD, 2, "1", "MP1", 7, LOADED_AT)])
    with stopped_before_commit():
        run_totals_stream()
    assert Store(spark, f"{tmp_path}/store").read(ledger.RUN_TOTALS).count() == 2
    assert run_totals_stream() == {("MP1", 2, 7): 1}


def test_rejects_store_ahead_of_stream_checkpoint(spark, small_dir, tmp_path):
    Store(spark, str(tmp_path)).commit(batch_id=7)
    with pytest.raises(Exception, match="is at batch 7, its stream at 0"):
        streams.stream_load_waves(spark, small_dir, str(tmp_path))


def test_late_arriving_line_merges_two_load_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*minute_offsets):
        lines = [
            (PERIOD, 1, "1", "MP1", 1, LOADED_AT + timedelta(minutes=offset))
            for offset in minute_offsets
        ]
        append_data_file(tmp_path, "ledger", lines)
        sessions_df = streams.stream_load_waves(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
        return [
            row.line_count for row in sessions_df.orderBy("first_loaded_at").collect()
        ]

    assert ingest_and_get_session_sizes(0, 30, 90, 121) == [2, 1, 1]
    assert ingest_and_get_session_sizes(60) == [4, 1]


def test_removes_group_when_last_lot_is_cancelled(spark, tmp_path):
    def ingest_and_get_portfolios(correction_id, cancel_ind, portfolio):
        row = (
            correction_id,
            1,
            PERIOD,
            cancel_ind,
            portfolio,
            "USD",
            1,
            1,
            1,
            1,
            LOADED_AT,
        )
        append_data_file(tmp_path, "position_corrections", [row])
        totals_df = streams.stream_corrected_holdings(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
        return [row.portfolio_number for row in totals_df.collect()]

    append_data_file(
        tmp_path,
        "positions",
        [(PERIOD, "Y", "Old", "USD", 1, 1, 1, 1, 1, LOADED_AT)] * 2,
    )
    assert ingest_and_get_portfolios(1, "N", "New") == ["New"]
    assert ingest_and_get_portfolios(3, "Y", None) == []
    assert ingest_and_get_portfolios(2, "N", "Too late") == []


def test_unmatched_lines_are_quarantined_once(
    spark, awkward_rows, awkward_dir, tmp_path
):
    streams.stream_enriched_ledger(spark, awkward_dir, str(tmp_path))
    accounts = {row[0] for row in awkward_rows["accounts"]} - {None}
    products = {row[1] for row in awkward_rows["portfolios"]} - {None}
    lines = awkward_rows["ledger"]
    unmatched_rows = [
        row for row in lines if row[2] not in accounts or row[3] not in products
    ]
    quarantine_df = Store(spark, str(tmp_path)).read(ledger.UNMATCHED_LINES)
    assert row_multiset(quarantine_df.drop("reason")) == row_multiset(
        create_arrow_table("ledger", unmatched_rows)
    )


def test_running_query_updates_reconciliation_after_each_batch(
    spark, small_books, tmp_path
):
    for table in ("ledger", "positions"):
        (tmp_path / f"{table}.parquet").mkdir()
    source_books = Books.open(spark, str(tmp_path))
    store_dir = f"{tmp_path}/store"
    (query,) = reconciliation.start_portfolio_reconciliation(
        source_books.stream("ledger"),
        source_books.stream("positions"),
        small_books.accounts,
        small_books.portfolios,
        store_dir,
        interval="200 milliseconds",
    )

    def ingest_and_get_differences(table, row):
        append_data_file(tmp_path, table, [row])
        # The first call may return based on a file listing that started before the file was written.
        query.processAllAvailable()
        query.processAllAvailable()
        comparison_df = Store(spark, store_dir).read(reconciliation.COMPARISON)
        return list(row_multiset(comparison_df, ["currency", "difference"]))

    try:
        assert ingest_and_get_differences(
            "ledger", (PERIOD, 1, "1000", "MP1", 9, LOADED_AT)
        ) == [("", 9)]
        lot = (PERIOD, "Y", "Portfolio123", "USD", 0, 7, 0, 0, 1, LOADED_AT)
        assert ingest_and_get_differences("positions", lot) == [("USD", 2)]
        assert (
            ingest_and_get_differences(
                "ledger", (PERIOD, 2, "unknown", "MP1", 9, LOADED_AT)
            )
            == []
        )
    finally:
        query.stop()


def test_period_subtotals_do_not_accumulate_small_files(
    spark, small_books, tmp_path, monkeypatch
):
    file_counts, original_read = [], Store.read

    def read_spy(store, table, dates=None):
        df = original_read(store, table, dates)
        file_counts.append(len(df.inputFiles()))
        return df

    monkeypatch.setattr(Store, "read", read_spy)
    for lot_id in range(20):
        append_data_file(tmp_path, "ledger", [(PERIOD, 1, "1000", "MP1", 9, LOADED_AT)])
        lot = (PERIOD, "Y", "Portfolio123", "USD", 0, 7, 0, 0, lot_id, LOADED_AT)
        append_data_file(tmp_path, "positions", [lot])
    rate_limited_sources = {
        name: Source(f"{tmp_path}/{name}.parquet", options={"maxFilesPerTrigger": "1"})
        for name in ("ledger", "positions")
    }
    stream_dfs = map(Books(spark, **rate_limited_sources).stream, rate_limited_sources)
    static_dfs = (small_books.accounts, small_books.portfolios)
    store_dir = f"{tmp_path}/store"
    await_all(
        reconciliation.start_portfolio_reconciliation(
            *stream_dfs, *static_dfs, store_dir
        )
    )

    store = Store(spark, store_dir)
    assert store.notes["batch_id"] == 19
    assert row_multiset(store.read(reconciliation.COMPARISON), ["difference"]) == {
        (40,): 1
    }
    assert max(file_counts) == 1


@pytest.fixture
def reconcile(spark, tmp_path):
    """Provide a function that reconciles one batch, checks it against SQL and returns the store."""
    for table in INPUT_SCHEMAS.keys() - {"ledger", "positions"}:
        append_data_file(tmp_path, table, SMALL_TABLES.get(table, []))

    def run_batch(lines, lots):
        append_data_file(tmp_path, "ledger", [(*line, LOADED_AT) for line in lines])
        append_data_file(tmp_path, "positions", [(*lot, 1, LOADED_AT) for lot in lots])
        result_df = streams.stream_portfolio_reconciliation(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
        assert_matches_sql(result_df, "stream_portfolio_reconciliation", tmp_path)
        return Store(spark, f"{tmp_path}/store")

    return run_batch


def test_reads_only_required_subtotal_partitions(reconcile, monkeypatch):
    partitions_read, original_read = set(), Store.read

    def read_spy(store, table, dates=None):
        df = original_read(store, table, dates)
        if table is not reconciliation.COMPARISON:
            partitions_read.update(path.split("/")[-3] for path in df.inputFiles())
        return df

    monkeypatch.setattr(Store, "read", read_spy)
    lot = ("Y", "Portfolio123", "USD", 0, 7, -2, 1)
    reconcile(
        [(PERIOD, 1, "1000", "MP1", 9), (MONTH_END, 1, "1000", "MP1", 4)],
        [(PERIOD, *lot)],
    )
    assert partitions_read == set()

    new_run_line = (PERIOD, 2, "1100", "MP1", 3)
    same_run_line = (MONTH_END, 1, "1010", "MP1", -6)
    reconcile([new_run_line, same_run_line], [(MONTH_END, *lot)])
    assert partitions_read == {f"period={MONTH_END}", f"position_date={PERIOD}"}


def test_subtotals_include_nulls_duplicates_and_zero_sum_fields(reconcile):
    lines = [
        ("1000", "MP1", 5),
        ("1000", "MP1", 5),
        ("1100", "MP1", None),
        ("1000", None, 1),
    ]
    lines += [
        ("1200", "MP2", 3),
        ("1200", "MP2", -3),
        ("1900", "MP3", 8),
        (None, "MP3", 8),
    ]
    lots = [
        (PERIOD, "Y", portfolio, None, 1, None, 2, -3)
        for portfolio in ("Portfolio123", None)
    ]
    reconcile([(PERIOD, 1, *line) for line in lines], lots * 2)
    store = reconcile([], [])

    assert row_multiset(
        store.read(reconciliation.LEDGER_SUBTOTALS).drop("period", "run_id")
    ) == {
        ("MP1", "Book Value", 10): 1,
        ("MP1", "Accrued Interest - Asset", 0): 1,
        ("MP2", "Unrealized Gain/Loss - Asset", 0): 1,
        (None, "Book Value", 1): 1,
    }
    assert row_multiset(store.read(reconciliation.HOLDINGS_SUBTOTALS)) == {
        (PERIOD, "Portfolio123", None, 0, 4, -6): 1,
        (PERIOD, None, None, 0, 4, -6): 1,
    }


def test_requests_are_written_exactly_once_after_failure_between_outputs(
    spark, tmp_path
):
    def run_request_checks():
        checked_df = streams.stream_request_checks(
            spark, str(tmp_path), f"{tmp_path}/store"
        )
        return row_multiset(checked_df, ["request_id", "status"])

    def fail_on_quarantine_write(store, table, df):
        if table is requests.FAILED_REQUESTS:
            raise RuntimeError("stopped by the test")
        store.replace(table, df, dates=())

    date_strings = ("2023-10-01", "2023-10-02", "never")
    append_data_file(
        tmp_path,
        "requests",
        [(n, None, day, None, LOADED_AT) for n, day in enumerate(date_strings)],
    )
    append_data_file(tmp_path, "ledger", [(PERIOD, 1, "1", "MP1", 5, LOADED_AT)])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(Store, "append", fail_on_quarantine_write)
        run_request_checks()
    append_data_file(
        tmp_path, "ledger", [(PERIOD + timedelta(days=1), 1, "1", "MP1", 5, LOADED_AT)]
    )
    assert run_request_checks() == {(0, "OK"): 1, (1, "OK"): 1, (2, "FAILED"): 1}
