"""Tests for jobs that maintain stored tables, covering reruns, failures and out-of-order data."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error, udf, when

from tests.small_tables import LOADED_AT, MONTH_END, PERIOD, SMALL_TABLES, TODAY
from tests.support import (
    assert_matches_sql,
    row_multiset,
    list_data_files,
    append_data_file,
    create_input_df,
    parse_utc_timestamp,
    stopped_before_commit,
)
from tieout import Source, drill_down
from tieout.jobs import storage
from tieout.plans.history import portfolio_reconciliation_history
from tieout.sources.readers import read_table
from tieout.sources.store import Store
from tieout.workflows import (
    close,
    close_pack,
    current_ledger,
    extract_load,
    request_desk,
    stored_books,
    stored_history,
)

LATER_LOADED_AT = parse_utc_timestamp("2023-12-01 06:00")


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


def read_stored_table(spark, store_dir, table):
    return Store(spark, store_dir).read(table)


def get_partition_files(df, partition_date):
    return {path for path in df.inputFiles() if f"={partition_date}/" in path}


def test_deduplicates_lines_across_overlapping_extracts(
    spark, awkward_books, store_dir
):
    extract_df = awkward_books.table("ledger_extract")
    extract_load.load_ledger_extract(extract_df.filter("line_id < 120"), store_dir)
    with stopped_before_commit():
        extract_load.load_ledger_extract(extract_df, store_dir)
    outcomes_df = extract_load.load_ledger_extract(extract_df, store_dir)

    loaded_df = read_stored_table(spark, store_dir, extract_load.LOADED_LINES)
    assert row_multiset(loaded_df) == row_multiset(
        outcomes_df.filter("outcome = 'loaded'"), loaded_df.columns
    )
    quarantine_df = read_stored_table(spark, store_dir, extract_load.INVALID_LINES)
    invalid_df = outcomes_df.filter("outcome LIKE 'bad%'").join(
        extract_df, ["line_id", "file_name"]
    )
    assert row_multiset(quarantine_df) == row_multiset(
        invalid_df, quarantine_df.columns
    )


def test_stored_books_match_source_after_rerun(
    spark, small_books, awkward_books, store_dir
):
    stored_books.store_books(small_books, store_dir)
    stored_books.store_books(awkward_books, store_dir)
    for name in ("ledger", "positions"):
        stored_df = read_table(spark, name, Source(store_dir, format="store"))
        assert stored_df.dtypes == awkward_books.table(name).dtypes
        assert row_multiset(stored_df) == row_multiset(awkward_books.table(name))


def test_store_books_rerun_writes_only_changed_partitions(
    spark, small_books, store_dir
):
    stored_books.store_books(small_books, store_dir)
    files_before = list_data_files(store_dir)
    stored_books.store_books(small_books, store_dir)
    assert list_data_files(store_dir) == files_before

    *unchanged_lines, _month_end_line = SMALL_TABLES["ledger"]
    ledger_df = create_input_df(
        spark, "ledger", [*unchanged_lines, (None, 1, "1000", "MP1", 1, LOADED_AT)]
    )
    updated_books = stored_books.store_books(
        small_books.replace(ledger=ledger_df), store_dir
    )
    assert row_multiset(updated_books.ledger) == row_multiset(ledger_df)
    assert len(list_data_files(store_dir) - files_before) == 1


def test_merge_is_independent_of_delivery_order(
    spark, awkward_rows, awkward_dir, store_dir
):
    sorted_rows = sorted(awkward_rows["ledger"], key=lambda line: line[1] or 0)
    deliveries = {
        "lower runs": sorted_rows[100:300],
        "highest run": sorted_rows[300:700],
        "late lower runs": sorted_rows[:100],
        "stragglers": sorted_rows[700:],
    }
    for delivery_id in [*deliveries, "highest run"]:
        current_ledger.merge_delivery(
            create_input_df(spark, "ledger", deliveries[delivery_id]),
            delivery_id,
            store_dir,
        )

    merged_df = current_ledger.read_current_ledger(spark, store_dir)
    assert_matches_sql(merged_df, "merge_ledger_runs", awkward_dir)
    null_key_df = create_input_df(
        spark, "ledger", [line for line in sorted_rows if None in line[:2]]
    )
    assert row_multiset(
        read_stored_table(spark, store_dir, current_ledger.QUARANTINED_LINES)
    ) == row_multiset(null_key_df)


def test_reload_overwrites_period_atomically(spark, small_books, store_dir):
    current_ledger.merge_new_lines(small_books.ledger, store_dir)
    before_df = current_ledger.read_current_ledger(spark, store_dir)
    reloaded_df = small_books.ledger.union(
        create_input_df(spark, "ledger", [(PERIOD, 3, "1", "MP1", 5, LATER_LOADED_AT)])
    )

    with stopped_before_commit():
        current_ledger.merge_new_lines(reloaded_df, store_dir)
    assert row_multiset(
        current_ledger.read_current_ledger(spark, store_dir)
    ) == row_multiset(before_df)

    for _ in range(2):
        current_ledger.merge_new_lines(reloaded_df, store_dir)
    after_df = current_ledger.read_current_ledger(spark, store_dir)
    assert row_multiset(after_df, ["period", "run_id"]) == {
        (PERIOD, 3): 1,
        (MONTH_END, 1): 1,
    }
    assert (
        get_partition_files(after_df, MONTH_END)
        == get_partition_files(before_df, MONTH_END)
        != set()
    )


def test_applying_corrections_is_idempotent(
    spark, awkward_books, awkward_dir, store_dir
):
    corrections_df = awkward_books.table("position_corrections")

    def apply_corrections(batch_df):
        return stored_books.apply_position_corrections(
            awkward_books.positions, batch_df, store_dir
        )

    uncorrected_df = apply_corrections(corrections_df.limit(0))
    with stopped_before_commit():
        apply_corrections(corrections_df)
    apply_corrections(corrections_df)
    history_df = apply_corrections(corrections_df)

    assert_matches_sql(history_df, "apply_position_corrections", awkward_dir)
    unaffected_date = date(2023, 7, 31)
    assert (
        get_partition_files(history_df, unaffected_date)
        == get_partition_files(uncorrected_df, unaffected_date)
        != set()
    )
    undated_df = corrections_df.filter("position_date IS NULL").distinct()
    assert row_multiset(
        read_stored_table(spark, store_dir, stored_books.UNDATED_CORRECTIONS)
    ) == row_multiset(undated_df)


def test_ignores_stale_out_of_order_correction(spark, small_books, store_dir):
    for correction_id, issued_at in ((1, LATER_LOADED_AT), (2, LOADED_AT)):
        row = (
            correction_id,
            2,
            PERIOD,
            "N",
            "Portfolio123",
            "EUR",
            correction_id,
            0,
            0,
            0,
            issued_at,
        )
        corrections_df = create_input_df(spark, "position_corrections", [row])
        history_df = stored_books.apply_position_corrections(
            small_books.positions, corrections_df, store_dir
        )
    versions = row_multiset(
        history_df.filter("lot_id = 2"), ["most_recent_ind", "book_value"]
    )
    assert versions == {("N", 100): 1, ("Y", 1): 1}


def test_refresh_rewrites_only_changed_periods(spark, small_books, store_dir):
    assert stored_history.refresh_history(small_books, store_dir) == [PERIOD, MONTH_END]
    before_df = stored_history.read_history(spark, store_dir)
    # The new run contains only cash, so all history rows for its period must be removed.
    lines = [*SMALL_TABLES["ledger"], (PERIOD, 3, "1900", "MP1", 5, LATER_LOADED_AT)]
    books = small_books.replace(ledger=create_input_df(spark, "ledger", lines))

    with stopped_before_commit():
        stored_history.refresh_history(books, store_dir)
    assert row_multiset(stored_history.read_history(spark, store_dir)) == row_multiset(
        before_df
    )

    assert stored_history.refresh_history(books, store_dir) == [PERIOD]
    after_df = stored_history.read_history(spark, store_dir)
    assert row_multiset(after_df.drop("refreshed")) == row_multiset(
        portfolio_reconciliation_history(books)
    )
    assert set(after_df.inputFiles()) == get_partition_files(before_df, MONTH_END)

    files_before = list_data_files(store_dir)
    assert stored_history.refresh_history(books, store_dir) == []
    assert (
        stored_history.refresh_history(books, store_dir, before=LATER_LOADED_AT) == []
    )
    assert list_data_files(store_dir) == files_before


@pytest.mark.parametrize("name", ["merge_ledger_runs", "refresh_reconciliation"])
def test_includes_late_arriving_rows_with_old_load_timestamps(
    spark, awkward_rows, awkward_dir, tmp_path, store_dir, name
):
    for table in ("accounts", "portfolios"):
        append_data_file(tmp_path, table, awkward_rows[table])
    for batch_slice in (slice(None, 150), slice(150, None)):
        for table in ("ledger", "positions"):
            newest_first = sorted(
                awkward_rows[table], key=lambda row: row[-1], reverse=True
            )
            append_data_file(tmp_path, table, newest_first[batch_slice])
        result_df = getattr(storage, name)(spark, str(tmp_path), store_dir)
    reference_query = (
        name if name == "merge_ledger_runs" else "portfolio_reconciliation_history"
    )
    assert_matches_sql(result_df.drop("refreshed"), reference_query, awkward_dir)


def test_merges_distinct_deliveries_with_same_run_and_timestamp(
    spark, tmp_path, store_dir
):
    def merge(folder, **options):
        merged_df = storage.merge_ledger_runs(
            spark, f"{tmp_path}/{folder}", store_dir, (), **options
        )
        return sorted(row.balance for row in merged_df.collect())

    for amount in (5, 7):
        lines = [
            (PERIOD, run_id, "1", "MP1", amount, LOADED_AT) for run_id in (1, None)
        ]
        append_data_file(tmp_path / str(amount), "ledger", lines)
    assert [merge(7), merge(5), merge(7)] == [[7], [5, 7], [5, 7]]
    assert (
        read_stored_table(spark, store_dir, current_ledger.QUARANTINED_LINES).count()
        == 2
    )
    assert [merge(7, delivery_id="a second seven") for _ in range(2)] == [[5, 7, 7]] * 2


def test_close_handles_out_of_order_deliveries_and_recovers_from_failure(
    spark, small_books, store_dir, monkeypatch
):
    def run_close(lines, corrections):
        extract_df = create_input_df(
            spark,
            "ledger_extract",
            [(line_id, "file", lines[line_id]) for line_id in lines],
        )
        corrections_df = create_input_df(spark, "position_corrections", corrections)
        books = small_books.replace(
            ledger_extract=extract_df, position_corrections=corrections_df
        )
        return close.close_from_deliveries(books, store_dir)

    def get_book_value_rows(result_df):
        book_value_df = result_df.filter(
            "portfolio_number = 'Portfolio123' AND financial_field = 'Book Value'"
        )
        return set(
            row_multiset(
                book_value_df, ["period", "run_id", "difference", "previous_difference"]
            )
        )

    november = date(2023, 11, 30)
    cent = Decimal("0.01")
    later_lines = {
        3: "2023-10-31|1|1000|MP1|5",
        4: "2023-11-30|1|1000|MP1|8",
        5: "not a line",
    }
    before_df = run_close(later_lines, [])
    assert get_book_value_rows(before_df) == {
        (PERIOD, 2, cent, cent),
        (MONTH_END, 1, 1105, 1100),
        (november, 1, 8, None),
    }

    earlier_lines = {1: "2023-10-31|2|1000|MP1|60", 2: "2023-10-31|2|1000|MP1|60"}
    lot = ("N", "Portfolio123", "USD", 100, 0, 0, 0, LATER_LOADED_AT)
    corrections = [(1, 9, MONTH_END, *lot), (2, 9, None, *lot)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(close, "field_reconciliation_history", lambda books: 1 / 0)
        run_close(earlier_lines, corrections)
    assert not close.is_complete(Store(spark, store_dir))

    after_df = run_close(earlier_lines | later_lines, corrections)
    assert close.is_complete(Store(spark, store_dir))
    assert get_book_value_rows(after_df) - get_book_value_rows(before_df) == {
        (MONTH_END, 2, 20, 1100)
    }
    assert (
        get_partition_files(after_df, november)
        == get_partition_files(before_df, november)
        != set()
    )
    for quarantine_table in (
        extract_load.INVALID_LINES,
        stored_books.UNDATED_CORRECTIONS,
    ):
        assert read_stored_table(spark, store_dir, quarantine_table).count() == 1


def test_initial_close_writes_positions_once(
    spark, awkward_books, awkward_dir, store_dir
):
    result_df = close.close_from_deliveries(awkward_books, store_dir)
    assert_matches_sql(result_df, "close_from_deliveries", awkward_dir)
    assert (
        read_stored_table(spark, store_dir, stored_books.APPLIED_CORRECTIONS).count()
        > 0
    )
    assert Store(spark, store_dir).unused_folders(stored_books.STORED_POSITIONS) == []


def test_initial_close_scans_source_ledger_once(
    spark, awkward_books, awkward_dir, store_dir
):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    books = awkward_books.replace(
        ledger=awkward_books.ledger.filter(count_row.asNondeterministic()())
    )
    result_df = close.close_from_deliveries(books, store_dir)
    assert_matches_sql(result_df, "close_from_deliveries", awkward_dir)
    assert rows_read.value == awkward_books.ledger.count()


def test_interrupted_initial_close_restarts_from_scratch(
    spark, awkward_books, awkward_dir, store_dir
):
    with stopped_before_commit():
        close.close_from_deliveries(awkward_books, store_dir)
    assert not close.is_complete(Store(spark, store_dir))
    result_df = close.close_from_deliveries(awkward_books, store_dir)
    assert_matches_sql(result_df, "close_from_deliveries", awkward_dir)
    positions_df = read_stored_table(spark, store_dir, stored_books.STORED_POSITIONS)
    assert_matches_sql(positions_df, "apply_position_corrections", awkward_dir)


def test_failed_request_does_not_write_close_pack(small_books, tmp_path):
    response_df = close_pack.write_close_pack(
        small_books, "2023-10-27", str(tmp_path), TODAY
    )
    assert response_df.collect() == [("FAILED", "No runid found for period 2023-10-27")]
    assert list(tmp_path.iterdir()) == []


def test_close_pack_restart_writes_only_missing_outputs(spark, small_books, store_dir):
    failing_expr = when(
        col("account_number") == "1000", raise_error("stopped by the test")
    )
    failing_accounts_df = small_books.accounts.withColumn(
        "account_description", failing_expr.cast("string")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        close_pack.write_close_pack(
            small_books.replace(accounts=failing_accounts_df), "2023-10-01", store_dir
        )
    incomplete_pack = close_pack.open_close_pack(spark, store_dir, PERIOD, 2)
    assert incomplete_pack.notes == {
        "period": "2023-10-01",
        "run_id": 2,
        "complete": False,
    }

    index_df = close_pack.write_close_pack(small_books, "2023-10-01", store_dir)
    pack = close_pack.open_close_pack(spark, store_dir, PERIOD, 2)
    assert pack.notes["complete"]
    summary_df = pack.read(close_pack.SUMMARY)
    assert (
        summary_df.inputFiles() == incomplete_pack.read(close_pack.SUMMARY).inputFiles()
    )
    assert row_multiset(summary_df) == row_multiset(
        drill_down(small_books, None, "2023-10-01")
    )
    assert row_multiset(
        index_df, ["portfolio_number", "summary_rows", "field_rows", "detail_rows"]
    ) == {
        ("Portfolio123", 2, 6, 7): 1,
        ("Portfolio456", 1, 5, 1): 1,
        ("Portfolio789", 0, 5, 0): 1,
        ("Portfolio900", 1, 5, 1): 1,
    }


def test_requests_are_served_once_and_responses_are_preserved(
    spark, small_books, store_dir
):
    request_args = [
        (None, "2023-10-01", "Cash"),
        ("Portfolio123", "2023-10-01", None),
        ("Portfolio123", "yesterday", None),
        ("Portfolio123", "2023-10-01", "Book Value"),
        ("Portfolio123", "2023-10-01", "Book Value"),
    ]
    requests_df = create_input_df(
        spark,
        "requests",
        [
            (request_id, *args, LOADED_AT)
            for request_id, args in enumerate(request_args)
        ],
    )
    request_desk.serve_requests(
        small_books, requests_df.filter("request_id < 4"), store_dir
    )

    new_run_df = create_input_df(
        spark, "ledger", [(PERIOD, 3, "1000", "MP1", 5, LATER_LOADED_AT)]
    )
    reloaded_books = small_books.replace(ledger=new_run_df)
    with stopped_before_commit():
        request_desk.serve_requests(reloaded_books, requests_df, store_dir)
    outcomes_df = request_desk.serve_requests(reloaded_books, requests_df, store_dir)

    assert [row.answer_rows for row in sorted(outcomes_df.collect())] == [
        4,
        6,
        None,
        2,
        1,
    ]
    for request_id, args in enumerate(request_args):
        books_when_served = small_books if request_id < 4 else reloaded_books
        response_df = request_desk.fetch_response(spark, store_dir, request_id)
        assert row_multiset(response_df) == row_multiset(
            drill_down(books_when_served, *args)
        )
    with pytest.raises(KeyError):
        request_desk.fetch_response(spark, store_dir, 99)
