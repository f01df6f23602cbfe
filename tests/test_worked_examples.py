"""Tests for the analyses, using small datasets with hand-calculated expected rows."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.planted import AFTER, BEFORE, CLOSE, BooksBuilder
from tests.small_tables import LOADED_AT, MONTH_END, PERIOD, TODAY
from tests.support import row_multiset, create_books, create_input_df
from tieout.diagnosis.explanations import offsetting_breaks
from tieout.plans import answers, balances, breaks, history, holdings, quality, reloads
from tieout.plans.corrections import correction_impact
from tieout.plans.groups import group_reconciliation
from tieout.plans.missing_links import suggest_portfolio_links
from tieout.plans.sampling import audit_line_sample

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)


@pytest.fixture
def plant():
    return BooksBuilder()


@pytest.fixture
def books(spark, plant):
    """Return a factory that creates Books from the rows in the builder at call time."""
    return lambda: create_books(spark, **plant.tables)


def assert_rows(result_df, *expected_rows, columns=None):
    assert row_multiset(result_df, columns and columns.split()) == Counter(
        expected_rows
    )


def test_as_of_reconciliation_excludes_rows_loaded_at_cutoff(plant, books):
    cutoff = LOADED_AT + HOUR
    plant.portfolio("A", lines=[100])
    plant.line("A", 5, loaded_at=cutoff - MICROSECOND)
    plant.line("A", 999, run_id=3, loaded_at=cutoff)
    plant.lot("A", 70, lot_id=1, flag="N")
    plant.lot("A", 80, lot_id=1, flag="N")
    plant.lot("A", 90, lot_id=1, loaded_at=cutoff)
    assert_rows(
        history.reconciliation_as_of(books(), cutoff),
        (CLOSE, 2, "A", None, "A", "USD", 105, 80, 25),
    )


def test_reconciles_each_run_independently(plant, books):
    plant.portfolio("A", lines=[10], lots=[10])
    plant.portfolio("B", lines=[20], lots=[20])
    plant.line("A", 13, run_id=1)
    plant.line("A", 4, account="4", run_id=1)
    assert_rows(
        history.reconciliation_by_run(books()),
        (CLOSE, 1, 3, 2, 27, None, False),
        (CLOSE, 2, 0, 0, 0, -3, True),
    )


def test_group_reconciliation_counts_shared_line_once(plant, books):
    plant.portfolio("B", lines=[100], lots=[30])
    plant.co_owner("A", "B", lots=[50])
    plant.co_owner("A", "B")
    plant.co_owner("A", "C")
    plant.portfolio("C", lines=[7], lots=[25])
    plant.tables["accounts"].append(("1", "again", "Book Value"))
    result_df = group_reconciliation(books())
    assert result_df.count() == 5
    assert_rows(
        result_df.filter("ledger_total <> 0"), (CLOSE, "A", "Book Value", 107, 105, 2)
    )


def test_corrections_clear_open_and_change_breaks(spark, plant, books):
    for lot_id, (name, position_amount) in enumerate(
        {"A": 90, "B": 100, "C": 80, "D": 70}.items(), start=1
    ):
        plant.portfolio(name, lines=[100])
        plant.lot(name, position_amount, lot_id)
    corrections = [(1, "N", "A", 1), (1, "N", "A", 100), (2, "Y", "B", 100)]
    corrections += [(3, "y", "C", 85), (4, "N", "D", 70)]
    rows = [
        (
            correction_id,
            lot_id,
            CLOSE,
            cancel_ind,
            name,
            "USD",
            amount,
            None,
            None,
            None,
            LOADED_AT,
        )
        for correction_id, (lot_id, cancel_ind, name, amount) in enumerate(corrections)
    ]
    assert_rows(
        correction_impact(
            books(), create_input_df(spark, "position_corrections", rows)
        ),
        (CLOSE, "A", "Book Value", 10, 0, "cleared"),
        (CLOSE, "B", "Book Value", 0, 100, "opened"),
        (CLOSE, "C", "Book Value", 20, 15, "changed"),
    )


def test_scorecard_distinguishes_reconciled_from_empty_rows(plant, books):
    plant.portfolio("tied", lines=[-10], lots=[10])
    plant.portfolio("over", lines=[13], lots=[10])
    plant.portfolio("unbooked", lots=[8])
    plant.portfolio("empty")
    plant.line("tied", 1, account="4")
    assert_rows(
        breaks.break_scorecard(books()).filter("tie_rate IS NOT NULL"),
        (CLOSE, "book value", 1, 1, 2, 1, -5, 11, 0.333333333333),
        (CLOSE, "fees", 0, 0, 1, 1, 1, 1, 0),
        (CLOSE, None, 1, 17, 3, 2, -4, 12, 0.25),
    )


def test_top_breaks_uses_portfolio_number_as_tiebreaker(plant, books):
    for i in range(24):
        plant.portfolio(f"large {i}", lines=[100 + i])
    plant.portfolio("tie b", lines=[50])
    plant.portfolio("tie a", lots=[50])
    assert_rows(
        breaks.top_breaks(books()).filter("break_rank = 1 OR break_rank > 23"),
        (1, "large 23", 123),
        (24, "large 0", 100),
        (25, "tie a", -50),
        columns="break_rank portfolio_number difference",
    )


def test_break_streak_ends_only_at_reconciled_close(plant, books):
    plant.portfolio("A")
    november = date(2023, 11, 30)
    mid_month = date(2024, 2, 15)
    for period, amount in {
        november: 9,
        BEFORE: -4,
        mid_month: 77,
        CLOSE: 0,
        AFTER: 6,
    }.items():
        plant.line("A", amount, period=period)
    assert_rows(
        breaks.break_aging(books()),
        ("A", "book value", november, BEFORE, 2, 9, 4, False),
        ("A", "book value", AFTER, AFTER, 1, 6, 6, True),
    )


def test_flags_sign_mismatch_only_when_it_differs_from_majority(plant, books):
    plant.portfolio("odd", lines=[-5], lots=[5])
    plant.portfolio("usual", lines=[6], lots=[6])
    plant.portfolio("broken", lines=[-9], lots=[8])
    assert_rows(breaks.masked_sign_mismatches(books()))
    plant.portfolio("short", lines=[-7], lots=[-7])
    mismatch = (CLOSE, "odd", "Book Value", -5, 5, "opposite")
    assert_rows(breaks.masked_sign_mismatches(books()), mismatch)


def test_pairs_offsetting_breaks_in_order_and_omits_unmatched(plant, books):
    for name, difference in {"A": 5, "B": -5, "C": 7, "D": 7, "E": -7, "F": 9}.items():
        plant.portfolio(name, lines=[100 + difference], lots=[100])
    assert_rows(
        offsetting_breaks(books()),
        (CLOSE, "Book Value", "A", "B", 5, True),
        (CLOSE, "Book Value", "C", "E", 7, False),
    )


def test_answers_detail_field_and_balance_requests(spark, small_books):
    request_args = [
        ("Portfolio123", "2023-10-28", "Book Value"),
        ("Portfolio123", "2023-10-31", "Book Value"),
        ("Portfolio456", "2023-10-01", None),
        ("Unlisted", "2023-10-01", None),
        ("Portfolio123", "2023-10-02", None),
        (None, "2023-10-01", "Book Value"),
    ]
    requests_df = create_input_df(
        spark,
        "requests",
        [(n, *args, LOADED_AT) for n, args in enumerate(request_args)],
    )
    assert_rows(
        answers.answer_detail_requests(small_books, requests_df, TODAY),
        (MONTH_END, "Portfolio123", "Book Value", 2, "1000", "Bonds", 1100),
    )
    assert_rows(
        answers.answer_field_requests(small_books, requests_df, TODAY),
        *[(2, 500, 0), *[(2, 0, 0)] * 4, *[(3, 0, 0)] * 5],
        columns="request_id ledger_total position_total",
    )
    assert_rows(
        answers.answer_balance_requests(small_books, requests_df, TODAY),
        (0, MONTH_END, "Portfolio123", "Core", 1100),
        (1, MONTH_END, "Portfolio123", "Core", 1100),
        (2, PERIOD, "Portfolio456", "Credit", 500),
    )


def test_account_lookups_include_all_runs_for_exact_date(spark, small_books):
    request_args = [("1000", "2023-10-01")] * 2 + [
        ("1000", "2023-10-28"),
        (None, "2023-10-01"),
    ]
    requests_df = create_input_df(
        spark,
        "account_requests",
        [(n, *args, LOADED_AT) for n, args in enumerate(request_args)],
    )
    assert_rows(
        answers.answer_account_lookups(small_books, requests_df),
        *[
            (PERIOD, 2, "1000", "Bonds", value)
            for value in (900, 70, Decimal("1000.005"), 500)
        ],
    )


def test_staleness_check_includes_lines_loaded_at_request_time(spark, plant, books):
    for hours, run_id in enumerate((1, 2, 2)):
        plant.line("A", 1, run_id=run_id, loaded_at=LOADED_AT + hours * HOUR)
    timestamps = (
        LOADED_AT - MICROSECOND,
        LOADED_AT,
        LOADED_AT + HOUR,
        LOADED_AT + 2 * HOUR,
    )
    rows = [
        (request_id, None, "2024-02-29", None, timestamp)
        for request_id, timestamp in enumerate(timestamps)
    ]
    assert_rows(
        answers.stale_answers(
            books().ledger, create_input_df(spark, "requests", rows), TODAY
        ),
        (0, CLOSE, None, 2, "no_run_yet", 2),
        (1, CLOSE, 1, 2, "superseded", 2),
        (2, CLOSE, 2, 2, "incomplete_run", 1),
    )


def test_reload_inventory_restatements_dropped_products_and_overstatement(plant, books):
    plant.portfolio("same", lines=[4, 6, None])
    plant.portfolio("new", lines=[-3])
    plant.portfolio("lost")
    plant.co_owner("also lost", "lost")
    for product, amount in (("same", 10), ("lost", 0), ("lost", 7)):
        plant.line(product, amount, run_id=1, loaded_at=LOADED_AT + HOUR)
    plant.line("new", 50, run_id=None)
    ledger_df = books().ledger
    portfolios_df = books().portfolios
    assert_rows(
        reloads.run_inventory(ledger_df),
        (CLOSE, None, 1, 1, 1, 50, 0, 0, LOADED_AT, LOADED_AT, False),
        (CLOSE, 1, 3, 1, 2, 17, 0, 0, LOADED_AT + HOUR, LOADED_AT + HOUR, False),
        (CLOSE, 2, 4, 1, 2, 10, -3, 1, LOADED_AT, LOADED_AT, True),
    )
    assert_rows(
        reloads.run_restatements(ledger_df),
        (CLOSE, 2, 1, "1", "new", "added", None, -3, -3),
        (CLOSE, 2, 1, "1", "lost", "removed", 7, None, -7),
    )
    assert_rows(
        reloads.dropped_products(ledger_df, portfolios_df),
        (CLOSE, "lost", 2, 1, 2, 7, 2),
    )
    assert_rows(
        reloads.reload_overstatement(ledger_df, portfolios_df),
        (CLOSE, "same", None, 2, 20, 10, 10),
        (CLOSE, "new", None, 1, 47, -3, 50),
        (CLOSE, "lost", None, 1, 7, 0, 7),
        (CLOSE, "also lost", None, 1, 7, 0, 7),
    )


def test_monthly_movements_compare_consecutive_closes_and_flag_year_boundary(
    plant, books
):
    november = date(2023, 11, 30)
    for product, period, amount in (
        ("A", november, 90),
        ("A", BEFORE, 10),
        ("B", AFTER, 4),
    ):
        plant.line(product, amount, period=period)
    plant.line("A", 999, period=date(2024, 2, 15))
    assert_rows(
        balances.monthly_movements(books().ledger),
        (BEFORE, november, "1", "A", 90, 10, -80, True),
        (AFTER, BEFORE, "1", "A", 10, 0, -10, False),
        (AFTER, BEFORE, "1", "B", 0, 4, 4, False),
    )


def test_audit_sampling_treats_line_upper_bound_as_inclusive(plant, books):
    # The five sample points fall at cumulative absolute amounts of 10, 30, 50, 70 and 90.
    for product, amount in (("A", 10), ("B", 5), ("C", -60), ("D", 0), (None, 25)):
        plant.line(product, amount)
    assert_rows(
        audit_line_sample(books().ledger, draws=5),
        *[(1, "A"), (2, "C"), (3, "C"), (4, "C"), (5, None)],
        columns="draw_no major_product",
    )


def test_outlier_detection_requires_enough_history_and_nonzero_spread(plant, books):
    amounts_by_product = {
        "outlier": (9, 10, 10, 12, 12, 22),
        "on the limit": (9, 10, 10, 12, 12, 21),
        "flat": (5, 5, 5, 5, 5, 900),
        "young": (1, 2, 3, 4, 900),
    }
    for product, amounts in amounts_by_product.items():
        for day, amount in enumerate(amounts, start=1):
            plant.line(product, amount, period=date(2024, 1, day))
    outlier = (date(2024, 1, 6), "1", "outlier", 22, 11, 11)
    assert_rows(balances.find_balance_outliers(books().ledger), outlier)


def test_unreconciled_positions_report_first_matching_cause(spark, small_books):
    undated_df = create_input_df(
        spark, "positions", [(None, "Y", "Unlisted", "USD", 1, 2, 3, 4, 9, LOADED_AT)]
    )
    books = small_books.replace(positions=small_books.positions.union(undated_df))
    assert_rows(
        holdings.unreconciled_positions(books),
        (None, "Unlisted", "no_run", 1, 2),
        (PERIOD, "Portfolio456 ", "padded_key", 1, 480),
        (PERIOD, "Unlisted", "unlisted", 1, 5),
        (PERIOD, "Portfolio789", "no_ledger_lines", 1, 70),
    )


def test_live_flag_audit_reports_first_matching_issue(plant, books):
    for lot_id, flags in enumerate(("NY", "YYy", "yY", "NN", "YN"), start=1):
        for flag in flags:
            plant.lot("A", 1, lot_id, flag)
    assert_rows(
        holdings.live_flag_audit(books().positions),
        *[
            (2, "several_live", 2),
            (3, "odd_flag", 1),
            (4, "none_live", 0),
            (5, "stale_live", 1),
        ],
        columns="lot_id issue live_count",
    )


def test_holdings_are_late_only_if_loaded_after_latest_run_start(plant, books):
    run_started_at = LOADED_AT + HOUR
    for run_id, loaded_at in (
        (1, LOADED_AT),
        (2, run_started_at),
        (2, run_started_at + HOUR),
    ):
        plant.line("A", 1, run_id=run_id, loaded_at=loaded_at)
    plant.lot("A", 10, loaded_at=run_started_at)
    plant.lot("A", 20, loaded_at=run_started_at + MICROSECOND)
    plant.lot("B", 30, loaded_at=run_started_at + HOUR, flag="N")
    assert_rows(
        holdings.holdings_after_close(books().positions, books().ledger),
        (CLOSE, 2, run_started_at, "A", 2, 1, 20, run_started_at + MICROSECOND),
    )


def test_suggests_key_only_when_candidate_is_unique(plant, books):
    for name in ("P1", "Q-1", "Q 1"):
        plant.portfolio(name)
    plant.line("p-1", 1, account="001", period=BEFORE)
    plant.line("p-1", 1, account=None)
    plant.lot("q1", 1)
    plant.lot("--", 1)
    assert_rows(
        quality.find_unmapped_keys(books()),
        ("account", "001", 1, BEFORE, BEFORE, 1, "1"),
        ("product", "p-1", 2, BEFORE, CLOSE, 1, "P1"),
        ("portfolio", "q1", 1, CLOSE, CLOSE, 2, None),
        ("portfolio", "--", 1, CLOSE, CLOSE, 0, None),
    )


def test_reference_key_audit_counts_affected_lines_in_latest_run(plant, books):
    plant.portfolio("A", lines=[1, 2])
    plant.line("A", 3, run_id=1)
    for name in ("A", "B", None):
        plant.co_owner(name, "A")
    plant.tables["accounts"].append(("1", None, "Cash"))
    assert_rows(
        quality.reference_key_audit(books()),
        ("repeated_account", "1", 2, 2),
        ("field_variant", "3", 1, 0),
        ("shared_product", "A", 2, 2),
        ("repeated_mapping", "A", 1, 2),
        ("unnumbered_portfolio", "A", 1, 2),
    )


def test_matches_reversals_within_same_run_and_account(plant, books):
    plant.portfolio("A", lines=[5, 5, 5, -5, -5, 7, 9, 0, 0])
    plant.line("A", -7, run_id=1)
    plant.line("A", -9, account="2")
    assert_rows(
        quality.find_reversed_postings(books().ledger), (CLOSE, 2, "1", "A", 5, 2, 20)
    )


def test_suggests_links_when_amounts_match_in_at_least_two_periods(plant, books):
    ledger_amounts = {
        "M1": (100, "-11.005", 0),
        "M2": (100, 22, 23),
        "M3": (100, 33, 0),
        "X": (1, 2, 3),
    }
    position_amounts = {
        "P1": (100, "11.01", 0),
        "P2": (7, 22, 23),
        "P3": (100, 22, 23),
        "P4": (1, 2, 3),
    }
    for add_row, amounts_by_name in (
        (plant.line, ledger_amounts),
        (plant.lot, position_amounts),
    ):
        for name, amounts in amounts_by_name.items():
            for period, amount in zip((BEFORE, CLOSE, AFTER), amounts):
                add_row(name, amount, period=period)
    plant.portfolio("X")
    plant.co_owner(None, "M1")
    plant.tables["accounts"].append(("1", "again", "Book Value"))
    assert_rows(
        suggest_portfolio_links(books()),
        ("M1", "P1", 2, 2, BEFORE, CLOSE, True),
        ("M2", "P2", 2, 2, CLOSE, AFTER, False),
        ("M2", "P3", 3, 3, BEFORE, AFTER, False),
    )
