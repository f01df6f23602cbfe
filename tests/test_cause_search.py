"""Test that root cause search limits shuffle size and is independent of partitioning."""

import pytest

from tests.support import row_multiset, create_books, settings
from tests.test_explanations import inject_one_fault_per_cause
from tests.test_plans import LARGE_SCALE_CONF, get_physical_plan
from tieout.diagnosis import detectors, evidence
from tieout.sources.workspace import materialize


@pytest.fixture(scope="module")
def searched(spark):
    books = create_books(spark, **inject_one_fault_per_cause())
    totals = evidence.BookTotals.of(books)
    return books, totals, totals.numbered_breaks()


def test_positions_are_shuffled_before_exploding_to_three_closes(spark, searched):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_physical_plan(evidence.find_related_lots(*searched))
    plan_after_explode, _ = plan.split("Generate posexplode(array(position_date")
    assert "Exchange" not in plan_after_explode


def test_slicing_portfolio_does_not_split_lots(searched, monkeypatch):
    unsliced_rows = evidence.find_related_lots(*searched).collect()
    monkeypatch.setattr(evidence, "ROWS_PER_SLICE", 1)
    sliced_rows = evidence.find_related_lots(*searched).collect()
    assert unsliced_rows and sorted(sliced_rows, key=repr) == sorted(
        unsliced_rows, key=repr
    )


def test_exhaustive_line_search_matches_amount_lookup(searched, monkeypatch):
    books, totals, breaks_df = searched
    stakes_df = materialize(totals.stakes(breaks_df))
    lines_df = materialize(evidence.find_related_lines(books, totals, stakes_df))
    exhaustive_rows = row_multiset(
        detectors.detect_line_errors(totals, lines_df, stakes_df)
    )
    monkeypatch.setattr(detectors, "FEW_LINES", 0)
    assert (
        row_multiset(detectors.detect_line_errors(totals, lines_df, stakes_df))
        == exhaustive_rows
    )
    assert {cause for _, cause, *_ in exhaustive_rows} >= {
        "wrong_sign",
        "decimal_slip",
        "mistyped_product",
    }
