"""Test invariants that hold for any input, using the edge-case dataset."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.support import row_multiset
from tieout.diagnosis import explanations
from tieout.plans import breaks, history, holdings, quality


@pytest.fixture(scope="module")
def field_history(awkward_books):
    return history.field_reconciliation_history(awkward_books).toArrow()


def test_negating_ledger_preserves_differences(awkward_books, field_history):
    negated_ledger = awkward_books.ledger.withColumn("balance", -col("balance"))
    actual = history.field_reconciliation_history(
        awkward_books.replace(ledger=negated_ledger)
    )
    columns = [*breaks.BREAK_KEY, "difference"]
    assert row_multiset(actual, columns) == row_multiset(field_history, columns)


def test_older_runs_and_superseded_lots_are_ignored(awkward_books, field_history):
    ledger = awkward_books.ledger
    positions = awkward_books.positions
    books_with_stale_rows = awkward_books.replace(
        ledger=ledger.union(ledger.withColumn("run_id", col("run_id") - 100)),
        positions=positions.union(positions.withColumn("most_recent_ind", lit("N"))),
    )
    assert row_multiset(
        history.field_reconciliation_history(books_with_stale_rows)
    ) == row_multiset(field_history)


def test_break_lines_sum_to_ledger_total(awkward_books, field_history):
    totals = Counter()
    for line in explanations.break_ledger_lines(awkward_books).collect():
        totals[line[:3]] += line.value or Decimal(0)
    reported = row_multiset(field_history, [*breaks.BREAK_KEY, "ledger_total"])
    assert totals
    for key, total in totals.items():
        assert (*key, total.quantize(Decimal("0.01"), ROUND_HALF_UP)) in reported


def test_rollforward_opening_plus_net_change_equals_closing(awkward_books):
    for row in breaks.break_rollforward(awkward_books).collect():
        assert (
            row.opening_count + row.new_count - row.cleared_count == row.closing_count
        )
        net_change = row.new_size - row.cleared_size + row.carried_change
        assert row.opening_size + net_change == row.closing_size
    for row in holdings.lot_rollforward(awkward_books.positions).collect():
        net_change = row.added_value - row.removed_value + row.kept_change
        assert row.opening_value + net_change == row.closing_value


def test_bridge_effects_sum_to_summary(awkward_books):
    bridge = history.summary_field_bridge(awkward_books)
    for _period, _portfolio, *effects, summary in bridge.collect():
        assert sum(effects) == summary


def test_coverage_accounts_for_every_line(awkward_books, awkward_rows):
    line_count = sum(
        row.line_count for row in quality.ledger_coverage(awkward_books).collect()
    )
    assert line_count == len(awkward_rows["ledger"])
