"""Test root causes against injected faults, and item combinations against brute-force search."""

from collections import defaultdict
from decimal import Decimal
from itertools import compress, product
from random import Random

import pytest

from tests.planted import AFTER, BEFORE, BooksBuilder
from tests.support import assert_same_rows, row_multiset, create_books, run_sql
from tieout.diagnosis import candidates, combinations, evidence, root_causes
from tieout.diagnosis.causes import CAUSES, TOLERANCE
from tieout.diagnosis.combinations import break_item_combinations
from tieout.diagnosis.root_causes import break_root_causes
from tieout.jobs.cross_checks import cross_check_sql
from tieout.plans.breaks import BREAK_COLUMNS, BREAK_KEY
from tieout.sources.workspace import materialize

# Ledger lines that total 1,000 + len(cause) once the fault is corrected.
SHARED_FAULTS = {
    "doubled_line": [1000, 12, 12],
    "wrong_sign": [1000, -10],
    "decimal_slip": [1000, 1200],
}


def inject_one_fault_per_cause():
    builder = BooksBuilder()
    builder.portfolio("rounding", lines=["100.02"], lots=[100])
    builder.portfolio("shared_product", lines=[301], lots=[100])
    builder.co_owner("co-owner", "shared_product", lots=[201])
    for cause, lines in SHARED_FAULTS.items():
        builder.portfolio(f"{cause}, held whole", lines, lots=[1000 + len(cause)])
        builder.co_owner(
            f"{cause}, mirrored", f"{cause}, held whole", lots=[1000 + len(cause)]
        )
        builder.portfolio(f"{cause}, held in part", lines, lots=[640])
        builder.co_owner(
            f"{cause}, the rest", f"{cause}, held in part", lots=[360 + len(cause)]
        )
    builder.portfolio("misspelled and short", lines=[100], lots=[170])
    builder.line("misspelled and short", 3, account="3")
    builder.portfolio("misspelled_field", lines=[100], lots=[103])
    builder.line("misspelled_field", 3, account="3")
    builder.portfolio("field_without_holdings")
    builder.line("field_without_holdings", 4, account="4")
    builder.portfolio("repeated_mapping", lines=[100, 5], lots=[105])
    builder.portfolio("repeated_mapping")
    builder.portfolio("doubled_line", lines=[100, 2, 2, 4, 4], lots=[106])
    builder.portfolio("doubled_lot", lines=[8])
    builder.lot("doubled_lot", 7, lot_id=1)
    builder.lot("doubled_lot", 8, lot_id=1)
    builder.portfolio("lost_live_flag", lines=[109], lots=[100])
    builder.lot("lost_live_flag", 9, lot_id=2, flag="y")
    builder.portfolio("mistyped_portfolio", lines=[110], lots=[100])
    builder.lot("Mistyped Portfolio", 4)
    builder.lot("mistyped_portfolio\t", 6)
    builder.portfolio("posted_to_other_portfolio", lines=[111], lots=[100])
    builder.portfolio("short", lines=[189], lots=[200])
    builder.portfolio("mistyped_product", lines=[100], lots=[112])
    builder.line("MISTYPED-PRODUCT", 12)
    builder.portfolio("unclassified_account", lines=[100], lots=[113])
    builder.line("unclassified_account", 13, account="2")
    builder.portfolio("line_without_run", lines=[100], lots=[114])
    builder.line("line_without_run", 14, run_id=None)
    builder.portfolio("restated_lot", lines=[100])
    builder.lot("restated_lot", 100, lot_id=3, flag="N")
    builder.lot("restated_lot", 115, lot_id=3)
    builder.portfolio("unbooked_lot", lines=[100], lots=[100, 16])
    builder.portfolio("wrong_sign", lines=[100, -17], lots=[117])
    builder.portfolio("decimal_slip", lines=[100, 1800], lots=[118])
    builder.portfolio("unsupported_line", lines=[100, 19], lots=[100])
    builder.portfolio("broken_by_reload", lines=[120], lots=[100])
    builder.line("broken_by_reload", 100, run_id=1)
    builder.portfolio("missing_balance", lines=[100, None], lots=[121])
    builder.portfolio("missing_lot", lines=[122], lots=[100])
    for period in (BEFORE, AFTER):
        builder.line("missing_lot", 22, period=period)
        builder.lot("missing_lot", 22, lot_id=4, period=period)
    builder.portfolio("nothing_booked", lots=[11, 12])
    builder.portfolio("nothing_held", lines=[24])
    builder.portfolio("standing_adjustment", lines=[125], lots=[100])
    builder.line("standing_adjustment", 225, period=BEFORE)
    builder.lot("standing_adjustment", 200, period=BEFORE)
    builder.portfolio("unexplained", lines=[126], lots=[100])
    builder.portfolio("mostly doubled", lines=[50, 50, 100], lots=[149])
    return builder.tables


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = break_root_causes(
        create_books(spark, **inject_one_fault_per_cause())
    ).collect()
    by_portfolio = defaultdict(list)
    for row in rows:
        by_portfolio[row.portfolio_number].append(row)
    return by_portfolio


@pytest.mark.parametrize("cause", CAUSES)
def test_identifies_each_injected_fault(verdicts, cause):
    actual = {(row.root_cause, row.category, row.team) for row in verdicts[cause]}
    assert actual == {(cause, CAUSES[cause].category, CAUSES[cause].team)}


def test_cause_is_confirmed_only_if_fix_resolves_break(verdicts):
    names = ("lost_live_flag", "mostly doubled", "missing_lot", "unexplained")
    assert [row[-3:] for name in names for row in verdicts[name]] == [
        ("confirmed", "lot 2", 0),
        ("suspected", "account 1, product mostly doubled", 1),
        ("suspected", "lot 4", None),
        ("none", None, None),
    ]


@pytest.mark.parametrize("cause", SHARED_FAULTS)
def test_shared_product_fault_is_assigned_to_responsible_team(verdicts, cause):
    scopes = {"held whole": "portfolio", "mirrored": "portfolio"}
    for owner, scope in (
        scopes | {"held in part": "group", "the rest": "group"}
    ).items():
        (row,) = verdicts[f"{cause}, {owner}"]
        actual = (row.root_cause, row.team, row.scope, row.certainty, row.residual)
        assert actual == (cause, CAUSES[cause].team, scope, "confirmed", 0)


def test_shared_product_and_misspelling_are_confirmed_only_if_fix_resolves_break(
    verdicts,
):
    def get_certainties(name, cause):
        return {row.certainty for row in verdicts[name] if row.root_cause == cause}

    assert get_certainties("co-owner", "shared_product") == {"confirmed"}
    assert get_certainties("misspelled_field", "misspelled_field") == {"confirmed"}
    assert get_certainties("misspelled and short", "misspelled_field") == {"suspected"}


def test_every_break_gets_exactly_one_cause(awkward_books, awkward_dir):
    causes = break_root_causes(awkward_books).toArrow()
    assert set(causes["root_cause"].to_pylist()) <= set(CAUSES)
    breaks = run_sql(cross_check_sql("field_breaks"), awkward_dir)
    assert_same_rows(causes.select(BREAK_COLUMNS), breaks)


def collect_verified_sets_by_break(books):
    """Return combination rows grouped by break, asserting that each item set resolves its break."""
    item_sets = defaultdict(list)
    for row in break_item_combinations(books).collect():
        item_sets[row[:3]].append(row)
    for first, *others in item_sets.values():
        assert bool(first.item_count) == (first.status in ("explained", "ambiguous"))
        assert len(others) == max(first.item_count - 1, 0)
        if first.item_count:
            totals = {"line": first.ledger_total, "lot": first.position_total}
            for item in (first, *others):
                totals[item.item_type] += (
                    item.amount if item.action == "add" else -item.amount
                )
            assert (
                abs(abs(totals["line"]) - abs(totals["lot"]))
                <= first.residual
                <= TOLERANCE
            )
    return item_sets


def test_smallest_reconciling_set_matches_brute_force(spark):
    rng = Random(0)
    builder = BooksBuilder()
    expected = {}
    differences = [0]
    for number in range(150):
        amounts = [1000 * units for units in rng.sample(range(5, 500), 9)]
        lines, lots = amounts[: rng.randint(2, 4)], amounts[4 : rng.randint(6, 9)]
        if number % 3 == 0:
            lots[0] = lines[0]
        signed_amounts = [*lines, *(-amount for amount in lots)]
        # Skip differences explained by a single item or by another portfolio's difference.
        if abs(sum(signed_amounts)) not in (*differences, *lines, *lots):
            differences.append(abs(sum(signed_amounts)))
            builder.portfolio(f"PF{number}", lines, lots)
            sizes = [
                sum(mask)
                for mask in product((0, 1), repeat=len(signed_amounts))
                if sum(compress(signed_amounts, mask)) == sum(signed_amounts)
                and not all(mask)
            ]
            alternative_count = sizes.count(min(sizes)) - 1 if sizes else None
            expected[f"PF{number}"] = (min(sizes, default=0), alternative_count)

    item_sets = collect_verified_sets_by_break(create_books(spark, **builder.tables))
    assert {
        key[1]: (row.item_count, row.rival_sets) for key, (row, *_) in item_sets.items()
    } == expected
    assert {size for size, _ in expected.values()} >= {0, 2, 3, 4, 5}


def test_item_sets_use_every_evidence_type(spark):
    builder = BooksBuilder()
    builder.portfolio("three lines", lines=[100, 11, 23, 47], lots=[100])
    builder.portfolio("twins", lines=[100, 7000], lots=[100, 7, 7, 7000])
    builder.portfolio("credit", lines=[-100, -31, -42], lots=[100])
    builder.portfolio("untidy", lines=[1000, 30, 30, 500, 500], lots=[1410, 9])
    builder.lot("UNTIDY", 120)
    builder.portfolio("swapped", lines=[777], lots=[60, 40])
    builder.line("swapped", 100, account="2")
    builder.portfolio("behind", lines=[5230])
    builder.line("behind", 5000, run_id=1)
    builder.lot("behind", 4100, lot_id=1, flag="N")
    builder.lot("behind", 4177, lot_id=1)
    builder.lot("behind", 900, period=BEFORE)
    builder.line("behind", 900, period=BEFORE)
    builder.portfolio("over", lines=[1313], lots=[1000])
    builder.portfolio("under", lines=[1687], lots=[2000])
    builder.portfolio("either way", lines=[9000, 100, 400, 200, 300], lots=[9500])
    builder.portfolio("all of it", lines=[126], lots=[100])
    builder.portfolio("nearly", lines=["100.02"], lots=[100])
    builder.portfolio("unheld", lines=[5, 12])
    builder.portfolio("pooled", lines=[950], lots=[410])
    builder.co_owner("pooled too", "pooled", lots=[540])

    item_sets = {
        key[1]: rows
        for key, rows in collect_verified_sets_by_break(
            create_books(spark, **builder.tables)
        ).items()
    }
    actual = {
        name: (
            sorted((row.action, row.amount) for row in rows)
            if rows[0].status == "explained"
            else rows[0].status
        )
        for name, rows in item_sets.items()
    }
    assert actual == {
        "three lines": [("remove", 11), ("remove", 23), ("remove", 47)],
        "twins": [("remove", 7), ("remove", 7)],
        "credit": [("remove", -42), ("remove", -31)],
        "untidy": [("add", 120), ("remove", 9), ("remove", 30), ("remove", 500)],
        "swapped": [("add", 100), ("remove", 777)],
        "behind": [("add", 900), ("remove", 77), ("remove", 230)],
        "over": [("remove", 313)],
        "under": [("remove", -313)],
        "either way": "ambiguous",
        "all of it": "no_set",
        "nearly": "rounding",
        "unheld": "one_sided",
        "pooled": "shared_product",
        "pooled too": "shared_product",
    }
    evidence_types = {row.evidence for row in item_sets["behind"]}
    assert evidence_types == {"gone_lot", "restated_lot", "changed_by_reload"}


def test_finds_small_sets_when_exhaustive_search_is_infeasible(spark):
    rng = Random(2)
    builder = BooksBuilder()
    expected = {}

    def sample_amounts(count, midpoint=10**5):
        return [
            Decimal(n) / 100
            for n in rng.sample(range(80 * midpoint, 120 * midpoint), count)
        ]

    for count, size, midpoint in [
        (30, 2, 10**5),
        (30, 3, 10**5),
        (22, 4, 10**5),
        (30, 5, 10**8),
    ]:
        lines = sample_amounts(count, midpoint)
        builder.portfolio(f"{size} lines", lines, [sum(lines[size:])])
        expected[f"{size} lines"] = ("explained", 0, sorted(lines[:size]))
    lots = sample_amounts(400)
    builder.portfolio("two lots", [sum(lots[2:])], lots)
    expected["two lots"] = ("explained", 0, sorted(lots[:2]))
    lots = sample_amounts(1000)
    builder.portfolio("one flag", [500 + lots[0]], [500])
    for amount in lots:
        builder.lot("one flag", amount, flag="y")
    expected["one flag"] = ("explained", 0, lots[:1])
    lines = sample_amounts(30)
    lots = sample_amounts(25)
    builder.portfolio("bundle and line", lines, [sum(lines[1:]) - sum(lots)])
    for amount in lots:
        builder.lot("bundle and line", amount, flag="y")
    expected["bundle and line"] = ("explained", 0, sorted([lines[0], *lots]))
    lots = sample_amounts(30)
    builder.portfolio("rivals", [sum(lots[1:])], [*lots, lots[1]])
    expected["rivals"] = ("ambiguous", 1, sorted(lots[:2]))
    lines = sample_amounts(30)
    builder.portfolio("nine lines", lines, [sum(lines[9:])])
    expected["nine lines"] = ("too_many_candidates", None, [None])

    assert expected == {
        key[1]: (rows[0].status, rows[0].rival_sets, sorted(row.amount for row in rows))
        for key, rows in collect_verified_sets_by_break(
            create_books(spark, **builder.tables)
        ).items()
    }


def test_offsetting_breaks_are_paired_only_when_similar_amounts_are_rare(spark):
    clustered_rows = [
        (cents, Decimal(cents) / 100) for cents in [*range(100, 200), -150]
    ]
    rows = [*clustered_rows, (1, Decimal(7000)), (2, Decimal(-7000))]
    breaks = spark.createDataFrame(
        rows, "break_id long, difference decimal(38,2)"
    ).selectExpr(
        "*",
        "string(break_id) AS portfolio_number",
        "1 AS period",
        "'Fees' AS financial_field",
    )
    assert sorted(evidence.find_offsetting_pairs(breaks).collect()) == [
        (1, "portfolios 1 and 2"),
        (2, "portfolios 1 and 2"),
    ]


def test_large_portfolios_reject_coincidental_matches_but_accept_evidence(spark):
    rng, builder = Random(1), BooksBuilder()
    for number in range(11):
        lots = [Decimal(rng.randrange(100, 10**7)) / 100 for _ in range(5000)]
        difference = (
            Decimal(rng.randrange(10**7, 2 * 10**7)) / 100 if number else -400_010
        )
        builder.portfolio(f"PF{number}", [sum(lots) - difference], lots)
    for amount in range(100_001, 100_005):
        builder.lot("PF0", amount, flag="y")

    item_sets = collect_verified_sets_by_break(create_books(spark, **builder.tables))
    outcomes = {
        key[1]: (rows[0].status, rows[0].item_count) for key, rows in item_sets.items()
    }
    assert outcomes.pop("PF0") == ("explained", 4)
    assert list(outcomes.values()) == [("too_many_candidates", 0)] * 10


def test_product_with_thousands_of_owners_is_searched_once(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (candidates, combinations, evidence, root_causes):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    builder, lines = BooksBuilder(), range(1000, 1300)
    builder.portfolio("pool", [*lines, 1001, 1002], [sum(lines)])
    for number in range(1999):
        builder.co_owner(f"PF{number}", "pool", [sum(lines)])
    books = create_books(spark, **builder.tables)

    assert row_multiset(break_root_causes(books), ["root_cause"]) == {
        ("doubled_line",): 2000
    }
    assert row_multiset(break_item_combinations(books), ["amount"]) == {
        (1001,): 2000,
        (1002,): 2000,
    }
    assert max(row_counts) < 10 * 2000


def test_combinations_cover_breaks_without_single_item_cause(
    awkward_books, awkward_dir
):
    breaks, explained = (
        set(row_multiset(run_sql(cross_check_sql(name), awkward_dir), BREAK_KEY))
        for name in ("field_breaks", "break_single_causes")
    )
    item_sets = collect_verified_sets_by_break(awkward_books)
    assert set(item_sets) == breaks - explained
    assert any(rows[0].item_count for rows in item_sets.values())


def test_bundle_expansion_searches_only_locations_containing_its_items(
    spark, monkeypatch
):
    visited, original_parts = [], combinations._parts

    def spy_on_parts(bundles, items, claims):
        visited.extend(row.place_type for row in claims.collect())
        return original_parts(bundles, items, claims)

    monkeypatch.setattr(combinations, "_parts", spy_on_parts)
    builder = BooksBuilder()
    # The difference and some subset sums are large enough to wrap around in the screening step.
    large_amounts = [6 * 10**13 + 11, 7 * 10**13 + 23, 9 * 10**13 + 47]
    builder.portfolio("large", lines=[100, *large_amounts], lots=["100.03"])
    (rows,) = collect_verified_sets_by_break(
        create_books(spark, **builder.tables)
    ).values()
    assert sorted(row.amount for row in rows) == large_amounts
    assert sorted(visited) == ["counted lines", "lots"]
