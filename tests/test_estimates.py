"""Test sketch estimates against exact results, and models against held-out data."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.small_tables import LOADED_AT, MONTH_END
from tests.support import assert_same_rows, row_multiset, create_books, run_sql
from tieout import Books
from tieout.jobs.cross_checks import cross_check_sql
from tieout.models.account_fields import suggest_account_fields
from tieout.models.patterns import SHARE_COLUMNS, break_pattern_clusters
from tieout.models.persistence import break_persistence_forecast
from tieout.plans.breaks import break_size_quantiles
from tieout.plans.holdings import distinct_lot_estimates


@pytest.fixture(scope="module")
def medium_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_break_sizes_within_rank_tolerance(spark, data_dir):
    sizes = defaultdict(list)
    for row in run_sql(cross_check_sql("field_breaks"), data_dir).to_pylist():
        sizes[row["period"], row["financial_field"].lower()].append(
            abs(row["difference"])
        )

    estimates = break_size_quantiles(Books.open(spark, data_dir)).collect()
    assert len(estimates) == 3 * len(sizes)
    for period, field, percentile, count, estimate in estimates:
        sorted_sizes = sorted(sizes[period, field])
        ranks = [rank for rank, size in enumerate(sorted_sizes, 1) if size == estimate]
        assert count == len(sorted_sizes)
        assert any(
            abs(rank - count * percentile / 100) <= 0.01 * count + 1 for rank in ranks
        )


def test_quantiles_preserve_precision_beyond_double_and_long(spark):
    sizes = [
        Decimal("199999999999998000.00") + Decimal(cents) / 100 for cents in range(100)
    ]
    shared_lines = [(MONTH_END, 1, "1", "MP", "99999999999999", LOADED_AT)] * 2000
    portfolio_lines = [
        (MONTH_END, 1, "1", f"MP{i}", Decimal(i) / 100, LOADED_AT) for i in range(100)
    ]
    books = create_books(
        spark,
        accounts=[("1", None, "Book Value")],
        portfolios=[
            (f"PF{i}", product, None)
            for i in range(100)
            for product in ("MP", f"MP{i}")
        ],
        ledger=shared_lines + portfolio_lines,
        positions=[],
    )
    estimates = row_multiset(
        break_size_quantiles(books), ["percent_point", "size_estimate"]
    )
    assert set(estimates) == {
        (percentile, sizes[percentile - 1]) for percentile in (50, 90, 99)
    }


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = run_sql(cross_check_sql("distinct_lot_counts"), data_dir)
    estimates_df = distinct_lot_estimates(Books.open(spark, data_dir).positions)
    for actual, expected in zip(
        sorted(estimates_df.collect()), sorted(row_multiset(exact_counts)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_account_fields_are_learned_from_descriptions(spark, medium_dir):
    books = Books.open(spark, medium_dir)
    rows = suggest_account_fields(books.accounts, books.ledger).collect()
    is_correct = [
        row.suggested_field == row.known_field
        for row in rows
        if row.data_split == "test"
    ]
    assert np.mean(is_correct) >= 0.85
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_model_is_fit_on_training_accounts_only(spark):
    accounts = [
        ("1", "Bank account", "Cash"),
        ("2", "Custody fee", "Fees"),
        ("3", "BANK", "Cash"),
        ("3", None, None),
        ("4", "", ""),
        ("5", "CUSTODY", "Seen in no training account"),
        ("6", None, "Cash"),
        (None, "Bank", "Fees"),
    ]
    books = create_books(
        spark, accounts=accounts, ledger=[(None, None, "3", None, 1, LOADED_AT)] * 2
    )
    rows = sorted(suggest_account_fields(books.accounts, books.ledger).collect())
    assert [row[:5] for row in rows] == [
        ("1", "Cash", "train", 0, "Cash"),
        ("2", "Fees", "train", 0, "Fees"),
        ("3", None, "unlabelled", 2, "Cash"),
        ("4", None, "unlabelled", 0, "Cash"),
        ("5", "Seen in no training account", "test", 0, "Fees"),
        ("6", "Cash", "train", 0, "Cash"),
    ]


@pytest.mark.parametrize(
    ("number", "expected"), [("5", (None, None)), ("1", ("Cash", 1.0))]
)
def test_single_account_trains_model_unless_held_out(spark, number, expected):
    books = create_books(spark, accounts=[(number, None, "Cash")], ledger=[])
    assert suggest_account_fields(books.accounts, books.ledger).first()[-2:] == expected


def test_forecast_labels_every_break_at_every_close(spark, awkward_dir):
    forecast = break_persistence_forecast(Books.open(spark, awkward_dir)).toArrow()
    assert all(0 <= value <= 1 for value in forecast["probability"].to_pylist())
    labels = run_sql(cross_check_sql("break_persistence"), awkward_dir)
    assert_same_rows(forecast.drop_columns("probability"), labels)


def test_forecast_ranks_held_out_breaks_without_data_leakage(spark, medium_dir):
    books = Books.open(spark, medium_dir)

    def collect_test_predictions(input_books):
        return sorted(
            break_persistence_forecast(input_books)
            .filter("data_split = 'test'")
            .collect()
        )

    rows = collect_test_predictions(books)
    persisted_scores = np.array([row.probability for row in rows if row.persisted])
    cleared_scores = np.array([row.probability for row in rows if not row.persisted])
    assert (np.sign(persisted_scores[:, None] - cleared_scores).mean() + 1) / 2 >= 0.85

    # Corrupting all balances at the last close changes test labels but must not affect predictions.
    corrupted_balance = when(col("period") == date(2024, 5, 31), 1).otherwise(
        col("balance")
    )
    corrupted_rows = collect_test_predictions(
        books.replace(ledger=books.ledger.withColumn("balance", corrupted_balance))
    )
    assert [row.persisted for row in corrupted_rows] != [row.persisted for row in rows]
    expected_probabilities = pytest.approx([row.probability for row in rows], abs=1e-6)
    assert [row.probability for row in corrupted_rows] == expected_probabilities


def test_clusters_are_compact_and_converged(spark, medium_dir):
    clustered = break_pattern_clusters(Books.open(spark, medium_dir)).toArrow()
    exact_shares = run_sql(cross_check_sql("break_shares"), medium_dir)
    assert_same_rows(clustered.drop_columns("cluster_id"), exact_shares)

    shares = np.column_stack([clustered[name] for name in SHARE_COLUMNS])
    cluster_ids, assignments = np.unique(clustered["cluster_id"], return_inverse=True)
    centroids = np.array(
        [shares[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert set(cluster_ids) <= set(range(8))
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.95
    assert ((shares - centroids[assignments]) ** 2).sum() <= 0.2 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


def test_one_cluster_per_pattern_when_fewer_patterns_than_clusters(small_books):
    rows = break_pattern_clusters(small_books).collect()
    patterns = {row[1:-1] for row in rows}
    assert (
        len({row[1:] for row in rows})
        == len({row.cluster_id for row in rows})
        == len(patterns)
    )
