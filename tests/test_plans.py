"""Test physical plans for table scans, shuffles and skew handling."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from tests.small_tables import PERIOD
from tests.support import assert_matches_sql, create_input_df, settings
from tieout import Books, Source, drill_down
from tieout.catalog.publish import FUNCTIONS, publish_calls, publish_functions
from tieout.diagnosis import evidence, explanations
from tieout.jobs.registry import JOBS
from tieout.plans import answers, history, reports
from tieout.streaming.ledger import enrich_lines
from tieout.workflows.stored_books import store_books

CLOSE_DATE = date(2024, 2, 29)

# Simulate large inputs: disable automatic broadcasts and lower the skew threshold to a few KB.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
}


def get_physical_plan(df):
    """Return the final physical plan if the DataFrame has been executed, else the initial one."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        with redirect_stdout(StringIO()) as output:
            df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def find_table_scans(plan, table):
    """Return the plan's file scans of a table, ignoring those in a subquery's initial plan."""
    scans, initial_plan_depth = [], None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            scans += [line] if "FileScan" in line and f"/{table}" in line else []
    return scans


@pytest.mark.parametrize(
    ("name", "ledger_scans", "positions_scans"),
    [
        ("portfolio_reconciliation", 1, 1),
        ("field_reconciliation", 1, 1),
        ("account_detail", 1, 0),
        ("account_lookup", 1, 0),
        ("portfolio_balance", 1, 0),
        ("portfolio_totals", 1, 0),
        ("latest_account_balances", 2, 0),
        ("current_client_balances", 1, 0),
        ("current_portfolio_reconciliation", 1, 1),
        ("portfolio_reconciliation_history", 2, 1),
        ("field_reconciliation_history", 2, 1),
    ],
)
def test_reports_limit_scans_and_avoid_python_udfs(
    spark, sample_dir, name, ledger_scans, positions_scans
):
    df = JOBS[name](spark, sample_dir)
    assert df.toArrow().num_rows
    plan = get_physical_plan(df)
    assert len(find_table_scans(plan, "ledger")) == ledger_scans
    assert len(find_table_scans(plan, "positions")) == positions_scans
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    assert "loaded_at" not in plan


@pytest.mark.parametrize("name", ["publish_views", "publish_functions"])
def test_published_reports_use_only_equi_joins(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(JOBS[name](spark, sample_dir))
    )


def test_drill_down_pushes_down_period_and_run_filters(small_books):
    plan = get_physical_plan(drill_down(small_books, "Portfolio123", "2023-10-01"))
    (ledger_scan,), (positions_scan,) = find_table_scans(
        plan, "ledger"
    ), find_table_scans(plan, "positions")
    for predicate in ("period,2023-10-01", "run_id,2"):
        assert f"EqualTo({predicate})" in ledger_scan
    for predicate in ("position_date,2023-10-01", "portfolio_number,Portfolio123"):
        assert f"EqualTo({predicate})" in positions_scan
    assert "EqualTo(most_recent_ind,Y)" in positions_scan


def test_stored_books_prune_partitions_by_period_and_run(small_books, tmp_path):
    books = store_books(small_books, str(tmp_path))
    plan = get_physical_plan(reports.portfolio_reconciliation(books, PERIOD))
    for scan in find_table_scans(plan, "ledger") + find_table_scans(plan, "positions"):
        assert re.search(r"PartitionFilters: \[[^]]*= 2023-10-01", scan)
    history_plan = get_physical_plan(history.portfolio_reconciliation_history(books))
    assert "dynamicpruningexpression(run_id" in history_plan


def shuffles_raw_lines(plan):
    """Return whether a ledger scan is shuffled before any aggregation or product broadcast join."""
    lines = plan.splitlines()
    for scan_index in (
        i for i, line in enumerate(lines) if line in find_table_scans(plan, "ledger")
    ):
        depth = len(lines[scan_index]) - len(lines[scan_index].lstrip(" :+-"))
        for line in reversed(lines[:scan_index]):
            if (node_depth := len(line) - len(line.lstrip(" :+-"))) < depth:
                depth = node_depth
                if "Exchange" in line:
                    return True
                if re.search(r"Aggregate|BroadcastHashJoin \[[^]]*major_product", line):
                    break
    return False


@pytest.mark.parametrize("field", [None, "Book Value"])
def test_portfolio_with_many_products_does_not_shuffle_raw_lines(
    spark, small_books, field
):
    portfolios = create_input_df(
        spark, "portfolios", [("Wide", f"MP{n}", None) for n in range(250)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = drill_down(
            small_books.replace(portfolios=portfolios), "Wide", "2023-10-01", field
        )
        assert not shuffles_raw_lines(get_physical_plan(df))
        assert shuffles_raw_lines(
            get_physical_plan(small_books.ledger.join(portfolios, "major_product"))
        )


def test_published_functions_limit_scans_and_shuffles(spark, small_books):
    publish_functions(small_books)
    arguments = dict(
        report_date=PERIOD, portfolio="Portfolio123", field="Cash", account="1000"
    )
    for name, parameters in FUNCTIONS.items():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            plan = get_physical_plan(
                spark.sql(f"SELECT * FROM {name}(:{', :'.join(parameters)})", arguments)
            )
        assert (
            len(find_table_scans(plan, "ledger")) in (1, 2)
            and len(find_table_scans(plan, "positions")) <= 1
        )
        assert all(
            "EqualTo(period,2023-10-01)" in scan
            for scan in find_table_scans(plan, "ledger")
        )
        assert "portfolio" not in parameters or not shuffles_raw_lines(plan)


def test_sql_call_prunes_stored_books_to_requested_period(spark, small_books, tmp_path):
    store_books(small_books, str(tmp_path))
    source = Source(str(tmp_path), format="store")
    publish_calls(small_books.replace(ledger=source, positions=source))
    plan = get_physical_plan(
        spark.sql("SELECT * FROM call_drill_down('Portfolio123', '2023-10-28', NULL)")
    )
    assert len(find_table_scans(plan, "positions")) == 1
    for scan in find_table_scans(plan, "ledger") + find_table_scans(plan, "positions"):
        assert re.search(r"PartitionFilters: .*= 2023-10-31.*PushedFilters", scan)


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    monkeypatch.setattr("tieout.operators.scaling.BROADCAST_LIMIT_BYTES", 0)
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="module")
def hot_books(spark, sample_dir):
    """Return the sample books, skewed so most ledger lines share one account, product and run."""
    books = Books.open(spark, sample_dir)
    skewed_lines = spark.range(60_000, numPartitions=6).select(
        lit(CLOSE_DATE),
        lit(99_999),
        when(col("id") >= 0, "0011000010"),
        when(col("id") >= 0, "MP0000001"),
        F.hash("id").cast("decimal(18,4)"),
        timestamp_seconds("id"),
    )
    return books.replace(ledger=books.ledger.union(skewed_lines))


def lines_near_breaks(books):
    totals = evidence.BookTotals.of(books)
    return evidence.find_related_lines(
        books, totals, totals.stakes(totals.numbered_breaks())
    )


@pytest.mark.parametrize(
    ("report", "hot_key"),
    [
        (
            lambda books: reports.current_client_balances(books, CLOSE_DATE),
            "major_product",
        ),
        (explanations.break_ledger_lines, "major_product"),
        (
            lambda books: answers.answer_account_lookups(
                books, books.table("account_requests")
            ),
            "account_number",
        ),
        (
            lambda books: enrich_lines(books.ledger, books.accounts, books.portfolios),
            "major_product",
        ),
        (lines_near_breaks, "plain"),
    ],
    ids=[
        "client_balances",
        "break_lines",
        "account_lookups",
        "stream_batch",
        "break_evidence",
    ],
)
def test_line_level_joins_split_skewed_partitions(
    as_if_huge, hot_books, report, hot_key
):
    df = report(hot_books)
    assert df.toArrow().num_rows
    assert re.search(
        rf"SortMergeJoin\(skew=true\) \[[^]]*{hot_key}", get_physical_plan(df)
    )


def test_only_period_lookup_is_broadcast_regardless_of_size(
    as_if_huge, spark, sample_dir
):
    names = ("field_reconciliation_history", "top_breaks", "break_ledger_lines")
    plans = " ".join(get_physical_plan(JOBS[name](spark, sample_dir)) for name in names)
    broadcast_keys = re.findall(r"BroadcastHashJoin \[([^]]*)\]", plans)
    columns = re.findall(r"(\w+)#", " ".join(broadcast_keys))
    assert set(columns) == {"period", "position_date", "run_id"}


@pytest.mark.parametrize(
    "name", ["serve_drill_requests", "run_restatements", "ledger_coverage"]
)
def test_results_match_when_inputs_exceed_broadcast_limit(
    as_if_huge, spark, awkward_dir, name
):
    assert_matches_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name", ["reconciliation_by_run", "field_reconciliation_history"]
)
def test_field_comparison_bounds_task_size_and_does_not_shuffle_by_field(
    as_if_huge, spark, awkward_books, awkward_dir, monkeypatch, name
):
    row_count = awkward_books.ledger.count() + awkward_books.positions.count()
    rows_per_task = row_count // (spark.sparkContext.defaultParallelism + 9)
    monkeypatch.setattr(
        "tieout.operators.scaling.ROWS_PER_TASK", rows_per_task, raising=False
    )
    df = JOBS[name](spark, awkward_dir)
    assert_matches_sql(df, name, awkward_dir)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\)", get_physical_plan(df)
    )
    assert not [
        keys for keys, _ in shuffles if re.search("financial_field|_label", keys)
    ]
    assert (
        sum(int(task_count) * rows_per_task >= row_count for _, task_count in shuffles)
        == 2
    )
