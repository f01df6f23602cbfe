"""Test the distributed algorithms against plain Python reference implementations."""

from itertools import accumulate, pairwise
from random import Random

import pyarrow as pa
import pytest

from tests.support import assert_matches_sql, create_input_df, settings
from tieout.jobs.registry import JOBS
from tieout.operators.running import with_running_total
from tieout.operators.scaling import broadcast_if_small
from tieout.plans.groups import reconciliation_groups

# Spread small inputs across many partitions to simulate large ones.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_running_totals_accumulate_across_partitions(spark):
    rng = Random(0)
    rows = [
        {
            "group": rng.choice("aaaaabc"),
            "at": i,
            "amount": rng.randint(-9, 9),
            "mark": mark,
        }
        for i, mark in enumerate(rng.choices([None, *range(300)], k=400))
    ]
    shuffled_df = spark.createDataFrame(
        pa.Table.from_pylist(rng.sample(rows, len(rows)))
    )
    with settings(spark, MANY_PARTITIONS_CONF):
        actual = with_running_total(
            shuffled_df, ["group"], ["at"], "amount", peak="mark"
        ).collect()

    for group in "abc":
        group_rows = [row for row in rows if row["group"] == group]
        result = sorted(
            (row for row in actual if row.group == group), key=lambda row: row.at
        )
        totals = list(accumulate(row["amount"] for row in group_rows))
        maxima = accumulate(
            (-1 if row["mark"] is None else row["mark"] for row in group_rows), max
        )
        assert [row.running_total for row in result] == totals
        assert {row.group_total for row in result} == {totals[-1]}
        assert [row.running_peak for row in result] == [
            x if x >= 0 else None for x in maxima
        ]


@pytest.mark.parametrize(
    "name", ["audit_line_sample", "offsetting_breaks", "stale_answers"]
)
def test_running_total_jobs_are_independent_of_partitioning(spark, awkward_dir, name):
    with settings(spark, MANY_PARTITIONS_CONF):
        result = JOBS[name](spark, awkward_dir).toArrow()
    assert result.num_rows
    assert_matches_sql(result, name, awkward_dir)


def test_groups_match_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(0)
    names = [f"PF{number}" for number in rng.sample(range(10_000), 600)]
    chain_nodes = names[:200]
    star_nodes = names[200:400]
    random_nodes = names[400:]
    edges = [
        (name, f"link{i}")
        for i, pair in enumerate(pairwise(chain_nodes))
        for name in pair
    ]
    edges += [(name, "hub") for name in star_nodes]
    edges += [
        (rng.choice(random_nodes), f"knot{rng.randrange(150)}") for _ in range(250)
    ]

    groups = []
    for portfolio, product in edges:
        connected_groups = [
            group for group in groups if portfolio in group or product in group
        ]
        groups = [group for group in groups if group not in connected_groups]
        groups.append({portfolio, product}.union(*connected_groups))
    expected = [("alone", "alone", 1, 0)]
    for group in groups:
        members = group.intersection(names)
        expected += [
            (name, min(members), len(members), len(group - members)) for name in members
        ]

    dirty_edges = [
        ("alone", None),
        (chain_nodes[0], None),
        (None, "hub"),
        (None, "link0"),
        edges[0],
    ]
    portfolios = create_input_df(
        spark, "portfolios", [(*pair, None) for pair in edges + dirty_edges]
    )
    assert sorted(reconciliation_groups(portfolios).collect()) == sorted(expected)


@pytest.mark.parametrize(("distinct_ids", "is_broadcast"), [(10, True), (5000, False)])
def test_summary_is_broadcast_only_within_size_limit(
    spark, monkeypatch, capsys, distinct_ids, is_broadcast
):
    monkeypatch.setattr("tieout.operators.scaling.BROADCAST_LIMIT_BYTES", 1000)
    summary = spark.range(10_000).selectExpr(f"id % {distinct_ids} AS id").distinct()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(100).join(broadcast_if_small(summary), "id").explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
