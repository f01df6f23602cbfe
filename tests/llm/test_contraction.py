"""Tests for connected components by contraction, using graph traversal as the reference."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest

from tests.llm.texts import find_reachable_nodes
from tieout.llm.contraction import contract_components


def brute_force_roots(edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {node: min(find_reachable_nodes(node, neighbours)) for node in neighbours}
    return Counter((node, root) for node, root in roots.items() if node != root)


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_components_match_brute_force_across_batch_sizes(spark, links_per_task):
    rng = Random(3)
    edges = list(pairwise(rng.sample(range(150), 150)))
    edges += [(500, spoke) for spoke in range(400, 600)]
    edges += [tuple(rng.choices(range(1000, 1200), k=2)) for _ in range(120)]
    edges += [(-(2**63), 2**63 - 1), *edges[:20]]
    edges_df = spark.createDataFrame(
        [*edges, (None, 7), (None, None)], "a long, b long"
    )
    actual = contract_components(edges_df, "a", "b", links_per_task).collect()
    assert Counter(map(tuple, actual)) == brute_force_roots(edges)


def test_struct_nodes_are_ordered_lexicographically(spark):
    edges = [((2, 0), (1, 9)), ((2, 0), (2, 1)), ((1, 3), (3, 0))]
    node_type = "struct<doc_id: long, paragraph: int>"
    actual = contract_components(
        spark.createDataFrame(edges, f"a {node_type}, b {node_type}"), "a", "b"
    )
    assert Counter(map(tuple, actual.collect())) == brute_force_roots(edges)


def test_empty_edge_list_returns_no_components(spark):
    assert contract_components(
        spark.createDataFrame([], "a long, b long"), "a", "b"
    ).isEmpty()
