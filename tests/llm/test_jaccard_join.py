"""Tests for the Jaccard similarity join, using all-pairs comparison as the reference."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    mutate_text,
    create_documents_df,
    generate_near_duplicates,
    build_similarity_graph,
    generate_text,
    find_reachable_nodes,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tieout.llm import linking, signature_tree
from tieout.llm.jaccard_join import jaccard_components
from tieout.llm.signature_tree import Level, find_similar_pairs, token_bitmaps


def brute_force_clusters(rows, width=5, percent=75):
    sets = [shingle_set(text, width) for _, text in rows]
    sets_with_id = {
        i: shingles for i, shingles in enumerate(sets) if rows[i][0] is not None
    }
    graph = build_similarity_graph(sets_with_id, percent)

    def find_component_id(row_index):
        return min(rows[node][0] for node in find_reachable_nodes(row_index, graph))

    return Counter(
        (doc_id, len(sets[i]), find_component_id(i), len(graph[i]))
        for i, (doc_id, _) in enumerate(rows)
    )


def build_leaf_level(sets):
    sizes = np.array([len(token_set) for token_set in sets])
    tokens = np.concatenate([sorted(token_set) for token_set in sets])
    set_indices = np.repeat(np.arange(len(sets)), sizes)
    return Level(token_bitmaps(tokens, set_indices, len(sets)), sizes, sizes)


def test_components_and_link_counts_match_brute_force(spark, small_blocks):
    threshold_rows = [
        (500, "a b c d e f g"),
        (501, "A b c d e f g h"),
        (502, "c d e f g h i"),
    ]
    rows = generate_near_duplicates(seed=1) + threshold_rows + EDGE_CASE_ROWS
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "block", "size", "component_id"
    )
    expected = brute_force_clusters(rows)
    assert row_multiset(jaccard_components(docs)) == expected
    assert {(501, 4, 500, 1), (502, 3, 502, 0), (9005, 1, 9004, 1)} <= expected.keys()


def test_group_split_across_tasks_preserves_all_links(spark, small_blocks):
    rng = Random(2)
    original = generate_text(rng, 60)
    large_group = [(1000 + n, mutate_text(rng, original, n % 9)) for n in range(150)]
    rows = generate_near_duplicates(seed=3) + large_group
    result = jaccard_components(
        create_documents_df(spark, rows), shingle_words=3, percent=60, tile_load=6000
    )
    assert row_multiset(result) == brute_force_clusters(rows, width=3, percent=60)


def test_long_chain_replicates_sets_only_to_neighbours(spark, monkeypatch):
    member_counts = []
    original_compare = linking._compare

    def compare_spy(members, task, percent):
        member_counts.append(members.count())
        return original_compare(members, task, percent)

    monkeypatch.setattr(linking, "_compare", compare_spy)
    sets_df = spark.range(600).selectExpr(
        "id AS item",
        "string(id) AS set_key",
        "10L AS size",
        "sequence(id, id + 9) AS tokens",
        "array(xxhash64(id), xxhash64(id + 1)) AS probes",
    )
    linked_df = linking.link_similar_sets(sets_df, 75, tile_load=6000)
    assert row_multiset(linked_df, ["component", "n_links"]) == {(0, 2): 598, (0, 1): 2}
    assert sum(member_counts) <= 2 * 600


@pytest.mark.parametrize("side", [linking.LEFT, linking.RIGHT])
def test_returns_no_pairs_when_one_join_side_is_empty(side):
    assert not list(
        linking._find_similar_rows(
            build_leaf_level([range(9)] * 3), np.full(3, side), 75
        )
    )


@pytest.mark.parametrize("n_left", [None, 1, 37])
def test_dual_tree_traversal_finds_each_pair_once(n_left):
    sets = [set(Random(n).sample(range(14), 4 + n % 9)) for n in range(90)]
    graph = build_similarity_graph(dict(enumerate(sets)))
    expected = [(a, b) for a in graph for b in graph[a] if a < (n_left or b) <= b]
    left = Level(*(values[:n_left] for values in build_leaf_level(sets)))
    right = n_left and Level(*(values[n_left:] for values in build_leaf_level(sets)))
    actual = [
        pair
        for a, b in find_similar_pairs(left, right, 75)
        for pair in zip(a, b + (n_left or 0))
    ]
    assert sorted(actual) == sorted(expected)


def test_prunes_dissimilar_subtrees_before_comparing_leaves(monkeypatch):
    comparison_counts = []
    original_may_be_similar = signature_tree._may_be_similar

    def may_be_similar_spy(left, right, a, b, percent):
        comparison_counts.append(len(a))
        return original_may_be_similar(left, right, a, b, percent)

    monkeypatch.setattr(signature_tree, "_may_be_similar", may_be_similar_spy)
    duplicate_leaves = build_leaf_level(
        [range(n // 2 * 20, n // 2 * 20 + 20) for n in range(1000)]
    )
    assert sum(len(a) for a, _ in find_similar_pairs(duplicate_leaves, None, 75)) == 500
    assert sum(comparison_counts) < 5000
