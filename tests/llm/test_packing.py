"""Tests for best-fit packing: parity with brute force and invariants on a skewed corpus."""

from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import pytest

from tests.llm.texts import with_conflicting_columns
from tests.support import row_multiset
from tieout.llm.packing import best_fit, pack_sequences

SIZED_DOCS_SCHEMA = "doc_id long, source string, cluster_id long, n_tokens long"


def brute_force_best_fit(chunks, capacity, max_per_source):
    bins = []
    for size, source, cluster in chunks:
        candidates = [
            (-sum(sizes), bin_index)
            for bin_index, (sizes, sources, clusters) in enumerate(
                zip(*bin_chunks) for bin_chunks in bins
            )
            if sum(sizes) + size <= capacity
            and not (source and sources.count(source) >= max_per_source)
            and not (cluster and cluster in clusters)
        ]
        negated_load, bin_index = min(candidates, default=(0, len(bins)))
        bins += [[]] * (bin_index == len(bins))
        bins[bin_index].append((size, source, cluster))
        yield bin_index, -negated_load


@pytest.mark.parametrize("max_per_source", [1, 3])
def test_assigns_each_chunk_to_fullest_eligible_bin(max_per_source):
    rng = Random(max_per_source)
    bitmasks = [0, 1, 1, 1, 2, 4, 8, 16]
    chunks = [(rng.randint(1, 70), *rng.choices(bitmasks, k=2)) for _ in range(400)]
    expected = list(brute_force_best_fit(chunks, 100, max_per_source))
    assert list(best_fit(chunks, 100, max_per_source)) == expected


def test_packs_every_token_once_without_source_or_cluster_conflicts(spark):
    rng = Random(11)
    rows = [
        (n, f"s{n % 3 and n % 20}", n % 7 and n, int(rng.expovariate(1 / 50)) + 1)
        for n in range(3000)
    ]
    docs = spark.createDataFrame(rows, SIZED_DOCS_SCHEMA)
    packed_rows = pack_sequences(docs, capacity=100, shard_pieces=1000).collect()
    assert Counter(packed_rows) == row_multiset(
        pack_sequences(docs.repartition(5), 100, shard_pieces=1000)
    )

    sequences = defaultdict(list)
    token_positions = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
        token_positions[row.doc_id] += range(
            row.token_start, row.token_start + row.n_tokens
        )
    assert all(
        sorted(token_positions[doc_id]) == list(range(length))
        for doc_id, *_, length in rows
    )
    for sequence_rows in sequences.values():
        *offsets, end = accumulate((row.n_tokens for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and end <= 100
        assert len({row.source for row in sequence_rows}) == len(sequence_rows)
        assert len({row.cluster_id for row in sequence_rows}) == len(sequence_rows)
    assert sum(row[3] for row in rows) / (100 * len(sequences)) > 0.8


def test_packs_edge_case_rows(spark):
    rows = [
        (1, "a", 1, None),
        (2, "a", 2, 0),
        (None, None, None, 3),
        (3, None, None, 3),
    ]
    rows += [(4, "b", 4, 20), (5, "c", 5, 4), (5, "c", 5, 4)]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, SIZED_DOCS_SCHEMA), "shard", "token_start"
    )
    packed_df = pack_sequences(docs, capacity=10)
    assert row_multiset(
        packed_df, ["doc_id", "token_start", "n_tokens", "sequence_id", "offset"]
    ) == Counter(
        [
            (1, 0, 0, None, None),
            (2, 0, 0, None, None),
            (4, 0, 10, 0, 0),
            (4, 10, 10, 1, 0),
            (5, 0, 4, 2, 0),
            (5, 0, 4, 3, 0),
            (3, 0, 3, 2, 4),
            (None, 0, 3, 2, 7),
        ]
    )
