"""Test substring deduplication against a brute-force index of every byte window."""

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_near_duplicates,
    generate_text,
    with_conflicting_columns,
)
from tieout.llm.suffix_dedup import prefix_lengths, remove_repeated_substrings


def brute_force_substring_dedup(rows, width):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[offset : offset + width], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = [False] * len(data)
        for offset in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[offset : offset + width]] < doc_id
            ):
                removal_mask[offset : offset + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), tuple(
            (run[0], run[-1] + 1) for run in runs
        ), retained_bytes


def assert_matches_brute_force(spark, rows, width):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "start", "spans", "anchor"
    )
    result = remove_repeated_substrings(docs_df, width).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )
    assert actual == Counter(brute_force_substring_dedup(rows, width))
    return {row.doc_id: row.spans for row in result}


def test_removes_exactly_the_repeated_bytes(spark, small_blocks):
    digits = "".join(map(str, range(100, 140)))
    boundary_rows = [
        (-3, digits),
        (-2, f"<{digits[5:55]}>"),
        (-1, f"<{digits[60:109]}>"),
    ]
    periodic_rows = [
        (600, "tock tick " * 40),
        (601, "z" * 300),
        (602, "z" * 50),
        (603, "z" * 49),
    ]
    spans = assert_matches_brute_force(
        spark,
        generate_near_duplicates(seed=7)
        + boundary_rows
        + periodic_rows
        + EDGE_CASE_ROWS,
        50,
    )
    assert [spans[n] for n in (-3, -2, -1, 601, 602)] == [
        [],
        [(1, 51)],
        [],
        [],
        [(0, 50)],
    ]


def test_deduplicates_shared_line_in_many_contexts(spark, small_blocks):
    rng = Random(8)
    line = "a line of forty bytes that everyone has."
    rows = [
        (n, f"{generate_text(rng, 3)} {line} {generate_text(rng, 3)}")
        for n in range(700)
    ]
    spans = assert_matches_brute_force(spark, rows, 50)
    assert 0 < sum(map(bool, spans.values())) < 699


@pytest.mark.parametrize("width", [13, 17])
def test_deduplicates_random_texts_over_two_letter_alphabet(spark, small_blocks, width):
    rng = Random(width)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 250)))) for n in range(90)]
    assert_matches_brute_force(spark, rows, width)


def test_prefix_lengths_double_up_to_threshold(spark):
    assert prefix_lengths(50) == [7, 13, 25, 50]
    with pytest.raises(ValueError, match="at least"):
        remove_repeated_substrings(create_documents_df(spark, []), 5)
