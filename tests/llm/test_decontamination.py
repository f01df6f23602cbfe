"""Tests for benchmark decontamination, using brute-force n-gram matching as the reference."""

import re
from itertools import groupby
from random import Random

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)
from tieout.llm.decontamination import find_contamination

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BENCHMARK_SCHEMA = "item_id long, question string, answer string"


def brute_force_contamination(text, items):
    matches = list(WORD_PATTERN.finditer(lower_ascii(text)))
    words = [match[0] for match in matches]
    hits = set()
    item_ids = set()
    for item_id, *texts in items:
        for item_words in filter(
            None, (WORD_PATTERN.findall(lower_ascii(text)) for text in texts)
        ):
            width = min(10, len(item_words))
            ngrams = {
                tuple(item_words[i : i + width])
                for i in range(len(item_words) - width + 1)
            }
            for i in range(len(words)):
                if tuple(words[i : i + width]) in ngrams:
                    hits.update(range(i, i + width))
                    item_ids.add(item_id)
    runs = [
        list(run)
        for is_hit, run in groupby(range(len(words)), hits.__contains__)
        if is_hit
    ]
    spans = [
        (run[0], run[-1] + 1, matches[run[0]].start(), matches[run[-1]].end())
        for run in runs
    ]
    return len(words), len(hits), bool(hits), sorted(map(str, item_ids - {None})), spans


@pytest.mark.parametrize(
    "automaton_bytes", [2**23, 10_000], ids=["one_pass", "several_passes"]
)
def test_hits_item_ids_and_offsets_match_brute_force(
    spark, small_blocks, automaton_bytes
):
    rng = Random(12)
    items = [(n, generate_text(rng, 25), generate_text(rng, n % 4)) for n in range(12)]
    items += [
        items[2],
        (20, items[3][1], None),
        (None, "no id here", "?!"),
        (21, "TICK, tock", ""),
    ]

    def random_excerpt():
        start = rng.randint(0, 16)
        words = rng.choice(items)[1].split(" ")[start : start + rng.randint(8, 14)]
        return rng.choice((" ", ", ", "\n- ")).join(words).replace("ka", "KA")

    rows = [
        (n, f"😀 {random_excerpt()} {generate_text(rng, n % 3)} {random_excerpt()}")
        for n in range(80)
    ]
    rows += [(100, "no id"), (101, "here"), (102, "No id here."), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "n_hit", "other"
    )
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    columns = ("question", "answer")
    result = find_contamination(
        docs, benchmark, columns, automaton_bytes=automaton_bytes
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        actual = (row.n_words, row.n_hit, row.contaminated, row.item_ids, row.spans)
        assert (*actual, row.other) == (
            *brute_force_contamination(row.text, items),
            "clash",
        )
    assert 20 < sum(row.contaminated for row in result) < len(rows) - 10


def test_matches_do_not_cross_document_boundaries(spark):
    docs = (
        create_documents_df(spark, [(1, "over the"), (2, "hill")])
        .coalesce(1)
        .orderBy("doc_id")
    )
    for items in ([(1, "over the hill")], []):
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        assert [row.n_hit for row in find_contamination(docs, benchmark).collect()] == [
            0,
            0,
        ]
