"""Tests for paragraph deduplication, using all-pairs comparison as the reference."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_near_duplicates,
    build_similarity_graph,
    generate_text,
    find_reachable_nodes,
    shingle_set,
    with_conflicting_columns,
)
from tieout.llm.paragraph_dedup import remove_repeated_paragraphs, tune_bands
from tieout.llm.shared_keys import settle


def brute_force_paragraph_dedup(rows):
    shingle_sets = {
        (doc_id, i): shingle_set(paragraph)
        for doc_id, text in rows
        for i, paragraph in enumerate((text or "").split("\n"))
        if doc_id is not None
    }
    graph = build_similarity_graph(shingle_sets)
    roots = {key: min(find_reachable_nodes(key, graph)) for key in shingle_sets}
    for doc_id, text in rows:
        paragraphs = re.findall(r"[^\n]*\n|[^\n]+", text or "")
        paragraph_keys = [(doc_id, i) for i in range(len(paragraphs))]
        removed = {
            key[1]: roots[key] for key in paragraph_keys if roots.get(key, key) != key
        }
        deduped_text = "".join(
            paragraph for i, paragraph in enumerate(paragraphs) if i not in removed
        )
        removal_records = tuple((i, *root) for i, root in removed.items())
        yield doc_id, sum(
            len(paragraphs[i].encode()) for i in removed
        ), removal_records, text and deduped_text


def test_keeps_one_paragraph_per_component(spark, small_blocks):
    paragraphs = [
        text for _, text in generate_near_duplicates(seed=4, n_families=25)
    ] + ["Home", "", "Home"] * 9
    Random(5).shuffle(paragraphs)
    rows = [(n, "\n".join(paragraphs[n::40])) for n in range(40)] + EDGE_CASE_ROWS
    rows.append(rows[3])
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "spans", "paragraph", "block"
    )

    result = remove_repeated_paragraphs(
        docs, passage_words=1000, tile_load=4000
    ).collect()
    actual = Counter(
        (*row[:2], tuple(map(tuple, row.paragraphs)), row.text) for row in result
    )
    assert actual == Counter(brute_force_paragraph_dedup(rows))
    assert sum(len(row.paragraphs) for row in result) > 50


def test_deduplicates_short_paragraphs_and_preserves_blank_lines(spark):
    line = generate_text(Random(3), 12)
    rows = [(1, f"Home\n\n{line}"), (2, f"HOME\n\n{line} more\nAway"), (3, "Home")]
    result = remove_repeated_paragraphs(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert sorted(result.collect()) == [rows[0], (2, "\nAway"), (3, "")]


def test_matches_pairs_at_threshold_but_not_below(spark):
    rng, rows = Random(6), []
    for pair in range(300):
        # The shorter text's 30 shingles are a subset of the longer text's 40 or 41.
        text = generate_text(rng, 34)
        suffix = generate_text(rng, 10 + pair % 2)
        rows += [(2 * pair, text), (2 * pair + 1, f"{text} {suffix}")]
    result = remove_repeated_paragraphs(create_documents_df(spark, rows)).filter(
        "n_removed > 0"
    )
    duplicate_ids = {row.doc_id for row in result.collect()}
    assert duplicate_ids <= set(range(1, 600, 4))
    assert len(duplicate_ids) >= 147


def test_keeps_only_first_occurrence_of_embedded_passage(spark, small_blocks):
    rng, rows, passages_by_id = Random(7), [], {}
    for n_words in [39, 50, 50, 51, 90] * 10:
        passage = generate_text(rng, n_words)
        for copy_index in range(3):
            prefix = f"é\n\n{generate_text(rng, 80 + copy_index)} <{len(rows)}> "
            text = passage.replace(" ", "\n", copy_index)
            passages_by_id[len(rows)] = (
                len(prefix.encode()),
                text.encode(),
                copy_index > 0 and n_words >= 50,
            )
            rows.append(
                (len(rows), f"{prefix}{text} <{len(rows)}> {generate_text(rng, 80)}")
            )

    for row in remove_repeated_paragraphs(create_documents_df(spark, rows)).collect():
        passage_start, passage, is_duplicate = passages_by_id[row.doc_id]
        heading_end = len("é\n".encode()) if row.doc_id else 0
        spans = list(row.spans)
        if heading_end:
            assert spans.pop(0) == (0, heading_end)
        assert len(spans) == is_duplicate
        ((start, end),) = spans or [(passage_start, passage_start)]
        original_bytes = rows[row.doc_id][1].encode()
        assert (
            row.text.encode()
            == original_bytes[heading_end:start] + original_bytes[end:]
        )
        if is_duplicate:
            assert (start, end) == (passage_start, passage_start + len(passage))


def test_removed_span_extends_to_longest_earlier_match(spark):
    rng, rows, expected = Random(8), [], {}
    for _ in range(20):
        passage = generate_text(rng, 70).split()
        for excerpt in (passage[4:-4], passage[:-4], passage[4:], passage):
            doc_id = len(rows)
            prefix = f"{generate_text(rng, 60)} <{doc_id}> "
            suffix = f" <{doc_id}> {generate_text(rng, 60)}"
            rows.append((doc_id, prefix + " ".join(excerpt) + suffix))
        expected |= {doc_id - 3: rows[-4][1], doc_id: prefix + suffix}
    result = remove_repeated_paragraphs(create_documents_df(spark, rows)).collect()
    assert {
        row.doc_id: row.text for row in result if row.doc_id in expected
    } == expected


def test_duplicate_passages_are_not_materialized_per_added_word(spark, monkeypatch):
    row_counts = []

    def settle_spy(df):
        materialized_df = settle(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("tieout.llm.paragraph_dedup.settle", settle_spy)
    rng = Random(9)
    passage = generate_text(rng, 50)
    prefix = f"{generate_text(rng, 60)} <a> "
    suffix = f" <a> {generate_text(rng, 60)}"
    original = f"{generate_text(rng, 9)} <b> {passage} <b> {generate_text(rng, 9)}"
    rows = [*((n, original) for n in range(100)), (100, prefix + passage + suffix)]
    result = remove_repeated_paragraphs(create_documents_df(spark, rows)).collect()
    deduped_texts = {row.doc_id: row.text for row in result if row.text}
    assert deduped_texts == {0: original, 100: prefix + suffix}
    assert max(row_counts) < 15 * len(rows)


def test_tune_bands_maximizes_selectivity_at_target_recall():
    banding = tune_bands(0.75, 0.995)
    assert banding == (14, 4)
    assert banding.collision_chance(0.2) < 0.03
    with pytest.raises(ValueError, match="cannot reach"):
        tune_bands(0.01, 0.999)
