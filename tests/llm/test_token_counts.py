"""Test token counts, before and after edits, against full-text tokenization."""

from random import Random

import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tieout.llm.token_counts import apply_edits, index_tokens
from tieout.llm.tokenizer import TokenCounter, token_count

EDITS_SCHEMA = "array<struct<start: int, end: int, text: string>>"

# Fragments that can shift a pre-token boundary: whitespace, contractions, digits and symbols.
EDGE_CASE_FRAGMENTS = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x85"]
EDGE_CASE_FRAGMENTS += ["'", "'ll", "s", "é", "à", "7", ".", "😀"]


def generate_edge_case_text(rng, count):
    return "".join(
        rng.choices([*EDGE_CASE_FRAGMENTS, " the", " word", " x"] + [" a"] * 9, k=count)
    )


def test_splitting_at_safe_boundaries_preserves_counts(vocabulary, count_tokens):
    counter = TokenCounter(vocabulary.value)
    text_strategy = st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
    ).map("".join)

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(text_strategy, max_size=4))
    def assert_counts_match(texts):
        assert counter.count(pa.array(texts, pa.string())).tolist() == list(
            map(count_tokens, texts)
        )

    assert_counts_match()


def test_uncached_pieces_are_encoded_in_one_batch(
    vocabulary, count_tokens, monkeypatch
):
    texts = [
        " ".join(f"word{n}" for n in range(2000)),
        "~ | ~",
        "~ ",
        " |",
        "|~ |~ | \n",
        "~",
    ]
    expected = list(map(count_tokens, texts))
    calls = []

    def track_calls(encode):
        return lambda *args, **kwargs: calls.append(encode) or encode(*args, **kwargs)

    for name in ("encode_ordinary", "encode_to_numpy"):
        monkeypatch.setattr(
            tiktoken.Encoding, name, track_calls(getattr(tiktoken.Encoding, name))
        )
    counter = TokenCounter(vocabulary.value)
    for _ in range(2):
        assert counter.count(pa.array(texts)).tolist() == expected
    assert len(calls) == 1


def test_many_distinct_words_are_encoded_once(vocabulary, count_tokens, monkeypatch):
    text = " ".join(map(str, range(300_000)))
    expected = [count_tokens(text)]
    encode = tiktoken.Encoding.encode_to_numpy
    calls = []

    def encode_spy(*args, **kwargs):
        calls.append(encode)
        return encode(*args, **kwargs)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", encode_spy)
    counter = TokenCounter(vocabulary.value)
    for _ in range(3):
        assert counter.count(pa.array([text])).tolist() == expected
    assert len(calls) == 1


def test_cache_slot_collisions_preserve_counts(vocabulary, count_tokens, monkeypatch):
    monkeypatch.setattr("tieout.llm.tokenizer.SLOT_BITS", 3)
    monkeypatch.setattr("tieout.llm.tokenizer.REMEMBERED_PIECES", 20)
    stem = " internationalization"
    suffixes = ("", "\x00", "\x00\x00", "q", "é")
    pieces = [
        stem[:size] + suffix for size in range(1, len(stem) + 1) for suffix in suffixes
    ]
    rng = Random(3)
    counter = TokenCounter(vocabulary.value)
    for _ in range(300):
        texts = [
            "".join(rng.choices(pieces, k=rng.choice((0, 1, 30)))) for _ in range(2)
        ]
        assert counter.count(pa.array(texts)).tolist() == list(map(count_tokens, texts))


def test_counts_very_long_pre_token(vocabulary):
    assert TokenCounter(vocabulary.value).count(
        pa.array([" " * 2_000_000])
    ).tolist() == [2_000_000]


def test_counts_tokens_in_edge_case_rows(spark, vocabulary, count_tokens, small_blocks):
    rows = [*EDGE_CASE_ROWS, (1, "<|endoftext|>")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "n_tokens", "token_tree", "other"
    )
    indexed_df = index_tokens(docs_df, vocabulary).withColumn(
        "plain", token_count("text", vocabulary)
    )
    assert sorted(
        row_multiset(indexed_df, ["n_tokens", "plain", "other"]).elements()
    ) == sorted((count_tokens(text), count_tokens(text), "clash") for _, text in rows)


def test_counts_stay_exact_after_repeated_edits(spark, vocabulary, count_tokens):
    rng = Random(9)
    texts = {
        n: generate_edge_case_text(rng, rng.choice((0, 3, 200, 900)))
        for n in range(120)
    }
    indexed_df = index_tokens(
        create_documents_df(spark, list(texts.items())), vocabulary
    )
    for _ in range(3):
        edits = {}
        for doc_id, text in texts.items():
            starts = sorted(rng.choices(range(len(text) + 1), k=rng.choice((0, 1, 12))))
            edits[doc_id] = [
                (
                    start,
                    min(start + rng.choice((0, 1, 400)), limit),
                    generate_edge_case_text(rng, size),
                )
                for start, limit in zip(starts, [*starts[1:], len(text)])
                for size in [rng.choice((0, 1, 2, 150))]
            ]
            for start, end, replacement in reversed(edits[doc_id]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        edits_df = spark.createDataFrame(
            edits.items(), f"doc_id long, edits {EDITS_SCHEMA}"
        )
        edited_df = apply_edits(indexed_df.join(edits_df, "doc_id"), vocabulary)
        edited_table = edited_df.drop("edits").toArrow()
        for row in edited_table.to_pylist():
            assert row["text"] == texts[row["doc_id"]]
            assert row["n_tokens"] == count_tokens(row["text"])
            assert row["token_tree"]["chars"][1] == len(row["text"])
        indexed_df = spark.createDataFrame(edited_table)


def test_handles_edge_case_edits_and_recounts_incrementally(
    spark, vocabulary, count_tokens
):
    long_text = generate_text(Random(10), 50_000)
    cases = [
        (long_text, [(9000, 9003, "new")], f"{long_text[:9000]}new{long_text[9003:]}"),
        (None, [(0, 0, "from nothing")], "from nothing"),
        (None, [], None),
        ("untouched", None, "untouched"),
        ("abcdef", [(3, 99, "Y"), (-5, 4, "X")], "XY"),
        ("abcdef", [(None, 2, "lost"), None, (1, None, "+"), (4, 5, None)], "a+bcdf"),
        ("all gone", [(0, 8, "")], ""),
    ]
    docs_df = spark.createDataFrame(
        cases, f"text string, edits {EDITS_SCHEMA}, expected string"
    )
    for row in apply_edits(index_tokens(docs_df, vocabulary), vocabulary).collect():
        assert (row.text, row.n_tokens) == (row.expected, count_tokens(row.expected))
        assert row.n_recounted < 600
