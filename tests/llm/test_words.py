"""Test word and shingle hashing against unhashed reference shingles."""

from random import Random

import pyarrow as pa
import pytest
import xxhash

from tests.llm.texts import EDGE_CASE_ROWS, generate_text, shingle_set
from tieout.llm.jaccard_join import _shingle_block


@pytest.mark.parametrize("width", [1, 2, 5])
def test_hash_key_overlap_matches_shingle_overlap(width):
    rng, stem = Random(width), "abcdefghijklmnopqrst"
    texts = [
        stem[:size] + suffix for size in range(20) for suffix in ("", "\x00", "z", "Z")
    ]
    texts += [generate_text(rng, count % 9) for count in range(60)] + [
        text for _, text in EDGE_CASE_ROWS
    ]
    rng.shuffle(texts)
    shingles = _shingle_block(pa.table({"text": texts}), width=width)
    keys, doc_indices = shingles.take(shingles.once_per_text())
    actual = [keys[doc_indices == i].tolist() for i in range(len(texts))]
    expected = [shingle_set(text, width) for text in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    overlaps = [len(set(left) & set(right)) for left in actual for right in actual]
    assert overlaps == [len(left & right) for left in expected for right in expected]


@pytest.mark.parametrize(
    "texts", [[], [None], [" "], ["one"], ["one two", "", "three"]]
)
def test_handles_block_shorter_than_shingle_width(texts):
    shingles = _shingle_block(pa.table({"text": pa.array(texts, pa.string())}), width=5)
    doc_indices = shingles.holders[shingles.once_per_text()]
    assert doc_indices.tolist() == [
        i for i, text in enumerate(texts) if shingle_set(text)
    ]


def test_only_long_words_are_hashed_individually(monkeypatch):
    digest = xxhash.xxh3_64_intdigest
    hashed_words = []
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_intdigest",
        lambda word: hashed_words.append(word) or digest(word),
    )
    texts = [" ".join(f"word{n}" for n in range(2000)), "internationalization " * 2]
    assert len(set(_shingle_block(pa.table({"text": texts}), width=1).keys)) == 2001
    assert hashed_words == [b"internationalization"]
