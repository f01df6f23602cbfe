"""Tests that closed syncmers match their definition and are independent of surrounding text."""

import re
from random import Random

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tieout.llm.fingerprints import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    fingerprint,
    likeness,
    matching_positions,
    syncmers,
    with_fingerprints,
)


def spark_hash(symbols):
    """Reproduce Spark's xxhash64 over multiple strings, seeding each hash with the previous one."""
    digest = 42
    for symbol in symbols:
        digest = xxhash.xxh64_intdigest(symbol.encode(), digest)
    return digest - (digest >> 63 << 64)


def closed_syncmers(symbols, k, s):
    for pos in range(len(symbols) - k + 1):
        smer_hashes = [
            spark_hash(symbols[start : start + s])
            for start in range(pos, pos + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            yield pos


@pytest.mark.parametrize(
    ("k", "s", "symbol"), [(5, 2, WORD_PATTERN), (12, 4, CHARACTER_PATTERN)]
)
def test_anchors_match_closed_syncmers(spark, k, s, symbol):
    rng = Random(16)
    rows = [(n, generate_text(rng, n)) for n in range(60)] + EDGE_CASE_ROWS
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "anchors", "fingerprint"
    )
    result, kmer_hashes = with_fingerprints(docs, k, s, symbol).collect(), set()
    assert len(result) == len(rows)
    for row in result:
        symbols = re.findall(symbol, row.text or "", re.ASCII)
        expected = list(closed_syncmers(symbols, k, s))
        assert [anchor.position for anchor in row.anchors] == (expected or [0])
        assert row.fingerprint == sorted({anchor.hash for anchor in row.anchors})
        width = k if expected else len(symbols)
        kmer_hashes |= {
            (tuple(symbols[pos : pos + width]), digest) for pos, digest in row.anchors
        }
    assert (
        len({kmer for kmer, _ in kmer_hashes})
        == len({digest for _, digest in kmer_hashes})
        == len(kmer_hashes)
    )


def test_shifted_passage_preserves_anchors(spark):
    rng = Random(17)
    passage = generate_text(rng, 200)
    padded = f"{generate_text(rng, 37)} {passage} {generate_text(rng, 63)}"
    candidates = [padded, passage, generate_text(rng, 200), None]
    passage_anchors = syncmers(lit(passage))
    candidate_anchors = syncmers(col("text"))
    comparison_df = create_documents_df(spark, list(enumerate(candidates))).select(
        "doc_id",
        likeness(fingerprint(passage_anchors), fingerprint(candidate_anchors)).alias(
            "likeness"
        ),
        matching_positions(passage_anchors, candidate_anchors).alias("matches"),
    )
    shifted, identical, unrelated, null_text = sorted(comparison_df.collect())
    assert shifted.matches == [(pos, pos + 37) for pos, _ in identical.matches] != []
    assert shifted.likeness == pytest.approx(2 / 3, abs=0.08)
    assert (identical.likeness, unrelated[1:], null_text[1:]) == (1, (0, []), (0, []))
