"""Tests for secret scanning, using plain regexes and recomputed per-window entropy as references.

All keys, passwords and tokens in this file are synthetic test data.
"""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from tieout.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    mask_secrets,
    peak_entropy,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = ["Token", "API_key", "ſecret", "=", ": ", '"', " ", "\n", "😀", "x.y"]
TEXT_FRAGMENTS += ["AKIA", "Q7" * 4, "c0ffee"]


def find_secrets_with_regex(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window):
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def collect_flagged_secrets(spark, texts, **options):
    result = find_secrets(
        create_documents_df(spark, list(enumerate(texts))), **options
    ).collect()
    spans = (
        (row.text, span)
        for row in result
        for span in row.secrets
        if span.kind == "entropy"
    )
    return {text[span.start : span.end] for text, span in spans}


def test_known_pattern_spans_match_reference_regexes(spark):
    rng = Random(13)
    weights = [1] * (len(TEXT_FRAGMENTS) - 3) + [2, 4, 8]
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, weights, k=3 * n))) for n in range(150)
    ]
    rows += [(200, f"é token={'ab' * 12} " * 3000), *EDGE_CASE_ROWS]
    result = find_secrets(
        with_conflicting_columns(create_documents_df(spark, rows), "secrets")
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        pattern_spans = [span[:3] for span in row.secrets if span.kind != "entropy"]
        assert pattern_spans == find_secrets_with_regex(row.text)
    assert {
        span.kind for row in result for span in row.secrets
    } >= SECRET_PATTERNS.keys()


@pytest.mark.parametrize("kind", CHARACTER_CLASSES[::3], ids=["hex", "base64"])
def test_peak_entropy_matches_maximum_over_sliding_windows(spark, kind):
    rng = Random(14)
    rows = [
        (n, "".join(rng.choices(kind.alphabet[: 1 + n], k=15 + n))) for n in range(70)
    ]
    entropy_df = create_documents_df(spark, rows).select(
        "text", peak_entropy(col("text"), kind)
    )
    for text, peak in entropy_df.collect():
        windows = [
            text[i : i + kind.window] for i in range(len(text) - kind.window + 1)
        ]
        assert peak == pytest.approx(max(map(entropy, windows), default=None), abs=1e-5)


def test_flags_random_keys_but_not_benign_strings(spark):
    rng = Random(15)
    keys = {
        "".join(rng.choices(char_class.alphabet, k=40))
        for char_class in CHARACTER_CLASSES * 50
    }
    benign = [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "org/blog/2024/why-quick-brown-foxes-jump-over-lazy-dogs",
        "3f2b8c1e-9a47-4d05-b6e3-71c0d58fa294",
        "7305918264091827364550",
        "wJq7rXUtnF3MI/K7MD9NG/bPxRfiCYEXAMPLEKEY",
        "a1a1a1a1a1a1a1a1a1a1a1A1A1A1A1",
    ]
    flagged = collect_flagged_secrets(
        spark, [f"é {text}, then more" for text in [*keys, *benign]]
    )
    assert flagged <= keys
    assert len(flagged) >= 0.97 * len(keys)
    assert collect_flagged_secrets(spark, benign[3:6], allow_list=["EXAMPLE"]) == set(
        benign[3:5]
    )


def test_flags_and_masks_keys_shorter_than_entropy_window(spark):
    # These keys are synthetic test data.
    rng = Random(16)
    alphabet = CHARACTER_CLASSES[-1].alphabet
    keys = {
        "".join(rng.choices(alphabet, k=length))
        for length in [19, 20, 21, 22, 23] * 200
    }
    flagged = collect_flagged_secrets(
        spark, [*keys, "SingletonProxyFactory", "a1Ba1Ba1Ba1Ba1Ba1Ba1Bz"]
    )
    assert flagged <= keys
    length_counts = Counter(map(len, flagged))
    assert (
        length_counts.keys() == {20, 21, 22, 23} and min(length_counts.values()) >= 180
    )
    docs = create_documents_df(spark, [(1, "use q7ZxK2mPv9LwRt4YhN8sJg== here")])
    assert mask_secrets(docs, "*").first().text == "use * here"


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        f'😀 token = "{"0123abcdef" * 4}" and AKIA{"Z" * 16}': '😀 token = "*" and *',
        "password=12345": "password=12345",
        "": "",
        None: None,
    }
    docs = create_documents_df(
        spark, list(enumerate(cases)), expected=list(cases.values())
    )
    docs = with_conflicting_columns(docs, "secrets", "row")
    masked_df = mask_secrets(docs, "*")
    assert masked_df.dtypes == docs.dtypes
    assert all(
        (row.text, row.secrets) == (row.expected, "clash")
        for row in masked_df.collect()
    )
