"""Test URL rules on hand-written cases, and language models on reference scores and held-out URLs."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.llm.texts import with_conflicting_columns
from tests.support import row_multiset
from tieout.llm.jobs import URL_RULES
from tieout.llm.url_filter import filter_urls, create_rule_table
from tieout.llm.url_model import (
    BEGIN,
    CALIBRATION_FOLDS,
    END,
    fit_url_model,
    platt_scaling,
)

PAGES_SCHEMA = "page_id long, url string"


def generate_labeled_urls(rng, count):
    vocabularies = (
        ["win", "pillz", "xx", "777", "free"],
        ["news", "wiki", "docs", "lab", "free"],
    )
    for i in range(count):
        parts = rng.choices(vocabularies[i % 2], k=4)
        yield f"{parts[0]}-{parts[1]}.test/{parts[2]}/{parts[3]}{i}", bool(i % 2)


def log_likelihood(address, examples, order):
    def extract_ngrams(text):
        padded = BEGIN * order + text + END
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    next_char_counts = defaultdict(Counter)
    for context, char in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for start in range(order + 1):
            next_char_counts[context[start:]][char] += 1
    total = 0
    for context, char in extract_ngrams(address):
        probability = 1 / 128
        for counts in filter(
            None, (next_char_counts[context[n:]] for n in range(order, -1, -1))
        ):
            probability = (counts[char] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        total += math.log(probability)
    return total / (len(address) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        (
            "x://É.com/fr/a://b.com/de/",
            "É.com",
            "/fr/a://b.com/de/",
            "com/fr/",
            "allow",
        ),
        ("http://com/de/\n1", "com", "/de/\n1", "com/de/", "block"),
        ("http://a.tie/", "a.tie", "/", "tie", "block"),
        (f"http://{'a.' * 9000}org/", f"{'a.' * 9000}org", "/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None),
        ("http://example.org:80/", "example.org:80", "/", None),
        ("example.org/es/", "", "", None),
        (None, "", "", None),
    ]
    cases.append(cases[0])
    pages_df = spark.createDataFrame([(None, url) for url, *_ in cases], PAGES_SCHEMA)
    edge_case_rules = [("allow", "TIE", None), ("block", "tie", "")]
    edge_case_rules += [("block", None, "/"), (None, "org", "")]
    rules_df = create_rule_table(spark, [*URL_RULES, *edge_case_rules])
    pages_df = with_conflicting_columns(pages_df, "host", "verdict", "address")
    results = filter_urls(pages_df, rules_df).collect()
    assert Counter(row[1 : 5 if row.rule else 4] for row in results) == Counter(
        c[1:] for c in cases
    )
    for row in results:
        assert row.rule or row.verdict == (
            "allow" if row.accept_probability >= 0.5 else "block"
        )


def test_scores_match_reference_and_generalize_to_unseen_urls(spark):
    labeled_urls = list(generate_labeled_urls(Random(18), 500))
    examples_df = spark.createDataFrame(
        labeled_urls[:300], "address string, accepted boolean"
    )
    test_labels = dict(labeled_urls[300:])
    pages_df = spark.createDataFrame(
        [(n, f"http://{address}") for n, address in enumerate(test_labels)],
        PAGES_SCHEMA,
    )
    results = filter_urls(
        pages_df, create_rule_table(spark, []), fit_url_model(examples_df, order=3)
    ).collect()
    is_correct = [
        (row.verdict == "allow") == test_labels[row.host + row.path] for row in results
    ]
    assert np.mean(is_correct) > 0.97

    train_rows = examples_df.filter(
        pmod(xxhash64("address"), lit(CALIBRATION_FOLDS)) > 0
    ).collect()
    for row in results[:10]:
        rejected_score, accepted_score = (
            log_likelihood(
                row.host + row.path,
                [
                    address
                    for address, is_accepted in train_rows
                    if is_accepted == label
                ],
                3,
            )
            for label in (False, True)
        )
        assert row.log_ratio == pytest.approx(accepted_score - rejected_score, abs=1e-6)


def test_allows_all_pages_without_training_examples(spark):
    pages_df = spark.createDataFrame([(1, "http://a.test/")], PAGES_SCHEMA)
    result_df = filter_urls(pages_df, create_rule_table(spark, []))
    assert row_multiset(result_df, ["verdict", "accept_probability"]) == {
        ("allow", 0.5): 1
    }


def test_platt_scaling_recovers_logistic_parameters():
    scores = np.linspace(-2, 2, 41)
    probabilities = 1 / (1 + np.exp(1 - 3 * scores))
    counts = 10_000 * np.concatenate([1 - probabilities, probabilities])
    fitted_params = platt_scaling(np.tile(scores, 2), np.repeat([0, 1], 41), counts)
    assert fitted_params == pytest.approx((3, -1), abs=0.01)
