"""Tests for the quality classifier's gradients, full-text coverage and held-out accuracy."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tieout.llm import jobs, quality
from tieout.llm.byte_network import (
    FILTER_BYTES,
    MIN_PRIOR_OCCURRENCES,
    ByteNetwork,
    split_into_chunks,
    flag_repeated_ngrams,
    train_network,
    init_network,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def samples(monkeypatch):
    """Capture the (text, label) pairs passed to each ``train_network`` call."""
    captured = []

    def train_spy(texts, labels, steps, seed):
        captured.append(list(zip(texts, labels)))
        return train_network(texts, labels, 0, seed)

    monkeypatch.setattr(quality, "train_network", train_spy)
    return captured


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(*(w + rng.normal(0, 0.1, w.shape) for w in init_network(rng)))
    texts = pa.array([generate_text(Random(0), 150), "short", None, "again and " * 40])
    labels = np.array([1, 0, 1, 0])

    def loss(model):
        probabilities = model.probabilities(texts)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in (
        network.gradients(*split_into_chunks(texts), labels)._asdict().items()
    ):
        step, weights = rng.normal(0, 1e-7, gradient.shape), getattr(network, name)
        loss_plus, loss_minus = (
            loss(network._replace(**{name: weights + sign * step})) for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.mark.parametrize("length", [5, 255, 256, 257, 497, 5000])
def test_chunks_cover_every_sliding_window(length):
    data = Random(length).randbytes(length)
    chunks, _ = split_into_chunks(pa.array([data]))

    def sliding_windows(values):
        return set(zip(*(values[offset:] for offset in range(FILTER_BYTES))))

    assert sliding_windows(data) <= set().union(*map(sliding_windows, chunks.tolist()))


def test_flags_ngrams_with_enough_prior_occurrences():
    rng = Random(5)
    texts = [
        "".join(rng.choices(["aaaa", "ab", "abab"], k=200))[:256] for _ in range(5)
    ]
    chunks, _ = split_into_chunks(pa.array([*texts, "", "short"]))
    *text_flags, empty_flags, short_flags = flag_repeated_ngrams(chunks)
    for text, flags in zip(texts, text_flags):
        ngrams = [text[i : i + 8] for i in range(len(text) - 7)]
        expected = [
            i
            for i, ngram in enumerate(ngrams)
            if ngrams[:i].count(ngram) >= MIN_PRIOR_OCCURRENCES
        ]
        assert np.flatnonzero(flags).tolist() == expected != []
    assert not empty_flags.any() and not short_flags.any()


def test_model_trained_on_few_labels_rejects_unseen_repetitive_text(spark, sample_root):
    docs, labels = (
        spark.read.parquet(f"{sample_root}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(docs, labels)
    # The spam and the clean prose are synthetic and use words absent from the labelled data.
    spam = [
        "click here to win " * 50,
        "buy now " * 90,
        "lorem ipsum dolor sit amet " * 30,
    ]
    clean = [
        "The river rose in the night, and by morning the lower fields were under water. "
        "Nobody in the village could remember the river standing so high in spring."
    ]
    assert (model.probabilities(pa.array(spam)) < quality.THRESHOLD).all()
    assert (model.probabilities(pa.array(clean)) >= quality.THRESHOLD).all()


def test_classifies_held_out_documents_accurately(spark, sample_root):
    sf_dir = sample_root / "sf0.1"
    scores = jobs.quality_scores(spark, str(sf_dir)).filter("held_out").toArrow()
    labelled_scores = scores.join(
        pq.read_table(sf_dir / "labels.parquet"), "doc_id", join_type="inner"
    )
    is_good = labelled_scores["quality"].to_numpy() == 1
    predicted = labelled_scores["predicted"].to_numpy()
    assert predicted[is_good].mean() > 0.99
    assert predicted[~is_good].mean() < 0.1


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, samples):
    ids = range(100)
    texts = pa.table({"doc_id": ids, "text": list(map(str, ids))})
    pq.write_table(texts, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": ids, "quality": [1] * 100}), tmp_path / "labels.parquet"
    )
    scores = jobs.quality_scores(spark, str(tmp_path)).collect()
    train_ids = {n for n in ids if zlib.crc32(str(n).encode()) % 5}
    assert {int(text) for text, _ in samples[0]} == train_ids
    assert {row.doc_id for row in scores if not row.held_out} == train_ids


def test_training_sample_respects_document_and_byte_limits(spark, samples):
    docs = create_documents_df(
        spark, [(n, "x" * 100) for n in range(50)] + [(50, "y" * 9000)]
    )
    labels = spark.createDataFrame([(n, n % 2) for n in range(51)], LABELS_SCHEMA)
    quality.fit_quality_model(docs, labels, max_documents=7)
    quality.fit_quality_model(docs, labels, max_bytes=1250)
    assert list(map(len, samples)) == [7, 12]


@pytest.mark.parametrize(
    "marks",
    [
        [],
        [(9004, 1)],
        [(9001, 0), (9008, 1), (9008, 1), (9002, None), (None, 0), (9007, 5)],
    ],
)
def test_scoring_handles_edge_case_rows_and_labels(spark, small_blocks, marks):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS),
        "score",
        "label",
        "quality",
        "n_bytes",
    )
    model = quality.fit_quality_model(
        docs, spark.createDataFrame(marks, LABELS_SCHEMA), steps=20
    )
    scored = quality.score_quality(docs, model).collect()
    assert len(scored) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert len({row.score for row in scored if not row.text}) == 1
