"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    xxhash64,
)

from tieout.llm.arrays import iter_text_batches
from tieout.llm.byte_network import ByteNetwork, train_network

THRESHOLD = 0.3


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate accuracy."""
    return crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 2**25,
    steps: int = 600,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on a sample of ``(doc_id, text)`` with ``(doc_id, quality)`` labels.

    Labelled documents are sampled by a hash of their id, up to ``max_documents`` documents and
    ``max_bytes`` of text. The text is the only input feature.

    Rows with a null id and labels other than 0 or 1 are skipped. A duplicate id is sampled once,
    with its lowest label. Null text is treated as empty.
    """
    text = coalesce("text", lit(""))
    valid_labels = labels.filter(col("quality").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("int").alias("label")
    )
    doc_sizes = docs.groupBy("doc_id").agg(F.max(octet_length(text)).alias("n_bytes"))
    sample_order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    sampled_labels = (
        doc_labels.join(doc_sizes.filter(col("n_bytes") <= max_bytes), "doc_id")
        .orderBy(*sample_order)
        .limit(max_documents)
        .withColumn("so_far", F.sum("n_bytes").over(Window.orderBy(*sample_order)))
        .filter(col("so_far") <= max_bytes)
    )
    sample = sorted(
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(text).alias("text"))
        .collect()
    )
    return train_network(
        [row.text for row in sample], [row.label for row in sample], steps, seed
    )


def quality_score(text: Column | str, model: ByteNetwork) -> Column:
    """Return the probability that the untruncated text is high quality. Null is scored as empty."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [
                model.probabilities(text_batch)
                for text_batch in iter_text_batches(texts)
            ]
            yield pa.array(np.concatenate(scores))

    return F.round(score(text), 6)


def score_quality(
    docs: DataFrame, model: ByteNetwork, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the ``score`` and ``predicted`` (1 if ``score >= threshold``) columns.

    Each row is scored independently, including duplicates, so no shuffle is needed.
    """
    scored = docs.withColumn("score", quality_score("text", model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
