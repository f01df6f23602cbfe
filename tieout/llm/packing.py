"""Best-fit bin packing of documents into training sequences, separating related documents."""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tieout.llm.jaccard_join import jaccard_components
from tieout.llm.shared_keys import disable_broadcast, settle
from tieout.llm.tokenizer import token_count
from tieout.sources.workspace import materialize

PIECE_COLUMNS = (
    "doc_id long, source string, cluster_id string, token_start long, n_tokens long"
)


@dataclass(slots=True)
class Bin:
    """Bitmasks of the sources and duplicate clusters that are at their limit in a sequence."""

    sources: int = 0
    clusters: int = 0


def pack_documents(docs: DataFrame, vocabulary: Broadcast, **options) -> DataFrame:
    """Count tokens in ``(doc_id, source, text)`` rows and pack them with ``pack_sequences``.

    Identical texts form a duplicate cluster. If the corpus still contains near duplicates, use
    ``pack_near_duplicates_apart``.
    """
    n_tokens = token_count("text", vocabulary).alias("n_tokens")
    doc_lengths = docs.select(
        "doc_id", "source", F.hex(xxhash64("text")).alias("cluster_id"), n_tokens
    )
    return pack_sequences(doc_lengths, **options)


def pack_near_duplicates_apart(
    docs: DataFrame, vocabulary: Broadcast, **options
) -> DataFrame:
    """Pack like ``pack_documents``, using ``jaccard_components`` to assign duplicate clusters.

    Rows are keyed by a hash of their id and text, so rows with null or duplicate ids are clustered
    too. Texts without words share a cluster only if they are identical.
    """
    surrogate_key = xxhash64("doc_id", "text")
    components = jaccard_components(docs.select(surrogate_key.alias("doc_id"), "text"))
    linked = components.filter("n_links > 0").select(
        col("doc_id").alias("key"), "component_id"
    )
    n_tokens = token_count("text", vocabulary).alias("n_tokens")
    text_hash = xxhash64("text").alias("text_hash")
    doc_lengths = (
        docs.select("doc_id", "source", surrogate_key.alias("key"), text_hash, n_tokens)
        .join(disable_broadcast(settle(linked.distinct())), "key", "left")
        .withColumn("cluster_id", F.hex(coalesce("component_id", "text_hash")))
    )
    return pack_sequences(doc_lengths, **options)


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 1,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Assign every token of ``(doc_id, source, cluster_id, n_tokens)`` to exactly one sequence.

    A document longer than ``capacity`` is split into full chunks and a remainder. Each chunk
    produces one row with its ``token_start`` in the document, its ``n_tokens``, its ``sequence_id``
    and its ``offset`` in that sequence. Other columns are ignored.

    A sequence holds at most one chunk per duplicate cluster and ``max_per_source`` per source.
    Chunks are hash-partitioned into shards of about ``shard_pieces``, which spreads large sources
    and clusters evenly. Each shard is packed best-fit decreasing, with ties broken by id.

    Null sources and clusters are unconstrained. A document with a null or non-positive length
    produces one row with zero tokens and a null sequence. Duplicate rows and rows with a null id
    are packed normally.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be positive")
    length = greatest(col("n_tokens").cast("long"), lit(0))
    chunk_starts = sequence(lit(0), greatest(length - 1, lit(0)), lit(capacity))
    chunks = materialize(
        docs.select(
            col("doc_id").cast("long"),
            col("source").cast("string"),
            col("cluster_id").cast("string"),
            explode(chunk_starts).alias("token_start"),
            length.alias("n_tokens"),
        ).withColumn(
            "n_tokens", least(col("n_tokens") - col("token_start"), lit(capacity))
        )
    )
    n_shards = max(1, math.ceil(chunks.count() / shard_pieces))

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, capacity, max_per_source)

    return (
        chunks.withColumn("shard", pmod(xxhash64(*chunks.columns), lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(pack, f"{PIECE_COLUMNS}, sequence_id long, offset long")
    )


def best_fit(
    chunks: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(bin, offset)`` for each ``(size, source bit, cluster bit)``, in input order.

    Open bins are sorted by free space. The search starts at the tightest bin that fits and scans
    forward until one also satisfies the source and cluster constraints.
    """
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    source_counts: Counter[tuple[int, int]] = Counter()
    for size, source_bit, cluster_bit in chunks:
        for i in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            free_space, bin_id = open_bins[i]
            if not (
                bins[bin_id].sources & source_bit or bins[bin_id].clusters & cluster_bit
            ):
                del open_bins[i]
                break
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append(Bin())
        source_counts[bin_id, source_bit] += 1
        if source_counts[bin_id, source_bit] == max_per_source:
            bins[bin_id].sources |= source_bit
        bins[bin_id].clusters |= cluster_bit
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
        yield bin_id, capacity - free_space


def _pack_shard(shard: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    tiebreakers = [
        (name, "ascending")
        for name in ("doc_id", "token_start", "source", "cluster_id")
    ]
    shard = shard.sort_by([("n_tokens", "descending"), *tiebreakers])
    is_empty = shard["n_tokens"].to_numpy() == 0
    non_empty = shard.filter(~is_empty)
    sizes = non_empty["n_tokens"].to_pylist()
    chunks = zip(
        sizes,
        _encode_label_bitmasks(non_empty["source"]),
        _encode_label_bitmasks(non_empty["cluster_id"]),
    )

    assignments = np.zeros((2, len(shard)), np.int64)
    for row, assignment in enumerate(best_fit(chunks, capacity, max_per_source)):
        assignments[:, row] = assignment
    sequence_ids = (shard["shard"].to_numpy() << 32) + assignments[0]
    return (
        shard.drop_columns("shard")
        .append_column("sequence_id", pa.array(sequence_ids, mask=is_empty))
        .append_column("offset", pa.array(assignments[1], mask=is_empty))
    )


def _encode_label_bitmasks(labels: pa.ChunkedArray) -> Iterator[int]:
    """Encode each distinct label as a one-hot bitmask, and null as 0."""
    codes = labels.combine_chunks().dictionary_encode().indices.to_pylist()
    return (0 if code is None else 1 << code for code in codes)
