"""Look up the corpus-wide frequency of each text's hashed features.

Most shingles, bands or anchors in a corpus occur once and cannot produce a match. Identifying them
is the largest shuffle in deduplication, so it is limited to a few bytes per key:

1. Texts are hash-partitioned into blocks. Each block sends its packed distinct keys to buckets.
2. Each bucket counts its keys and responds to each block with one byte per key, in request order.
3. Each block is cogrouped with its responses for further processing.

Keys are deduplicated within each block, so frequent keys do not cause skew. Both passes over a
block reuse the same shuffle, and neither depends on row order.
"""

import math
from collections.abc import Callable
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from tieout.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    dense_rank_hashes,
    run_starts,
    mix64,
    sort_hashes,
)
from tieout.sources.workspace import materialize

BLOCKS_PER_BUCKET = 4
BLOCKS_PER_TASK = 8

# Block size scales with the square root of the corpus size, so each block-to-bucket request still
# covers the keys of about this many bytes. A task needs up to 40 times the block size in memory.
BYTES_PER_REQUEST = 200
MAX_BLOCK_BYTES = 2**25

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class BlockKeys(Protocol):
    """A block's 64-bit ``keys`` and, in ``holders``, the index of the record containing each."""

    keys: np.ndarray
    holders: np.ndarray


Found = TypeVar("Found", bound=BlockKeys)


def encode_frequency(n_records: np.ndarray | int) -> np.ndarray:
    """Encode a count as one byte on a log scale, where 0 means a single record."""
    return np.ceil(4 * np.log2(n_records)).astype(np.uint8)


def count_blocks(df: DataFrame) -> int:
    """Return the number of blocks needed for the total size of the ``text`` column."""
    n_bytes = df.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0]
    target_block_bytes = math.sqrt(
        (n_bytes or 0) * BYTES_PER_REQUEST / BLOCKS_PER_BUCKET
    )
    return math.ceil(
        (n_bytes or 1) / min(max(target_block_bytes, SLICE_BYTES), MAX_BLOCK_BYTES)
    )


def map_with_key_frequency(
    df: DataFrame,
    n_blocks: int,
    extract_keys: Callable[[pa.Table], Found],
    map_block: Callable[[pa.Table, Found, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_block(block, block_keys, frequencies)`` to each block and return the output rows.

    Equal keys get the same encoded frequency in every block. It may be overestimated but is never
    underestimated, so 0 guarantees that no other record in the corpus contains the key.
    """
    n_buckets = math.ceil(n_blocks / BLOCKS_PER_BUCKET)
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_blocks, max(2 * cores, n_blocks // BLOCKS_PER_TASK))

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_frequency_requests(
            extract_keys(block), block["block"][0].as_py(), n_buckets
        )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        block_keys = extract_keys(block)
        return map_block(
            block, block_keys, _align_responses_to_keys(block_keys, responses)
        )

    block_id = pmod(xxhash64(*df.columns), lit(n_blocks))
    blocks = (
        df.withColumn("block", block_id).repartition(n_tasks, "block").groupBy("block")
    )
    responses = (
        blocks.applyInArrow(
            build_requests, "asker long, bucket long, keys binary, counts binary"
        )
        .repartition(min(n_tasks, n_buckets), "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _build_frequency_responses, "asker long, bucket long, commonness binary"
        )
        .repartition(n_tasks, "asker")
    )
    return blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        process_block, schema
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the working directory and eagerly clean up its shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_CONF) == "true":
        return materialize(df)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, "false")


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a corpus-sized input, so small runs use the production plan."""
    return df.hint("merge")


def _build_frequency_requests(
    block_keys: BlockKeys, block_id: int, n_buckets: int
) -> pa.Table:
    """Bucket distinct keys by their upper 32 bits, so only the lower 32 bits are shuffled."""
    order, keys = sort_hashes(mix64(block_keys.keys))
    duplicate_idx, group_starts = _find_duplicate_keys(keys)
    record_ids = block_keys.holders[order[duplicate_idx]]
    in_one_record = np.minimum.reduceat(
        record_ids, group_starts
    ) == np.maximum.reduceat(record_ids, group_starts)
    group_sizes = np.minimum(np.diff(group_starts, append=len(duplicate_idx)), 255)
    counts = np.ones(len(keys), np.uint8)
    counts[duplicate_idx] = 0
    counts[duplicate_idx[group_starts]] = np.where(in_one_record, 1, group_sizes)
    keys = keys[counts > 0]
    counts = counts[counts > 0]

    buckets = ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).view(
        np.int64
    )
    offsets = np.append(run_starts(buckets), len(keys))
    return pa.table(
        {
            "asker": np.full(len(offsets) - 1, block_id),
            "bucket": buckets[offsets[:-1]],
            "keys": to_binary_array(keys.astype(np.uint32), offsets),
            "counts": to_binary_array(counts, offsets),
        }
    )


def _build_frequency_responses(questions: pa.Table) -> pa.Table:
    keys, _ = flatten_bytes(questions["keys"])
    counts, offsets = flatten_bytes(questions["counts"])
    # Pack each key with its request position into 64 bits, so the position survives the sort.
    packed = keys.view(np.uint32).astype(np.uint64)
    packed <<= np.uint64(32)
    packed |= np.arange(len(packed), dtype=np.uint32)
    packed.sort()
    duplicate_idx, group_starts = _find_duplicate_keys(packed >> np.uint64(32))
    positions = packed[duplicate_idx].astype(np.uint32)
    totals = np.add.reduceat(counts[positions], group_starts, dtype=np.int64)
    frequencies = np.zeros(len(counts), np.uint8)
    frequencies[counts > 1] = encode_frequency(counts[counts > 1].astype(np.int64))
    frequencies[positions] = np.repeat(
        encode_frequency(totals), np.diff(group_starts, append=len(positions))
    )
    return questions.select(["asker", "bucket"]).append_column(
        "commonness", to_binary_array(frequencies, offsets)
    )


def _find_duplicate_keys(sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all duplicated keys, and where each group starts in those indices."""
    equals_previous = np.zeros(len(sorted_keys) + 1, bool)
    equals_previous[1:-1] = sorted_keys[1:] == sorted_keys[:-1]
    duplicate_idx = np.flatnonzero(equals_previous[:-1] | equals_previous[1:])
    return duplicate_idx, np.flatnonzero(~equals_previous[duplicate_idx])


def _align_responses_to_keys(block_keys: BlockKeys, responses: pa.Table) -> np.ndarray:
    frequency_by_rank, _ = flatten_bytes(responses.sort_by("bucket")["commonness"])
    return frequency_by_rank[dense_rank_hashes(mix64(block_keys.keys))]
