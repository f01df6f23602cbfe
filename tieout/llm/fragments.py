"""Prefilter a corpus to the fragments that need suffix ranking, without missing any duplicates.

A window is a substring of the minimum duplicate length. Its anchor is the minimum hash of its
anchor-length substrings, so equal windows share an anchor. This allows three exact optimisations:

* Windows whose anchor occurs in no other document cannot be duplicates and are pruned.
* Identical fragments are ranked once. Copies outside the first document are full duplicates.
* Only windows with the same anchor can be equal, so ranking is partitioned by anchor.

A fragment is a row ``(doc_id, start, end, text)``. Its ``text`` is null if it is a known duplicate.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from tieout.llm.arrays import (
    enumerate_groups,
    extend_hashes,
    flatten_bytes,
    widen_rolling_windows,
    mix64,
)
from tieout.llm.shared_keys import (
    encode_frequency,
    count_blocks,
    map_with_key_frequency,
)

# Longer anchors produce fewer chance matches, but more anchors per text.
ANCHOR_LENGTH_RATIO = 0.65
MIN_WINDOW_BYTES = 13

# Average number of anchors per passage under content-defined chunking.
ANCHORS_PER_PASSAGE = 8

# To avoid skew, windows whose anchor exceeds this document frequency are keyed by their own hash.
HOT_ANCHOR_THRESHOLD = 256


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor, located in a block's concatenated bytes.

    Attributes:
        keys: The anchor of each run.
        holders: The document ID of each run.
        starts: The start offset of each run's first window.
        ends: One past the start offset of each run's last window.
        hashes: The hash of the anchor-length substring at every byte offset in the block.
    """

    keys: np.ndarray
    holders: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def extract_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """Reduce ``(doc_id, start, text)`` rows to fragments covering all possible duplicate windows."""
    passages = _split_texts(texts, count_blocks(texts), window, _split_into_passages)
    salted = passages.withColumn("anchor", _salt_duplicate_keys(xxhash64("text")))
    return _deduplicate_fragments(salted).drop("anchor")


def extract_anchored_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Extract short candidate fragments, partitioned by an ``anchor`` that equal windows share."""
    n_blocks = count_blocks(texts)
    n_partitions = max(n_blocks, texts.sparkSession.sparkContext.defaultParallelism)
    fragments = _split_texts(texts, n_blocks, window, _split_at_anchors)
    salted = fragments.withColumn("anchor", _salt_duplicate_keys(col("anchor")))
    return _deduplicate_fragments(salted.repartition(n_partitions, "anchor"))


def _split_texts(
    texts: DataFrame, n_blocks: int, window: int, split_func: Callable
) -> DataFrame:
    return map_with_key_frequency(
        texts,
        n_blocks,
        partial(_find_anchor_runs, window=window),
        partial(split_func, window=window),
        "anchor long, doc_id long, start int, end int, text binary",
    )


def _salt_duplicate_keys(key: Column) -> Column:
    return when(col("text").isNull(), xxhash64("doc_id", "start")).otherwise(key)


def _deduplicate_fragments(fragments: DataFrame) -> DataFrame:
    """Set ``text`` to null in all but the first document containing each fragment.

    Blocks are already deduplicated locally, so each fragment comes from one document per block.
    """
    first_doc_id = F.min("doc_id").over(Window.partitionBy("anchor", "text"))
    return fragments.withColumn(
        "text", when(col("doc_id") == first_doc_id, col("text"))
    )


def _non_anchor_bytes(window: int) -> int:
    """Return the number of bytes in a window that lie outside its anchor."""
    return window - int(ANCHOR_LENGTH_RATIO * window)


def _find_anchor_runs(block: pa.Table, *, window: int) -> AnchorRuns:
    data, offsets = flatten_bytes(block["text"])
    padded = np.append(data, np.zeros(window, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashes = widen_rolling_windows(
        mix64(uint64_view), 8, window - _non_anchor_bytes(window), extend_hashes
    )
    anchors = widen_rolling_windows(
        hashes, 1, _non_anchor_bytes(window) + 1, np.minimum
    )

    is_boundary = np.append(True, anchors[1:] != anchors[:-1])
    is_boundary[offsets] = is_boundary[np.maximum(offsets - window + 1, 0)] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] + window <= offsets[rows + 1]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    return AnchorRuns(
        anchors[starts],
        block["doc_id"].to_numpy()[rows[in_bounds]],
        starts,
        ends,
        hashes,
    )


def _split_into_passages(
    block: pa.Table, runs: AnchorRuns, common: np.ndarray, *, window: int
) -> pa.Table:
    anchors, starts, ends = (
        values[common > 0] for values in (runs.keys, runs.starts, runs.ends)
    )
    is_start = (starts != np.roll(ends, 1)) | (
        mix64(anchors) % ANCHORS_PER_PASSAGE == 0
    )
    return _build_fragment_table(
        block,
        anchors[is_start],
        starts[is_start],
        ends[np.roll(is_start, -1)] + window - 1,
    )


def _split_at_anchors(
    block: pa.Table, runs: AnchorRuns, common: np.ndarray, *, window: int
) -> pa.Table:
    is_hot = common > encode_frequency(HOT_ANCHOR_THRESHOLD)
    n_windows = np.where(is_hot, 1, _non_anchor_bytes(window) + 1)
    run_idx, part_idx = enumerate_groups(
        (common > 0) * -((runs.starts - runs.ends) // n_windows)
    )
    starts = runs.starts[run_idx] + part_idx * n_windows[run_idx]
    ends = np.minimum(starts + n_windows[run_idx], runs.ends[run_idx]) + window - 1
    window_hashes = extend_hashes(
        runs.hashes[starts], runs.hashes[starts + _non_anchor_bytes(window)]
    )
    return _build_fragment_table(
        block,
        np.where(is_hot[run_idx], window_hashes, runs.keys[run_idx]),
        starts,
        ends,
    )


def _build_fragment_table(
    block: pa.Table, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Build a row per byte range, with null text if it duplicates an earlier document's fragment."""
    data, offsets = flatten_bytes(block["text"])
    rows = np.searchsorted(offsets, starts, "right") - 1
    doc_ids = block["doc_id"].to_numpy()[rows]
    shift = block["start"].to_numpy()[rows] - offsets[rows]
    buffer = data.tobytes()
    texts = pa.array(
        [buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary()
    )

    text_codes = texts.dictionary_encode().indices.to_numpy()
    first_doc_ids = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, text_codes, doc_ids)
    masked_idx = pa.array(
        np.arange(len(texts)), mask=doc_ids > first_doc_ids[text_codes]
    )
    return pa.table(
        {
            "anchor": anchors.view(np.int64),
            "doc_id": doc_ids,
            "start": (starts + shift).astype(np.int32),
            "end": (ends + shift).astype(np.int32),
            "text": texts.take(masked_idx),
        }
    )
