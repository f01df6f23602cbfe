"""Signature trees over token sets, with a dual-tree traversal for finding similar pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FAN_OUT = 4

# Batch size for node pair comparisons, in 64-bit words. Bounds the traversal's memory usage.
WORDS_PER_STEP = 2**18


class Level(NamedTuple):
    """One tree level. Each node stores the OR of its leaves' bitmaps and their set size range."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "Level":
        """Build the parent level, with one node per ``FAN_OUT`` children."""
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
        )


def token_bitmaps(tokens: np.ndarray, set_ids: np.ndarray, n_sets: int) -> np.ndarray:
    """Build one bitmap per set. Each shared token gets its own bit, so overlaps are exact."""
    _, token_ids, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    shared_mask = is_shared[token_ids]
    bits = (np.cumsum(is_shared) - 1)[token_ids[shared_mask]]
    bitmaps = np.zeros((n_sets, is_shared.sum() // 64 + 1), np.uint64)
    word_idx = set_ids[shared_mask] * bitmaps.shape[1] + bits // 64
    np.add.at(
        bitmaps.reshape(-1), word_idx, np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    return bitmaps


def find_similar_pairs(
    left: Level, right: Level | None, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of leaf index pairs whose Jaccard similarity is at least ``percent``.

    Builds a tree over each leaf level and traverses both together. A node pair is pruned when the
    upper bound on its overlap is too small. For two leaves, that bound is exact. If ``right`` is
    None, this is a self-join of ``left`` and each pair is yielded once.
    """
    levels = [(left, right or left)]
    while max(len(level.bitmaps) for level in levels[-1]) > 1:
        left_parents = levels[-1][0].parents()
        levels.append(
            (left_parents, levels[-1][1].parents() if right else left_parents)
        )

    step = max(1, WORDS_PER_STEP // (left.bitmaps.shape[1] + FAN_OUT**2))
    left_child, right_child = np.divmod(np.arange(FAN_OUT**2), FAN_OUT)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        height, a, b = stack.pop()
        is_candidate = _may_be_similar(*levels[height], a, b, percent)
        a, b = a[is_candidate], b[is_candidate]
        if height == 0:
            yield (a, b) if right else (a[a < b], b[a < b])
            continue
        a = (a[:, None] * FAN_OUT + left_child).ravel()
        b = (b[:, None] * FAN_OUT + right_child).ravel()
        n_left, n_right = (len(level.bitmaps) for level in levels[height - 1])
        is_valid = (b < n_right) & (a < n_left if right else a <= b)
        a, b = a[is_valid], b[is_valid]
        stack += [
            (height - 1, a[i : i + step], b[i : i + step])
            for i in range(0, len(a), step)
        ]


def _may_be_similar(
    left: Level, right: Level, a: np.ndarray, b: np.ndarray, percent: int
) -> np.ndarray:
    common_bits = np.bitwise_count(left.bitmaps[a] & right.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(common_bits, np.minimum(left.largest[a], right.largest[b]))
    union = (
        np.maximum(left.smallest[a], overlap)
        + np.maximum(right.smallest[b], overlap)
        - overlap
    )
    return 100 * overlap >= percent * union
