"""Select excerpts for detecting duplicate passages embedded in other paragraphs.

An excerpt is a word n-gram selected by winnowing: it has the smallest hash in a sliding window of
n-grams. Selection depends only on content, so a passage yields the same excerpts at any position.
Excerpts may miss a few words at either end of a passage; extending them word by word finds these.
"""

from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import (
    enumerate_groups,
    extend_hashes,
    widen_rolling_windows,
    run_starts,
    mix64,
)

# Excerpt length as a fraction of the minimum passage length to detect, in words.
EXCERPT_LENGTH_RATIO = 0.8


class Excerpts(NamedTuple):
    """Each excerpt's two 64-bit hashes, source text index, and first and last word indices."""

    keys: np.ndarray
    checks: np.ndarray
    holders: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def take(self, indexer: np.ndarray) -> "Excerpts":
        """Select excerpts by boolean mask or index array."""
        return Excerpts(*(values[indexer] for values in self))


def margin_words(passage_words: int) -> int:
    """Return the maximum number of words a passage can extend beyond its outermost excerpt."""
    return passage_words - max(int(EXCERPT_LENGTH_RATIO * passage_words), 1)


def select_excerpts(
    hashes: np.ndarray, offsets: np.ndarray, passage_words: int
) -> Excerpts:
    """Select excerpts from word hashes, at least one per window of ``passage_words`` words."""
    length = passage_words - margin_words(passage_words)
    padded = np.append(hashes, np.zeros(passage_words - 1, np.uint64))
    keys, checksums = (
        widen_rolling_windows(values, 1, length, extend_hashes)
        for values in (padded, mix64(padded))
    )

    # Pack the position into the low 32 bits so that the minimum hash also gives its position.
    packed = keys >> np.uint64(32) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    text_idx, _ = enumerate_groups(np.diff(offsets))
    in_bounds = np.arange(len(hashes)) + passage_words <= offsets[text_idx + 1]
    minima = widen_rolling_windows(packed, 1, passage_words - length + 1, np.minimum)[
        in_bounds
    ]
    starts = minima[run_starts(minima)].astype(np.uint32).astype(np.int64)
    return Excerpts(
        keys[starts], checksums[starts], text_idx[starts], starts, starts + length - 1
    )


def extend_excerpts(
    excerpts: Excerpts, offsets: np.ndarray, margin: int, forward: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each excerpt forward or backward by up to ``margin`` words within its text.

    Returns the number of words added per excerpt and their indices, by excerpt and nearest first.
    """
    if forward:
        boundaries = excerpts.lasts
        available = offsets[excerpts.holders + 1] - 1 - excerpts.lasts
    else:
        boundaries = excerpts.firsts
        available = excerpts.firsts - offsets[excerpts.holders]
    counts = np.minimum(available, margin)
    excerpt_idx, steps = enumerate_groups(counts)
    return counts, boundaries[excerpt_idx] + (steps + 1) * (1 if forward else -1)
