"""Document fingerprints based on closed syncmers, implemented as native column expressions.

A k-mer is a closed syncmer if its smallest s-mer is its first or its last (Edgar, "Syncmers are
more sensitive than minimizers for selecting conserved k-mers", 2021). This depends only on the
k-mer, so a passage has the same anchors regardless of its position or surrounding edits. The
expected density is ``2 / (k - s + 1)``, with at least one in any ``k - s`` consecutive k-mers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    concat,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tieout.llm.expressions import indices, let

# Token patterns. Character tokens suit source code and languages written without spaces.
WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"(?s)."


def with_fingerprints(
    docs: DataFrame, k: int = 5, s: int = 2, token_pattern: str = WORD_PATTERN
) -> DataFrame:
    """Add or replace the ``anchors`` and ``fingerprint`` columns, computed from ``text``.

    Rows are processed independently, without a shuffle. See ``syncmers`` for null and short texts.
    """
    anchored = docs.withColumn("anchors", syncmers(col("text"), k, s, token_pattern))
    return anchored.withColumn("fingerprint", fingerprint(col("anchors")))


def syncmers(
    text: Column, k: int = 5, s: int = 2, token_pattern: str = WORD_PATTERN
) -> Column:
    """Return a text's closed syncmers as ``(position, hash)``, with zero-based token positions.

    Ties for the smallest s-mer favour the first or last. Nulls are treated as empty. A text too
    short to have a syncmer gets one anchor over all its tokens, so its duplicates still match.
    """
    if not 0 < s < k:
        raise ValueError(f"s must lie between 0 and k, but s is {s} and k is {k}")
    last = k - s

    def select_anchors(smers: Column) -> Column:
        def is_closed(pos: Column) -> Column:
            edge_min = least(smers[pos], smers[pos + last])
            middle = [smers[pos + offset] for offset in range(1, last)]
            return edge_min <= array_min(array(*middle)) if middle else lit(True)

        def build_anchor(pos: Column) -> Column:
            covering_smers = [
                smers[pos + offset] for offset in (*range(0, last, s), last)
            ]
            return struct(
                pos.alias("position"), xxhash64(*covering_smers).alias("hash")
            )

        return transform(F.filter(indices(size(smers) - last), is_closed), build_anchor)

    def select_anchors_with_fallback(tokens: Column) -> Column:
        smers = transform(
            indices(size(tokens) - s + 1),
            lambda pos: xxhash64(*[tokens[pos + offset] for offset in range(s)]),
        )
        fallback = array(
            struct(lit(0).alias("position"), xxhash64(tokens).alias("hash"))
        )
        return let(
            let(smers, select_anchors),
            lambda x: when(size(x) > 0, x).otherwise(fallback),
        )

    all_tokens = regexp_extract_all(coalesce(text, lit("")), lit(token_pattern), 0)
    return let(all_tokens, select_anchors_with_fallback)


def fingerprint(anchors: Column) -> Column:
    """Return the distinct anchor hashes in ascending order."""
    return sort_array(array_distinct(anchors["hash"]))


def fingerprint_digest(hashes: Column) -> Column:
    """Hash a fingerprint to 32 hex digits, for storage or use as a grouping key."""
    halves = [lpad(F.hex(xxhash64(lit(seed), hashes)), 16, "0") for seed in range(2)]
    return lower(concat(*halves))


def likeness(left: Column, right: Column) -> Column:
    """Compute the Jaccard similarity of two fingerprints, from 0 to 1."""
    n_shared = size(array_intersect(left, right))
    return n_shared / (size(left) + size(right) - n_shared)


def matching_positions(anchors: Column, other_anchors: Column) -> Column:
    """Return ``(position, other_position)`` for each hash shared by two texts, sorted by position.

    Matches with the same position difference belong to one passage shifted by that many tokens. A
    repeated hash matches once: its last position in ``anchors`` to its first in ``other_anchors``.
    """

    def tag_side(side: int, side_anchors: Column) -> Column:
        return transform(
            side_anchors,
            lambda anchor: struct(
                anchor["hash"].alias("hash"),
                lit(side).alias("side"),
                anchor["position"].alias("position"),
            ),
        )

    def match_adjacent(merged: Column) -> Column:
        def is_match(i: Column) -> Column:
            left, right = merged[i], merged[i + 1]
            return (left["hash"] == right["hash"]) & (left["side"] < right["side"])

        return transform(
            F.filter(indices(size(merged) - 1), is_match),
            lambda i: struct(
                merged[i]["position"].alias("position"),
                merged[i + 1]["position"].alias("other_position"),
            ),
        )

    sorted_anchors = sort_array(
        concat(tag_side(0, anchors), tag_side(1, other_anchors))
    )
    return sort_array(let(sorted_anchors, match_adjacent))
