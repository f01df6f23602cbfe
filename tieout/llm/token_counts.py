"""Update token counts incrementally after edits, without re-encoding entire documents.

Each document has a segment tree whose leaves are short runs of pre-tokens. Every node stores the
character and token counts of its subtree. An edit locates its leaves by character count, re-encodes
only those leaves, and updates their ancestors. The tree is a regular column and can be persisted.
"""

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from tieout.llm.arrays import (
    counts_to_offsets,
    char_offsets,
    enumerate_groups,
    flatten_bytes,
    iter_text_batches,
)
from tieout.llm.tokenizer import TokenCounter

PIECES_PER_LEAF = 32

TOKEN_TREE_TYPE = pa.struct(
    [("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))]
)
REVISION_TYPE = pa.struct(
    [("text", pa.string()), ("tree", TOKEN_TREE_TYPE), ("n_recounted", pa.int64())]
)


class Edit(NamedTuple):
    """A replacement of the code point range ``[start, end)`` with ``text``."""

    start: int
    end: int
    text: str


@dataclass
class SegmentTree:
    """Character and token sums in heap order: node 1 is the root and the leaves come last."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> "SegmentTree":
        """Build a tree from leaf counts, padding with empty leaves to a power of two."""

        def build_sums(leaves: list[int]) -> list[int]:
            width = 1 << max(len(leaves) - 1, 0).bit_length()
            nodes = [0] * width + leaves + [0] * (width - len(leaves))
            for node in range(width - 1, 0, -1):
                nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
            return nodes

        return cls(build_sums(chars), build_sums(tokens))

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing ``position`` (clamped to the text) and its start offset."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        """Set a leaf's counts and propagate the change to its ancestors."""
        char_delta = chars - self.chars[node]
        token_delta = tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


@dataclass
class Region:
    """The leaves from ``first`` to ``last`` inclusive, with their character range and edits."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit]


def index_tokens(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Add or overwrite the ``token_tree`` and ``n_tokens`` columns, computed from ``text``.

    A null or empty text has no tokens. Rows, including duplicates, are processed independently.
    """

    @arrow_udf(from_arrow_type(TOKEN_TREE_TYPE))
    def build_trees(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.value)
        for texts in batches:
            leaves = (
                counts
                for batch in iter_text_batches(texts)
                for counts in _compute_leaf_counts(batch, counter)
            )
            yield pa.array(
                [vars(SegmentTree.over(*counts)) for counts in leaves], TOKEN_TREE_TYPE
            )

    return docs.withColumn("token_tree", build_trees("text")).withColumn(
        "n_tokens", _root_token_count()
    )


def apply_edits(indexed: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Apply edits to ``text`` and update ``token_tree`` and ``n_tokens`` without a shuffle.

    The ``edits`` column lists ``(start, end, text)`` with code point offsets into the unedited
    text. Edits are applied by start offset, with ties in list order. Ranges are clamped to the text
    and clipped where they overlap earlier edits. An edit with a null start is ignored, a null end
    means an insertion, and a null replacement means a deletion. Null text is edited as empty.

    Adds ``n_recounted``, the number of characters that were re-encoded. Rows without edits are
    unchanged and their text is never sent to the Python worker.
    """

    @arrow_udf(from_arrow_type(REVISION_TYPE))
    def edit_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.value)
        for batch in batches:
            results = [
                row and _apply_text_edits(**row, counter=counter)
                for row in batch.to_pylist()
            ]
            yield pa.array(results, REVISION_TYPE)

    payload = when(
        size("edits") > 0, struct("text", col("token_tree").alias("tree"), "edits")
    )
    # Stage the UDF result in a column that is overwritten anyway, to avoid a name collision.
    indexed = indexed.withColumn("n_recounted", edit_texts(payload))
    revision = col("n_recounted")
    updated_columns = {
        "text": coalesce(revision["text"], "text"),
        "token_tree": coalesce(revision["tree"], "token_tree"),
        "n_recounted": coalesce(revision["n_recounted"], lit(0)),
    }
    return indexed.withColumns(updated_columns).withColumn(
        "n_tokens", _root_token_count()
    )


def _root_token_count() -> Column:
    return col("token_tree")["tokens"][1].cast("long")


def _compute_leaf_counts(
    texts: pa.Array, counter: TokenCounter
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the per-leaf character and token counts for each text."""
    data, offsets = flatten_bytes(texts)
    splits, token_offsets = counter.safe_cuts(data, offsets)
    first_splits = np.searchsorted(splits, offsets)
    n_leaves = -(-np.diff(first_splits) // PIECES_PER_LEAF)
    text_idx, leaf_idx = enumerate_groups(n_leaves)
    leaf_splits = np.append(
        first_splits[text_idx] + leaf_idx * PIECES_PER_LEAF, first_splits[-1]
    )
    chars = np.diff(char_offsets(data, splits[leaf_splits])).tolist()
    tokens = np.diff(token_offsets[leaf_splits]).tolist()
    for start, end in pairwise(counts_to_offsets(n_leaves).tolist()):
        yield chars[start:end], tokens[start:end]


def _apply_text_edits(
    text: str | None, tree: dict, edits: list[dict], counter: TokenCounter
) -> dict:
    text, token_tree = text or "", SegmentTree(**tree)
    sorted_edits = _sort_edits(edits, len(text))
    regions = _find_affected_regions(token_tree, sorted_edits)
    rewritten = [
        _splice_text(text, region.start, region.end, region.edits) for region in regions
    ]

    overflow = {}
    for region, leaves in zip(
        regions, _compute_leaf_counts(pa.array(rewritten, pa.string()), counter)
    ):
        counts = zip(*leaves)
        for node in range(region.first, region.last + 1):
            token_tree.set_leaf(node, *next(counts, (0, 0)))
        overflow[region.last] = list(counts)
    return {
        "text": _splice_text(text, 0, len(text), sorted_edits),
        "tree": asdict(
            _expand_tree(token_tree, overflow) if any(overflow.values()) else token_tree
        ),
        "n_recounted": sum(map(len, rewritten)),
    }


def _sort_edits(edits: list[dict], length: int) -> list[Edit]:
    valid_edits = (edit for edit in edits if edit and edit["start"] is not None)
    sorted_edits, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], end), length)
        end = min(max(edit["end"] or 0, start), length)
        sorted_edits.append(Edit(start, end, edit["text"] or ""))
    return sorted_edits


def _find_affected_regions(tree: SegmentTree, edits: list[Edit]) -> list[Region]:
    """Group edits into ranges of leaves that need re-encoding.

    Each edit is padded by one character on both sides so the outer split points remain safe.
    """
    regions: list[Region] = []
    for edit in edits:
        (first, start), (last, last_start) = tree.leaf_at(edit.start - 1), tree.leaf_at(
            edit.end
        )
        if not regions or first > regions[-1].last:
            regions.append(Region(first, first, start, start, []))
        regions[-1].last, regions[-1].end = last, last_start + tree.chars[last]
        regions[-1].edits.append(edit)
    return regions


def _splice_text(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += [text[start : edit.start], edit.text]
        start = edit.end
    return "".join(parts) + text[start:end]


def _expand_tree(
    tree: SegmentTree, overflow: dict[int, list[tuple[int, int]]]
) -> SegmentTree:
    """Rebuild the tree from its counts to include the overflow leaves, without re-encoding."""
    leaves = [
        leaf
        for node in range(len(tree.chars) // 2, len(tree.chars))
        for leaf in [(tree.chars[node], tree.tokens[node]), *overflow.get(node, [])]
        if leaf[0]
    ]
    return SegmentTree.over(*map(list, zip(*leaves)))
