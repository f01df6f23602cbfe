"""Remove exact and near-duplicate paragraphs across a corpus.

Candidates are found with MinHash LSH: paragraphs that collide in a band are joined and their exact
Jaccard similarity is verified. One paragraph is kept per connected component of verified links.

Paragraph similarity misses a passage copied into a longer paragraph, so the same pass also looks
for exact matches between ``excerpts``. Excerpts at the boundary of a duplicate span are then
extended for as long as the surrounding words match an earlier document.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
)

from tieout.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    to_list_array,
    enumerate_groups,
    extend_hashes,
    flatten_bytes,
    run_starts,
    mix64,
    iter_text_batches,
)
from tieout.llm.excerpts import Excerpts, extend_excerpts, margin_words, select_excerpts
from tieout.llm.expressions import indices, merge_spans, remove_spans
from tieout.llm.linking import DEFAULT_TILE_LOAD, link_similar_sets, set_key
from tieout.llm.shared_keys import (
    count_blocks,
    map_with_key_frequency,
    disable_broadcast,
    settle,
)
from tieout.llm.words import Shingles, Words, split_words, word_hashes, word_shingles
from tieout.operators.layout import union_by_name
from tieout.operators.scaling import join_on_hot_key

MAX_HASHES = 64

# Each row is a paragraph with its shingles and shared bands, or an excerpt with its two hashes as
# tokens. ``before`` and ``after`` are an excerpt's maximum extension on each side, in bytes.
COLLISION_SCHEMA = (
    "doc_id long, paragraph int, start int, end int, tokens array<long>, probes array<long>,"
    " before int, after int"
)

# Each row is one side of an excerpt, with the hashes of the context ``words``, nearest first. If
# that side borders retained text, each word has a stop offset: the excerpt extended to that word
# spans from ``anchor`` to that offset.
MARGIN_SCHEMA = (
    "doc_id long, key long, check long, words binary, anchor int, stops array<int>"
)
BYTES_PER_HASH = 8
SIDES = ("before", "after")


class Banding(NamedTuple):
    """LSH parameters that split a MinHash signature into ``bands`` of ``rows`` values each."""

    bands: int
    rows: int

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


class Signatures(NamedTuple):
    """A block's match ``keys``: its paragraph band keys, followed by its excerpt keys.

    Paragraphs are indexed across the block, and ``holders`` maps bands and shingles to those
    indices. ``reach`` holds the first and last word index that each excerpt can extend to.
    """

    keys: np.ndarray
    holders: np.ndarray
    paragraphs: pa.ChunkedArray
    words: Words
    shingles: Shingles
    excerpts: Excerpts
    reach: tuple[np.ndarray, np.ndarray]


def tune_bands(similarity: float, recall: float) -> Banding:
    """Return the most selective banding that achieves ``recall`` at the similarity threshold."""
    for rows in range(MAX_HASHES, 0, -1):
        for bands in range(1, MAX_HASHES // rows + 1):
            if Banding(bands, rows).collision_chance(similarity) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{MAX_HASHES} hashes cannot reach a recall of {recall} at {similarity}"
    )


def remove_repeated_paragraphs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    recall: float = 0.995,
    passage_words: int = 50,
    tile_load: int = DEFAULT_TILE_LOAD,
) -> DataFrame:
    """Return ``(doc_id, n_removed, paragraphs, spans, text)`` for each ``(doc_id, text)`` row.

    Each line is a paragraph. The first in each component, by ``doc_id`` and then position, is kept.
    The rest are removed with their line breaks and listed in ``paragraphs`` as ``(paragraph,
    kept_doc_id, kept_paragraph)``, with zero-based indices. ``spans`` holds the ``(start, end)``
    UTF-8 byte offsets of all removed text, ``n_removed`` the total bytes removed, and ``text`` the
    deduplicated text. Other columns are ignored.

    Every line with at least one word is compared, regardless of length. Blank lines are kept.

    Null texts stay null. Rows with a null id pass through unchanged. Rows that share an id are
    treated as one document: they are not duplicates of each other and have the same spans removed.

    Args:
        docs: Input corpus.
        shingle_words: Number of words per shingle.
        percent: Minimum Jaccard similarity for two paragraphs to count as duplicates.
        recall: Probability of detecting a pair exactly at the threshold. It rises quickly above it.
        passage_words: Passages of at least this many words that also occur in a document with a
            smaller id are removed in full, regardless of position. Passages as short as 80% of this
            length may also be removed.
        tile_load: Target load per tile when a large candidate group is split across tasks.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    texts_with_id = texts.filter(col("doc_id").isNotNull())
    signature_fn = partial(
        _compute_signatures,
        shingle_words=shingle_words,
        passage_words=passage_words,
        banding=tune_bands(percent / 100, recall),
    )
    collisions = settle(
        map_with_key_frequency(
            texts_with_id,
            count_blocks(texts_with_id),
            signature_fn,
            _find_collisions,
            COLLISION_SCHEMA,
        )
    )

    is_excerpt = col("paragraph").isNull()
    hash_columns = {"key": col("tokens")[0], "check": col("tokens")[1]}
    excerpts = collisions.filter(is_excerpt).withColumns(hash_columns)
    extended_spans = {
        "before": struct("key", (col("start") - col("before")).alias("start"), "end"),
        "after": struct("key", "start", (col("end") + col("after")).alias("end")),
    }
    duplicates = [
        _find_duplicate_paragraphs(collisions.filter(~is_excerpt), percent, tile_load),
        _find_duplicate_excerpts(excerpts, excerpts).withColumns(extended_spans),
    ]
    matches = settle(
        union_by_name(duplicates)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("removal")).alias("paragraphs"),
            collect_list(struct("start", "end")).alias("spans"),
            *[collect_list(side).alias(side) for side in SIDES],
        )
        .withColumn("spans", merge_spans(col("spans")))
        .withColumns(
            {
                side: _drop_covered_spans(col(side), col("spans"))["key"]
                for side in SIDES
            }
        )
    )
    passage_ends = _find_passage_ends(texts_with_id, excerpts, matches, passage_words)
    merged_spans = merge_spans(concat("spans", coalesce("ends", array())))
    removals = settle(
        matches.join(disable_broadcast(passage_ends), "doc_id", "left").select(
            "doc_id", "paragraphs", merged_spans.alias("spans")
        )
    )
    spans = coalesce("spans", array())
    return (
        texts.join(disable_broadcast(removals), "doc_id", "left")
        .withColumn("kept", remove_spans(col("text").cast("binary"), spans))
        .select(
            "doc_id",
            zeroifnull(octet_length("text") - length("kept"))
            .cast("long")
            .alias("n_removed"),
            coalesce("paragraphs", array()).alias("paragraphs"),
            spans.alias("spans"),
            col("kept").cast("string").alias("text"),
        )
    )


def _find_duplicate_paragraphs(
    candidates: DataFrame, percent: int, tile_load: int
) -> DataFrame:
    item = struct("doc_id", "paragraph")
    size = F.size("tokens").cast("long")
    sets = candidates.withColumns(
        {"item": item, "size": size, "set_key": set_key(item, size, col("tokens"))}
    )
    removal = struct(
        "paragraph",
        col("component.doc_id").alias("kept_doc_id"),
        col("component.paragraph").alias("kept_paragraph"),
    )
    return (
        join_on_hot_key(sets, link_similar_sets(sets, percent, tile_load), "set_key")
        .filter(col("item") != col("component"))
        .select("doc_id", "start", "end", removal.alias("removal"))
    )


def _find_duplicate_excerpts(excerpts: DataFrame, reference: DataFrame) -> DataFrame:
    first_occurrences = reference.groupBy("key", "check").agg(
        F.min("doc_id").alias("first_doc")
    )
    return join_on_hot_key(excerpts, first_occurrences, "key", "check").filter(
        "doc_id > first_doc"
    )


def _drop_covered_spans(candidates: Column, spans: Column) -> Column:
    def is_covered(candidate: Column) -> Column:
        return exists(
            spans,
            lambda span: (span.start <= candidate.start) & (candidate.end <= span.end),
        )

    return F.filter(candidates, lambda candidate: ~is_covered(candidate))


def _find_passage_ends(
    texts: DataFrame, excerpts: DataFrame, matches: DataFrame, passage_words: int
) -> DataFrame:
    """Return ``(doc_id, ends)``, the spans of extended excerpts that match an earlier document.

    An excerpt is extended only where it borders retained text. Its other occurrences just supply
    their context words on that side. Identical contexts are deduplicated, keeping the earliest,
    before the word-by-word comparison.
    """
    boundary_keys = union_by_name(
        matches.select(explode(side).alias("key"), lit(side).alias("side"))
        for side in SIDES
    ).distinct()
    keys_by_side = {side: when(col("side") == side, col("key")) for side in SIDES}
    doc_boundary_keys = matches.select(
        "doc_id", *[col(side).alias(f"own_{side}") for side in SIDES]
    )
    lookup_keys = settle(
        join_on_hot_key(
            excerpts.select("doc_id", "key"), disable_broadcast(boundary_keys), "key"
        )
        .groupBy("doc_id")
        .agg(*[collect_set(keys).alias(side) for side, keys in keys_by_side.items()])
        .join(disable_broadcast(doc_boundary_keys), "doc_id", "left")
    )
    extract_fn = partial(_extract_margins, passage_words=passage_words)
    margins = settle(
        texts.join(disable_broadcast(lookup_keys), "doc_id").mapInArrow(
            extract_fn, MARGIN_SCHEMA
        )
    )

    context_prefix = substring("words", lit(1), BYTES_PER_HASH * (col("step") + 1))
    hash_columns = {name: xxhash64(name, context_prefix) for name in ("key", "check")}
    reference = (
        margins.groupBy("key", "check", "words")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn(
            "step", explode(indices((length("words") / BYTES_PER_HASH).cast("int")))
        )
    )
    extended = margins.select("*", posexplode("stops").alias("step", "stop"))
    start = F.min(least("anchor", "stop"))
    end = F.max(greatest("anchor", "stop"))
    return (
        _find_duplicate_excerpts(
            extended.withColumns(hash_columns), reference.withColumns(hash_columns)
        )
        .groupBy("doc_id", "anchor")
        .agg(struct(start.alias("start"), end.alias("end")).alias("longest"))
        .groupBy("doc_id")
        .agg(collect_list("longest").alias("ends"))
    )


def _extract_margins(
    batches: Iterator[pa.RecordBatch], *, passage_words: int
) -> Iterator[pa.RecordBatch]:
    def is_in(keys: np.ndarray, key_lists: pa.Array) -> np.ndarray:
        mask = pc.is_in(pa.array(keys.view(np.int64)), key_lists.flatten())
        return mask.to_numpy(zero_copy_only=False)

    margin = margin_words(passage_words)
    for batch in batches:
        for texts in iter_text_batches(batch["text"]):
            rows = batch[: len(texts)]
            batch = batch[len(texts) :]
            words, (_, text_offsets) = split_words(texts), flatten_bytes(texts)
            hashes = word_hashes(words)
            excerpts = select_excerpts(hashes, words.bounds, passage_words)
            for side in SIDES:
                matched = excerpts.take(is_in(excerpts.keys, rows[side]))
                forward = side == "after"
                counts, context_idx = extend_excerpts(
                    matched, words.bounds, margin, forward
                )
                base_offsets = text_offsets[matched.holders]
                is_boundary = is_in(matched.keys, rows[f"own_{side}"])
                anchors = (
                    words.starts[matched.firsts]
                    if forward
                    else words.ends[matched.lasts]
                ) - base_offsets
                stops = (words.ends if forward else words.starts)[
                    context_idx
                ] - np.repeat(base_offsets, counts)
                stops = stops[np.repeat(is_boundary, counts)]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"].take(matched.holders),
                        "key": mix64(matched.keys + np.uint64(forward)).view(np.int64),
                        "check": matched.checks.view(np.int64),
                        "words": to_binary_array(
                            hashes[context_idx], counts_to_offsets(counts)
                        ),
                        "anchor": pa.array(anchors.astype(np.int32), mask=~is_boundary),
                        "stops": to_list_array(
                            stops.astype(np.int32), counts * is_boundary
                        ),
                    }
                )


def _compute_signatures(
    block: pa.Table, *, shingle_words: int, passage_words: int, banding: Banding
) -> Signatures:
    paragraphs = pc.split_pattern(block["text"].fill_null(""), "\n")
    words = split_words(pc.list_flatten(paragraphs))
    hashes = word_hashes(words)
    shingles = word_shingles(hashes, words.bounds, shingle_words)
    bands = _band_keys(shingles, banding)
    first_paragraphs = counts_to_offsets(pc.list_value_length(paragraphs).to_numpy())
    doc_bounds = words.bounds[first_paragraphs]
    margin = margin_words(passage_words)
    excerpts = select_excerpts(hashes, doc_bounds, passage_words)
    extension_bounds = (
        np.maximum(excerpts.firsts - margin, doc_bounds[excerpts.holders]),
        np.minimum(excerpts.lasts + margin, doc_bounds[excerpts.holders + 1] - 1),
    )
    keys = np.append(bands.keys, excerpts.keys)
    parent_indices = np.append(bands.holders, excerpts.holders)
    return Signatures(
        keys, parent_indices, paragraphs, words, shingles, excerpts, extension_bounds
    )


def _band_keys(shingles: Shingles, banding: Banding) -> Shingles:
    """Compute one hash per band of each paragraph's MinHash signature."""
    group_starts = run_starts(shingles.holders)
    hashes = mix64(shingles.keys).astype(np.uint32)
    seeds = mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64)).reshape(
        banding
    )
    keys = np.tile(seeds[:, 0], (len(group_starts), 1))
    # Multiplying by an odd number permutes the 32-bit values.
    for (band, _), multiplier in np.ndenumerate(seeds.astype(np.uint32) | 1):
        min_hashes = np.minimum.reduceat(hashes * multiplier, group_starts)
        keys[:, band] = extend_hashes(keys[:, band], min_hashes)
    return Shingles(
        keys.ravel(), np.repeat(shingles.holders[group_starts], banding.bands)
    )


def _find_collisions(
    block: pa.Table, found: Signatures, commonness: np.ndarray
) -> pa.Table:
    """Return the paragraphs and excerpts that have a shared key, with their document offsets."""
    n_bands = len(found.keys) - len(found.excerpts.keys)
    paragraphs = _find_colliding_paragraphs(found, np.flatnonzero(commonness[:n_bands]))
    excerpts = _find_colliding_excerpts(found, np.flatnonzero(commonness[n_bands:]))
    collisions = pa.concat_tables([paragraphs, excerpts], promote_options="default")
    return collisions.set_column(0, "doc_id", block["doc_id"].take(collisions["row"]))


def _find_colliding_paragraphs(found: Signatures, shared_bands: np.ndarray) -> pa.Table:
    rows, positions, offsets, base_offsets = _compute_paragraph_offsets(
        found.paragraphs
    )
    n_collisions = np.bincount(found.holders[shared_bands], minlength=len(rows))
    is_candidate = n_collisions > 0
    shingles = found.shingles.take(is_candidate[found.shingles.holders])
    shingles = shingles.take(shingles.once_per_text())
    sizes = np.bincount(shingles.holders, minlength=len(rows))
    return pa.table(
        {
            "row": rows[is_candidate],
            "paragraph": positions[is_candidate].astype(np.int32),
            "start": (offsets[:-1] - base_offsets)[is_candidate].astype(np.int32),
            "end": (offsets[1:] - base_offsets + 1)[is_candidate].astype(np.int32),
            "tokens": to_list_array(shingles.keys.view(np.int64), sizes[is_candidate]),
            "probes": to_list_array(
                found.keys[shared_bands].view(np.int64), n_collisions[is_candidate]
            ),
        }
    )


def _find_colliding_excerpts(found: Signatures, excerpt_idx: np.ndarray) -> pa.Table:
    *_, base_offsets = _compute_paragraph_offsets(found.paragraphs)
    word_base_offsets = np.repeat(base_offsets, np.diff(found.words.bounds))
    keys, checks, rows, first_words, last_words = found.excerpts.take(excerpt_idx)
    lower_bounds, upper_bounds = (bounds[excerpt_idx] for bounds in found.reach)
    starts = found.words.starts - word_base_offsets
    ends = found.words.ends - word_base_offsets
    hash_pairs = np.column_stack([keys, checks]).ravel().view(np.int64)
    return pa.table(
        {
            "row": rows,
            "start": starts[first_words].astype(np.int32),
            "end": ends[last_words].astype(np.int32),
            "tokens": to_list_array(hash_pairs, np.full(len(rows), 2)),
            "before": (starts[first_words] - starts[lower_bounds]).astype(np.int32),
            "after": (ends[upper_bounds] - ends[last_words]).astype(np.int32),
        }
    )


def _compute_paragraph_offsets(paragraphs: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Return each paragraph's row, position in its document, byte offset and base offset.

    The byte offsets are boundaries in the concatenation of all paragraphs. Subtract a paragraph's
    base offset to convert them to offsets within its document.
    """
    rows, positions = enumerate_groups(pc.list_value_length(paragraphs).to_numpy())
    offsets = counts_to_offsets(
        pc.binary_length(pc.list_flatten(paragraphs)).to_numpy()
    )
    return (
        rows,
        positions,
        offsets,
        offsets[np.arange(len(rows)) - positions] - positions,
    )
