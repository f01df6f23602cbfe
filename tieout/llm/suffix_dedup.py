"""Remove long substrings that already occur in an earlier document, using prefix doubling.

Suffixes are initially ranked by their leading bytes. Each pass pairs a suffix's rank with the rank
of the suffix at an increasing offset, sorts the pairs in Spark, and uses the sort order as the new
ranks. Suffixes with a unique rank are discarded. Those still tied once the ranks cover the minimum
length are duplicates. This is doubling with discarding, following Dementiev et al., "Better
External Memory Suffix Array Construction" (2008).

Sorting every suffix would shuffle dozens of times the corpus size, so ``fragments`` first prunes
text that cannot repeat and co-locates the candidates. The passes then sort without a shuffle.
"""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    explode,
    lead,
    length,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tieout.llm.expressions import remove_spans
from tieout.llm.fragments import (
    MIN_WINDOW_BYTES,
    extract_anchored_fragments,
    extract_candidate_passages,
)
from tieout.llm.shared_keys import settle

# Maximum number of leading bytes used as a suffix's initial rank.
SEED_BYTES = 8

# ``at`` is the suffix's byte offset in its fragment, which has ``n_windows`` full-length windows.
SUFFIX_COLUMNS = ["anchor", "fragment", "doc_id", "start", "n_windows", "at"]


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Deduplicate substrings in ``(doc_id, text)`` rows into ``(doc_id, n_bytes, spans, kept)``.

    A byte is removed if it is part of a substring of ``min_bytes`` UTF-8 bytes that also occurs in
    a document with a smaller ID. The result is exact. ``spans`` lists the ``(start, end)`` of each
    maximal removed range. ``kept`` is the remaining text, as binary because a span boundary may
    fall inside a multibyte character.

    Null text is treated as empty. Repeats within a single document are retained. Rows with a null
    ID are returned but excluded from matching. Rows that share an ID are treated as one document
    and have the same spans removed. Other columns are ignored.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).cast("binary").alias("text"),
    )
    spans = coalesce("spans", array())
    return texts.join(find_repeated_spans(texts, min_bytes), "doc_id", "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans(col("text"), spans).alias("kept"),
    )


def find_repeated_spans(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return ``(doc_id, spans)`` for binary texts that duplicate part of an earlier document."""
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"Repeats must be at least {MIN_WINDOW_BYTES} bytes long")
    full_texts = texts.filter(col("doc_id").isNotNull()).withColumn("start", lit(0))
    passages = settle(extract_candidate_passages(full_texts, min_bytes))
    is_duplicate = col("text").isNull()
    fragments = extract_anchored_fragments(
        passages.filter(~is_duplicate).drop("end"), min_bytes
    )
    duplicate_dfs = [
        passages.filter(is_duplicate),
        fragments.filter(is_duplicate),
        _find_duplicates_by_rank(fragments, min_bytes),
    ]
    spans = reduce(
        DataFrame.union, (df.select("doc_id", "start", "end") for df in duplicate_dfs)
    )
    return settle(_merge_overlapping_spans(spans))


def prefix_lengths(min_bytes: int) -> list[int]:
    """Return the prefix length in bytes that the ranks cover after each pass, e.g. 7, 13, 25, 50."""
    shorter = prefix_lengths((min_bytes + 1) // 2) if min_bytes > SEED_BYTES else []
    return [*shorter, min_bytes]


def _find_duplicates_by_rank(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Return each fragment's span of windows whose ranks match those in an earlier document."""
    seed_length, *lengths = prefix_lengths(min_bytes)
    pairs = _build_initial_rank_pairs(
        _filter_shared_anchors(fragments, min_bytes), seed_length, lengths
    )
    for step, (shorter, longer) in enumerate(pairwise(lengths), start=1):
        pairs = _pair_ranks(_rerank_suffixes(pairs), longer - shorter).filter(
            _is_rank_needed(lengths[step:])
        )

    first_doc = F.min("doc_id").over(Window.partitionBy("anchor", "rank", "next_rank"))
    position = col("start") + col("at")
    # All windows in a fragment overlap, so the first and last duplicates determine the span.
    return (
        pairs.withColumn("first_doc", first_doc)
        .filter("first_doc < doc_id")
        .groupBy("anchor", "fragment", "doc_id")
        .agg(F.min(position).alias("start"), (F.max(position) + min_bytes).alias("end"))
    )


def _filter_shared_anchors(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Number fragments per anchor and keep those whose anchor still spans multiple documents."""
    anchor_window = Window.partitionBy("anchor").orderBy("doc_id")
    full_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_id = when(col("text").isNotNull(), col("doc_id"))
    return fragments.withColumns(
        {
            "fragment": row_number().over(anchor_window),
            "is_contested": F.min(doc_id).over(full_window)
            < F.max(doc_id).over(full_window),
            "n_windows": col("end") - col("start") - min_bytes + 1,
        }
    ).filter(col("is_contested") & col("text").isNotNull())


def _build_initial_rank_pairs(
    fragments: DataFrame, seed_length: int, lengths: list[int]
) -> DataFrame:
    def leading_bytes(offset: int) -> Column:
        return (
            col("text").substr(col("at") + offset + 1, lit(seed_length)).cast("string")
        )

    return (
        fragments.withColumn(
            "at", explode(sequence(lit(0), length("text") - lengths[0]))
        )
        .filter(_is_rank_needed(lengths))
        .select(
            *SUFFIX_COLUMNS,
            leading_bytes(0).alias("rank"),
            leading_bytes(lengths[0] - seed_length).alias("next_rank"),
        )
    )


def _is_rank_needed(lengths: list[int]) -> Column:
    """Check whether a suffix's rank at ``lengths[0]`` contributes to any window's final rank."""
    offsets = {0}
    for shorter, longer in pairwise(lengths):
        offsets |= {offset + longer - shorter for offset in offsets}
    last_window = col("n_windows") - 1
    return reduce(
        or_, (col("at").between(offset, last_window + offset) for offset in offsets)
    )


def _rerank_suffixes(pairs: DataFrame) -> DataFrame:
    """Rerank suffixes by their sorted rank pairs and discard those with a unique rank."""
    rank_window = Window.partitionBy("anchor").orderBy("rank", "next_rank")
    n_tied = count("*").over(
        rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    ranks = pairs.withColumns(
        {"n_tied": n_tied, "new_rank": dense_rank().over(rank_window)}
    )
    return ranks.filter("n_tied > 1").select(
        *SUFFIX_COLUMNS, col("new_rank").alias("rank")
    )


def _pair_ranks(ranks: DataFrame, offset: int) -> DataFrame:
    """Add the rank ``offset`` bytes ahead. If that suffix was unique, drop this one as unique too."""
    stride_window = Window.partitionBy("anchor", "fragment").orderBy(
        col("at") % offset, "at"
    )
    has_next = lead("at").over(stride_window) == col("at") + offset
    pairs = ranks.withColumn(
        "next_rank", when(has_next, lead("rank").over(stride_window))
    )
    return pairs.filter(col("next_rank").isNotNull())


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(coalesce(prev_max_end, lit(-1)) < col("start"), col("start"))
    return (
        spans.withColumn("opening", group_start)
        .select("doc_id", F.max("opening").over(doc_window).alias("start"), "end")
        .groupBy("doc_id", "start")
        .agg(F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
