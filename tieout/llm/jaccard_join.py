"""Exact Jaccard similarity self-join of documents on their word shingles.

The join uses signature trees (see ``signature_tree``). A single tree over the whole corpus would
saturate its bitmaps within a few levels, so the corpus is first partitioned into groups such that
no similar pair spans two groups. The partitioning uses prefix filtering: when every set is sorted
by ascending shingle frequency, two similar sets must share a shingle in their prefixes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tieout.llm.arrays import to_list_array, argsort_hashes
from tieout.llm.linking import DEFAULT_TILE_LOAD, link_similar_sets, set_key
from tieout.llm.shared_keys import count_blocks, map_with_key_frequency, settle
from tieout.llm.words import Shingles, split_words, word_keys, word_shingles
from tieout.operators.scaling import join_on_hot_key


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    tile_load: int = DEFAULT_TILE_LOAD,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each ``(doc_id, text)`` row.

    Text is split on ASCII whitespace and A-Z is lowercased. Two documents are linked when the
    Jaccard similarity of their shingle sets is at least ``percent``; shingles are compared by
    64-bit hash. ``component_id`` is the smallest id in the connected component, and ``n_links`` is
    the number of rows directly linked to the document. Other columns are ignored.

    A text with fewer than ``shingle_words`` words is a single shingle. Rows with a null text, no
    words or a null id are never linked. Duplicate rows count as separate copies and are preserved.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    profiles = map_with_key_frequency(
        texts,
        count_blocks(texts),
        partial(_shingle_block, width=shingle_words),
        partial(_build_set_profiles, percent=percent),
        "item long, size long, tokens array<long>, n_probes int",
    )
    is_candidate = col("item").isNotNull() & (col("n_probes") > 0)
    key = when(is_candidate, set_key(col("item"), col("size"), col("tokens")))
    sets = settle(profiles.withColumn("set_key", key))

    candidates = sets.filter(col("set_key").isNotNull())
    prefixes = candidates.withColumn("probes", F.slice("tokens", 1, col("n_probes")))
    linked = join_on_hot_key(
        candidates, link_similar_sets(prefixes, percent, tile_load), "set_key"
    )
    singletons = sets.filter(col("set_key").isNull()).select(
        "item", "size", "item", lit(0)
    )
    components = linked.select("item", "size", "component", "n_links").union(singletons)
    return components.toDF("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns.

    Duplicate rows are reduced to one. Rows with a null id cannot be matched and are all kept.
    """
    components = jaccard_components(docs, shingle_words, percent)
    duplicate_ids = components.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    has_id = col("doc_id").isNotNull()
    canonical_docs = docs.filter(has_id).join(duplicate_ids, "doc_id", "left_anti")
    return docs.filter(~has_id).unionByName(
        canonical_docs.dropDuplicates(["doc_id", "text"])
    )


def _shingle_block(block: pa.Table, *, width: int) -> Shingles:
    words = split_words(block["text"])
    return word_shingles(word_keys(words), words.bounds, width)


def _build_set_profiles(
    block: pa.Table, shingles: Shingles, commonness: np.ndarray, *, percent: int
) -> pa.Table:
    """Return each set's size and, if it has enough to match, its shared tokens, rarest first."""
    distinct_idx = shingles.once_per_text()
    keys, rows = shingles
    shared_idx = distinct_idx[commonness[distinct_idx] > 0]
    sizes = np.diff(np.searchsorted(rows[distinct_idx], np.arange(len(block) + 1)))
    n_shared = np.bincount(rows[shared_idx], minlength=len(block))
    min_overlap = np.maximum(-(-percent * sizes // 100), 1)
    is_candidate = n_shared >= min_overlap

    token_idx = shared_idx[is_candidate[rows[shared_idx]]]
    token_idx = token_idx[argsort_hashes(keys[token_idx])]
    row_frequency_keys = (rows[token_idx] << 8 | commonness[token_idx]) << 24
    token_idx = token_idx[argsort_hashes(row_frequency_keys.view(np.uint64))]
    return pa.table(
        {
            "item": block["doc_id"],
            "size": sizes,
            "tokens": to_list_array(
                keys[token_idx].view(np.int64), n_shared * is_candidate
            ),
            "n_probes": np.maximum(n_shared - min_overlap + 1, 0).astype(np.int32),
        }
    )
