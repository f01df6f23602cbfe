"""Find benchmark questions and answers in a corpus with an Aho-Corasick automaton."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat_ws,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tieout.llm.arrays import (
    counts_to_offsets,
    char_offsets,
    flatten_bytes,
    iter_text_batches,
)
from tieout.llm.words import PUNCTUATION_FOLD_TABLE, SPACE, Words, split_words
from tieout.sources.workspace import materialize

SPAN_FIELDS = ("first_word", "end_word", "start", "end")
MATCH_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([(name, pa.int32()) for name in SPAN_FIELDS]))),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_bytes: int = 2**23,
) -> DataFrame:
    """Annotate each row with the benchmark n-grams in its ``text``, without shuffling the corpus.

    Both inputs are tokenised into words: A to Z are lower-cased, and non-alphanumeric ASCII acts
    as a delimiter. An n-gram is ``ngram_size`` consecutive words of an item's text, or the whole
    text if it is shorter. A document word is matched if it lies in any occurrence of an n-gram.

    Adds or replaces ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (the matched IDs as
    sorted strings) and ``spans``. Each span is a maximal run of matched words, given as word
    indices and as code point offsets into the original text, both zero-based and end-exclusive.

    Null texts in either input are treated as empty. Items with a null ID still match but are not
    listed, and IDs are deduplicated. Each document row is processed independently.

    Args:
        docs: The corpus.
        benchmark: One row per ``item_id``.
        text_columns: Benchmark text columns, e.g. question and answer. N-grams never span columns.
        ngram_size: The number of consecutive words required for a match.
        automaton_bytes: Approximate limit on n-gram bytes per automaton. Memory use can be up to
            80 times this. Larger benchmarks are sharded, with one corpus pass per shard.
    """
    texts = explode(array(*text_columns)).alias("text")
    items = (
        benchmark.select(col("item_id").cast("string"), texts)
        .where("text <> ''")
        .distinct()
    )
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_shards = (n_bytes or 0) * ngram_size // automaton_bytes + 1
    item_shard = pmod(xxhash64("item_id", "text"), lit(n_shards))

    scanned = docs.withColumns(
        {
            "spans": _empty_result_array("spans"),
            "item_ids": _empty_result_array("item_ids"),
        }
    )
    for shard in range(n_shards):
        matches = _match_benchmark_items(items.where(item_shard == shard), ngram_size)
        scanned = (materialize(scanned) if shard else scanned).withColumns(
            {field.name: matches[field.name] for field in MATCH_RESULT_TYPE}
        )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda n, span: n + span["end_word"] - span["first_word"],
    )
    return scanned.withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input columns."""
    wrapped = docs.select("text", struct("*").alias("row"))
    scanned = find_contamination(wrapped, benchmark, **options)
    return scanned.where("NOT contaminated").select("row.*")


class BenchmarkMatcher:
    """An Aho-Corasick matcher over all n-grams of the normalised benchmark texts."""

    def __init__(self, items: pa.Table, ngram_size: int):
        words = split_words(items["text"], PUNCTUATION_FOLD_TABLE)
        normalised, spaces = _normalise_words(words)
        ids_by_ngram = defaultdict(set)
        for item_id, (start, end) in zip(
            items["item_id"].to_pylist(), pairwise(words.bounds)
        ):
            width = min(ngram_size, end - start)
            for pos in range(start, end - max(width, 1) + 1):
                ids_by_ngram[normalised[spaces[pos] : spaces[pos + width] + 1]].add(
                    item_id
                )

        self._item_ids = [ids - {None} for ids in ids_by_ngram.values()]
        self._widths = np.array(
            [ngram.count(" ") - 1 for ngram in ids_by_ngram], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(ids_by_ngram):
            self._automaton.add_word(ngram, ngram_id)
        self._automaton.make_automaton()

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, list[tuple], set[str]]]:
        """Yield the word count, match spans and matched item IDs for each text."""
        words = split_words(texts, PUNCTUATION_FOLD_TABLE)
        rows, ngram_ids, starts, ends = self._matches(words)
        data, offsets = flatten_bytes(texts)
        byte_pos = np.stack([offsets[rows], words.starts[starts], words.ends[ends - 1]])
        char_pos = char_offsets(data, byte_pos)
        word_pos = np.stack([starts, ends]) - words.bounds[rows]
        spans = list(zip(*word_pos.tolist(), *(char_pos[1:] - char_pos[0]).tolist()))
        ngram_ids = ngram_ids.tolist()
        match_ranges = pairwise(
            np.searchsorted(rows, np.arange(len(texts) + 1)).tolist()
        )
        for n_words, (a, b) in zip(np.diff(words.bounds).tolist(), match_ranges):
            yield n_words, spans[a:b], set().union(
                *(self._item_ids[i] for i in set(ngram_ids[a:b]))
            )

    def _matches(self, words: Words) -> np.ndarray:
        """Return text indices, n-gram IDs, start words and end words. Drops cross-text matches."""
        normalised, spaces = _normalise_words(words)
        hits = self._automaton.iter(normalised) if len(self._automaton) else ()
        last_spaces, ngram_ids = (
            np.fromiter(chain.from_iterable(hits), np.int64).reshape(-1, 2).T
        )
        ends = np.searchsorted(spaces, last_spaces)
        starts = ends - self._widths[ngram_ids]
        rows = np.searchsorted(words.bounds, ends) - 1
        return np.stack([rows, ngram_ids, starts, ends])[
            :, starts >= words.bounds[rows]
        ]


def _match_benchmark_items(items: DataFrame, ngram_size: int) -> Column:
    """Match these items and merge the results with the existing ``spans`` and ``item_ids``."""
    items_bc = items.sparkSession.sparkContext.broadcast(
        [item.asDict() for item in items.collect()]
    )
    item_schema = pa.schema([("item_id", pa.string()), ("text", pa.string())])

    @arrow_udf(from_arrow_type(MATCH_RESULT_TYPE))
    def scan(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        matcher = BenchmarkMatcher(
            pa.Table.from_pylist(items_bc.value, item_schema), ngram_size
        )
        for texts, old_spans, old_ids in batches:
            results = chain.from_iterable(map(matcher.scan, iter_text_batches(texts)))
            rows = zip(results, old_spans.to_pylist(), old_ids.to_pylist())
            yield pa.array(
                [_merge_matches(*result, spans, ids) for result, spans, ids in rows],
                MATCH_RESULT_TYPE,
            )

    return scan("text", "spans", "item_ids")


def _empty_result_array(name: str) -> Column:
    return array().cast(from_arrow_type(MATCH_RESULT_TYPE.field(name).type))


def _normalise_words(words: Words) -> tuple[str, np.ndarray]:
    """Return the words joined and padded with spaces (one char per byte), and the space offsets."""
    offsets = counts_to_offsets(words.ends - words.starts)
    text = np.insert(words.letters, offsets, SPACE).tobytes().decode("latin-1")
    return text, offsets + np.arange(len(offsets))


def _merge_matches(
    n_words: int,
    spans: list[tuple],
    item_ids: set[str],
    old_spans: list[dict],
    old_ids: list[str],
) -> dict:
    merged: list[dict] = []
    for values in sorted(spans + [tuple(span.values()) for span in old_spans]):
        span = dict(zip(SPAN_FIELDS, values))
        if not merged or span["first_word"] > merged[-1]["end_word"]:
            merged.append(span)
        elif span["end_word"] > merged[-1]["end_word"]:
            merged[-1].update(end_word=span["end_word"], end=span["end"])
    return {
        "n_words": n_words,
        "spans": merged,
        "item_ids": sorted(item_ids.union(old_ids)),
    }
