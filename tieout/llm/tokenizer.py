"""Compute exact token counts using a published byte-level BPE vocabulary."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tieout.llm.arrays import (
    MAX_PACKED_BYTES,
    counts_to_offsets,
    to_binary_array,
    extend_hashes,
    flatten_bytes,
    pack_bytes,
    run_starts,
    mix64,
    sort_hashes,
    iter_text_batches,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization patterns for these vocabularies. Each pre-token is encoded independently.
VISIBLE_PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
BLANK_PRE_TOKEN = r"\s+(?!\S)|\s+"
PRE_TOKEN = f"{VISIBLE_PRE_TOKEN}|{BLANK_PRE_TOKEN}"

# Equivalent to PRE_TOKEN but faster: tiktoken matches a group without lookahead in a single step.
GROUPED_PRE_TOKEN = f"(?:{VISIBLE_PRE_TOKEN})|{BLANK_PRE_TOKEN}"

# A pre-token always ends between a non-whitespace character and a space or newline.
# These bytes can end a non-whitespace UTF-8 character but never a whitespace character.
ENDS_VISIBLE = rb"[\x21-\x7E\x8B-\x9E\xA1-\xA7\xAA-\xAE\xB0-\xBF]"

# Short pieces are cached in 2**SLOT_BITS slots of 17 bytes. Pieces without a slot use a dict cache.
SLOT_BITS = 20
REMEMBERED_PIECES = 2**18
MAX_CACHED_LENGTH = 64

# tiktoken's regex engine overflows on very long pre-tokens, so longer pieces are split in Python.
MAX_MATCH_LENGTH = 2**12

# Special token appended to each piece so the next one is tokenized as the start of a text.
SEPARATOR = "~ |"


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a ``.tiktoken`` rank file, by default from ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    entries = map(bytes.split, file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return spark.sparkContext.broadcast(ranks)


def token_count(text: Column | str, vocabulary: Broadcast) -> Column:
    """Return the token count of a text, or 0 if null. Special tokens are treated as plain text."""

    @arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.value)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [counter.count(batch) for batch in iter_text_batches(texts)]
                )
            )

    return count(text)


class PieceCache:
    """A vectorized, exact-match cache of short pieces. Collisions never evict an existing entry."""

    def __init__(self, bits: int):
        self._shift = np.uint64(64 - bits)
        self._low, self._high = np.zeros((2, 2**bits), np.uint64)
        self._n_taken = 0

    def find(
        self, data: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up pieces, inserting cache misses whose slots are free.

        Returns each piece's slot (-1 if uncached) and one piece index per newly filled slot.
        """
        if 2 * self._n_taken > len(self._high):
            self._high[:], self._n_taken = 0, 0
        sizes = np.diff(splits)
        low, high = pack_bytes(data, splits[:-1], sizes)
        slots = (mix64(extend_hashes(high, low)) >> self._shift).view(np.int64)
        misses = np.flatnonzero(~self._hold(slots, low, high))

        insertable = misses[
            (self._high[slots[misses]] == 0) & (sizes[misses] <= MAX_PACKED_BYTES)
        ]
        order, sorted_slots = sort_hashes(
            slots[insertable].view(np.uint64) << self._shift
        )
        inserted = insertable[order[run_starts(sorted_slots)]]
        self._low[slots[inserted]], self._high[slots[inserted]] = (
            low[inserted],
            high[inserted],
        )
        self._n_taken += len(inserted)
        slots[misses[~self._hold(slots[misses], low[misses], high[misses])]] = -1
        return slots, inserted

    def _hold(self, slots: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (self._low[slots] == low) & (self._high[slots] == high)


class TokenCounter:
    """Counts tokens in the pieces between safe split points, caching counts for repeated pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._separator = max(ranks.values()) + 1
        special = {SEPARATOR: self._separator}
        self._encoding = tiktoken.Encoding(
            "pieces",
            pat_str=GROUPED_PRE_TOKEN,
            mergeable_ranks=ranks,
            special_tokens=special,
        )
        self._slots = PieceCache(SLOT_BITS)
        self._slot_counts = np.zeros(2**SLOT_BITS, np.uint8)
        self._remembered: dict[bytes, int] = {}
        visible = re.findall(ENDS_VISIBLE, bytes(range(256)))
        self._ends_visible = np.isin(range(256), list(b"".join(visible)))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = flatten_bytes(texts)
        splits, token_offsets = self.safe_cuts(data, offsets)
        return np.diff(token_offsets[np.searchsorted(splits, offsets)])

    def safe_cuts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return split offsets that preserve tokenization, and the cumulative token count at each.

        Whether a split point is safe depends only on the two adjacent characters.
        """
        is_split = np.zeros(len(data) + 1, bool)
        whitespace_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        is_split[whitespace_idx] = self._ends_visible[data[whitespace_idx - 1]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        return splits, counts_to_offsets(self._counts(data, splits))

    def _counts(self, data: np.ndarray, splits: np.ndarray) -> np.ndarray:
        pieces = to_binary_array(data, splits)
        slots, inserted = self._slots.find(data, splits)
        fallback_idx = np.flatnonzero(slots < 0)
        fallback_pieces = pieces.take(fallback_idx).dictionary_encode()
        keys = fallback_pieces.dictionary.to_numpy(zero_copy_only=False)
        key_counts = np.fromiter(
            map(self._remembered.get, keys, repeat(-1)), np.int64, len(keys)
        )
        misses = np.flatnonzero(key_counts < 0)
        if len(inserted) or len(misses):
            uncached = fallback_pieces.dictionary.take(misses)
            new_counts = self._encode(
                pa.concat_arrays([pieces.take(inserted), uncached])
            )
            self._slot_counts[slots[inserted]], key_counts[misses] = np.split(
                new_counts, [len(inserted)]
            )
            if len(self._remembered) > REMEMBERED_PIECES:
                self._remembered.clear()
            cacheable = misses[
                pc.binary_length(uncached).to_numpy() <= MAX_CACHED_LENGTH
            ]
            self._remembered.update(
                zip(keys[cacheable], key_counts[cacheable].tolist())
            )
        counts = self._slot_counts[slots].astype(np.int64)
        counts[fallback_idx] = key_counts[fallback_pieces.indices.to_numpy()]
        return counts

    def _encode(self, pieces: pa.Array) -> np.ndarray:
        counts = np.zeros(len(pieces), np.int64)
        is_long = pc.binary_length(pieces).to_numpy() > MAX_MATCH_LENGTH
        if not is_long.all():
            counts[~is_long] = self._encode_together(pieces.filter(~is_long))
        counts[is_long] = [
            self._encode_alone(piece.as_py()) for piece in pieces.filter(is_long)
        ]
        return counts

    def _encode_together(self, pieces: pa.Array) -> np.ndarray:
        """Count the tokens in each piece with a single encoder call.

        The separator contains a safe split point, so it cannot occur inside a piece.
        """
        joined, _ = flatten_bytes(
            pc.binary_join_element_wise(pieces, b"", SEPARATOR.encode())
        )
        text = joined.tobytes().decode(errors="replace")
        tokens = self._encoding.encode_to_numpy(text, allowed_special="all")
        return np.diff(np.flatnonzero(tokens == self._separator), prepend=-1) - 1

    @cached_property
    def _encode_alone(self) -> Callable[[bytes], int]:
        pre_tokenize = regex.compile(PRE_TOKEN).findall
        encode = tiktoken.Encoding(
            "pre-tokens",
            pat_str="(?s).+",
            mergeable_ranks=self._ranks,
            special_tokens={},
        ).encode_ordinary
        return lambda piece: sum(
            map(len, map(encode, pre_tokenize(piece.decode(errors="replace"))))
        )
