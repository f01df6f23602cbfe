"""Vectorized word tokenization and shingling. Only ASCII letters are lowercased."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tieout.llm.arrays import (
    MAX_PACKED_BYTES,
    counts_to_offsets,
    to_binary_array,
    extend_hashes,
    flatten_bytes,
    pack_bytes,
    mix64,
    sort_hashes,
)

SPACE = ord(" ")

# Byte translation tables that lowercase ASCII letters and map word delimiters to spaces.
WHITESPACE_FOLD_TABLE = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)).lower())
PUNCTUATION_FOLD_TABLE = re.sub(rb"[^0-9a-z\x80-\xFF]", b" ", bytes(range(256)).lower())


class Words(NamedTuple):
    """A tokenized batch of texts, with words in their original order.

    Attributes:
        folded: Concatenated text bytes, lowercased, with delimiters replaced by spaces.
        starts: Start offset of each word in ``folded``.
        ends: Exclusive end offset of each word in ``folded``.
        bounds: Index of each text's first word, followed by the total word count.
    """

    folded: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def letters(self) -> np.ndarray:
        """The concatenated bytes of all words, without delimiters."""
        return self.folded[self.folded != SPACE]


class Shingles(NamedTuple):
    """64-bit shingle hashes (``keys``) and the indices of their source texts (``holders``)."""

    keys: np.ndarray
    holders: np.ndarray

    def take(self, indexer: np.ndarray) -> "Shingles":
        """Select shingles by boolean mask or index array."""
        return Shingles(self.keys[indexer], self.holders[indexer])

    def once_per_text(self) -> np.ndarray:
        """Return the sorted indices that deduplicate the shingles within each text."""
        salts = mix64(np.arange(self.holders.max(initial=0) + 1, dtype=np.uint64))
        order, salted_keys = sort_hashes(salts[self.holders] + self.keys)
        is_first = np.ones(len(order), bool)
        is_first[order[1:][salted_keys[1:] == salted_keys[:-1]]] = False
        return np.flatnonzero(is_first)


def split_words(
    texts: pa.Array | pa.ChunkedArray, fold_table: bytes = WHITESPACE_FOLD_TABLE
) -> Words:
    """Tokenize each text into words. Null texts produce no words."""
    data, text_offsets = flatten_bytes(texts)
    folded = np.frombuffer(data.tobytes().translate(fold_table), np.uint8)
    in_word = folded != SPACE
    is_boundary = np.ones(len(folded) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(folded, starts, ends, np.searchsorted(starts, text_offsets))


def word_shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Shingles:
    """Hash each window of ``width`` words. A shorter, non-empty text produces one shingle."""
    n_words = np.diff(bounds)
    keys = hashes.copy()
    for step in range(1, width):
        short_text_starts = bounds[:-1][(n_words > 0) & (n_words <= step)]
        short_text_keys = keys[short_text_starts]
        keys[:-step] = extend_hashes(keys[:-step], hashes[step:])
        keys[short_text_starts] = short_text_keys
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    run_lengths = np.column_stack([counts, n_words - counts]).ravel()
    is_shingle_start = np.repeat(np.tile([True, False], len(counts)), run_lengths)
    return Shingles(keys[is_shingle_start], np.repeat(np.arange(len(counts)), counts))


def word_keys(words: Words) -> np.ndarray:
    """Return a 64-bit comparison key per word. Hashing is vectorized except for long words."""
    lengths = words.ends - words.starts
    low, high = pack_bytes(words.folded, words.starts, lengths)
    keys = mix64(mix64(low) + high)
    long_indices = np.flatnonzero(lengths > MAX_PACKED_BYTES)
    offsets = np.append(
        0, np.column_stack([words.starts[long_indices], words.ends[long_indices]])
    )
    long_words = to_binary_array(words.folded, offsets).take(
        2 * np.arange(len(long_indices)) + 1
    )
    keys[long_indices] = _xxh3(long_words)
    return keys


def word_hashes(words: Words) -> np.ndarray:
    """Return each word's XXH3 hash, for signatures that depend on the exact hash values."""
    return _xxh3(
        to_binary_array(words.letters, counts_to_offsets(words.ends - words.starts))
    )


def _xxh3(values: pa.Array) -> np.ndarray:
    encoded = values.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return hashes[encoded.indices.to_numpy()]
