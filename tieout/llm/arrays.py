"""NumPy and Arrow utilities for vectorised text processing."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Target batch size in bytes. Limits the size of each task's temporary arrays.
SLICE_BYTES = 2**21

# Maximum number of bytes that fit in two uint64 values, with one byte reserved for the length.
MAX_PACKED_BYTES = 15


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``values`` at ``offsets`` into an Arrow binary array, without copying the data."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def pack_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte range into two uint64 values, losslessly up to ``MAX_PACKED_BYTES``.

    Longer ranges may collide with each other, but never with a range within the limit.
    """
    padded = np.append(data, np.zeros(16, np.uint8))
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    masks = [
        divmod(256 ** min(size, MAX_PACKED_BYTES) - 1, 2**64) for size in range(17)
    ]
    high_masks, low_masks = np.array(masks, np.uint64).T
    sizes = np.minimum(sizes, MAX_PACKED_BYTES + 1)
    low = uint64_view[starts]
    high = uint64_view[8:][starts]
    low &= low_masks[sizes]
    high &= high_masks[sizes]
    high.view(np.uint8)[7::8] = sizes
    return low, high


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow list array with list lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive batches of about ``SLICE_BYTES``, without splitting any text."""
    _, offsets = flatten_bytes(texts)
    batch_offsets = np.append(run_starts(offsets[:-1] // SLICE_BYTES), len(texts))
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        yield texts[start:end]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given the group sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 64-bit hashes and return the sort indices and the sorted hashes.

    Replacing each hash's low bits with its index lets a plain sort order nearly all of them.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[:-1] <= sorted_hashes[1:]).all():
        return order, sorted_hashes
    correction = np.argsort(sorted_hashes, kind="stable")
    return order[correction], sorted_hashes[correction]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit hashes. Much faster than ``np.argsort``."""
    return sort_hashes(hashes)[0]


def dense_rank_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each 64-bit hash."""
    (order, sorted_hashes), ranks = sort_hashes(hashes), np.zeros(len(hashes), np.int64)
    increments = (sorted_hashes[1:] != sorted_hashes[:-1]).astype(np.int64)
    ranks[order[1:]] = np.cumsum(increments, out=increments)
    return ranks


def widen_rolling_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine rolling aggregates over ``width`` elements into aggregates over ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def char_offsets(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert UTF-8 byte offsets to code point offsets."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return byte_offsets - np.searchsorted(continuations, byte_offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that distributes 64-bit values evenly."""
    mixed = values >> np.uint64(30)
    mixed ^= values
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extend_hashes(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one element."""
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(
        0x9E3779B97F4A7C15
    ) + following
