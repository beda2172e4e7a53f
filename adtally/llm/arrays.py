"""Utilities for ragged arrays: many short sequences stored as a flat array plus lengths."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio, an odd multiplier that spreads neighbouring values far apart.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Sequences stored contiguously in ``values``; sequence ``i`` has ``lengths[i]`` elements."""

    values: np.ndarray
    lengths: np.ndarray

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the sequences at ``indices``, in that order."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(segment_offsets(self.lengths)[indices], lengths)],
            lengths,
        )

    def joined(self, counts: np.ndarray) -> RaggedArray:
        """Concatenate consecutive sequences in groups of ``counts[0]``, ``counts[1]``, etc."""
        return RaggedArray(self.values, segment_sums(self.lengths, counts))


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = segment_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(segment_offsets(values)[segment_offsets(lengths)])


def span_coverage_mask(span_lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by any span ``[i, i + span_lengths[i])``."""
    positions = np.arange(len(span_lengths))
    return np.maximum.accumulate(positions + span_lengths) > positions


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each 64-bit prefix hash with the next value of its sequence."""
    mixed = (hashes ^ values) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` unsigned values."""
    hashes = np.zeros(max(len(values) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes = combine_hashes(hashes, values[shift : shift + len(hashes)])
    return hashes


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up the value of each query key in the sorted ``keys``, using ``default`` if missing."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], default)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and return each text's token ids along with the vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    is_word = indices != encoded.dictionary.index("").as_py()
    counts = segment_sums(is_word, tokens.value_lengths().to_numpy())
    return RaggedArray(indices[is_word], counts), encoded.dictionary


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and segment ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(lengths), pa.int32()), values
    )
