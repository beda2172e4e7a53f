"""Suffix arrays and longest common prefix (LCP) arrays over integer tokens, in linear memory."""

from __future__ import annotations

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start index of every suffix, in lexicographic order of the suffixes.

    Uses Larsson-Sadakane prefix doubling: each pass sorts only the suffixes that are still tied.
    """
    size = len(tokens)
    order = np.arange(size)
    rank = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = tokens
    prefix_length = 1
    while len(tied):
        sort_indices = np.argsort(keys)
        starts = order[tied][sort_indices]
        keys = keys[sort_indices]
        order[tied] = starts
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        group_ranks = np.maximum.accumulate(tied * is_boundary[:-1]) + 1
        rank[starts] = group_ranks
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied = tied[still_tied]
        keys = (
            group_ranks[still_tied] * (size + 1)
            + rank[starts[still_tied] + prefix_length]
        )
        prefix_length *= 2
    return order


def build_lcp_array(tokens: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix in ``order`` with its predecessor.

    Tokens must be non-negative. Only pairs that cannot be extended to the left (irreducible LCP
    values) are compared. Any other match ends where its left extension ends (Karkkainen, Manzini
    and Puglisi), which avoids quadratic time on long repeats.
    """
    size = len(tokens)
    padded = np.append(tokens, -1)
    previous = np.full(size, size)
    previous[order[1:]] = order[:-1]
    positions = np.arange(size)
    irreducible = np.flatnonzero(
        (padded[positions - 1] != padded[previous - 1]) | (previous == size)
    )
    ends = np.zeros(size, np.int64)
    ends[irreducible] = irreducible + _compute_match_lengths(
        padded, irreducible, previous[irreducible]
    )
    return (np.maximum.accumulate(ends) - positions)[order]


def _compute_match_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths of suffixes at ``left`` and ``right``, comparing in growing blocks."""
    lengths = (padded[left] == padded[right]).astype(np.int64)
    active, block_size = np.flatnonzero(lengths), 1
    while len(active):
        offsets = lengths[active] + np.arange(block_size)[:, None]
        left_tokens = padded.take(left[active] + offsets, mode="clip")
        right_tokens = padded.take(right[active] + offsets, mode="clip")
        num_matched = np.logical_and.accumulate(left_tokens == right_tokens).sum(axis=0)
        lengths[active] += num_matched
        active = active[num_matched == block_size]
        block_size = min(2 * block_size, len(padded) // max(len(active), 1))
    return lengths
