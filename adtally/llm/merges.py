"""Vectorised byte-pair encoding (BPE) using speculative tokenisation and verification.

Greedy longest match proposes each word's tokens. A sequence is the correct encoding if and only if
every adjacent pair is *compatible*, meaning that its bytes alone would encode to those same two
tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization"). All pairs are checked in one
batch, and only words with an incompatible pair fall back to step-by-step merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

from adtally.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    segment_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

# A symbol is a byte value. Vocabularies that mark word endings add this offset to the last byte.
WORD_END = 256
_NUM_SYMBOLS = 2 * WORD_END
_NOT_FOUND = np.iinfo(np.int32).max
# Each vectorised round applies one merge per word, so longer words would take quadratic time.
_LONG_WORD_THRESHOLD = 256


class MergeTable:
    """A BPE vocabulary: each token id's symbols and the ``(left, right, merged)`` ids by rank."""

    def __init__(
        self,
        tokens: Mapping[int, Sequence[int]],
        merges: Sequence[tuple[int, int, int]],
    ) -> None:
        self._size = vocab_size = max(tokens) + 1
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merges))
        self._ranks = _HashTable(left * vocab_size + right, ranks)
        self._born, self._left, self._right = np.full((3, vocab_size), -1)
        self._born[self._merged] = ranks
        self._left[self._merged], self._right[self._merged] = left, right
        inputs_exist = np.maximum(self._born[left], self._born[right]) < ranks
        if not (inputs_exist & (self._born[self._merged] == ranks)).all():
            raise ValueError(
                "each merge must make a new token out of tokens that exist by then"
            )

        self._single = np.full(_NUM_SYMBOLS, -1)
        for token, symbols in tokens.items():
            if len(symbols) == 1:
                self._single[symbols[0]] = token
        self._build_trie(
            {token: tokens[token] for token in self._reachable(tokens).tolist()}
        )

    def encode(self, words: RaggedArray) -> RaggedArray:
        """Encode each word's symbols as token ids. Words must be non-empty."""
        proposed = self.propose(words)
        word_ids = segment_ids(proposed.lengths)
        pair_starts = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        is_compatible = self.compatible(
            proposed.values[pair_starts], proposed.values[pair_starts + 1]
        )
        failed_words = np.flatnonzero(
            np.bincount(word_ids[pair_starts[~is_compatible]])
        )
        exact = self.merge(words.take(failed_words))
        result_indices = np.arange(len(words.lengths))
        result_indices[failed_words] = len(result_indices) + np.arange(
            len(failed_words)
        )
        return RaggedArray(*map(np.concatenate, zip(proposed, exact))).take(
            result_indices
        )

    def propose(self, words: RaggedArray) -> RaggedArray:
        """Propose tokens by batched greedy longest match, splitting long words into chunks."""
        token_at = np.full(len(words.values), -1)
        chunk_counts = -(-words.lengths // _LONG_WORD_THRESHOLD)
        starts = np.repeat(segment_offsets(words.lengths)[:-1], chunk_counts)
        starts += (
            concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            * _LONG_WORD_THRESHOLD
        )
        ends = np.append(starts[1:], len(words.values))
        while len(starts):
            token_at[starts], starts = self._longest_match(words.values, starts, ends)
            starts, ends = starts[starts < ends], ends[starts < ends]
        return RaggedArray(
            token_at[token_at >= 0], segment_sums(token_at >= 0, words.lengths)
        )

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the token pairs for which no merge would cross the token boundary.

        Undo the merges that built both tokens, latest first. The parts adjacent to the boundary
        must not have a merge ranked before the one just undone. Ties go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        rank_limit = _NOT_FOUND
        while len(pair_indices):
            crosses_boundary = self._ranks[left * self._size + right] < rank_limit
            is_compatible[pair_indices[crosses_boundary]] = False
            left_rank = self._born[left]
            right_rank = self._born[right]
            undo_left = left_rank > right_rank
            rank_limit = np.maximum(left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(~crosses_boundary & (right >= 0))
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Run exact BPE, applying each unfinished word's lowest-rank merge in every round."""
        token_at = self._single[words.values]
        starts = segment_offsets(words.lengths)[:-1]
        is_long = words.lengths > _LONG_WORD_THRESHOLD
        for start, end in zip(starts[is_long], (starts + words.lengths)[is_long]):
            token_at[start:end] = self._merge_by_heap(token_at[start:end].tolist())
        lengths = words.lengths[~is_long]
        positions = concat_ranges(starts[~is_long], lengths)
        while len(positions):
            tokens = token_at[positions]
            offsets = segment_offsets(lengths)
            ranks = np.append(
                self._ranks[tokens[:-1] * self._size + tokens[1:]], _NOT_FOUND
            )
            ranks[offsets[1:] - 1] = _NOT_FOUND
            best_merges = np.minimum.reduceat(
                (ranks << 32) | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < _NOT_FOUND
            merge_ranks, merge_indices = np.divmod(best_merges[has_merge], 1 << 32)
            (
                token_at[positions[merge_indices]],
                token_at[positions[merge_indices + 1]],
            ) = (self._merged[merge_ranks], -1)
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[merge_indices + 1] = False
            positions = positions[keep_mask]
            lengths = lengths[has_merge] - 1
        return RaggedArray(
            token_at[token_at >= 0], segment_sums(token_at >= 0, words.lengths)
        )

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Encode one word, returning each token at its first symbol's position and -1 elsewhere."""
        size, ranks = len(tokens), self._pair_ranks
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        ]
        heapq.heapify(heap)
        tokens, prev_pos, next_pos = (
            [*tokens, -1],
            list(range(-1, size)),
            list(range(1, size + 1)),
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks.get((tokens[pos], tokens[next_pos[pos]])) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                    if (pair := (tokens[left], tokens[right])) in ranks:
                        heapq.heappush(heap, (ranks[pair], left))
        return tokens[:size]

    @cached_property
    def _pair_ranks(self) -> dict[tuple[int, int], int]:
        pairs = zip(
            self._left[self._merged].tolist(), self._right[self._merged].tolist()
        )
        return {pair: rank for rank, pair in enumerate(pairs)}

    def _longest_match(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest prefix token of each ``[start, end)`` range and its end offset."""
        current_nodes = np.zeros(len(starts), np.int64)
        active, depth = np.arange(len(starts)), 0
        while len(active):
            next_nodes = self._edges[
                current_nodes[active] * _NUM_SYMBOLS + symbols[starts[active] + depth]
            ]
            active = active[next_nodes < _NOT_FOUND]
            next_nodes = next_nodes[next_nodes < _NOT_FOUND]
            current_nodes[active] = next_nodes
            depth += 1
            active = active[starts[active] + depth < ends[active]]
        return (
            self._node_token[current_nodes],
            starts + self._node_length[current_nodes],
        )

    def _reachable(self, tokens: Mapping[int, Sequence[int]]) -> np.ndarray:
        """Return the tokens whose bytes encode back to themselves. No others can be emitted."""
        lengths = np.array([len(symbols) for symbols in tokens.values()])
        encoded = self.merge(
            RaggedArray(np.concatenate(list(tokens.values())), lengths)
        )
        return encoded.take(np.flatnonzero(encoded.lengths == 1)).values

    def _build_trie(self, tokens: Mapping[int, Sequence[int]]) -> None:
        """Build a trie in which each node stores its longest prefix token and the token's length."""
        edges: dict[int, int] = {}
        longest_matches = [(-1, 0)]
        for token, symbols in sorted(tokens.items(), key=lambda item: len(item[1])):
            node = 0
            for symbol in symbols:
                parent = node
                node = edges.setdefault(
                    node * _NUM_SYMBOLS + symbol, len(longest_matches)
                )
                if node == len(longest_matches):
                    longest_matches.append(longest_matches[parent])
            longest_matches[node] = (token, len(symbols))
        self._edges = _HashTable(np.array(list(edges)), np.array(list(edges.values())))
        self._node_token, self._node_length = np.array(longest_matches).T


class _HashTable:
    """An open-addressing hash table with vectorised lookups. Keys are distinct non-negative ints."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = len(keys).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1)
        self._values = np.full(1 << self._bits, _NOT_FOUND)
        slots = self._slots(keys)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._slots(keys)
        stored_keys = self._keys[slots]
        probing = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(probing):
            slots[probing] = (slots[probing] + 1) % len(self._keys)
            stored_keys = self._keys[slots[probing]]
            probing = probing[(stored_keys != keys[probing]) & (stored_keys >= 0)]
        return self._values[slots]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._bits)
        ).view(np.int64)
