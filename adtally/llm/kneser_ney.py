"""Character n-gram models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adtally.llm.arrays import (
    RaggedArray,
    lookup_sorted,
    combine_hashes,
    segment_offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
)

_SPACE = ord(" ")
_START_SYMBOL = "\x02"
# Size of the uniform base distribution for unseen characters; the same for all languages.
ALPHABET_SIZE = 1 << 16


class NgramLevel(NamedTuple):
    """N-grams of one order with their discounted probabilities and context backoff weights."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    passed_down: np.ndarray


@dataclass(frozen=True)
class CharacterModel:
    """Character model for one language; ``levels`` run from unigrams up to the model's order."""

    levels: tuple[NgramLevel, ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Estimate a model from distinct n-grams (one row of code points each) and their counts.

        Lower orders use continuation counts: the number of distinct left extensions of an n-gram.
        Each order's discount is ``n1 / (n1 + 2 n2)`` (Chen and Goodman), with one added to both
        ``n1`` and ``n2`` so that it stays strictly between 0 and 1 for any counts.
        """
        levels = []
        while ngrams.shape[1]:
            n1 = np.sum(counts == 1) + 1
            n2 = np.sum(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            context_hashes = _hash_ngrams(ngrams[:, :-1])
            contexts, context_ids = np.unique(context_hashes, return_inverse=True)
            context_totals = np.bincount(context_ids, counts)
            discounted_probs = (
                (counts - discount) / context_totals[context_ids]
            ).astype(np.float32)
            backoff_weights = (
                discount * np.bincount(context_ids) / context_totals
            ).astype(np.float32)
            hashes = combine_hashes(context_hashes, ngrams[:, -1])
            sort_order = np.argsort(hashes)
            levels.append(
                NgramLevel(
                    hashes[sort_order],
                    discounted_probs[sort_order],
                    contexts,
                    backoff_weights,
                )
            )
            suffix_hashes = _hash_ngrams(ngrams[:, 1:])
            _, first_indices, counts = np.unique(
                suffix_hashes, return_index=True, return_counts=True
            )
            ngrams = ngrams[first_indices, 1:]
        return cls(tuple(reversed(levels)))

    @classmethod
    def excerpt(
        cls,
        ngrams: np.ndarray,
        discounted_probs: np.ndarray,
        backoff_weights: np.ndarray,
    ) -> CharacterModel:
        """Build a partial model that is valid only for scoring the given n-grams.

        ``discounted_probs`` and ``backoff_weights`` have a row per n-gram and a column per level.
        """
        levels = []
        for level in range(ngrams.shape[1]):
            hashes, ngram_rows = np.unique(
                _hash_ngrams(ngrams[:, -1 - level :]), return_index=True
            )
            contexts, context_rows = np.unique(
                _hash_ngrams(ngrams[:, -1 - level : -1]), return_index=True
            )
            levels.append(
                NgramLevel(
                    hashes,
                    discounted_probs[ngram_rows, level],
                    contexts,
                    backoff_weights[context_rows, level],
                )
            )
        return cls(tuple(levels))

    def holds(self, queries: list[NgramQuery]) -> np.ndarray:
        """Return whether each n-gram from :func:`build_ngram_queries` is in the top level."""
        known_hashes = self.levels[-1].grams
        top_query = queries[-1]
        return lookup_sorted(
            known_hashes, np.ones(len(known_hashes), bool), top_query.grams, False
        )[top_query.gram_of]

    def bits(self, queries: list[NgramQuery]) -> np.ndarray:
        """Return the last-character surprisal of each n-gram from :func:`build_ngram_queries`."""
        probs = np.array([1 / ALPHABET_SIZE])
        for level, query in zip(self.levels, queries):
            discounted_probs = lookup_sorted(level.grams, level.shares, query.grams, 0)
            backoff_weights = lookup_sorted(
                level.contexts, level.passed_down, query.contexts, 1
            )
            probs = (
                discounted_probs
                + backoff_weights[query.context_of] * probs[query.shorter]
            )
        return -np.log2(probs, dtype=np.float32)[queries[-1].gram_of]


class NgramQuery(NamedTuple):
    """Sorted distinct hashes to look up at one level, with the index arrays that link them."""

    grams: np.ndarray
    gram_of: np.ndarray
    contexts: np.ndarray
    context_of: np.ndarray
    shorter: np.ndarray


def build_ngram_queries(ngrams: np.ndarray) -> list[NgramQuery]:
    """Precompute the per-level lookup keys for ``ngrams``, for reuse across all languages."""
    queries = []
    suffix_ids = np.zeros(len(ngrams), np.int64)
    for start in reversed(range(ngrams.shape[1])):
        context_hashes = _hash_ngrams(ngrams[:, start:-1])
        hashes = combine_hashes(context_hashes, ngrams[:, -1])
        unique_hashes, first_indices, ngram_ids = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        contexts = np.unique(context_hashes[first_indices], return_inverse=True)
        queries.append(
            NgramQuery(unique_hashes, ngram_ids, *contexts, suffix_ids[first_indices])
        )
        suffix_ids = ngram_ids
    return queries


def extract_ngrams(texts: pa.Array, order: int) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's n-gram ids, one ending at each character, and the distinct n-grams.

    Texts are normalized to lowercase letters, with a single space after each run of letters. A
    text with no letters has no n-grams.
    """
    strings = [f"{text} " for text in texts.to_pylist()]
    code_points = _build_case_folding_table()[
        np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    ]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    lengths = segment_sums(
        keep_mask, np.array([len(string) for string in strings], np.int64)
    )

    window_starts = concat_ranges(segment_offsets(lengths + order - 1)[:-1], lengths)
    padded = np.full(
        len(window_starts) + (order - 1) * len(lengths), ord(_START_SYMBOL), np.uint32
    )
    padded[window_starts + (order - 1)] = code_points[keep_mask]
    encoded = pa.array(window_hashes(padded, order)[window_starts]).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    ngram_starts = np.zeros(len(encoded.dictionary), np.int64)
    ngram_starts[ngram_ids] = window_starts
    return (
        RaggedArray(ngram_ids, lengths),
        padded[ngram_starts[:, None] + np.arange(order)],
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = combine_hashes(hashes, column)
    return hashes


@cache
def _build_case_folding_table() -> np.ndarray:
    """Build a code point lookup table mapping letters to lowercase and non-letters to a space."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    letters = np.flatnonzero(np.strings.isalpha(characters))
    table = np.full(len(characters), _SPACE, np.uint32)
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
