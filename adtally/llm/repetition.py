"""Quality rules that filter out repetitive documents.

A word-level suffix array makes identical passages adjacent. Adjacent suffixes that share at least
``repeat_words`` words form an interval, in which each suffix starts a repeat whose length is its
longest common prefix (LCP) with a neighbor. The union of these spans equals the union of the
document's maximal repeats. The rules limit repeat coverage and the length of the longest repeat.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import (
    to_list_array,
    span_coverage_mask,
    segment_offsets,
    segment_ids,
    segment_sums,
    split_words,
)
from adtally.llm.suffixes import build_lcp_array, build_suffix_array
from adtally.llm.workers import with_computed_columns

# Characters that are rare in prose and common in markup and spam.
_SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, repeat_chars long, longest_repeat long,
    repeat_spans array<struct<start: long, end: long>>"""


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A repeat is a recurring passage of at least ``repeat_words`` words."""

    repeat_words: int = 5
    min_words: int = 10
    max_repeated_word_percent: int = 20
    max_covered_fraction: float = 0.2
    max_longest_repeat: int = 100

    def __post_init__(self) -> None:
        if self.repeat_words < 1:
            raise ValueError("a repeat has at least one word")


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add text quality metrics and a ``kept`` flag to every row.

    Words are split on ASCII whitespace. The following columns are added, overwriting any existing
    columns of the same name:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` and ``n_dup_lines``
      (non-blank lines that duplicate an earlier line);
    - ``repeat_spans``, the word index ranges (end exclusive) covered by repeats, including first
      and overlapping occurrences, and their totals ``n_repeat_words`` and ``repeat_chars``;
    - ``covered_fraction`` of the word characters, and ``longest_repeat`` in words;
    - ``base_failed``, true if there are too few words or too many repeated words, and ``kept``,
      true if those checks pass and the covered fraction and longest repeat are within limits.

    Each row is evaluated independently and in full, so duplicate rows get the same result and
    memory usage scales with the longest text. Null or blank text scores 0 on all metrics and fails
    the minimum length check.
    """
    metrics_fn = partial(_compute_metrics, repeat_words=rules.repeat_words)
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_word_percent * word_count
    )
    covered_fraction = F.col("repeat_chars") / F.greatest("word_chars", F.lit(1))
    within_limits = (covered_fraction <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    return with_computed_columns(
        docs_df, text_col, metrics_fn, _METRICS_SCHEMA, slice_size=1 << 18
    ).withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def _compute_metrics(texts: pa.Array, repeat_words: int) -> dict:
    words, vocabulary = split_words(texts)
    text_ids = segment_ids(words.lengths)
    word_chars = pc.utf8_length(vocabulary).to_numpy()[words.values]
    # Give each text a disjoint token id range so one suffix array yields no cross-text matches.
    repeat_lengths = _compute_repeat_lengths(
        text_ids * len(vocabulary) + words.values, repeat_words
    )
    repeat_mask = span_coverage_mask(repeat_lengths)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_ids, repeat_lengths)
    encoded_texts = texts.cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.lengths,
        "word_chars": segment_sums(word_chars, words.lengths),
        "n_symbols": np.array(
            [len(x) - len(x.translate(None, _SYMBOLS)) for x in encoded_texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(x) for x in encoded_texts]),
        "n_repeat_words": segment_sums(repeat_mask, words.lengths),
        "repeat_chars": segment_sums(word_chars * repeat_mask, words.lengths),
        "longest_repeat": longest_repeat,
        "repeat_spans": _positions_to_spans(
            np.flatnonzero(repeat_mask), text_ids, words.lengths
        ),
    }


def _compute_repeat_lengths(tokens: np.ndarray, min_length: int) -> np.ndarray:
    """Return the longest repeat length starting at each token, or 0 if below ``min_length``."""
    suffix_array = build_suffix_array(tokens)
    lcp = np.append(build_lcp_array(tokens, suffix_array), 0)
    lcp[lcp < min_length] = 0
    lengths = np.empty(len(tokens), np.int64)
    lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    return lengths


def _positions_to_spans(
    positions: np.ndarray, text_ids: np.ndarray, word_counts: np.ndarray
) -> pa.ListArray:
    """Merge consecutive ``positions`` into spans per text, relative to the text's first word."""
    position_text_ids = text_ids[positions]
    run_starts = np.flatnonzero(np.diff(positions + position_text_ids, prepend=-2) > 1)
    starts = (
        positions[run_starts]
        - segment_offsets(word_counts)[position_text_ids[run_starts]]
    )
    ends = starts + np.diff(run_starts, append=len(positions))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(
        spans, np.bincount(position_text_ids[run_starts], minlength=len(word_counts))
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
