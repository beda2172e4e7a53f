"""Detect licences by sentence matching, using only built-in DataFrame functions and no shuffle.

Follows German et al., "A Sentence-Matching Method for Automatic License Identification of Source
Code Files". Sentences of legal text are normalised and mapped to the IDs of known licence
sentences. Ordered rules then consume sequences of IDs, so a longer licence matches before any
shorter licence it contains.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.license_rules import (
    CATEGORIES,
    HINT_PHRASES,
    LEGAL_WORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNKNOWN_SENTENCE = "Unknown"

# A sentence ends at a blank line or at a full stop followed by whitespace, except in "v. 2.0".
_SENTENCE_END_PATTERN = r"\.(?<!\b[vV]\.)\s++|\n[^\p{L}\p{N}\n]*+\n"

# Separators allowed within a phrase: spaces, punctuation, line breaks and comment markers.
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]++"

# Ordered replacements that normalise spelling, punctuation, comment markers and line wrapping.
_NORMALIZATION_RULES = (
    (r"©|\(c\)", " copyright "),
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"(?:\b|(?<=gpl))v ?(?=\d)|\bv {2}(?=\d)", " version "),
    (r"[^\p{L}\p{N}.]+", " "),
)


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_words: Sequence[str] = LEGAL_WORDS,
    text_col: str = "text",
    hints: Sequence[str] = HINT_PHRASES,
) -> DataFrame:
    """Annotate each row with the licences detected anywhere in its text.

    A sentence counts as legal text if it contains one of ``legal_words``, or if it contains a
    phrase from ``hints`` and matches ``sentence_patterns``. Adds or overwrites these columns:

    - ``sentence_ids``: the IDs of the legal sentences in document order, with ``Unknown`` for any
      that do not match ``sentence_patterns``.
    - ``licenses``: the sorted, distinct licences, including every option a grant offers. A GNU or
      Creative Commons licence with no known version is ``LicenseRef-`` plus the family name.
    - ``license_category``: the most restrictive category among those licences. If there are none,
      it is ``unrecognised`` when the text has a legal sentence and ``none`` otherwise.

    Null or empty text yields empty arrays and ``none``. Duplicate rows get identical results.
    """
    sentence_ids = _classify_sentences(
        F.col(text_col), sentence_patterns, legal_words, hints
    )
    return (
        documents.withColumn("sentence_ids", sentence_ids)
        .withColumn("licenses", _apply_rules(F.col("sentence_ids"), rules))
        .withColumn("license_category", _resolve_category(rules))
    )


def normalize_sentence(sentence: Column) -> Column:
    """Normalise a sentence to lowercase words and version numbers separated by single spaces."""
    normalized = reduce(
        lambda acc, step: F.regexp_replace(acc, *step),
        _NORMALIZATION_RULES,
        F.lower(sentence),
    )
    return F.trim(normalized)


def _classify_sentences(
    text: Column,
    sentence_patterns: Mapping[str, str],
    legal_words: Sequence[str],
    hints: Sequence[str],
) -> Column:
    legal_pattern = "(?i)" + "|".join(map(re.escape, legal_words))
    candidate_pattern = "|".join(
        [
            legal_pattern,
            *(
                _WORD_SEPARATOR_PATTERN.join(map(re.escape, hint.split()))
                for hint in hints
            ),
        ]
    )

    def match_sentence_ids(sentence: Column) -> Column:
        """Return all matching IDs in order, as headings and lists merge into the next sentence."""
        positions = [
            F.struct(
                F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("at"),
                F.lit(sentence_id).alias("name"),
            )
            for sentence_id, pattern in sentence_patterns.items()
        ]
        matches = F.sort_array(
            F.filter(F.array(*positions), lambda position: position["at"] > 0)
        )
        return matches["name"]

    def classify_sentence(sentence: Column) -> Column:
        def default_to_unknown(ids: Column) -> Column:
            is_unknown = (F.size(ids) == 0) & sentence.rlike(legal_pattern)
            return F.when(is_unknown, F.array(F.lit(UNKNOWN_SENTENCE))).otherwise(ids)

        # Wrap the sentence in an array so it is normalised once rather than once per pattern.
        matched_ids = F.transform(
            F.array(normalize_sentence(sentence)), match_sentence_ids
        )
        return F.flatten(F.transform(matched_ids, default_to_unknown))

    candidates = F.filter(
        F.split(text, _SENTENCE_END_PATTERN),
        lambda sentence: sentence.rlike(candidate_pattern),
    )
    sentence_ids = F.flatten(F.transform(candidates, classify_sentence))
    return F.when(text.rlike(candidate_pattern), sentence_ids).otherwise(F.array())


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Extract licences by replacing ``<SentenceId>`` sequences with ``[Licence]`` in rule order."""
    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    for rule in rules:
        rule_pattern = "".join(map(_build_step_pattern, rule.sentences.split()))
        sequence = F.regexp_replace(sequence, rule_pattern, f"[{rule.license}]")
    licenses = F.regexp_extract_all(sequence, F.lit(r"\[([^\]]+)\]"))
    return F.sort_array(F.array_distinct(licenses))


def _build_step_pattern(step: str) -> str:
    pattern = "".join(f"<{sentence_id}>" for sentence_id in step.rstrip("?").split("+"))
    return f"(?:{pattern})?" if step.endswith("?") else pattern


def _resolve_category(rules: Sequence[LicenseRule]) -> Column:
    def match_category(category: str) -> Column:
        license_ids = [
            F.lit(rule.license) for rule in rules if rule.category == category
        ]
        return F.when(F.arrays_overlap("licenses", F.array(*license_ids)), category)

    fallback = F.when(F.size("sentence_ids") > 0, "unrecognised").otherwise("none")
    return F.coalesce(*map(match_category, CATEGORIES), fallback)
