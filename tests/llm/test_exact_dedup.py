"""Test exact deduplication against a dict-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from adtally.llm.exact_dedup import find_exact_duplicates, sha256
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    runs_python,
)
from tests.support import to_sorted_rows

LONG_TEXT = random_text(1, 200_000)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(text.upper() for text in EDGE_CASE_TEXTS[1:]),
    *["Hot copy", "hot COPY"] * 60,
    *(f"text {i % 37}" for i in range(90)),
    *("hot copy ", "cold one", LONG_TEXT + "a", LONG_TEXT + "A", LONG_TEXT + "b"),
]


def weak_digest(content):
    return (F.length(content) % 3).cast("string").cast("binary")


@pytest.mark.parametrize("digest", [sha256, weak_digest])
@pytest.mark.parametrize("salted_digests", [0, 4, 4096])
def test_groups_by_content_regardless_of_salting_or_hash_collisions(
    spark, digest, salted_digests
):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    expected = [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    docs_df = documents(spark, TEXTS)
    actual_df = find_exact_duplicates(
        docs_df, digest=digest, salts=4, salted_digests=salted_digests
    )
    assert to_sorted_rows(actual_df.drop("digest")) == sorted(expected)


def test_digest_is_sha256_of_normalized_text(spark):
    actual_df = find_exact_duplicates(documents(spark, EDGE_CASE_TEXTS))
    expected = [
        hashlib.sha256((text or "").encode().lower()).digest()
        for text in EDGE_CASE_TEXTS
    ]
    assert [row["digest"] for row in records(actual_df)] == expected
    assert not runs_python(actual_df)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    docs_df = documents(spark, ["a", "A", "a", "b"], ids=[None, 4, 4, None])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["digest", "kept", "id", "content"], F.lit("x"))
    )
    assert to_sorted_rows(find_exact_duplicates(docs_df).drop("digest")) == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (4, 4, 3, True),
        (4, 4, 3, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert to_sorted_rows(find_exact_duplicates(documents(spark, []))) == []
