"""Test encoding and decoding against the tokenizers library, and MergeTable against naive BPE."""

import hashlib
import json
import os
import random
import sys
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adtally.errors import ConfigError
from adtally.llm.arrays import RaggedArray, to_list_array
from adtally.llm.merges import MergeTable
from adtally.llm.queries import document_token_digests, read_documents
from adtally.llm.tokenizer import BpeTokenizer
from adtally.llm.tokens import decode_ids, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    random_text,
    records,
)
from tests.support import to_sorted_rows

VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def vocabulary_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def both(name):
    return BpeTokenizer(vocabulary_path(name).read_text()), Tokenizer.from_file(
        str(vocabulary_path(name))
    )


def reference_token_ids(name, texts):
    encodings = both(name)[1].encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def assert_matches_reference(name, texts):
    tokenizer, reference = both(name)
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = reference_token_ids(name, texts)
    assert to_list_array(*ids).to_pylist() == expected
    assert tokenizer.decode(ids).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(12))
def test_speculative_encoding_matches_naive_bpe_for_random_merges(seed):
    rng = random.Random(seed)
    tokens, merges = [(0,), (1,), (2,)], []
    while len(merges) < 25:
        left, right = rng.choices(range(min(len(tokens), 9)), k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])

    def naive_encode(word):
        word = list(word)
        for left, right, merged_id in merges:
            for i in range(len(word)):
                if word[i : i + 2] == [left, right]:
                    word[i : i + 2] = [merged_id]
        return word

    table = MergeTable(dict(enumerate(tokens)), merges)
    words = [word for size in range(1, 8) for word in product(range(3), repeat=size)]
    actual = table.encode(
        RaggedArray(np.concatenate(words), np.array([len(word) for word in words]))
    )
    assert to_list_array(*actual).to_pylist() == [naive_encode(word) for word in words]
    reachable_tokens = [
        token
        for token, symbols in enumerate(tokens)
        if naive_encode(symbols) == [token]
    ]
    pairs = list(product(reachable_tokens, repeat=2))
    expected = [
        naive_encode(tokens[left] + tokens[right]) == [left, right]
        for left, right in pairs
    ]
    assert table.compatible(*np.array(pairs).T).tolist() == expected


def test_only_words_with_incompatible_pairs_fall_back_to_merging(monkeypatch):
    table = MergeTable(
        {0: [0], 1: [1], 2: [2], 3: [1, 2], 4: [0, 1]}, [(1, 2, 3), (0, 1, 4)]
    )
    words = RaggedArray(np.array([0, 1, 0, 0, 1, 2]), np.array([3, 3]))
    merge_calls = []
    merge = table.merge
    monkeypatch.setattr(
        table, "merge", lambda batch: merge_calls.append(batch) or merge(batch)
    )
    assert table.propose(words).values.tolist() == [4, 0, 4, 2]
    assert table.encode(words).values.tolist() == [4, 0, 0, 3]
    assert to_list_array(*merge_calls[0]).to_pylist() == [[0, 1, 2]]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_matches_reference_across_unicode_ranges(name):
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 211),
    ]
    assert_matches_reference(
        name, [f"A{c}b {c}{c}1{c}'s  {c}.{c}" for c in map(chr, code_points)]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None)
@given(st.lists(st.text() | st.text("ab 'stl\n<|>.1Σ\u0301"), min_size=1, max_size=5))
def test_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference(name, texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_matches_reference_on_very_long_words(name):
    letters = "".join(random.Random(1).choices("acgtherin", k=200_000))
    assert_matches_reference(
        name, ["a" * 200_001, "=" * 100_000, "ha" * 50_000, letters, "中文" * 30_000]
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encodes_and_decodes_edge_case_rows(spark, name):
    texts = [*EDGE_CASE_TEXTS, "one", random_text(1, 100_000)]
    df = documents(spark, texts).withColumns({"ids": F.lit("x"), "decoded": F.lit(1)})
    rows = records(
        decode_ids(
            encode_texts(df, str(vocabulary_path(name))), str(vocabulary_path(name))
        )
    )
    assert [row["ids"] for row in rows] == reference_token_ids(name, texts)
    if name.startswith("byte"):
        assert [row["decoded"] for row in rows] == [text or "" for text in texts]


def test_handles_null_ids_and_empty_input(spark):
    df = spark.createDataFrame(
        [(1, None), (2, []), (3, [49407])], "n int, ids array<bigint>"
    )
    assert [row["decoded"] for row in records(decode_ids(df))] == [
        "",
        "",
        "<|endoftext|>",
    ]
    assert records(encode_texts(documents(spark, []))) == []


def test_sample_token_digests_match_reference(spark, sample_tables):
    sample = records(read_documents(spark, sample_tables))
    expected = [
        (
            row["doc_id"],
            len(ids),
            hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
            hashlib.sha256(
                both(VOCABULARIES[0])[1].decode(ids, False).encode()
            ).hexdigest(),
        )
        for row, ids in zip(
            sample,
            reference_token_ids(VOCABULARIES[0], [row["text"] for row in sample]),
        )
    ]
    digests_df = document_token_digests(spark, sample_tables)
    assert physical_plan(digests_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(digests_df)
    assert to_sorted_rows(digests_df) == expected


def test_rejects_unsupported_spec_and_missing_tokenizer_file(spark, tmp_path):
    spec = json.loads(vocabulary_path(VOCABULARIES[0]).read_text())
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer(json.dumps(spec | {"normalizer": {"type": "NFKC"}}))
    with pytest.raises(ConfigError, match="no tokenizer file"):
        encode_texts(documents(spark, []), str(tmp_path / "absent.json"))
