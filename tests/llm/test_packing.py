"""Tests for vector best-fit packing against a reference loop, and for token ID round trips."""

import math
import random
import zlib
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.llm.packing import (
    PackingRules,
    assemble_sequences,
    pack_best_fit,
    pack_chunks,
)
from adtally.llm.queries import packed_documents, read_documents
from adtally.llm.stages import plan_sequences
from adtally.llm.tokens import tokenize_into_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    physical_plan,
    random_text,
    records,
)
from tests.llm.test_tokens import VOCABULARIES, reference_token_ids
from tests.support import to_sorted_rows


def reference_best_fit(lengths, rules):
    bins = []
    for length in lengths:
        candidates = []
        for bin_index, bin_lengths in enumerate(bins):
            usage = (
                sum(bin_lengths) + length,
                len(bin_lengths) + 1,
                sum(x * x for x in bin_lengths) + length**2,
            )
            residuals = [
                (capacity - used) / capacity
                for capacity, used in zip(rules.capacities, usage)
            ]
            demands = [
                demand / capacity
                for capacity, demand in zip(rules.capacities, (length, 1, length**2))
            ]
            factors = demands if rules.score == "dot_product" else residuals
            if min(residuals) >= 0:
                candidates.append(
                    (
                        sum(map(math.prod, zip(rules.weights, residuals, factors))),
                        bin_index,
                    )
                )
        bin_index = min(candidates, default=(0, len(bins)))[1]
        bins += [[]] * (bin_index == len(bins))
        yield bin_index, sum(bins[bin_index])
        bins[bin_index].append(length)


def collect_sequences(packed_df, rules=PackingRules()):
    rows = records(packed_df, "sequence_id", "offset")
    sequences = [list(chunks) for _, chunks in groupby(rows, itemgetter("sequence_id"))]
    for chunks in sequences:
        lengths = [chunk["length"] for chunk in chunks]
        assert [chunk["offset"] for chunk in chunks] == [0, *accumulate(lengths[:-1])]
        usage = (sum(lengths), len(lengths), sum(length**2 for length in lengths))
        assert all(used <= capacity for used, capacity in zip(usage, rules.capacities))
    return sequences


@pytest.mark.parametrize("score", ["residual_norm", "dot_product"])
def test_best_fit_matches_reference_implementation(score):
    rules = PackingRules(
        64, documents=4, attention=1024, weights=(1.0, 0.5, 2.0), score=score
    )
    lengths = random.Random(1).choices(range(1, 33), k=300)
    assert list(zip(*pack_best_fit(np.array(lengths), rules))) == list(
        reference_best_fit(lengths, rules)
    )


@pytest.mark.parametrize(
    ("rules", "sequences"),
    [
        (PackingRules(12), 1),
        (PackingRules(6), 2),
        (PackingRules(12, documents=2), 3),
        (PackingRules(12, attention=7), 6),
    ],
)
def test_each_capacity_is_enforced_independently(rules, sequences):
    assert pack_best_fit(np.full(6, 2), rules)[0].max() + 1 == sequences


@pytest.mark.parametrize("length", [-1, 9])
def test_out_of_range_chunk_length_raises(length):
    with pytest.raises(ValueError, match="between 0 and 8"):
        pack_best_fit(np.array([length]), PackingRules(100, attention=80))


def test_sample_is_chunked_correctly_and_packed_efficiently(spark, sample_tables):
    sample = records(read_documents(spark, sample_tables))
    expected = []
    for row, token_ids in zip(
        sample, reference_token_ids(VOCABULARIES[0], [row["text"] for row in sample])
    ):
        for chunk_index, start in enumerate(range(0, len(token_ids) + 1, 2048)):
            chunk = np.array([*token_ids, 0][start : start + 2048], "<u4")
            expected.append(
                (row["doc_id"], chunk_index, start, len(chunk), zlib.crc32(chunk))
            )
    packed_df = packed_documents(spark, sample_tables)
    assert to_sorted_rows(packed_df.drop("sequence_id", "offset")) == expected
    assert (
        len(collect_sequences(packed_df))
        <= 1.01 * sum(chunk[3] for chunk in expected) / 2048
    )


def test_documents_round_trip_through_multi_shard_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 31,
        "a " * 32,
        random_text(0, 3000),
        *(random_text(n, n % 17) for n in range(200)),
    ]
    rules = PackingRules(32, documents=5)
    chunks_df = tokenize_into_chunks(
        documents(spark, texts), rules.longest_piece, end_id=0
    )
    assert physical_plan(chunks_df).count("ArrowEvalPython") == 1
    packed_df = pack_chunks(
        chunks_df.withColumn("shard", F.lit("mine")), rules, shard_pieces=100
    )
    ids_by_sequence = {
        row["sequence_id"]: row["packed_ids"]
        for row in records(assemble_sequences(packed_df))
    }
    assert len(ids_by_sequence) == len(collect_sequences(packed_df, rules))
    restored = [[] for _ in texts]
    for chunk in records(packed_df, "doc_id", "piece"):
        token_ids = np.frombuffer(ids_by_sequence[chunk["sequence_id"]], "<u4")
        restored[chunk["doc_id"]] += token_ids[chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    assert restored == [
        [*token_ids, 0] for token_ids in reference_token_ids(VOCABULARIES[0], texts)
    ]
    assert to_sorted_rows(
        pack_chunks(packed_df.repartition(7), rules, shard_pieces=100)
    ) == to_sorted_rows(packed_df)


def test_skewed_key_is_distributed_across_shards(spark):
    chunks_df = spark.range(3000).selectExpr(
        "greatest(id, 2000) doc_id", "0 piece", "8L length"
    )
    packed_df = pack_chunks(chunks_df, PackingRules(8), shard_pieces=100)
    shard_sizes = [
        count
        for _, count in to_sorted_rows(
            packed_df.groupBy(F.col("sequence_id") % 30).count()
        )
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 250


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = documents(spark, ["a", "a", None], ids=[4, 4, None])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["length", "pieces", "id", "offset"], F.lit("x"))
    )
    (sequence,) = collect_sequences(plan_sequences(docs_df))
    assert [(chunk["doc_id"], chunk["length"]) for chunk in sequence] == [
        (4, 2),
        (4, 2),
        (None, 1),
    ]
    assert collect_sequences(plan_sequences(documents(spark, []))) == []
