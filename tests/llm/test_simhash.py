"""Tests for SimHash fingerprints, anchors and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from adtally.llm.anchors import (
    find_nearby_anchors,
    find_similar_pairs,
    generate_candidate_pairs,
)
from adtally.llm.components import connected_components
from adtally.llm.queries import near_duplicate_documents
from adtally.llm.simhash import find_near_duplicates, with_fingerprints
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD, documents, random_text, records
from tests.support import to_sorted_rows, settings

MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
}


def simhash(text):
    words = WORD.findall(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def fingerprints(spark, values):
    return spark.createDataFrame(
        [(signed(value),) for value in values], "fingerprint long"
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", "go " * 70_000, random_text(1, 140_000)]
    rows = records(with_fingerprints(documents(spark, texts)).drop("text"))
    assert [row["fingerprint"] for row in rows] == [
        signed(simhash(text)) for text in texts
    ]


def test_nearby_anchors_match_anchors_assigned_within_hamming_ball():
    rng = random.Random(3)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for size in range(3)
        for bits in combinations(range(64), size)
    ]
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]:
        hamming_ball = np.array([signed(value ^ mask) for mask in flip_masks])
        assigned_anchors = find_nearby_anchors(hamming_ball, 0)["anchor"].to_pylist()
        assert len(assigned_anchors) == len(hamming_ball)
        assert sorted(
            find_nearby_anchors(hamming_ball[:1], 2)["anchor"].to_pylist()
        ) == sorted(set(assigned_anchors))


@pytest.mark.parametrize("distance", range(4))
@pytest.mark.parametrize(
    "places", [range(0, 64, 3), range(42, 64), range(58, 64)], ids=str
)
def test_finds_each_pair_within_hamming_distance_once(spark, distance, places):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bits = [1 << bit for bit in places]
    values = {
        centre ^ sum(rng.sample(bits, rng.randrange(4))) for centre in centres * 100
    }
    expected = [
        tuple(sorted(map(signed, pair)))
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    assert to_sorted_rows(
        find_similar_pairs(fingerprints(spark, values), distance)
    ) == sorted(expected)


def test_skewed_anchor_avoids_all_pairs_comparison(spark):
    rng = random.Random(6)

    def sample_sparse_bits():
        return sum(1 << bit for bit in rng.sample(range(23), 3))

    values = {
        sample_sparse_bits() | sample_sparse_bits() << 23 | rng.getrandbits(18) << 46
        for _ in range(2000)
    }
    assigned_anchors = find_nearby_anchors(np.array([*map(signed, values)]), 0)[
        "anchor"
    ]
    assert assigned_anchors.unique().to_pylist() == [0]
    num_candidates = (
        generate_candidate_pairs(fingerprints(spark, values), 2)
        .where("resident != visitor")
        .count()
    )
    assert num_candidates < 5 * len(values)


def test_connected_components_merge_across_tasks_and_batches(spark, tmp_path):
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:120], nodes[1:121]),
        *((nodes[121], leaf) for leaf in nodes[121:250]),
    ]
    edges += [tuple(rng.choices(nodes[250:], k=2)) for _ in range(100)] * 2
    edges_df = spark.createDataFrame(rng.sample(edges, len(edges)), "a long, b long")
    with settings(spark, MANY_TASKS_CONF):
        result_df = connected_components(edges_df, str(tmp_path), lot_size=1)
    expected = reference_connected_components(nodes, edges)
    assert to_sorted_rows(result_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_near_duplicates_are_assigned_min_doc_id_of_component(spark, tmp_path):
    base = random_text(1, 1500)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, 40) for seed in range(30)),
        *[base.upper()] * 40,
    ]
    texts += [f"{base} {random_text(2, num_words)}" for num_words in range(0, 300, 6)]
    random.Random(5).shuffle(texts)
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    hashes = [simhash(text) for text in texts]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if (hashes[a] ^ hashes[b]).bit_count() <= 2
    ]
    roots = reference_connected_components(ids, edges)
    assert any(
        (hashes[doc_id] ^ hashes[roots[doc_id]]).bit_count() > 2 for doc_id in ids
    )
    assert to_sorted_rows(near_duplicate_documents(spark, str(tmp_path))) == [
        (doc_id, f"{hashes[doc_id]:016x}", roots[doc_id]) for doc_id in ids
    ]


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = documents(spark, ["a b", "A  b", "a b", "other"], ids=[None, 4, 4, None])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["fingerprint", "component_id", "id"], F.lit("x"))
    )
    result_df = find_near_duplicates(docs_df).drop("fingerprint")
    assert to_sorted_rows(result_df) == [(None, None), (None, 4), (4, 4), (4, 4)]


def test_empty_input_returns_no_components(spark):
    assert to_sorted_rows(find_near_duplicates(documents(spark, []))) == []
