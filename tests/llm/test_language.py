"""Tests for Kneser-Ney models against the textbook recursion, and language ID on held-out data."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adtally.llm.kneser_ney import CharacterModel, build_ngram_queries, extract_ngrams
from adtally.llm.language import identify_languages, train_language_models
from adtally.llm.queries import document_languages, read_documents
from tests.llm.corpus import documents, records

SYLLABLES = {
    "ka": ["ka", "ki", "ru", "mo", "shi"],
    "th": ["the", "and", "ing", "st", "er"],
}


def generate_text(language, seed, num_words=40):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def char_ngrams(text, order):
    words = "".join(c.lower() if c.isalpha() else " " for c in text).split()
    padded = "\x02" * (order - 1) + "".join(f"{word} " for word in words)
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def probability(ngram, counts):
    if not ngram:
        return 2**-16
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 1) / (n1 + 1 + 2 * (n2 + 1))
    lower_order_prob = probability(
        ngram[1:], Counter(observed[1:] for observed in counts)
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (language, generate_text(language, seed))
        for language in SYLLABLES
        for seed in range(2000)
    ]
    edge_case_rows = [
        (None, "unlabelled"),
        ("ka", None),
        ("digits", "123"),
        ("rare", "zzyzx"),
    ]
    return train_language_models(make_labelled_df(spark, rows + edge_case_rows))


@pytest.mark.parametrize("order", [1, 3])
def test_cross_entropy_matches_interpolated_kneser_ney_reference(spark, order):
    train_texts = ["The cat, the hat!", "Étés et hivers", "that 42 hats", "the cat"]
    counts = Counter(
        ngram for text in train_texts for ngram in char_ngrams(text, order)
    )
    trained = train_language_models(
        make_labelled_df(spark, [("x", text) for text in train_texts]), order
    )
    for row in records(
        identify_languages(documents(spark, ["the hat", " Été, zebra 猫"]), trained)
    ):
        bits = [
            -math.log2(probability(ngram, counts))
            for ngram in char_ngrams(row["text"], order)
        ]
        assert row["cross_entropy"] == pytest.approx(sum(bits) / len(bits), rel=1e-5)


@pytest.mark.parametrize("context", ["th", "e ", "zq"])
def test_conditional_probabilities_sum_to_one(context):
    ngram_ids, ngrams = extract_ngrams(pa.array([generate_text("th", 1)]), 3)
    model = CharacterModel.from_counts(ngrams, np.bincount(ngram_ids.values))
    continuations = np.array(
        [[*map(ord, context), code] for code in range(1 << 16)], np.uint32
    )
    assert np.exp2(
        -model.bits(build_ngram_queries(continuations)).astype(float)
    ).sum() == pytest.approx(1, 1e-5)


def test_accepts_known_language_and_rejects_unknown_language(spark, models):
    unseen = [generate_text("ka", seed) for seed in range(2000, 2200)]
    texts = ["Voici une phrase dans une autre langue", *unseen]
    unknown_row, *known_rows = records(
        identify_languages(documents(spark, texts), models)
    )
    assert unknown_row["rejected"] and unknown_row["lang_pred"] in models.models
    assert {row["lang_pred"] for row in known_rows} == {"ka"} and min(
        row["score"] for row in known_rows
    ) > 0.9
    assert sum(row["rejected"] for row in known_rows) <= 20


def test_handles_edge_case_rows_and_long_texts(spark, models):
    assert (list(models.models), sorted(models.limits)) == (
        ["ka", "rare", "th"],
        ["ka", "th"],
    )
    mostly_th = f"{generate_text('ka', 1, 50_000)} {generate_text('th', 1, 250_000)}"
    docs_df = documents(
        spark,
        [None, "", "12 ½ …", mostly_th, "zzyzx", "zzyzx"],
        [1, 2, 3, 4, None, None],
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["score", "cross_entropy", "lang_pred"], F.lit("x"))
    )
    rows = records(identify_languages(docs_df, models).drop("text"))
    assert [row["lang_pred"] for row in rows] == ["und"] * 3 + ["th", "rare", "rare"]
    assert {
        (row["score"], row["cross_entropy"], row["rejected"]) for row in rows[:3]
    } == {(0, None, True)}


def test_breaks_ties_alphabetically_and_predicts_und_when_untrained(spark):
    tied_models = train_language_models(
        make_labelled_df(spark, [("b", "same"), ("a", "same")])
    )
    (row,) = records(identify_languages(documents(spark, ["same"]), tied_models))
    assert (row["lang_pred"], row["score"]) == ("a", 0.5)
    untrained = train_language_models(make_labelled_df(spark, []))
    assert (
        records(identify_languages(documents(spark, ["word"]), untrained))[0][
            "lang_pred"
        ]
        == "und"
    )
    assert records(identify_languages(documents(spark, []), tied_models)) == []


def test_model_size_respects_max_ngrams(spark, sample_tables):
    bounded_models = train_language_models(
        read_documents(spark, sample_tables), max_ngrams=2000
    )
    assert [
        300 < len(model.levels[-1].grams) <= 500
        for model in bounded_models.models.values()
    ] == [True] * 4


@pytest.mark.parametrize("max_ngrams", [1, 150])
def test_max_ngrams_does_not_affect_results(spark, max_ngrams):
    rows = [
        (name, generate_text(name, seed, 4))
        for name in SYLLABLES
        for seed in range(200)
    ]
    train_df = make_labelled_df(
        spark, [*rows, ("ka", "quixotic zebra 猫"), ("rare", "zzyzx")]
    )
    texts = [
        generate_text(name, seed, 5) for name in SYLLABLES for seed in range(300, 310)
    ]
    test_df = documents(
        spark, [*texts, "kakiq zebra", "zzyzx", "zzyzx", "Été 猫", "12", "", None]
    )
    test_df = test_df.withColumns(
        dict.fromkeys(["digest", "cross_entropy"], F.lit("x"))
    )
    full_models = train_language_models(train_df, false_rejections=0.2)
    bounded_models = train_language_models(
        train_df, max_ngrams=max_ngrams, false_rejections=0.2
    )
    assert (
        sum(len(model.levels[-1].grams) for model in bounded_models.models.values())
        <= max_ngrams
    )
    actual, expected = (
        records(identify_languages(test_df, trained))
        for trained in (bounded_models, full_models)
    )
    for column in ("cross_entropy", "score"):
        expected_values = [row.pop(column) for row in expected]
        assert [row.pop(column) for row in actual] == pytest.approx(
            expected_values, abs=1e-5
        )
    assert actual == expected
    assert full_models.limits and (bounded_models.limits, bounded_models.sharpness) == (
        full_models.limits,
        full_models.sharpness,
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_tables):
    held_out_df = document_languages(spark, sample_tables).where("held_out")
    rows = records(
        held_out_df.join(read_documents(spark, sample_tables).drop("text"), "doc_id")
    )
    accuracy = np.mean([row["lang_pred"] == row["lang"] for row in rows])
    assert len(rows) > 250 and accuracy > 0.98
    assert np.mean([row["score"] for row in rows]) == pytest.approx(accuracy, abs=0.02)
    assert np.mean([row["rejected"] for row in rows]) < 0.03
