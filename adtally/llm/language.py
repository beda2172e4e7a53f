"""Identify languages by the cross-entropy of a text under each language's character model.

Training counts the n-grams of all labelled texts in Spark, with no pruning. Models too large for
memory are stored in tables: parameters for the most frequent n-grams are broadcast, and all other
n-grams are scored with a join. A tenth of the texts is initially held out to calibrate the
confidence scores and each language's cross-entropy rejection threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.arrays import RaggedArray, to_list_array, segment_offsets, segment_ids
from adtally.llm.kneser_ney import CharacterModel, build_ngram_queries, extract_ngrams
from adtally.llm.stored_models import StoredModels, to_binary_array, to_code_points
from adtally.llm.workers import ship_library, slices, with_computed_columns
from adtally.runtime.scratch import materialize, temporary_table

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10
_SHARPNESS_GRID = tuple(2 ** (step / 2) for step in range(-10, 5))
_STEPS_PER_BIT = 100
_STEPS_PER_DOUBLING = 8
_MAX_NGRAMS_IN_MEMORY = 1_000_000

_ENTROPY_SCHEMA = "characters: long, bits: array<double>"
_RARE_NGRAMS_SCHEMA = "rare: array<struct<gram: binary, times: long>>"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and their rejection thresholds (``limits``) in bits per character.

    If the full models are in ``stored``, ``models`` holds partial models over the same n-grams.
    """

    order: int
    models: dict[str, CharacterModel]
    limits: dict[str, float]
    sharpness: float = 1.0
    stored: StoredModels | None = None


def train_language_models(
    labelled_df: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    false_rejections: float = 0.01,
    label_col: str = "lang",
    text_col: str = "text",
) -> LanguageModels:
    """Train on all labelled rows whose text contains a letter. Duplicate rows are each counted.

    ``max_ngrams`` caps the n-grams held in memory and affects results only through rounding. Larger
    models stay in shared storage. ``false_rejections`` is the target false rejection rate: roughly
    the fraction of a language's texts that exceed its threshold. Languages with too few held-out
    texts to estimate that quantile get no threshold.
    """
    if order < 1 or not 0 <= false_rejections < 1:
        raise ValueError(
            "the order must be positive, and the share of rejections in [0, 1)"
        )
    ship_library(labelled_df.sparkSession)
    df = labelled_df.select(
        F.col(label_col).cast("string"), F.make_valid_utf8(text_col)
    )
    df = df.toDF("lang", "text").dropna()
    # Assign folds by text hash so that duplicates of held-out texts cannot leak into training.
    df = df.withColumn(
        "left_out", F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    )
    with temporary_table(_count_ngrams(df, order), "ngram-counts") as counts:
        initial_models, final_models = (
            _estimate_models(counts, count_col, order, max_ngrams)
            for count_col in ("learned", "count")
        )
    calibrated = _calibrate(initial_models, df.where("left_out"), false_rejections)
    return replace(
        final_models, limits=calibrated.limits, sharpness=calibrated.sharpness
    )


def identify_languages(
    documents: DataFrame, models: LanguageModels, text_col: str = "text"
) -> DataFrame:
    """Label each row with the language whose model gives its full text the lowest cross-entropy.

    Adds or overwrites the columns ``lang_pred``, ``cross_entropy`` (bits per character), ``score``
    (the calibrated probability of the prediction among the trained languages) and ``rejected``
    (true if the cross-entropy exceeds the language's threshold, meaning the text is probably in
    none of the trained languages). Ties go to the language that sorts first.

    If the text is null or has no letters, or no languages were trained, the row gets ``und``, score
    0 and a null cross-entropy, and is rejected. Duplicate rows get identical results.
    """
    # cross_entropy initially holds every model's result and is replaced by the minimum at the end.
    scored = _with_entropies(documents, models, text_col)
    entropies = F.col("cross_entropy.bits")
    min_entropy = F.array_min(entropies)
    best_index = F.array_position(entropies, min_entropy) - 1
    thresholds = [
        models.limits.get(language, float("inf")) for language in models.models
    ]

    def select_best(values: list, element_type: str) -> Column:
        return F.get(
            F.array(*map(F.lit, values)).cast(f"array<{element_type}>"),
            best_index.cast("int"),
        )

    predictions = scored.withColumns(
        {
            "lang_pred": F.coalesce(
                select_best(list(models.models), "string"), F.lit(UNDETERMINED)
            ),
            "score": F.coalesce(
                F.exp(-_log_loss(min_entropy, models.sharpness)), F.lit(0.0)
            ),
            "rejected": F.coalesce(
                min_entropy > select_best(thresholds, "double"), F.lit(True)
            ),
        }
    )
    return predictions.withColumn("cross_entropy", min_entropy)


def _count_ngrams(df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, in total (``count``) and without held-out rows (``learned``)."""
    partial_counts = df.mapInArrow(
        partial(_count_partition_ngrams, order=order),
        "lang string, gram binary, count long, learned long",
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count"), F.sum("learned").alias("learned")
    )


def _count_partition_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts in memory, flushing when the buffer is too big."""
    buffer: list[pa.Table] = []
    for batch in batches:
        for table in _count_batch_ngrams(batch, order):
            buffer.append(table)
            if sum(map(len, buffer)) > _MAX_NGRAMS_IN_MEMORY:
                buffer = [_merge_counts(buffer)]
                if 2 * len(buffer[0]) > _MAX_NGRAMS_IN_MEMORY:
                    yield from buffer.pop().to_batches()
    if buffer:
        yield from _merge_counts(buffer).to_batches()


def _count_batch_ngrams(batch: pa.RecordBatch, order: int) -> Iterator[pa.Table]:
    for language in batch["lang"].unique():
        language_rows = batch.filter(pc.equal(batch["lang"], language))
        for is_held_out in (False, True):
            for texts in slices(
                language_rows["text"].filter(
                    pc.equal(language_rows["left_out"], is_held_out)
                ),
                1 << 20,
            ):
                ngram_ids, ngrams = extract_ngrams(texts, order)
                counts = np.bincount(ngram_ids.values, minlength=len(ngrams))
                keys = {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": to_binary_array(ngrams),
                }
                yield pa.table(
                    {**keys, "count": counts, "learned": counts * (not is_held_out)}
                )


def _merge_counts(tables: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(tables).group_by(["lang", "gram"], use_threads=False)
    sums = groups.aggregate([("count", "sum"), ("learned", "sum")])
    return sums.select(["lang", "gram", "count_sum", "learned_sum"]).rename_columns(
        tables[0].column_names
    )


def _estimate_models(
    counts: DataFrame, count_col: str, order: int, max_ngrams: int
) -> LanguageModels:
    """Estimate uncalibrated models from all the counts in ``count_col``."""
    counts = counts.select("lang", "gram", F.col(count_col).alias("count")).where(
        F.col("count") > 0
    )
    if counts.count() > max_ngrams:
        stored_models = StoredModels.from_counts(counts, order)
        top_ngrams = _select_top_ngrams(
            counts, max_ngrams // len(stored_models.languages)
        )
        return LanguageModels(
            order, stored_models.excerpts(top_ngrams), limits={}, stored=stored_models
        )
    counts_table = counts.toArrow()
    models = {}
    for language in sorted(counts_table["lang"].unique().to_pylist()):
        language_counts = counts_table.filter(pc.field("lang") == language)
        ngrams = to_code_points(language_counts["gram"], order)
        models[language] = CharacterModel.from_counts(
            ngrams, language_counts["count"].to_numpy()
        )
    return LanguageModels(order, models, limits={})


def _select_top_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` of the most frequent n-grams by total count across languages."""
    frequency_bin = F.floor(F.log2(F.sum("count")) * _STEPS_PER_DOUBLING).alias("step")
    ngrams = counts.groupBy("gram").agg(frequency_bin)
    # Safe to collect: the histogram has a few hundred rows regardless of the number of n-grams.
    histogram = (
        ngrams.groupBy("step").count().toArrow().sort_by([("step", "descending")])
    )
    top_bins = histogram["step"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return ngrams.where(F.col("step").isin(top_bins.tolist())).select("gram")


def _calibrate(
    models: LanguageModels, held_out_df: DataFrame, false_rejection_rate: float
) -> LanguageModels:
    """Fit the sharpness (by minimum log loss) and the rejection thresholds on held-out rows."""
    if not models.models:
        return models
    languages = list(models.models)
    scored = _with_entropies(
        held_out_df.where(F.col("lang").isin(languages)), models, "text"
    )
    position = F.array_position(F.lit(languages), F.col("lang")).cast("int")
    label_entropy = F.get("cross_entropy.bits", position - 1)
    losses = [
        F.sum(_log_loss(label_entropy, sharpness)) for sharpness in _SHARPNESS_GRID
    ]
    histogram = (
        scored.groupBy("lang", F.ceil(label_entropy * _STEPS_PER_BIT).alias("step"))
        .agg(F.count("*").alias("texts"), F.array(*losses).alias("losses"))
        .toArrow()
        .drop_null()
        .sort_by("step")
    )
    if not len(histogram):
        return models
    thresholds = {}
    for language in histogram["lang"].unique().to_pylist():
        bins = histogram.filter(pc.field("lang") == language)
        cumulative_counts = np.cumsum(bins["texts"].to_numpy())
        # Conformal quantile: a new text is equally likely to take any of the n + 1 ranks.
        position = np.searchsorted(
            cumulative_counts, (1 - false_rejection_rate) * (cumulative_counts[-1] + 1)
        )
        if position < len(cumulative_counts):
            thresholds[language] = bins["step"][position].as_py() / _STEPS_PER_BIT
    best_index = np.sum(histogram["losses"].to_pylist(), axis=0).round(6).argmin()
    return replace(models, limits=thresholds, sharpness=_SHARPNESS_GRID[best_index])


def _log_loss(entropy: Column, sharpness: float) -> Column:
    """Return the negative log probability of the language with the given cross-entropy.

    Characters are not independent, so the logits scale with the square root of the text length.
    """
    entropies = F.col("cross_entropy.bits")
    min_entropy = F.array_min(entropies)
    scale = sharpness * F.sqrt("cross_entropy.characters")
    sum_exp = F.aggregate(
        entropies, F.lit(0.0), lambda acc, x: acc + F.exp(scale * (min_entropy - x))
    )
    return scale * (entropy - min_entropy) + F.log(sum_exp)


def _with_entropies(df: DataFrame, models: LanguageModels, text_col: str) -> DataFrame:
    broadcast_models = df.sparkSession.sparkContext.broadcast(
        replace(models, stored=None)
    )
    has_full_models = models.stored is None

    def score_batch(texts: pa.Array) -> dict:
        return _compute_entropies(texts, broadcast_models.value, has_full_models)

    if has_full_models:
        return with_computed_columns(
            df, text_col, score_batch, f"cross_entropy struct<{_ENTROPY_SCHEMA}>"
        )
    digest = F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))
    schema = f"cross_entropy struct<{_ENTROPY_SCHEMA}, {_RARE_NGRAMS_SCHEMA}>"
    partial_entropies = with_computed_columns(df, text_col, score_batch, schema)
    partial_entropies = partial_entropies.select(
        digest.alias("digest"), "cross_entropy.*"
    ).dropDuplicates(["digest"])
    with temporary_table(partial_entropies, "rare-ngrams") as materialized:
        entropies = materialize(
            _add_rare_ngram_entropy(materialized, models.stored), "cross-entropies"
        )
    joined = df.drop("cross_entropy").join(
        entropies, digest == entropies["digest"], "left"
    )
    return joined.drop(entropies["digest"])


def _add_rare_ngram_entropy(
    partial_entropies: DataFrame, stored_models: StoredModels
) -> DataFrame:
    """Return the full ``cross_entropy`` per ``digest`` by adding the rare n-gram contributions."""
    language_indices = range(len(stored_models.languages))
    rare_ngrams = partial_entropies.select("digest", "characters", F.inline("rare"))
    weight = F.col("times") / F.col("characters")
    rare_entropies = (
        rare_ngrams.join(
            stored_models.bits(rare_ngrams.select("gram").distinct()), "gram"
        )
        .groupBy("digest")
        .agg(
            F.array(
                *(F.sum(weight * F.col("bits")[i]) for i in language_indices)
            ).alias("added")
        )
    )
    bits = F.coalesce(F.zip_with("bits", "added", lambda x, y: x + y), "bits")
    entropies = F.struct("characters", bits.alias("bits")).alias("cross_entropy")
    return partial_entropies.join(rare_entropies, "digest", "left").select(
        "digest", entropies
    )


def _compute_entropies(
    texts: pa.Array, models: LanguageModels, has_full_models: bool
) -> dict:
    """Compute bits per character under each model. Texts with no letters get an empty list.

    N-grams missing from partial models contribute zero and are returned in ``rare`` instead.
    """
    ngram_ids, ngrams = extract_ngrams(texts, models.order)
    queries = build_ngram_queries(ngrams)
    is_covered = has_full_models or next(iter(models.models.values())).holds(queries)
    lengths = ngram_ids.lengths[ngram_ids.lengths > 0]
    entropies = np.zeros((len(lengths), len(models.models)))
    for i, model in enumerate(models.models.values() if len(lengths) else ()):
        bits = (model.bits(queries) * is_covered)[ngram_ids.values]
        entropies[:, i] = (
            np.add.reduceat(bits, segment_offsets(lengths)[:-1], dtype=float) / lengths
        )
    entropy_lists = to_list_array(
        entropies.ravel(), (ngram_ids.lengths > 0) * len(models.models)
    )
    fields = {"characters": ngram_ids.lengths, "bits": entropy_lists}
    if not has_full_models:
        fields["rare"] = _count_ngrams_per_text(ngram_ids, ngrams, ~is_covered)
    return {
        "cross_entropy": pa.StructArray.from_arrays(list(fields.values()), list(fields))
    }


def _count_ngrams_per_text(
    ngram_ids: RaggedArray, ngrams: np.ndarray, ngram_mask: np.ndarray
) -> pa.ListArray:
    """Count the occurrences in each text of the n-grams selected by ``ngram_mask``."""
    is_selected = ngram_mask[ngram_ids.values]
    pairs = (
        segment_ids(ngram_ids.lengths)[is_selected] << 32
        | ngram_ids.values[is_selected]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    encoded_ngrams = to_binary_array(ngrams[pairs & 0xFFFFFFFF])
    ngram_counts = pa.StructArray.from_arrays(
        [encoded_ngrams, counts], ["gram", "times"]
    )
    return to_list_array(
        ngram_counts, np.bincount(pairs >> 32, minlength=len(ngram_ids.lengths))
    )
