"""Pipeline stages that apply the corpus operators to a table with ``doc_id`` and ``text``.

Every stage except ``plan_sequences`` preserves the input columns, regardless of their names. Rows
are keyed by both id and text, so null and non-unique ids are handled correctly, and the two
deduplication stages collapse identical rows into one.

Null text is treated as empty: the quality filter drops it, and the other stages process it
normally. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.exact_dedup import find_exact_duplicates
from adtally.llm.packing import PackingRules, pack_chunks
from adtally.llm.repetition import QualityRules, assess_quality
from adtally.llm.secret_scan import redact, scan_secrets
from adtally.llm.simhash import find_near_duplicates
from adtally.llm.tokens import tokenize_into_chunks

END_OF_DOCUMENT = 0


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality rules."""
    assessed_df = assess_quality(_rename_extra_columns(docs_df), rules)
    return _restore_columns(assessed_df.where("kept"), docs_df)


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    groups_df = find_exact_duplicates(
        docs_df.select(_document_key().alias("row"), "text"), "row"
    )
    return _filter_by_keys(docs_df, groups_df.where("kept"))


def drop_near_duplicates(docs_df: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each component of SimHash near-duplicates."""
    groups_df = find_near_duplicates(
        docs_df.select(_document_key().alias("row"), "text"), id_col="row"
    )
    return _filter_by_keys(
        docs_df, groups_df.where(F.col("row") == F.col("component_id"))
    )


def redact_secrets(docs_df: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Redact secrets in all documents and update ``n_chars``, if present, for redacted rows."""
    scanned_df = scan_secrets(_rename_extra_columns(docs_df), ledger_path)
    redacted_df = scanned_df.withColumn("text", redact(F.col("text"), F.col("secrets")))
    if "n_chars" in docs_df.columns:
        length = F.length("text").cast(docs_df.schema["n_chars"].dataType)
        char_count = F.when(F.size("secrets") > 0, length).otherwise(F.col("n_chars"))
        redacted_df = redacted_df.withColumn("n_chars", char_count)
    return _restore_columns(redacted_df, docs_df)


def plan_sequences(
    docs_df: DataFrame,
    rules: PackingRules = PackingRules(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Assign chunks to sequences, replacing token ids with a checksum to avoid shuffling them."""
    chunks_df = tokenize_into_chunks(
        docs_df, rules.longest_piece, END_OF_DOCUMENT, tokenizer_path
    )
    metadata_df = chunks_df.withColumn("ids_crc32", F.crc32("packed_ids")).drop(
        "packed_ids"
    )
    return pack_chunks(metadata_df, rules)


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _filter_by_keys(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one document per ``row`` key in ``keys_df``, shuffling the texts only once."""
    # Match the join key type exactly; even a nullability mismatch would trigger another shuffle.
    keyed_df = _rename_extra_columns(docs_df).withColumn(
        "row", _document_key().cast(keys_df.schema["row"].dataType)
    )
    matched_df = keyed_df.dropDuplicates(["row"]).join(
        keys_df.select("row").distinct(), "row"
    )
    return _restore_columns(matched_df, docs_df)


def _get_temp_column_names(docs_df: DataFrame) -> list[str]:
    core_cols = ("doc_id", "text", "n_chars")
    return [
        name if name in core_cols else f"extra_{i}"
        for i, name in enumerate(docs_df.columns)
    ]


def _rename_extra_columns(docs_df: DataFrame) -> DataFrame:
    """Give pass-through columns temporary names so that operators cannot overwrite them."""
    return docs_df.toDF(*_get_temp_column_names(docs_df))


def _restore_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    return df.select(*_get_temp_column_names(original_df)).toDF(*original_df.columns)
