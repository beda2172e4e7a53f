"""Queries that run each corpus operator with production settings on a full table in a folder.

Results are intended for auditing: digests and counts replace large outputs such as token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.exact_dedup import find_exact_duplicates
from adtally.llm.extraction import extract_main_text
from adtally.llm.language import identify_languages, train_language_models
from adtally.llm.licenses import scan_licenses
from adtally.llm.repetition import assess_quality
from adtally.llm.secret_scan import BASE_RULES, scan_secrets
from adtally.llm.simhash import find_near_duplicates
from adtally.llm.stages import plan_sequences
from adtally.llm.tokens import encode_and_decode
from adtally.llm.warc import read_warc, write_warc
from adtally.runtime.files import join_path
from adtally.runtime.scratch import new_scratch_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(join_path(folder, "documents.parquet"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``pages`` table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(join_path(folder, "pages.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and component (Hamming distance 2)."""
    groups_df = find_near_duplicates(read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts_df = extract_main_text(read_pages(spark, folder))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring ASCII case."""
    groups_df = find_exact_duplicates(read_documents(spark, folder))
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_and_decode(read_documents(spark, folder)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents as a test set."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs_df = read_documents(spark, folder).withColumn("held_out", is_held_out)
    models = train_language_models(docs_df.where(~F.col("held_out")))
    return identify_languages(docs_df, models).select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in packed sequences of at most 2048 tokens."""
    return plan_sequences(read_documents(spark, folder))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's declared licenses, their category and the matching sentence ids."""
    scanned_df = scan_licenses(read_documents(spark, folder))
    return scanned_df.select("doc_id", "licenses", "license_category", "sentence_ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word and repetition metrics and its quality filter result."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assess_quality(read_documents(spark, folder)).select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus base rule counts and digest.

    A span covers the full regex match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to a new WARC archive in the shared folder and read the records back."""
    archive_path = new_scratch_path(spark, "warc")
    write_warc(read_pages(spark, folder), archive_path)
    return read_warc(spark, archive_path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
