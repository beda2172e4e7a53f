"""Tests for pipeline stages on documents with known defects, and for queries with SQL equivalents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtally.crosscheck import get_crosscheck_sql
from adtally.llm import queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    runs_python,
)
from tests.support import assert_same_result, query_duckdb_table, to_sorted_rows

# Fake credential for testing.
SECRET = 'password = "made-up-for-the-test"'
CLEAN_DOCS = {doc_id: random_text(doc_id, 80) for doc_id in range(1, 6)}
DOCS_WITH_DEFECTS = {
    **CLEAN_DOCS,
    10: CLEAN_DOCS[1].upper(),
    11: CLEAN_DOCS[2].replace(" ", "\n"),
    12: f"{random_text(12, 40)} {SECRET}",
    13: "spam and eggs and ham " * 20,
    14: random_text(14, 30_000, 10**6),
    **dict(enumerate(EDGE_CASE_TEXTS[:5], 20)),
}
CONFLICTING_COLUMNS = [
    "kept",
    "row",
    "secrets",
    "blob_id",
    "fingerprint",
    "n_words",
    "extra_1",
    "a.b",
]


def test_each_stage_keeps_expected_rows_and_preserves_schema(spark, tmp_path):
    ids = [*DOCS_WITH_DEFECTS, 3, None, None]
    docs_df = documents(
        spark,
        [
            *DOCS_WITH_DEFECTS.values(),
            CLEAN_DOCS[3],
            random_text(30, 20),
            random_text(31, 20),
        ],
        ids,
    )
    docs_df = docs_df.withColumns(
        {"n_chars": F.length("text"), **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))}
    )
    expected_dtypes, ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs_df, "unused")
        assert name not in ("exact_dedup", "secret_scans") or not runs_python(result_df)
        result_df.write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == expected_dtypes
        ids_by_stage[name] = [row["doc_id"] for row in records(docs_df)]
    assert ids_by_stage == {
        "quality_rules": [1, 2, 3, 3, 4, 5, 10, 11, 12, 14, None, None],
        "exact_dedup": [2, 3, 4, 5, 10, 11, 12, 14, None, None],
        "simhash_near_dedup": [2, 3, 4, 5, 10, 12, 14, None, None],
        "secret_scans": [2, 3, 4, 5, 10, 12, 14, None, None],
    }
    for row in records(docs_df)[:-2]:
        text = DOCS_WITH_DEFECTS[row["doc_id"]].replace(
            "made-up-for-the-test", "[SECRET]"
        )
        assert list(row.values())[1:] == [
            text,
            len(text),
            *["x"] * len(CONFLICTING_COLUMNS),
        ]


@pytest.mark.parametrize(
    ("texts", "packed"), [(DOCS_WITH_DEFECTS, [2, 3, 4, 5, 10, 12, 14]), ({}, [])]
)
def test_end_to_end_run_packs_documents_that_pass_all_stages(
    spark, tmp_path, texts, packed
):
    documents(spark, texts.values(), list(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    first_chunks_df = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0")
    assert to_sorted_rows(first_chunks_df.select("doc_id")) == [
        (doc_id,) for doc_id in packed
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.document_token_digests,
        queries.page_main_texts,
    ],
)
def test_queries_handle_invalid_utf8(spark, tmp_path, query):
    # These bytes are intentionally invalid UTF-8.
    invalid_utf8 = F.lit(b"caf\xe9 \xed\xa0\x80 \xff").cast("string")
    input_df = spark.range(1).selectExpr(
        "id doc_id", "id page_id", "'en' lang", "'a' url"
    )
    for table in ("documents", "pages"):
        input_df.withColumns({"text": invalid_utf8, "html": invalid_utf8}).write.save(
            f"{tmp_path}/{table}.parquet"
        )
    assert len(to_sorted_rows(query(spark, str(tmp_path)))) == 1


@pytest.mark.parametrize(
    "query", [queries.exact_duplicate_documents, queries.archived_pages]
)
def test_queries_match_crosscheck_sql(spark, sample_tables, query):
    expected = query_duckdb_table(sample_tables, get_crosscheck_sql(query))
    assert_same_result(query(spark, sample_tables), expected)
