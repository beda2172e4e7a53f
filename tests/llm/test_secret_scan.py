"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from adtally.llm.queries import document_secrets
from adtally.llm.secret_scan import BASE_RULES, read_ledger, redact, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    runs_python,
)
from tests.support import to_sorted_rows

HEX = "0123456789abcdef"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
GENERIC_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]

# Fake values that follow the published credential formats.
FORMATS = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "google_api_key": "AIza" + "X" * 35,
    "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer_token": "Bearer " + "X" * 24,
    "url_password": "://user:made-up",
}


def reference_scan(text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            GENERIC_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    serialized_spans = ",".join(span[2] for span in spans)
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def collect_spans(scanned_df):
    return [
        [(x["kind"], x["start"], x["end"]) for x in row["secrets"]]
        for row in records(scanned_df)
    ]


def test_generic_spans_are_leftmost_matches_meeting_min_length(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token",
        "ToKen",
        "toKen",
        "api_key",
        "=",
        " : ",
        '"',
        " ",
        "😀é",
        "AKIA",
        "Z" * 7,
        HEX[5:],
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        HEX,
        HEX[1:],
        f"token=secret= {'x' * 20}",
        f"passwd:{'x' * 12}",
        *texts[:50],
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = document_secrets(spark, str(tmp_path))
    assert not runs_python(result_df)
    assert to_sorted_rows(result_df) == [
        (doc_id, *reference_scan(text)) for doc_id, text in enumerate(texts)
    ]


def test_detects_published_formats_without_false_positives(spark):
    texts = [
        *(f"é {value}@x" for value in FORMATS.values()),
        random_text(1, 500),
        "http://host:80/a@b",
    ]
    expected = [[(kind, 2, 2 + len(value))] for kind, value in FORMATS.items()]
    assert collect_spans(scan_secrets(documents(spark, texts))) == [*expected, [], []]


def test_incremental_scan_processes_only_new_blob_and_rule_version_pairs(
    spark, tmp_path
):
    ledger_path, (assign_rule, access_rule, hex_rule) = (
        str(tmp_path / "ledger"),
        BASE_RULES,
    )

    def scan(texts, *rules):
        spans = collect_spans(scan_secrets(documents(spark, texts), ledger_path, rules))
        return spans, sum(
            len(row["rule_versions"])
            for row in records(read_ledger(spark, ledger_path))
        )

    hex_spans = [("hex", 0, 16)]
    assert scan([HEX, "clean", HEX], assign_rule, hex_rule) == (
        [hex_spans, [], hex_spans],
        4,
    )
    assert scan([HEX, "clean", HEX], assign_rule, hex_rule) == (
        [hex_spans, [], hex_spans],
        4,
    )
    assert scan(["new", HEX], assign_rule, hex_rule) == ([[], hex_spans], 6)
    assert scan([HEX], assign_rule, hex_rule, access_rule) == ([hex_spans], 7)
    assert scan([HEX], assign_rule, replace(hex_rule, min_length=17)) == ([[]], 8)
    read_ledger(spark, ledger_path).write.mode("append").parquet(ledger_path)
    assert scan([HEX], hex_rule) == ([hex_spans], 16)


def test_redaction_replaces_values_and_merges_overlaps(spark):
    cases = {
        f'😀 token = "{HEX}xyz" and {HEX}': '😀 token = "[SECRET]" and [SECRET]',
        f"{HEX}AKIA{'Z' * 14}\nend": "[SECRET]\nend",
        f"secret=x{HEX}x{HEX}x.": "secret=[SECRET]",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    scanned_df = scan_secrets(documents(spark, cases))
    rows = records(
        scanned_df.withColumn("after", redact(F.col("text"), F.col("secrets")))
    )
    assert {row["text"]: row["after"] for row in rows} == cases


def test_scans_and_redacts_long_text_with_many_secrets(spark):
    scanned_df = scan_secrets(documents(spark, [f"é {HEX} " * 60_000 + "f" * 500_000]))
    (row,) = records(
        scanned_df.withColumn("text", redact(F.col("text"), F.col("secrets")))
    )
    assert [secret["start"] for secret in row["secrets"]] == [
        *range(2, 1_140_000, 19),
        1_140_000,
    ]
    assert row["text"] == "é [SECRET] " * 60_000 + "[SECRET]"


def test_handles_null_ids_duplicate_rows_conflicting_columns_and_empty_input(spark):
    docs_df = documents(spark, [HEX] * 3, ids=[1, 1, None])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["blob_id", "secrets", "findings"], F.lit(1))
    )
    assert collect_spans(scan_secrets(docs_df)) == [[("hex", 0, 16)]] * 3
    assert collect_spans(scan_secrets(documents(spark, []))) == []
