"""Incrementally scan all file versions for credentials without rescanning identical content.

Each distinct text is a *blob*, identified by its SHA-256. Each rule has a *version*, a hash of its
definition. The ledger, an append-only Parquet table, records the rule versions applied to each blob
and their findings. A scan processes only the (blob, rule version) pairs missing from the ledger,
then joins the findings back to all paths. Only built-in DataFrame functions are used.

The ledger stores offsets, never secret values. Each row is self-contained, so an interrupted scan
can safely be rerun.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.runtime.files import has_data
from adtally.runtime.scratch import materialize, temporary_folder, temporary_table

_LEDGER_SCHEMA = """blob_id string, rule_versions array<string>,
    findings array<struct<rule_version: string, start: long, value_start: long, end: long>>"""
_SECRETS_TYPE = "array<struct<kind: string, start: long, value_start: long, end: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule, defined by a Java regex that must not match the empty string.

    Capture group ``value_group`` holds the secret and must end the match. Matches are leftmost and
    non-overlapping; those whose secret is shorter than ``min_length`` are then dropped.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Identifier derived from the definition, so an edited rule is rerun on all blobs."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


# Generic patterns: assignments to credential-like names, cloud access keys and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        value_group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_api_key", r"AIza[\w-]{35}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer_token", r"Bearer ([\w.~+/-]{20,}=*)", value_group=1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", value_group=1),
)

DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def scan_secrets(
    files_df: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Update the ledger, then add ``blob_id`` and ``secrets`` to every row.

    ``ledger_path`` is a folder shared across scans; if omitted, all content is scanned.
    ``secrets`` lists ``kind``, ``start``, ``value_start`` and ``end``, sorted by start and then by
    rule order. Offsets are zero-based, end exclusive and measured in code points.

    Null text is treated as empty and has no secrets. Other columns, such as path and commit, are
    passed through, so nulls and duplicate rows are preserved. Existing ``blob_id`` and ``secrets``
    columns are overwritten.
    """
    spark = files_df.sparkSession
    with (
        nullcontext(ledger_path)
        if ledger_path
        else temporary_folder(spark, "secret-ledger")
    ) as folder:
        update_ledger(files_df, folder, rules, text_col)
        # Materialize before joining so Spark can split partitions skewed by heavily copied blobs.
        secrets_df = materialize(
            _collect_secrets_by_blob(read_ledger(spark, folder), rules), "secrets"
        )
    keyed_df = files_df.drop("secrets").withColumn("blob_id", _blob_id(F.col(text_col)))
    return (
        keyed_df.join(secrets_df, keyed_df["blob_id"] == secrets_df["blob_id"], "left")
        .drop(secrets_df["blob_id"])
        .withColumn("secrets", F.coalesce("secrets", F.array().cast(_SECRETS_TYPE)))
    )


def update_ledger(
    files_df: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results."""
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise ValueError("give at least one rule, and none twice")
    texts_df = files_df.select(
        _blob_id(F.col(text_col)).alias("blob_id"), F.col(text_col)
    )
    texts_df = texts_df.toDF("blob_id", "text")
    unscanned_df = _find_unscanned_blobs(
        texts_df, read_ledger(files_df.sparkSession, ledger_path), rules
    )
    with temporary_table(unscanned_df, "unseen-blobs") as pending_df:
        blobs_df = texts_df.groupBy("blob_id").agg(F.first("text").alias("text"))
        # With few new blobs, Spark pushes down the semi join and avoids shuffling scanned texts.
        blobs_df = blobs_df.join(pending_df, "blob_id", "semi").join(
            pending_df, "blob_id"
        )
        _scan_blobs(blobs_df, rules).write.mode("append").parquet(ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob per scan that processed it, or empty if there is none."""
    reader = spark.read.schema(_LEDGER_SCHEMA)
    return (
        reader.parquet(ledger_path)
        if has_data(spark, ledger_path)
        else reader.parquet()
    )


def redact(text: Column, secrets: Column, placeholder: str = "[SECRET]") -> Column:
    """Replace each secret value with ``placeholder``, merging overlapping or adjacent values."""
    # With starts and ends sorted independently, a positive gap contains only non-secret text.
    gap_starts = F.array_prepend(F.sort_array(secrets["end"]), F.lit(0).cast("long"))
    gap_ends = F.array_append(
        F.sort_array(secrets["value_start"]), F.length(text).cast("long")
    )
    gaps = F.filter(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.struct(a.alias("at"), (b - a).alias("size")),
        ),
        lambda gap, index: (gap["size"] > 0)
        | (index == 0)
        | (index == F.size(secrets)),
    )

    def join_gaps(characters: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            start = (gap["at"] + 1).cast("int")
            size = gap["size"].cast("int")
            return F.array_join(F.slice(characters, start, size), "")

        return F.array_join(F.transform(gaps, extract_gap), placeholder)

    return F.when(
        F.size(secrets) > 0, _evaluate_once(F.split(text, ""), join_gaps)
    ).otherwise(text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return F.transform(F.array(value), func)[0]


def _blob_id(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _find_unscanned_blobs(
    texts_df: DataFrame, ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return blobs not yet scanned with every rule, along with the missing ``rule_versions``."""
    scanned_df = ledger_df.groupBy("blob_id").agg(
        F.flatten(F.collect_set("rule_versions")).alias("seen")
    )
    current_versions = F.lit([rule.version for rule in rules])
    missing_versions = F.coalesce(
        F.array_except(current_versions, "seen"), current_versions
    )
    blobs_df = texts_df.select("blob_id").distinct().join(scanned_df, "blob_id", "left")
    return blobs_df.where(F.size(missing_versions) > 0).select(
        "blob_id", missing_versions.alias("rule_versions")
    )


def _scan_blobs(blobs_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs and return their ledger rows. Running sums compute the offsets in linear time."""
    matches_df = blobs_df.select(
        "blob_id", "rule_versions", F.inline_outer(F.concat(*map(_find_matches, rules)))
    )
    running_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    end = F.col("end")
    finding = F.struct(
        "rule_version",
        (end - F.col("size")).alias("start"),
        (end - F.col("value_size")).alias("value_start"),
        end,
    )
    return (
        matches_df.withColumn(
            "end", F.sum(F.col("skipped") + F.col("size")).over(running_window)
        )
        .groupBy("blob_id", "rule_versions")
        .agg(F.collect_list(F.when(F.col("valid"), finding)).alias("findings"))
    )


def _find_matches(rule: SecretRule) -> Column:
    """Return the lengths of each match and the gap before it; empty if the rule is not pending."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("before"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.value_group).alias("value"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            F.length(part["before"]).alias("skipped"),
            F.length(part["match"]).alias("size"),
            F.length(part["value"]).alias("value_size"),
            (F.length(part["value"]) >= rule.min_length).alias("valid"),
        )

    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(
        is_pending & text.rlike(rule.pattern), F.transform(parts, to_match_struct)
    ).otherwise(F.array())


def _collect_secrets_by_blob(
    ledger_df: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Aggregate findings from the current rule versions by blob, omitting blobs with none."""
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    kinds = F.lit([rule.kind for rule in rules])

    def to_secret_struct(finding: Column) -> Column:
        offsets = [
            finding[name].alias(name) for name in ("start", "value_start", "end")
        ]
        return F.struct(F.element_at(kinds, finding["rank"]).alias("kind"), *offsets)

    sorted_findings = F.sort_array(
        F.collect_set(F.struct("start", "rank", "value_start", "end"))
    )
    return (
        ledger_df.select("blob_id", F.inline("findings"))
        .withColumn("rank", rank.cast("int"))
        .where(F.col("rank") > 0)
        .groupBy("blob_id")
        .agg(F.transform(sorted_findings, to_secret_struct).alias("secrets"))
    )
