"""Shared test corpora and query plan helpers for the corpus operator tests."""

from __future__ import annotations

import io
import random
import re
from collections.abc import Iterable
from contextlib import redirect_stdout

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "\x00 nul \x1c\x1f separators \x85 and\xa0no-break\u2003spaces",
    "ÉCOLE École İstanbul ΟΔΟΣ straße ẞ K",
    "e\u0301 \u0301alone 😀👍🏽 中文字符 한국어 ١٢٣ ½",
    "it's we'll I'M 's ''re don’t 12345 3.14 ...!? <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
]


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate seeded random text that is unlikely to contain repeated passages."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark: SparkSession, texts: Iterable[str | None], ids=None) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with three partitions. IDs default to 0, 1, 2, ..."""
    texts = pa.array(list(texts), pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(
        3
    )


def records(df: DataFrame, *order: str) -> list[dict]:
    """Collect rows as dicts, sorted by the given columns (the first column by default)."""
    sort_keys = [(name, "ascending") for name in order or df.columns[:1]]
    return df.toArrow().sort_by(sort_keys).to_pylist()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def runs_python(df: DataFrame) -> bool:
    """Return whether any operator in the physical plan runs in a Python worker."""
    return bool(re.search("Python|Pandas|InArrow", physical_plan(df)))
