"""Encode text to token ids and decode it back. Each task encodes its own rows, with no shuffle.

All functions here treat null text or a null id list as empty, encode text without truncation,
preserve duplicate rows, and overwrite existing columns of the same name. *Packed* ids are
little-endian unsigned 32-bit integers stored in a single binary value, the format that training
jobs read.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.errors import ConfigError
from adtally.llm.arrays import (
    RaggedArray,
    to_list_array,
    segment_offsets,
    concat_ranges,
)
from adtally.llm.tokenizer import BpeTokenizer
from adtally.llm.workers import with_computed_columns
from adtally.runtime.files import is_file, join_path, read_text

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Large enough that most words in a slice are duplicates, small enough for a modest worker.
_SLICE_BYTES = 3 << 20
_CHUNK_COLUMNS = ("piece", "start", "length", "packed_ids")

_load_cached_tokenizer = lru_cache(maxsize=2)(BpeTokenizer)


def encode_texts(
    documents: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids. No start or end token is added."""
    return _map_with_tokenizer(
        documents, text_col, tokenizer_path, _encode_batch, "ids array<int>"
    )


def decode_ids(
    sequences: DataFrame, tokenizer_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text for each row's ids, including special tokens."""
    return _map_with_tokenizer(
        sequences, ids_col, tokenizer_path, _decode_batch, "decoded string"
    )


def encode_and_decode(
    documents: DataFrame, tokenizer_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``packed_ids`` and the round-tripped ``decoded`` text in a single pass."""
    output_ddl = "n_tokens long, packed_ids binary, decoded string"
    return _map_with_tokenizer(
        documents, text_col, tokenizer_path, _round_trip_batch, output_ddl
    )


def tokenize_into_chunks(
    documents: DataFrame,
    max_tokens: int,
    end_id: int,
    tokenizer_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of at most ``max_tokens``.

    Each output row has the document id, zero-based chunk index ``piece``, token offset ``start``,
    ``length`` and ``packed_ids``. Empty text produces one chunk containing only ``end_id``.
    """
    if max_tokens < 1:
        raise ValueError("a piece holds at least one token")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chunk_fn = partial(_chunk_batch, max_tokens=max_tokens, end_id=end_id)
    output_ddl = "pieces array<struct<piece: int, start: long, length: long, packed_ids: binary>>"
    chunks = _map_with_tokenizer(texts, "text", tokenizer_path, chunk_fn, output_ddl)
    # Use inline_outer so the optimizer does not infer a non-empty filter that re-encodes every text.
    return chunks.select(F.col("id").alias(id_col), F.inline_outer("pieces"))


def _map_with_tokenizer(
    df: DataFrame,
    input_col: str,
    path: str | None,
    batch_fn: Callable[[BpeTokenizer, pa.Array], dict],
    output_ddl: str,
) -> DataFrame:
    """Apply ``batch_fn`` with a broadcast tokenizer, whose size depends only on the vocabulary."""
    spark = df.sparkSession
    path = path or _default_vocabulary_path()
    if not is_file(spark, path):
        raise ConfigError(f"there is no tokenizer file at '{path}'")
    broadcast_tokenizer = spark.sparkContext.broadcast(
        _load_cached_tokenizer(read_text(spark, path))
    )
    return with_computed_columns(
        df,
        input_col,
        lambda values: batch_fn(broadcast_tokenizer.value, values),
        output_ddl,
        _SLICE_BYTES,
    )


def _default_vocabulary_path() -> str:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ConfigError(f"give a tokenizer's path or set {TOKENIZER_DIR_ENV_VAR}")
    folder = os.environ[TOKENIZER_DIR_ENV_VAR]
    folder = folder if "://" in folder else f"file://{os.path.abspath(folder)}"
    return join_path(folder, DEFAULT_VOCABULARY)


def _encode_batch(tokenizer: BpeTokenizer, texts: pa.Array) -> dict:
    return {"ids": to_list_array(*tokenizer.encode(texts))}


def _decode_batch(tokenizer: BpeTokenizer, lists: pa.ListArray) -> dict:
    ids = RaggedArray(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())
    return {"decoded": tokenizer.decode(ids)}


def _round_trip_batch(tokenizer: BpeTokenizer, texts: pa.Array) -> dict:
    ids = tokenizer.encode(texts)
    return {
        "n_tokens": ids.lengths,
        "packed_ids": _pack_token_ids(ids),
        "decoded": tokenizer.decode(ids),
    }


def _chunk_batch(
    tokenizer: BpeTokenizer, texts: pa.Array, max_tokens: int, end_id: int
) -> dict:
    ids = tokenizer.encode(texts)
    terminated_ids = np.insert(ids.values, segment_offsets(ids.lengths)[1:], end_id)
    chunk_counts = ids.lengths // max_tokens + 1
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    starts = chunk_indices * max_tokens
    lengths = np.minimum(np.repeat(ids.lengths + 1, chunk_counts) - starts, max_tokens)
    fields = [
        chunk_indices.astype(np.int32),
        starts,
        lengths,
        _pack_token_ids(RaggedArray(terminated_ids, lengths)),
    ]
    return {
        "pieces": to_list_array(
            pa.StructArray.from_arrays(fields, _CHUNK_COLUMNS), chunk_counts
        )
    }


def _pack_token_ids(ids: RaggedArray) -> pa.Array:
    values = ids.values.astype("<u4")
    offsets = pa.array(segment_offsets(ids.lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids.lengths), buffers)
