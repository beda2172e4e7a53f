"""A byte-level BPE tokenizer for Arrow columns, loaded from a ``tokenizer.json`` file.

Two configurations are supported: one splits raw text with the standard byte-level pattern, and the
other lowercases it, removes whitespace and adds an end-of-word suffix. Any other is rejected.
"""

from __future__ import annotations

import json
import re
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from adtally.llm.arrays import RaggedArray, to_list_array, segment_offsets, split_words
from adtally.llm.merges import WORD_END, MergeTable

# Pre-tokenization patterns that split text into words, one per supported configuration.
_RAW_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NORMALIZED_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Expected normalizer and pre-tokenizer steps for each configuration.
_RAW_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_NORMALIZED_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _NORMALIZED_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

# Vocabulary files store printable Latin-1 bytes as is and map the rest to code points from U+0100.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != 32
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + offset): byte for offset, byte in enumerate(_NON_PRINTABLE_BYTES)
}

# The Latin Unicode blocks, excluding the few capitals whose lowercase form is outside them.
_LATIN_CHARS = "".join(
    char for char in map(chr, range(0x250)) if max(char.lower()) < chr(0x250)
)
_NON_LATIN_PATTERN = (
    "[^" + "".join(rf"\x{{{ord(char):x}}}" for char in _LATIN_CHARS) + "]"
)

# Sentinel appended after each chunk. Safe because no word mixes a non-Latin symbol with a letter.
_CHUNK_END = "\uffffz"


class BpeTokenizer:
    """BPE encoder and decoder that matches the ``tokenizers`` library without post-processing."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        _check_supported(spec)
        model = spec["model"]
        self._byte_decoder = spec["decoder"] is not None
        self._folds = spec["normalizer"] is not None
        self._suffix = model.get("end_of_word_suffix") or ""
        self._specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }

        vocab = model["vocab"]
        symbols_by_id = {
            vocab[token]: self._symbols(token)
            for token in vocab
            if token not in self._specials
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.merges = MergeTable(
            symbols_by_id, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        bytes_by_id = {
            token_id: token.encode()
            for token, token_id in (vocab | self._specials).items()
        }
        if self._byte_decoder:
            bytes_by_id |= {
                token_id: bytes(symbols) for token_id, symbols in symbols_by_id.items()
            }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the 32-bit token ids of each text, encoding each distinct word only once."""
        if not self._folds:
            return self._encode_chunks(texts)
        chunk_indices, unique_chunks = split_words(texts)
        return (
            self._encode_chunks(unique_chunks)
            .take(chunk_indices.values)
            .joined(chunk_indices.lengths)
        )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each id sequence to text, including special tokens. Unknown ids are an error."""
        token_bytes = to_list_array(self._spellings.take(ids.values), ids.lengths)
        if not self._byte_decoder:
            return pc.binary_join(token_bytes, b" ").cast(pa.string())
        joined = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())

    def _encode_chunks(self, chunks: pa.Array) -> RaggedArray:
        """Return the token ids of each chunk.

        Latin text is already NFC-normalized and stable across Unicode versions, so it is split in
        a single regex pass. Other text falls back to the library's normalizer and character classes.
        """
        fallback_patterns = [_NON_LATIN_PATTERN, *map(re.escape, self._specials)]
        needs_fallback = pc.match_substring_regex(
            chunks, "|".join(fallback_patterns)
        ).to_numpy(zero_copy_only=False)
        texts = chunks.to_numpy(zero_copy_only=False)
        latin_text = _CHUNK_END.join([*texts[~needs_fallback], ""])
        words = _compile_latin_pattern(self._pattern).findall(
            latin_text.lower() if self._folds else latin_text
        )
        for text in texts[needs_fallback]:
            words += [*self._split_unusual(text), _CHUNK_END]

        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        indices = dict_encoded.indices.to_numpy()
        is_end = indices == dict_encoded.dictionary.index(_CHUNK_END).as_py()
        word_counts = np.diff(np.flatnonzero(is_end), prepend=-1) - 1
        ordered = RaggedArray(indices[~is_end], word_counts).take(
            needs_fallback.argsort(kind="stable").argsort()
        )
        return (
            self._encode_words(dict_encoded.dictionary)
            .take(ordered.values)
            .joined(ordered.lengths)
        )

    def _split_unusual(self, chunk: str) -> list[str]:
        """Split a chunk with the library's pre-tokenizer, keeping each special token as one word."""
        special_pattern, normalizer, pre_tokenizer = self._library_steps
        words = []
        for part in special_pattern.split(chunk):
            if part in self._specials:
                words.append(part)
            else:
                part = normalizer.normalize_str(part) if self._folds else part
                words.extend(word for word, _ in pre_tokenizer.pre_tokenize_str(part))
        return words

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        lengths = pc.binary_length(words).to_numpy().astype(np.int64)
        offsets = segment_offsets(lengths)
        symbols = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1]).astype(
            np.int16
        )
        symbols[offsets[1:] - 1] += WORD_END if self._suffix else 0
        ids, counts = self.merges.encode(RaggedArray(symbols, lengths))
        special_indices = pc.index_in(
            words, pa.array(list(self._specials), pa.string())
        ).fill_null(-1)
        special_indices = special_indices.to_numpy()
        row_indices = np.where(
            special_indices < 0, np.arange(len(words)), len(words) + special_indices
        )
        ids = np.append(ids, list(self._specials.values())).astype(np.int32)
        return RaggedArray(
            ids, np.append(counts, np.ones(len(self._specials), np.int64))
        ).take(row_indices)

    def _symbols(self, token: str) -> list[int]:
        ends_word = bool(self._suffix) and token.endswith(self._suffix)
        symbols = [_CHAR_TO_BYTE[char] for char in token.removesuffix(self._suffix)]
        symbols[-1] += WORD_END * ends_word
        return symbols

    @property
    def _pattern(self) -> str:
        return _NORMALIZED_PATTERN if self._folds else _RAW_PATTERN

    @cached_property
    def _library_steps(self) -> tuple:
        longest_first = sorted(self._specials, key=len, reverse=True)
        return (
            regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"),
            normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()]),
            pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True),
        )


@cache
def _compile_latin_pattern(pattern: str) -> re.Pattern:
    """Compile the pattern with explicit Latin classes for speed, also matching ``_CHUNK_END``."""

    def expand_class(character_class: re.Match) -> str:
        return (
            f"[{re.escape(''.join(regex.findall(character_class[0], _LATIN_CHARS)))}]"
        )

    return re.compile(
        re.sub(r"\[[^\]]+\]|\\p\{\w\}|\\[sS]", expand_class, pattern) + f"|{_CHUNK_END}"
    )


def _check_supported(spec: dict) -> None:
    model, decoder = spec["model"], spec["decoder"]
    steps = _flatten_steps(spec["normalizer"], "normalizers")
    steps = steps + _flatten_steps(spec["pre_tokenizer"], "pretokenizers")
    expected_steps = _NORMALIZED_STEPS if spec["normalizer"] else _RAW_STEPS
    suffix = model.get("end_of_word_suffix") or ""
    unsupported_options = [
        model.get(key)
        for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token[key] for key in ("single_word", "lstrip", "rstrip")
        ]
        unsupported_options.append(token["normalized"] and spec["normalizer"])
        unsupported_options.append(
            not regex.fullmatch(r"<\S*\p{L}\S*>", token["content"])
        )
    if (
        model["type"] != "BPE"
        or any(unsupported_options)
        or len(steps) != len(expected_steps)
        or any(step | expected != step for step, expected in zip(steps, expected_steps))
        or (decoder and (decoder["type"] != "ByteLevel" or suffix))
        or any(
            char + end not in model["vocab"]
            for char in _CHAR_TO_BYTE
            for end in ("", suffix)
        )
    ):
        raise ValueError("this is not one of the supported byte-level BPE layouts")


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    return step.get(children_key, [step]) if step else []
