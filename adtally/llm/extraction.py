"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

The token streams of a host's pages are concatenated, and a suffix array finds long substrings that
occur in multiple distinct pages. Blocks covered by these substrings are boilerplate, and the unique
runs of blocks around the page's core content form its main text.

Large hosts are sharded so that no task holds an entire host, while cross-shard repeats are still
detected. Each shard sends a 24-bit signature (``mark``) of every n-gram to a hash bucket, with as
many buckets as the host has shards. N-grams whose signature occurs in multiple shards are then
counted by full hash, and the totals are sent back only to the shards that contain them. All three
passes reuse the same shuffle of the parsed pages. Pages, signatures and counts are compressed
before they are shuffled.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from adtally.llm.arrays import (
    lookup_sorted,
    segment_offsets,
    segment_ids,
    segment_sums,
    split_words,
    window_hashes,
)
from adtally.llm.layout import BlockRepetition, select_content_blocks
from adtally.llm.markup import Block, Box, parse_page
from adtally.llm.suffixes import build_lcp_array, build_suffix_array
from adtally.llm.workers import with_computed_columns
from adtally.runtime.scratch import materialize

_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)
_PAGE_OVERHEAD_BYTES = 200

# Each bucket receives about one shard's worth of signatures regardless of host size, so collisions
# are rare. Any that occur are resolved by the full hash.
_SIGNATURE_MASK = (1 << 24) - 1

_PARSED_SCHEMA = "texts binary, layout binary"
_ROUTING_KEYS = ["site", "bucket", "shard"]
_SIGNATURES_SCHEMA = "site long, bucket long, shard long, mark binary"
_COUNTS_SCHEMA = "site long, bucket long, shard long, gram binary, pages binary"


@dataclass(frozen=True)
class TemplateRules:
    """Boilerplate thresholds for n-grams of ``min_tokens`` tokens (words and block separators).

    A *common* n-gram occurs on at least ``common_pages`` pages, regardless of host size, and is
    removed outside the page's core content. Articles quote and copy each other, so only *template*
    text is removed from the core: text on at least ``template_pages`` pages and at least
    ``template_share`` of the host's pages.
    """

    min_tokens: int = 5
    common_pages: int = 2
    template_share: float = 0.8
    template_pages: int = 5

    def template_from(self, host_pages: int) -> int:
        """Return the minimum number of pages an n-gram must occur on to be template text."""
        share_threshold = math.ceil(self.template_share * host_pages)
        return max(self.template_pages, share_threshold, self.common_pages)


def extract_main_text(
    pages: DataFrame,
    rules: TemplateRules = TemplateRules(),
    shard_bytes: int = 2 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL and main ``text`` (content blocks joined by blank lines).

    Character references are decoded, and whitespace within a block is collapsed to one space.
    ``shard_bytes``, the target HTML size per shard, bounds task memory without affecting results.

    Null or empty HTML yields empty text. Pages whose URL is null or has no host are processed using
    only their markup. Duplicate rows count as separate pages and get identical results. Core
    content that is three quarters template text is kept, since the host then consists of duplicate
    pages. Ids, including nulls, are passed through unchanged. Other columns are ignored.
    """
    df = pages.select(id_col, url_col, html_col).toDF("id", "url", "html")
    parsed = with_computed_columns(
        _assign_shards(df, shard_bytes), "html", _parse_pages, _PARSED_SCHEMA
    ).drop("html")
    shards = parsed.repartition("site", "shard").groupBy("site", "shard")

    signatures = shards.applyInArrow(
        lambda shard_pages: _compute_signatures(shard_pages, rules), _SIGNATURES_SCHEMA
    )
    counts = shards.cogroup(
        _exchange_between_shards(signatures, _filter_shared_signatures)
    ).applyInArrow(
        lambda shard_pages, shared_signatures: _count_shared_ngrams(
            shard_pages, shared_signatures, rules
        ),
        _COUNTS_SCHEMA,
    )
    output_schema = df.select("id", "url", F.col("html").alias("text")).schema
    texts = shards.cogroup(
        _exchange_between_shards(counts, _count_pages_in_other_shards)
    ).applyInArrow(
        lambda shard_pages, remote_counts: _Shard(shard_pages, rules).extract(
            _decompress_rows(remote_counts)
        ),
        output_schema,
    )
    return texts.toDF(id_col, url_col, "text")


def _assign_shards(df: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``site``, ``shard``, ``shards`` and ``host_pages`` (null for single-shard hosts)."""
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    page_bytes = F.coalesce(F.octet_length("html"), F.lit(0)) + _PAGE_OVERHEAD_BYTES
    df = df.withColumn("host", host)
    host_stats = df.groupBy("host").agg(
        F.ceil(F.sum(page_bytes) / shard_bytes).alias("shards"),
        F.count("*").alias("host_pages"),
    )
    large_hosts = materialize(host_stats.where(F.col("shards") > 1), "large-hosts")
    page_hash = F.xxhash64("id", "url", "html")
    num_shards = F.coalesce("shards", F.lit(1))
    site = F.when(F.col("host").isNotNull(), F.xxhash64("host")).otherwise(page_hash)
    return df.join(large_hosts, "host", "left").select(
        "id",
        "url",
        "html",
        site.alias("site"),
        F.pmod(page_hash, num_shards).alias("shard"),
        num_shards.alias("shards"),
        "host_pages",
    )


def _compute_signatures(pages: pa.Table, rules: TemplateRules) -> pa.Table:
    """Compute a shard's n-gram signatures. Single-shard hosts need no exchange and emit none."""
    return _Shard(pages.filter(pc.greater(pages["shards"], 1)), rules).marks()


def _count_shared_ngrams(
    pages: pa.Table, shared_signatures: pa.Table, rules: TemplateRules
) -> pa.Table:
    return _Shard(pages if len(shared_signatures) else pages[:0], rules).count(
        _decompress_rows(shared_signatures)
    )


def _exchange_between_shards(
    messages: DataFrame, reduce_fn: Callable[[pa.Table], pa.Table]
) -> GroupedData:
    """Apply ``reduce_fn`` to each bucket's messages and regroup the results by source shard."""
    buckets = messages.groupBy("site", "bucket")
    reduced = buckets.applyInArrow(
        lambda bucket: _compress_rows(reduce_fn(_decompress_rows(bucket))),
        messages.schema,
    )
    return reduced.groupBy("site", "shard")


def _filter_shared_signatures(marks: pa.Table) -> pa.Table:
    _, inverse, shard_counts = np.unique(
        marks["mark"].to_numpy(), return_inverse=True, return_counts=True
    )
    return marks.filter(shard_counts[inverse] > 1)


def _count_pages_in_other_shards(counts: pa.Table) -> pa.Table:
    """Return the page count in all other shards for each shard's n-grams, omitting zeros."""
    _, inverse = np.unique(counts["gram"].to_numpy(), return_inverse=True)
    local_counts = counts["pages"].to_numpy()
    remote_counts = (
        np.bincount(inverse, local_counts).astype(np.int64)[inverse] - local_counts
    )
    return (
        counts.drop_columns("pages")
        .append_column("pages", pa.array(remote_counts))
        .filter(remote_counts > 0)
    )


def _compress_rows(rows: pa.Table) -> pa.Table:
    """Compress consecutive rows with the same bucket and shard into one to reduce shuffle size."""
    key_changes = (
        np.diff(rows[name].to_numpy(), prepend=-1) != 0 for name in ("bucket", "shard")
    )
    starts = np.flatnonzero(np.logical_or(*key_changes))
    compressed = rows.select(_ROUTING_KEYS).take(starts)
    for name in rows.drop_columns(_ROUTING_KEYS).column_names:
        segments = np.split(rows[name].to_numpy(), starts)[1:]
        compressed = compressed.append_column(
            name, pa.array(map(_compress_integers, segments), pa.binary())
        )
    return compressed


def _decompress_rows(compressed: pa.Table) -> pa.Table:
    value_cols = compressed.drop_columns(_ROUTING_KEYS).column_names
    segments = {
        name: list(map(_decompress_integers, compressed[name].to_pylist()))
        for name in value_cols
    }
    lengths = np.fromiter(map(len, segments[value_cols[0]]), np.int64)
    rows = compressed.select(_ROUTING_KEYS).take(segment_ids(lengths))
    for name in value_cols:
        numbers = np.concatenate([np.empty(0, np.int64), *segments[name]])
        rows = rows.append_column(name, pa.array(numbers))
    return rows


def _compress_integers(numbers: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress integers. Small deltas yield long runs of zeros."""
    deltas = np.diff(numbers, prepend=0).astype("<i8")
    return zlib.compress(
        deltas.view(np.uint8).reshape(-1, 8).T.tobytes(), zlib.Z_BEST_SPEED
    )


def _decompress_integers(deflated: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zlib.decompress(deflated), np.uint8).reshape(8, -1)
    return np.cumsum(np.frombuffer(byte_planes.T.tobytes(), "<i8"))


def _compress_json(values: list) -> bytes:
    return zlib.compress(
        json.dumps(values, ensure_ascii=False, separators=(",", ":")).encode()
    )


def _decompress_json(deflated: bytes) -> list:
    return json.loads(zlib.decompress(deflated).decode())


def _parse_pages(pages: pa.Array) -> dict:
    """Parse pages into separate block text and layout columns. Only the last pass needs layout."""
    texts, layouts = [], []
    for blocks, boxes in map(parse_page, pages.to_pylist()):
        texts.append(_compress_json([block.text for block in blocks]))
        layouts.append(_compress_json([[block[1:] for block in blocks], boxes]))
    return {
        "texts": pa.array(texts, pa.binary()),
        "layout": pa.array(layouts, pa.binary()),
    }


class _Shard:
    """A subset of one host's pages as a single token stream. A *gram* is a token n-gram hash."""

    def __init__(self, pages: pa.Table, rules: TemplateRules) -> None:
        self._pages, self._rules = pages, rules
        self._host_pages = max(
            [1, len(pages), *pages["host_pages"][:1].drop_null().to_pylist()]
        )
        self._shards = max([1, *pages["shards"][:1].to_pylist()])
        self._texts = list(map(_decompress_json, pages["texts"].to_pylist()))
        blocks = pa.array(self._texts, pa.list_(pa.string()))
        words, self._vocabulary = split_words(blocks.flatten())
        self._tokens = np.insert(
            words.values + 1, segment_offsets(words.lengths)[1:], 0
        )
        self._block_tokens = words.lengths + 1
        self._page_blocks = blocks.value_lengths().to_numpy()
        self._page_of = segment_ids(segment_sums(self._block_tokens, self._page_blocks))
        last_token_page = np.append(self._page_of, np.full(rules.min_tokens, -1))[
            rules.min_tokens - 1 : -1
        ]
        self._starts_gram = self._page_of == last_token_page

    def marks(self) -> pa.Table:
        """Return the shard's distinct n-gram signatures, keyed by bucket."""
        keys = _sorted_unique(self._keys(self._grams()[self._starts_gram]))
        return self._report(keys >> 32, mark=keys & _SIGNATURE_MASK)

    def count(self, shared_signatures: pa.Table) -> pa.Table:
        """Count the pages in this shard that contain each n-gram with a shared signature."""
        shared_keys = (
            shared_signatures["bucket"].to_numpy() << 32
            | shared_signatures["mark"].to_numpy()
        )
        ngrams = self._grams()
        is_shared = pc.is_in(self._keys(ngrams), pa.array(shared_keys)).to_numpy(
            zero_copy_only=False
        )
        starts = np.flatnonzero(is_shared & self._starts_gram)
        ngrams, inverse = np.unique(ngrams[starts], return_inverse=True)
        page_counts = self._distinct_pages(inverse, starts, len(ngrams))
        buckets = self._keys(ngrams) >> 32
        sort_order = np.argsort(buckets, kind="stable")
        return self._report(
            buckets[sort_order], gram=ngrams[sort_order], pages=page_counts[sort_order]
        )

    def extract(self, remote_counts: pa.Table) -> pa.Table:
        """Extract each page's main text, given the n-gram page counts from other shards."""
        page_counts = self._own_pages()
        if len(remote_counts):
            sorted_counts = remote_counts.sort_by("gram")
            ngrams = sorted_counts["gram"].to_numpy()
            counts = sorted_counts["pages"].to_numpy()
            page_counts += lookup_sorted(ngrams, counts, self._grams(), 0)
        repetitions = self._repetitions(page_counts * self._starts_gram)
        texts = []
        layouts = map(_decompress_json, self._pages["layout"].to_pylist())
        for block_texts, (block_fields, box_fields) in zip(self._texts, layouts):
            blocks = [
                Block(text, *fields) for text, fields in zip(block_texts, block_fields)
            ]
            boxes = [Box(*fields) for fields in box_fields]
            content_blocks = select_content_blocks(
                blocks, boxes, list(islice(repetitions, len(blocks)))
            )
            texts.append("\n\n".join(content_blocks))
        return self._pages.select(["id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    def _own_pages(self) -> np.ndarray:
        """Count local pages containing the n-gram at each token, using suffix array intervals."""
        suffix_array = build_suffix_array(self._tokens)
        interval_ids = (
            np.cumsum(
                build_lcp_array(self._tokens, suffix_array) < self._rules.min_tokens
            )
            - 1
        )
        is_repeated = (np.bincount(interval_ids) > 1)[interval_ids] & self._starts_gram[
            suffix_array
        ]
        page_counts = np.empty(len(suffix_array), np.int64)
        page_counts[suffix_array] = self._distinct_pages(
            interval_ids[is_repeated], suffix_array[is_repeated], len(suffix_array)
        )[interval_ids]
        return np.maximum(page_counts, 1)

    def _grams(self) -> np.ndarray:
        words = self._vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.array([0, *map(xxh64_intdigest, words)], np.uint64)
        padded = np.pad(self._tokens, (0, self._rules.min_tokens - 1))
        return window_hashes(hashes[padded], self._rules.min_tokens).view(np.int64)

    def _keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Pack each n-gram's bucket into the upper 32 bits and its signature into the lower."""
        return (ngrams >> 32) % self._shards << 32 | ngrams & _SIGNATURE_MASK

    def _distinct_pages(
        self, group_ids: np.ndarray, starts: np.ndarray, num_groups: int
    ) -> np.ndarray:
        """Count the distinct pages in each group of n-gram start positions."""
        pairs = _sorted_unique(group_ids << 32 | self._page_of[starts])
        return np.bincount(pairs >> 32, minlength=num_groups)

    def _repetitions(self, pages: np.ndarray) -> Iterator[BlockRepetition]:
        """Compute per-block repetition stats from the page count of the n-gram at each token."""
        max_page_counts = np.maximum(pages, 1)
        for shift in range(1, self._rules.min_tokens):
            np.maximum(
                max_page_counts[shift:], pages[:-shift], out=max_page_counts[shift:]
            )

        def block_mean(token_values: np.ndarray) -> np.ndarray:
            return (
                np.bincount(segment_ids(self._block_tokens), token_values)
                / self._block_tokens
            )

        is_common = block_mean(max_page_counts >= self._rules.common_pages) > 0.5
        is_template = (
            block_mean(max_page_counts >= self._rules.template_from(self._host_pages))
            > 0.5
        )
        return map(
            BlockRepetition,
            is_common.tolist(),
            is_template.tolist(),
            block_mean(max_page_counts**-0.5).tolist(),
        )

    def _report(self, buckets: np.ndarray, **value_cols: np.ndarray) -> pa.Table:
        shard_keys = self._pages.select(["site", "shard"]).take(
            np.zeros(len(buckets), np.int64)
        )
        routing_cols = {
            "site": shard_keys["site"],
            "bucket": buckets,
            "shard": shard_keys["shard"],
        }
        return _compress_rows(pa.table({**routing_cols, **value_cols}))


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``keys``, which must be non-negative."""
    keys = np.sort(keys)
    return keys[np.diff(keys, prepend=-1) != 0]
