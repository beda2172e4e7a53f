"""Write pages to deterministic, sharded WARC files and read them back.

Pages are range-partitioned and sorted by id into shards, and each task streams its shards into
files that roll over by compressed size. A file is renamed to its final path only when complete. The
archive is committed by renaming its manifest, which lists every file with its size and digest, into
place. Task retries write the same bytes to the same paths, and readers ignore unlisted files.

Executors access the folder through ``pyarrow.fs``, so its URI scheme must be supported by both
Spark and PyArrow.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.llm.warc_records import (
    ArchiveError,
    compress,
    build_warcinfo_record,
    build_page_record,
    read_pages,
)
from adtally.llm.workers import ship_library
from adtally.runtime.files import exists, join_path, resolve_hadoop_path
from adtally.runtime.scratch import materialize, temporary_folder

MANIFEST = "manifest.parquet"

_MANIFEST_SCHEMA = """file string, records long, bytes long, sha256 string,
    first_page_id long, last_page_id long"""
_RECORD_SCHEMA = """page_id long, url string, record_id string, record_type string, refers_to long,
    payload_bytes long, payload_digest string, payload binary, file string"""
_HEADER_BYTES = 600
_SAMPLES_PER_SHARD = 16
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding and metadata settings. The same pages and layout produce byte-identical output.

    A shard holds about ``shard_bytes`` of uncompressed records, or more if needed to stay within
    ``max_shards``. A file rolls over after the record that brings it to ``file_bytes``.
    """

    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC)
    revisit_min_bytes: int = 100
    shard_bytes: int = 32 << 20
    max_shards: int = 50_000
    file_bytes: int = 1_000_000_000
    compression_level: int = 5
    prefix: str = "pages"


def write_warc(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one record per page and return the manifest. Fail if ``folder`` already has an archive.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the lowest
    integer id becomes a response record and the others become revisit records. Payloads are
    shuffled only once, for the sort.

    Null HTML becomes an empty payload. A null or empty URL is read back as null, and characters not
    allowed in a URI are percent-encoded. Duplicate rows each get a record, all of the same type.
    Null ids sort first and are never referenced by a revisit. Other columns are ignored. Empty
    input produces no WARC files.
    """
    spark = pages.sparkSession
    if exists(spark, join_path(folder, MANIFEST)):
        raise ArchiveError(f"'{folder}' holds an archive already")
    ship_library(spark)
    payload = F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    records = pages.select(
        F.col(id_col).cast("long"), url_col, payload, F.sha2(payload, 256)
    )
    records = records.toDF("id", "url", "payload", "digest")
    file_system, manifest_path = resolve_hadoop_path(spark, join_path(folder, MANIFEST))
    temp_path = join_path(folder, f"{MANIFEST}.{uuid.uuid4().hex}.open")
    write = partial(
        _write_shards,
        uri=_resolve_uri(spark, folder),
        layout=layout,
        schema=_ddl_to_arrow_schema(_MANIFEST_SCHEMA),
    )

    with temporary_folder(spark, "archive") as scratch_dir:
        index = records.withColumn("bytes", F.length("payload")).drop("payload")
        index = materialize(index, "index", scratch_dir)
        revisits = _find_revisits(index, layout.revisit_min_bytes, scratch_dir)
        sorted_records = _sort_by_shard(
            records, revisits, _compute_shard_boundaries(index, layout)
        )
        sorted_records.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(temp_path)
    if not file_system.rename(resolve_hadoop_path(spark, temp_path)[1], manifest_path):
        raise ArchiveError(f"could not put the manifest of '{folder}' in place")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in a committed archive: name, counts, digest and page id range."""
    if not exists(spark, join_path(folder, MANIFEST)):
        raise ArchiveError(f"'{folder}' holds no finished archive")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(join_path(folder, MANIFEST))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per page. Revisits have a null ``payload`` but keep its size and digest.

    Each task streams one file. A digest mismatch in any record or file fails the read.
    """
    ship_library(spark)
    files = read_manifest(spark, folder)
    read = partial(
        _read_files,
        uri=_resolve_uri(spark, folder),
        schema=_ddl_to_arrow_schema(_RECORD_SCHEMA),
    )
    return files.repartitionByRange(max(files.count(), 1), "file").mapInArrow(
        read, _RECORD_SCHEMA
    )


def _find_revisits(index: DataFrame, min_bytes: int, scratch_dir: str) -> DataFrame:
    """Return the ``id`` and ``digest`` of each revisit, with the id and URL of its ``original``."""
    first_page = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "url")))
    originals = (
        index.where(F.col("bytes") >= min_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("pages"))
        .where((F.col("pages") > 1) & F.col("original").isNotNull())
    )
    # Joining materialized tables lets Spark split partitions skewed by a heavily duplicated payload.
    return (
        index.join(materialize(originals, "originals", scratch_dir), "digest")
        .where(~F.col("id").eqNullSafe(F.col("original.id")))
        .select("id", "digest", "original")
    )


def _compute_shard_boundaries(index: DataFrame, layout: ArchiveLayout) -> np.ndarray:
    """Return the lowest id of each shard except the first.

    Spark's built-in range partitioning samples randomly. Here pages are sampled by a hash of their
    id, with probability proportional to size, so the boundaries are deterministic. About
    ``_SAMPLES_PER_SHARD`` samples per shard are collected to the driver.
    """
    record_bytes = F.col("bytes").cast("long") + _HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    shard_bytes = max(layout.shard_bytes, math.ceil(total_bytes / layout.max_shards))
    sample_interval = math.ceil(shard_bytes / _SAMPLES_PER_SHARD)
    sample_count = F.floor(
        (F.pmod(F.xxhash64("id"), F.lit(sample_interval)) + record_bytes)
        / sample_interval
    )
    samples = (
        index.select("id", sample_count.alias("marks"))
        .where("marks > 0")
        .dropna()
        .toArrow()
    )
    ids = np.sort(np.repeat(samples["id"].to_numpy(), samples["marks"].to_numpy()))
    num_shards = min(math.ceil(total_bytes / shard_bytes), len(ids))
    return np.unique(ids[np.arange(1, num_shards) * len(ids) // max(num_shards, 1)])


def _sort_by_shard(
    records: DataFrame, revisits: DataFrame, boundaries: np.ndarray
) -> DataFrame:
    """Sort records by ``shard`` and id, attaching the ``original`` to each revisit.

    Revisit metadata is unioned into the same sort because a join would shuffle the records twice.
    """
    broadcast_boundaries = records.sparkSession.sparkContext.broadcast(boundaries)

    @F.arrow_udf("int")
    def assign_shard(ids: pa.Array) -> pa.Array:
        filled_ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(
            np.searchsorted(broadcast_boundaries.value, filled_ids, side="right"),
            pa.int32(),
        )

    page_window = Window.partitionBy("shard", "id", "digest").orderBy("url")
    page_window = page_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        records.unionByName(revisits, allowMissingColumns=True)
        .withColumn("shard", assign_shard("id"))
        .repartitionById(len(boundaries) + 1, "shard")
        .withColumn("original", F.max("original").over(page_window))
        .where(F.col("payload").isNotNull())
        .sortWithinPartitions("shard", "id", "digest", "url")
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    layout: ArchiveLayout,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    date = f"{layout.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    sub_batches = (
        batch[start : start + 256]
        for batch in batches
        for start in range(0, len(batch), 256)
    )
    pages = chain.from_iterable(sub_batch.to_pylist() for sub_batch in sub_batches)
    for shard, shard_pages in groupby(pages, itemgetter("shard")):
        members = _iter_gzip_members(shard_pages, date, layout.compression_level)
        # Each file consumes at least one gzip member, then more until it reaches the size limit.
        for file_index, first_member in zip(count(), members):
            file_name = f"{layout.prefix}-{shard:05d}-{file_index:05d}.warc.gz"
            with _open_atomic_output(
                file_system, join_path(folder, file_name)
            ) as stream:
                warcinfo = compress(
                    build_warcinfo_record(file_name, date), layout.compression_level
                )
                entry = _write_members(
                    stream, warcinfo, chain([first_member], members), layout.file_bytes
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **entry}], schema)


@contextmanager
def _open_atomic_output(file_system: FileSystem, path: str) -> Iterator[BinaryIO]:
    """Write to a per-attempt temporary file, renaming it on success and deleting it on failure."""
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    try:
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def _iter_gzip_members(
    pages: Iterable[dict], date: str, level: int
) -> Iterator[tuple[int | None, bytes]]:
    for _, duplicates in groupby(pages, itemgetter("id", "digest")):
        for occurrence, page in enumerate(duplicates):
            yield page["id"], compress(build_page_record(page, date, occurrence), level)


def _write_members(
    stream: BinaryIO,
    warcinfo: bytes,
    members: Iterator[tuple[int | None, bytes]],
    target_bytes: int,
) -> dict:
    """Write gzip members until the file reaches ``target_bytes`` and return its manifest entry."""
    stream.write(warcinfo)
    digest = hashlib.sha256(warcinfo)
    entry = {"bytes": len(warcinfo)}
    for record_count, (page_id, member) in enumerate(members, 1):
        stream.write(member)
        digest.update(member)
        entry.setdefault("first_page_id", page_id)
        entry.update(
            records=record_count,
            bytes=entry["bytes"] + len(member),
            last_page_id=page_id,
        )
        if entry["bytes"] >= target_bytes:
            break
    return {**entry, "sha256": digest.hexdigest()}


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        buffered_rows, buffered_bytes = [], 0
        path = join_path(folder, entry["file"])
        with file_system.open_input_stream(path, compression=None) as stream:
            reader = _DigestingReader(stream)
            for page in read_pages(gzip.GzipFile(fileobj=reader, mode="rb")):
                buffered_rows.append({**page, "file": entry["file"]})
                buffered_bytes += len(page["payload"] or b"") + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                    buffered_rows, buffered_bytes = [], 0
        if reader.digest.hexdigest() != entry["sha256"]:
            raise ArchiveError(
                f"'{entry['file']}' is not the file that the manifest lists"
            )
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)


class _DigestingReader:
    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        content = self._stream.read(size)
        self.digest.update(content)
        return content


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI as resolved by Spark, using PyArrow's scheme name."""
    file_system, path = resolve_hadoop_path(spark, folder)
    scheme, _, rest = (
        file_system.makeQualified(path).toUri().toASCIIString().partition(":")
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
