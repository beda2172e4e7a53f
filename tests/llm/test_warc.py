"""Test WARC archives for lossless round trips, deterministic output and fault-tolerant commits."""

import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from adtally.llm.warc import MANIFEST, ArchiveLayout, read_warc, write_warc
from adtally.llm.warc_records import ArchiveError
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, records
from tests.support import to_sorted_rows

SMALL_LAYOUT = ArchiveLayout(shard_bytes=60_000, file_bytes=10_000)
BODIES = [
    *EDGE_CASE_TEXTS,
    *["é" * 50, "x" * 99] * 2,
    "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    *(random_text(0 if i % 3 == 0 else i, 60) for i in range(240)),
]


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def site(spark):
    return pages(
        spark,
        [
            (7 * i - 50, f"https://example.org/{i}", body)
            for i, body in enumerate(BODIES)
        ],
    )


def read_archive_bytes(archive_dir):
    return {path.name: path.read_bytes() for path in archive_dir.glob("*.warc.gz")}


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    write_warc(site(spark), str(archive_dir), SMALL_LAYOUT)
    return archive_dir


def test_payloads_round_trip_and_revisits_reference_first_occurrence(spark, archive):
    rows = records(read_warc(spark, str(archive)))
    assert len({row["record_id"] for row in rows}) == len(BODIES)
    for index, (row, body) in enumerate(zip(rows, BODIES)):
        payload = (body or "").encode()
        first_index = BODIES.index(body)
        is_revisit = first_index < index and len(payload) >= 100
        expected = (
            ("revisit", 7 * first_index - 50, None)
            if is_revisit
            else ("response", None, payload)
        )
        assert (row["record_type"], row["refers_to"], row["payload"]) == expected
        assert (row["url"], row["payload_bytes"]) == (
            f"https://example.org/{index}",
            len(payload),
        )
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()


def test_files_have_ascending_page_ranges_and_roll_over_by_compressed_size(
    spark, archive
):
    manifest = records(spark.read.parquet(str(archive / MANIFEST)))
    files = read_archive_bytes(archive)
    assert [entry["file"] for entry in manifest] == sorted(files)
    assert len({entry["file"].split("-")[1] for entry in manifest}) > 2
    assert not list(archive.glob("*.open"))
    for entry, next_entry in zip(manifest, manifest[1:]):
        assert (
            entry["first_page_id"]
            <= entry["last_page_id"]
            < next_entry["first_page_id"]
        )
        assert entry["bytes"] == len(files[entry["file"]]) < 11_000
        assert entry["bytes"] >= 10_000 or next_entry["file"].endswith("-00000.warc.gz")


def test_each_gzip_member_is_one_record_and_revisits_reference_existing_records(
    archive,
):
    record_ids, referenced_ids = set(), set()
    for remaining in read_archive_bytes(archive).values():
        while remaining:
            decompressor = zlib.decompressobj(31)
            header_bytes, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *lines = header_bytes.decode().split("\r\n")
            headers = dict(line.split(": ", 1) for line in lines)
            remaining = decompressor.unused_data
            assert (
                version == "WARC/1.1"
                and int(headers["Content-Length"]) == len(block) - 4
            )
            record_ids.add(headers["WARC-Record-ID"])
            referenced_ids.add(headers.get("WARC-Refers-To"))
    assert len(referenced_ids) == 3 and referenced_ids - record_ids == {None}


def test_rerun_after_partial_write_is_byte_identical(spark, archive, tmp_path):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"left by a run that failed")
    (tmp_path / "pages-00001-00000.warc.gz.1.open").write_bytes(b"left by a lost task")
    with pytest.raises(ArchiveError, match="no finished archive"):
        read_warc(spark, str(tmp_path))
    write_warc(site(spark).repartition(5).orderBy("html"), str(tmp_path), SMALL_LAYOUT)
    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive)
    with pytest.raises(ArchiveError, match="already"):
        write_warc(site(spark), str(tmp_path))


def test_failed_task_leaves_no_temp_files_or_committed_archive(spark, tmp_path):
    (tmp_path / "pages-00000-00000.warc.gz" / "in the way").mkdir(parents=True)
    with pytest.raises(PythonException, match="IsADirectoryError"):
        write_warc(pages(spark, [(1, "u", "body")]), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz.*"))
    with pytest.raises(ArchiveError, match="no finished archive"):
        read_warc(spark, str(tmp_path))


@pytest.mark.parametrize(
    "damage", [lambda data: data.replace(b"body", b"Body"), lambda data: b""]
)
def test_read_fails_on_corrupt_file(spark, tmp_path, damage):
    write_warc(pages(spark, [(1, "u", "body")]), str(tmp_path))
    (path,) = tmp_path.glob("*.warc.gz")
    # The file is corrupted on purpose.
    path.write_bytes(gzip.compress(damage(gzip.decompress(path.read_bytes()))))
    with pytest.raises(PythonException, match="ArchiveError"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_edge_case_ids_urls_duplicates_and_column_name_collisions(
    spark, tmp_path
):
    long_text = random_text(1, 400_000)
    rows = [
        (None, None, long_text),
        (0, "a b\r\nX: é", long_text),
        (0, "", long_text),
        (3, "u", long_text),
        (3, "u", long_text),
    ]
    pages_df = pages(spark, rows).withColumns(
        dict.fromkeys(["id", "shard", "payload"], F.lit(1))
    )
    write_warc(pages_df, str(tmp_path), SMALL_LAYOUT)
    records_df = read_warc(spark, str(tmp_path))
    assert records_df.select("record_id").distinct().count() == 5
    assert to_sorted_rows(
        records_df.select("page_id", "url", "refers_to", "payload_bytes")
    ) == [
        (None, None, 0, len(long_text)),
        (0, None, None, len(long_text)),
        (0, "a%20b%0D%0AX:%20%C3%A9", None, len(long_text)),
        (3, "u", 0, len(long_text)),
        (3, "u", 0, len(long_text)),
    ]


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert to_sorted_rows(write_warc(pages(spark, []), str(tmp_path / "new"))) == []
    assert to_sorted_rows(read_warc(spark, str(tmp_path / "new"))) == []
