"""Tests for reading and writing WARC archives. Pages are synthetic, and some archives are deliberately corrupted."""

import base64
import gzip
import hashlib
import io
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows
from wardlight.llm.queries import archive_report
from wardlight.llm.queries_sql import ARCHIVED_PAGES
from wardlight.llm.warc import read_archives, write_archives
from wardlight.llm.warc_format import build_compressed_record, read_records

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x1f\x8b\x00"
LONG_PAGE = random.Random(0).randbytes(2**20).hex()
HTML = [
    None,
    "",
    "é" * 50,
    "é" * 50,
    "é" * 50,
    "x" * 99,
    "x" * 99,
    RECORD_LIKE_PAYLOAD,
    LONG_PAGE,
]
URLS = [None, "http://a.example/\r\nWARC-Type: revisit", *["http://b.example/ü"] * 7]
PAGES = pa.table({"page_id": range(4, -5, -1), "url": URLS, "html": HTML})


def read_error_types(archive: bytes) -> list[str | None]:
    return [
        record.error and record.error.partition(":")[0]
        for record in read_records(io.BytesIO(archive))
    ]


def test_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    manifest = write_archives(
        spark.createDataFrame(PAGES).coalesce(1), str(archive_dir), archive_bytes=1000
    ).collect()
    assert len(manifest) > 1 and sum(row.records for row in manifest) == len(HTML)
    records = {
        int(row.record_id[:-1].rpartition(":")[2]): row
        for row in read_archives(spark, str(archive_dir)).collect()
    }
    for page in PAGES.to_pylist():
        record = records[page["page_id"]]
        payload = (page["html"] or "").encode()
        assert (record.error, record.payload_bytes) == (None, len(payload))
        assert record.payload == (b"" if page["page_id"] in (1, 2) else payload)
        gzip_member = (archive_dir / record.archive.rpartition("/")[2]).read_bytes()[
            record.offset :
        ][: record.length]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {record.record_type}".encode()
        )
    assert records[3].url == "http://a.example/%0D%0AWARC-Type:%20revisit"
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(PAGES), str(archive_dir))


def test_reports_corrupt_records_and_continues_reading():
    valid_record = build_compressed_record(
        {"WARC-Type": "resource"}, random.Random(1).randbytes(50_000)
    )
    raw_record = gzip.decompress(
        build_compressed_record({"WARC-Type": "resource"}, b"hello")
    )
    assert read_error_types(
        valid_record
        + valid_record[:30_000]
        + b"?"
        + valid_record[30_001:]
        + valid_record
    ) == [None, "damaged gzip member", None]
    assert read_error_types(valid_record + valid_record[:-5]) == [
        None,
        "damaged gzip member",
    ]
    assert read_error_types(
        gzip.compress(raw_record.replace(b"hello", b"jello")) + valid_record
    ) == ["wrong block digest", None]
    assert read_error_types(
        gzip.compress(raw_record.replace(b"Length: 5", b"Length: 4")) + valid_record
    ) == ["wrong content length", None]
    assert read_error_types(
        build_compressed_record({"WARC-Payload-Digest": "sha256:00"}, b"")
    ) == ["wrong payload digest"]
    assert read_error_types(gzip.compress(b"other")) == ["no WARC header"]
    assert read_error_types(b"") == []


def test_reads_base32_digests_and_multiple_records_per_gzip_member():
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    raw_record = gzip.decompress(
        build_compressed_record({"WARC-Payload-Digest": digest}, b"hello")
    )
    assert read_error_types(gzip.compress(raw_record * 2)) == [None, None]


def test_report_matches_sql_with_skewed_payloads(
    spark, medium_dir, tmp_path, as_if_large
):
    duplicate_pages = pa.table(
        {
            "page_id": range(10_000, 12_000),
            "url": ["u"] * 2000,
            "html": ["same " * 30] * 2000,
        }
    )
    sample_pages = pq.read_table(
        f"{medium_dir}/pages.parquet", filters=[("page_id", ">", 4)]
    )
    pq.write_table(
        pa.concat_tables([PAGES, duplicate_pages, sample_pages.cast(PAGES.schema)]),
        tmp_path / "pages.parquet",
    )
    connection = duckdb.connect()
    connection.read_parquet(str(tmp_path / "pages.parquet")).create_view("pages")
    assert_same_rows(
        archive_report(spark, str(tmp_path)).collect(),
        connection.sql(ARCHIVED_PAGES).fetchall(),
    )
