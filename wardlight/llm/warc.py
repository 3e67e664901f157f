"""Read and write web pages as `.warc.gz` archives. Each task streams its own files.

Directories are URIs on any file system accessible to both Spark and Arrow, such as HDFS, S3 or a shared mount.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    sha2,
    struct,
)

from wardlight.llm.batches import (
    CHUNK_BYTES,
    arrow_schema,
    to_record_batch,
    iter_chunk_ranges,
)
from wardlight.llm.warc_format import Record, build_compressed_record, read_records
from wardlight.operators.skew import lookup_join
from wardlight.sources.files import glob_paths, write_text
from wardlight.workspace import checkpoint_as_table

RECORDS_SCHEMA = """
    archive string, offset bigint, length bigint, record_type string, record_id string, refers_to string, url string,
    date string, payload binary, payload_bytes bigint, payload_digest string, error string"""

_PAGE_URN_PREFIX = "urn:wardlight:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the smallest id is a response and the others are revisits of it. Duplicate rows
    produce duplicate records, a row with a null id is always a response, and a null URL becomes `about:blank`.

    Files are renamed to their final path only when complete, so task retries don't duplicate records.
    Returns a manifest with each `archive` and its `records` count.
    """
    spark = pages.sparkSession
    output_dir = output_dir.rstrip("/")
    if glob_paths(spark, f"{output_dir}/*"):
        raise FileExistsError(f"{output_dir} isn't empty.")
    write_text(spark, f"{output_dir}/_STARTED", "")
    output_uri = glob_paths(spark, output_dir)[0]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[start:end]
            for batch in batches
            for start, end in iter_chunk_ranges(pc.binary_length(batch["payload"]))
        )
        members = (
            _build_page_record(page, captured_at)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        archives = _write_members(members, output_uri, archive_bytes)
        yield from (
            pa.record_batch({"archive": [path], "records": [count]})
            for path, count in archives
        )

    pages_with_originals = _with_original_page(pages, min_revisit_bytes)
    manifest = checkpoint_as_table(
        pages_with_originals.mapInArrow(
            write_partition, "archive string, records bigint"
        )
    )
    write_text(spark, f"{output_dir}/_SUCCESS", "")
    return manifest


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all `.warc.gz` files in a directory as `RECORDS_SCHEMA` rows, verifying framing and digests.

    `offset` and `length` locate a record's gzip member. A revisit has an empty `payload`, but the size and digest
    of the original. Corrupt data doesn't fail the job: it produces a row with an `error`, and reading continues.
    """
    schema = arrow_schema(RECORDS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            fs, path = _resolve_filesystem(archive)
            with fs.open_input_file(path) as stream:
                for record in read_records(stream):
                    rows.append(_record_to_row(archive, record))
                    buffered_bytes += len(record.payload) + 1000
                    if buffered_bytes >= CHUNK_BYTES:
                        yield to_record_batch(rows, schema)
                        rows, buffered_bytes = [], 0
        yield to_record_batch(rows, schema)

    # With the content column pruned, binaryFile only lists the files and packs them into partitions by size.
    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
        .select("path")
    )
    return paths_df.mapInArrow(read_partition, RECORDS_SCHEMA)


def extract_page_id(record_id_col: str) -> Column:
    """Extract the page id from record ids generated by `write_archives`. Other ids map to null."""
    return regexp_extract(
        record_id_col, f"^<{_PAGE_URN_PREFIX}(-?[0-9]+)>$", 1
    ).try_cast("bigint")


def _with_original_page(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return pages with `payload`, `digest` and, for duplicate payloads, the lowest-id page as `original`."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    originals = checkpoint_as_table(
        hashed_pages.where(
            (length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(
            F.min(struct("page_id", "url")).alias("original"),
            F.max("page_id").alias("last_id"),
        )
        .where("original.page_id < last_id")
        .drop("last_id")
    )
    return lookup_join(hashed_pages, originals, ["digest"], ["page_id"])


def _build_page_record(page: dict, captured_at: str) -> bytes:
    page_id = page["page_id"]
    original = page["original"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page_id is None
            else f"<{_PAGE_URN_PREFIX}{page_id}>"
        ),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _sanitize_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if original is None or page_id in (None, original["page_id"]):
        return build_compressed_record(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_PAGE_URN_PREFIX}{original['page_id']}>",
        "WARC-Refers-To-Target-URI": _sanitize_target_uri(original["url"]),
        "WARC-Refers-To-Date": captured_at,
    }
    return build_compressed_record(headers | revisit_headers, http_head.encode())


def _sanitize_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so the URL can't break its header line."""
    return re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _write_members(
    members: Iterable[bytes], output_dir: str, archive_bytes: int
) -> Iterator[tuple[str, int]]:
    """Write gzip members, rolling over at `archive_bytes`, and yield each archive's URI and record count."""
    fs, root = _resolve_filesystem(output_dir)
    task, members = TaskContext.get(), iter(members)
    for file_idx, first_member in enumerate(members):
        name = f"pages-{task.partitionId():06d}-{file_idx:04d}.warc.gz"
        temp_path = f"{root}/.{name}.{task.taskAttemptId()}.open"
        n_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                n_records += 1
                if stream.tell() >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield f"{output_dir}/{name}", n_records


def _record_to_row(archive: str, record: Record) -> dict:
    headers = record.headers
    content_length = record.http_headers.get("content-length", "")
    size = len(record.payload)
    if headers.get("warc-type") == "revisit":
        size = (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        )
    return {
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "payload": record.payload,
        "payload_bytes": size,
        "payload_digest": headers.get("warc-payload-digest"),
        "error": record.error,
    }


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Hadoop paths are unescaped, so percent-encode them first."""
    return FileSystem.from_uri(quote(location, safe="/:@"))
