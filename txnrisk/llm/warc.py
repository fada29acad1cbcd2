"""Web archives: write pages as WARC, make monolithic archives seekable, and read records through their index.

A `.warc.gz` compressed as a single stream is not splittable, so one task must read it from the start.
`normalise_archives` decompresses such a file once, rewrites each record as a separate gzip member and stores the member
offsets in a sidecar index, giving every task random access to the records. Tasks open the files directly, so archives
must be on storage accessible to both Spark and Arrow: a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.documents import sanitise_text
from txnrisk.llm.warc_records import (
    WarcRecord,
    open_atomic_writer,
    open_file,
    parse_records,
)
from txnrisk.operators.joins import HotKeys, get_latest_per_key
from txnrisk.runtime import ddl_to_arrow_schema, materialize, write_and_read
from txnrisk.sources import files

ARCHIVE_BYTES = 512 * 2**20
MIN_REVISIT_BYTES = 1000
MAX_BROADCAST_BYTES = 16 * 2**20
INDEX_SUFFIX = ".index.jsonl"

_BATCH_BYTES = 4 * 2**20
_ROWS_PER_SLICE = 256
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

# Index columns mapped to their WARC header fields. Page-ID is an extension field.
_INDEXED_FIELDS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
    "page_id": "page-id",
}
_FIELD_SCHEMA = ", ".join(f"{name} string" for name in _INDEXED_FIELDS)
_INDEX_SCHEMA = f"archive string, offset bigint, length bigint, {_FIELD_SCHEMA}"
_REPORT_SCHEMA = "source string, archive string, records bigint, error string"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    date: datetime | None = None,
    level: int = 6,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row to a new folder and return a manifest of archive paths.

    Each archive holds about `archive_bytes` of records in a single gzip stream, which compresses best. Identical
    payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records. Null ids sort first, and rows tied for the largest id are all responses.
    A null html becomes an empty payload, a null url becomes `about:blank`, other columns are ignored, and empty input
    produces no archives.

    Task retries can leave orphan files, so rely on the manifest's `path` column. The manifest is also saved in the
    folder under `_archives`. Each page is a single record regardless of size and must fit in task memory.
    """
    folder = _prepare_output_folder(pages.sparkSession, folder)
    pages = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        sanitise_text("html"),
    )
    pages = pages.withColumn("html", F.col("html").cast("binary")).withColumn(
        "digest", F.unhex(F.sha1("html"))
    )
    write_partition = partial(
        _write_archives,
        folder=folder,
        date=f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        level=level,
        archive_bytes=archive_bytes,
    )
    manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "path string, records bigint"
    )
    return write_and_read(manifest, f"{folder}/_archives/list")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` of every file in a folder or matching a glob, as input for `normalise_archives`."""
    return (
        spark.read.format("binaryFile")
        .load(files.require_path(spark, path, "archives"))
        .select("path")
    )


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the archives listed in `path` to a new folder, with one gzip member per record and sidecar indexes.

    Sources may be single-member gzip, multi-member gzip or uncompressed. Record bytes are preserved, and a task holds
    one record in memory at a time. Returns a (source, archive, records, error) report, also saved in the folder under
    `_report`. For a corrupt source, the records before the corruption are kept and `error` describes the problem. Null
    and duplicate paths are skipped.
    """
    folder = _prepare_output_folder(archives.sparkSession, folder)
    sources = archives.select("path").dropna().distinct()
    normalise_partition = partial(
        _normalise_files,
        folder=folder,
        level=level,
        report=ddl_to_arrow_schema(_REPORT_SCHEMA),
    )
    partitioned_sources = sources.repartitionByRange(max(sources.count(), 1), "path")
    return write_and_read(
        partitioned_sources.mapInArrow(normalise_partition, _REPORT_SCHEMA),
        f"{folder}/_report/list",
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length` and indexed fields from the sidecars in a normalised folder."""
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(folder)
    )
    return index.withColumn(
        "archive", F.concat(F.lit(f"{files.qualify_path(spark, folder)}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed fields and `payload` from the archives for each record referenced by `read_index` rows.

    Filter the index first to read a subset. Reads are partitioned by byte range, so large files are read in parallel.
    """
    schema = f"{_FIELD_SCHEMA}, payload binary"
    num_partitions = 4 * index.sparkSession.sparkContext.defaultParallelism
    return (
        index.select("archive", "offset", "length")
        .repartition(num_partitions, "archive", F.floor(F.col("offset") / _BATCH_BYTES))
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(partial(_fetch_records, schema=ddl_to_arrow_schema(schema)), schema)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the given columns of the response a revisit refers to, or null for other records.

    `records` is scanned several times, so pass a materialized table.
    """
    responses = records.filter(F.col("record_type") == "response")
    responses = responses.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    revisits = records.filter(F.isnotnull("refers_to")).drop("original")
    resolved = HotKeys.of(revisits, ["refers_to"]).join(
        revisits,
        get_latest_per_key(responses, ["refers_to"], "refers_to"),
        "left",
        row_id="record_id",
    )
    return (
        records.filter(F.isnull("refers_to"))
        .drop("original")
        .unionByName(resolved, allowMissingColumns=True)
    )


def _prepare_output_folder(spark: SparkSession, folder: str) -> str:
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    return files.qualify_path(spark, folder)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the (page_id, url) of the `original` that a page revisits. The aggregation shuffles digests, not payloads."""
    duplicates = materialize(
        pages.groupBy("digest")
        .agg(
            F.count("*").alias("count"),
            F.max(
                F.when(
                    F.length("html") >= min_revisit_bytes, F.struct("page_id", "url")
                )
            ).alias("original"),
        )
        .filter("count > 1")
    )
    estimated_bytes = (
        duplicates.agg(
            F.sum(100 + F.zeroifnull(F.octet_length("original.url")))
        ).first()[0]
        or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        joined = pages.join(F.broadcast(duplicates), "digest", "left")
    else:
        joined = HotKeys(duplicates, ["digest"]).join(
            pages, duplicates, "left", row_id="page_id"
        )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return joined.select(
        *pages.columns, F.when(is_revisit, F.col("original")).alias("original")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _build_page_record(page: dict, date: str) -> WarcRecord:
    def build_record_id(row: dict) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr((row['page_id'], row['url'], page['digest'], date)))}>"

    def escape_header_value(value: object) -> str | None:
        return None if value is None else quote(str(value), safe=string.punctuation)

    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": escape_header_value(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(page['digest']).decode()}",
        "Page-ID": escape_header_value(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": build_record_id(original),
            "WARC-Refers-To-Target-URI": escape_header_value(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return WarcRecord.of(
        fields,
        _HTTP_HEADER_TEMPLATE % len(page["html"]) + (b"" if original else page["html"]),
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    level: int,
    archive_bytes: int,
) -> Iterator[pa.RecordBatch]:
    records = (bytes(_build_page_record(page, date)) for page in _iter_rows(batches))
    for first_record in records:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        count = 1
        with (
            open_atomic_writer(path) as file,
            gzip.GzipFile("", "wb", level, file, mtime=0) as stream,
        ):
            bytes_written = stream.write(first_record)
            while bytes_written < archive_bytes and (record := next(records, None)):
                bytes_written, count = bytes_written + stream.write(record), count + 1
        yield pa.record_batch({"path": [path], "records": [count]})


def _normalise_files(
    batches: Iterator[pa.RecordBatch], folder: str, level: int, report: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for source in _iter_rows(batches):
        yield pa.RecordBatch.from_pylist(
            [_normalise_file(source["path"], folder, level)], report
        )


def _normalise_file(source: str, folder: str, level: int) -> dict:
    """Rewrite and index one archive. The output name depends only on the source, so task retries are idempotent."""
    stem = posixpath.basename(source).removesuffix(".gz").removesuffix(".warc")
    name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
    report = {
        "source": source,
        "archive": f"{folder}/{name}",
        "records": 0,
        "error": None,
    }
    with (
        io.BufferedReader(open_file(source), 2**20) as stream,
        open_atomic_writer(f"{folder}/{name}{INDEX_SUFFIX}") as sidecar,
        open_atomic_writer(f"{folder}/{name}") as archive,
    ):
        try:
            for record in parse_records(
                gzip.GzipFile(fileobj=stream)
                if stream.peek(2)[:2] == b"\x1f\x8b"
                else stream
            ):
                member = gzip.compress(bytes(record), level, mtime=0)
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                    **_extract_indexed_fields(record.fields()),
                }
                archive.write(member)
                sidecar.write(f"{json.dumps(entry)}\n".encode())
                report["records"] += 1
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
            report["error"] = str(exc)
    return report


def _extract_indexed_fields(fields: dict[str, str]) -> dict[str, str]:
    return {
        column: fields[name]
        for column, name in _INDEXED_FIELDS.items()
        if name in fields
    }


def _fetch_records(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive, entries in groupby(_iter_rows(batches), itemgetter("archive")):
        with io.BufferedReader(open_file(archive), 2**20) as file:
            for entry in entries:
                file.seek(entry["offset"])
                (record,) = parse_records(
                    io.BytesIO(gzip.decompress(file.read(entry["length"])))
                )
                fields = record.fields()
                rows.append(
                    {
                        **_extract_indexed_fields(fields),
                        "payload": record.payload(fields.get("content-type", "")),
                    }
                )
                buffered_bytes += len(record.head) + len(record.block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
