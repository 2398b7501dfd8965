"""WARC archives: writing pages, making whole-file gzip archives seekable, and reading by index.

An archive stored as one gzip stream is not splittable: a single task must read it from the start.
Normalising decompresses it once and rewrites every record as a separate gzip member. With the
sidecar index of member offsets, any task can then read any record.

Tasks open the files through ``pyarrow.fs``, so folders must be on storage that all executors share.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import warc_records as records
from skyledger.llm.columns import CHUNK_BYTES, arrow_type, text_chunk_slices, utf8
from skyledger.operators.lookup import Lookup
from skyledger.scratch import written
from skyledger.session import get_shuffle_partitions
from skyledger.storage import make_folder, list_names

MIN_REVISIT_BYTES = 100
INDEX_SUFFIX = ".idx"

_INDEX_SCHEMA = """
    archive string, offset long, length long, record_id string, record_type string, url string
"""
_REPORT_SCHEMA = "source string, archive string, records long, error string"
_RECORDS_SCHEMA = """
    archive string, offset long, record_type string, url string, page_id long, refers_to long,
    payload binary, payload_bytes long, payload_digest string
"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BUFFER_BYTES = 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
) -> int:
    """Write a WARC record for each ``(page_id, url, html)`` row and return the record count.

    Each task writes one gzip stream to the folder, which must be new or empty. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is a ``response``, and the
    others are ``revisit`` records that refer to it and have no payload.

    Null html becomes an empty payload, and a null url or id is omitted from the record. Null ids
    sort last, and rows that tie for the smallest id are all responses. Other columns are ignored.
    """
    spark = pages.sparkSession
    if next(list_names(spark, folder), None):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", utf8("html").alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    originals = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    counts = (
        Lookup(originals, ["digest"])
        .join(payloads, "left")
        .mapInArrow(partial(_write_stream, folder, date), "records long")
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def normalise_archives(
    spark: SparkSession,
    source: str,
    target: str,
    level: int = 6,
    pattern: str = "*.{warc,warc.gz}",
) -> DataFrame:
    """Rewrite and index the archives under ``source`` into ``target``, one gzip member per record.

    An input may be single-member gzip, multi-member gzip or uncompressed. Each is streamed through
    one task in bounded memory. Its sidecar ``<archive>.idx`` has a JSON line per record and is
    published last, so readers never see a partial archive. A rerun overwrites the same files.

    Returns ``(source, archive, records, error)`` for each archive. A corrupt archive keeps the
    records before the corruption and reports it in ``error``; other archives are unaffected.
    """
    make_folder(spark, target)
    reader = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
    paths = (
        reader.load(source, "binaryFile")
        .select("path")
        .repartition(get_shuffle_partitions(spark))
    )
    schema = pa.schema(arrow_type(_REPORT_SCHEMA))

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(path, target, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, schema)

    return written(paths.mapInArrow(normalise_partition, _REPORT_SCHEMA))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(archive, offset, length, record_id, record_type, url)`` per normalised record."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return reader.json(folder)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read and decompress only the records referenced by the given :func:`read_index` rows.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-256) are computed from the payload. A revisit
    record has a null ``payload`` and takes its size and digest from its headers.
    """
    offset_bucket = F.floor(F.col("offset") / _BUFFER_BYTES)
    members = (
        index.select("archive", "offset", "length")
        .repartition(
            get_shuffle_partitions(index.sparkSession), "archive", offset_bucket
        )
        .sortWithinPartitions("archive", "offset")
    )
    schema = pa.schema(arrow_type(_RECORDS_SCHEMA))
    return members.mapInArrow(partial(_read_members, folder, schema), _RECORDS_SCHEMA)


def _write_stream(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count = 0
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
    with (
        records.publish_file(path) as file,
        gzip.GzipFile("", "wb", 1, file, 0) as stream,
    ):
        for batch in batches:
            for chunk in text_chunk_slices(batch["payload"]):
                pages = batch[chunk].to_pylist()
                stream.write(
                    b"".join(_format_page_record(date, **page) for page in pages)
                )
            count += len(batch)
    yield pa.record_batch({"records": [count]})


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if original is None or original == page_id:
        return records.format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-ID": original,
    }
    return records.format_record(fields | revisit_fields, http_header)


def _normalise_archive(source: str, target: str, level: int) -> dict:
    # Archives in different subfolders may share a name, so add a hash of the path to the new name.
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    report = {"source": source, "archive": name, "records": 0, "error": None}
    with (
        records.open_file(source) as file,
        records.publish_file(f"{target}/{name}{INDEX_SUFFIX}") as index,
        records.publish_file(f"{target}/{name}") as archive,
    ):
        stream = io.BufferedReader(file)
        if stream.peek(2).startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            while header := records.read_header(stream):
                entry = {"archive": name} | _write_gzip_member(
                    header, stream, archive, level
                )
                index.write(f"{json.dumps(entry)}\n".encode())
                report["records"] += 1
        except (
            records.MalformedArchive,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as error:
            report["error"] = str(error)
    return report


def _write_gzip_member(
    header: records.Header, stream: BinaryIO, archive: BinaryIO, level: int
) -> dict:
    """Append the record as a gzip member and return its index entry.

    Output is buffered up to ``_BUFFER_BYTES``, so a truncated record of typical size leaves no
    partial output.
    """
    offset = archive.tell()
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    buffer = compressor.compress(header.raw)
    for chunk in records.read_block(stream, header):
        buffer += compressor.compress(chunk)
        if len(buffer) > _BUFFER_BYTES:
            archive.write(buffer)
            buffer = b""
    archive.write(buffer + compressor.compress(records.RECORD_END) + compressor.flush())
    return {
        "offset": offset,
        "length": archive.tell() - offset,
        "record_id": header.fields.get("warc-record-id"),
        "record_type": header.fields.get("warc-type"),
        "url": header.fields.get("warc-target-uri"),
    }


def _read_members(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = (member for batch in batches for member in batch.to_pylist())
    rows, batch_bytes = [], 0
    for archive, archive_members in groupby(members, itemgetter("archive")):
        with records.open_file(f"{folder}/{archive}") as file:
            stream = io.BufferedReader(file, _BUFFER_BYTES)
            for member in archive_members:
                stream.seek(member["offset"])
                record = zlib.decompress(stream.read(member["length"]), _GZIP_WBITS)
                rows.append(member | _parse_record(record))
                batch_bytes += len(record)
                if batch_bytes > CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    header = records.read_header(stream)
    fields = header.fields
    http_header = b""
    payload = stream.read(header.block_bytes)
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int64(records.parse_fields(http_header).get("content-length"))
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") or None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _parse_int64(text: str | None) -> int | None:
    """Parse a field as a signed 64-bit integer; return None if missing, invalid or out of range."""
    try:
        value = int(text)
    except (TypeError, ValueError):
        return None
    return value if -(2**63) <= value < 2**63 else None
