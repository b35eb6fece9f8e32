"""Reader for crawl archives in the WARC 1.0 format.

Only splitting a file into records is sequential, because each record's offset depends on the
previous record's Content-Length. That step runs in Python, one file per task and one record at a
time. The records are then interpreted with Spark expressions.
"""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, date_format, expr, regexp_extract
from pyspark.sql.pandas.types import from_arrow_schema

from pagefold.functions.dates import format_iso_timestamp, parse_fetch_time
from pagefold.functions.text import sha256_id
from pagefold.functions.urls import url_domain
from pagefold.session import pickle_module_by_value

pickle_module_by_value(__name__)

_RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "record_no": pa.int32(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "problem": pa.string(),
    }
)
_MEMBER_SCHEMA = pa.schema(
    [
        *map(_RECORD_SCHEMA.field, ("file_name", "headers")),
        ("file_offset", pa.int64()),
        ("block", pa.binary()),
    ]
)
_VERSION_LINE = b"WARC/1.0\r\n"
_EMPTY_LINE = b"\r\n\r\n"
_READ_SIZE = 2**20
_BATCH_BYTES = 32 * 2**20
_BATCH_ROWS = 10_000


class CorruptFileError(Exception):
    """Raised when a file is not valid WARC. Storage errors are not wrapped and fail the task."""


def parse_warc_records(files: DataFrame) -> DataFrame:
    """Return one row per WARC record, plus a final row with ``problem`` set for each corrupt file.

    ``files`` has ``file_name`` and ``body`` columns. If there is no ``body`` column, ``file_name`` is
    treated as a URI and the file is streamed from storage, so it can be of any size.
    """
    return files.mapInArrow(
        partial(_scan_files, _scan_records, _RECORD_SCHEMA),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def parse_warc_members(files: DataFrame) -> DataFrame:
    """Return each record's ``headers``, ``block`` and ``file_offset``. Needs valid files, one gzip member per record."""
    return files.mapInArrow(
        partial(_scan_files, _scan_members, _MEMBER_SCHEMA),
        from_arrow_schema(_MEMBER_SCHEMA),
    )


def extract_warc_responses(records: DataFrame) -> DataFrame:
    """Select the response records from ``parse_warc_records`` output, with each payload and its content ID."""
    return records.where("headers['warc-type'] = 'response'").select(
        "file_name",
        "record_no",
        expr("nullif(headers['warc-target-uri'], '') AS url"),
        parse_fetch_time(expr("headers['warc-date']")).alias("captured_at"),
        regexp_extract("http_head", r"^HTTP/\S+ +(\d{3})(?!\S)", 1)
        .try_cast("int")
        .alias("http_status"),
        expr("bigint(octet_length(payload)) AS n_bytes"),
        sha256_id("payload").alias("content"),
        expr(
            r"nullif(trim(regexp_extract(http_head, r'(?im)^content-type:(.*)', 1)), '') AS mime_type"
        ),
        "payload",
    )


def responses_to_metadata(responses: DataFrame) -> DataFrame:
    """Convert responses to the ``meta_records`` schema so that all other jobs can read a WARC crawl.

    WARC has no concept of a crawl session, so responses are grouped into one session per domain and day.
    """
    crawl_session = concat(
        url_domain(col("url")), date_format("captured_at", "'@'yyyyMMdd'T000000Z'")
    )
    return responses.withColumns(
        {"crawl_session": crawl_session, "date": format_iso_timestamp("captured_at")}
    ).selectExpr(
        "md5(to_json(struct(file_name, record_no, url, captured_at, http_status, content, mime_type))) AS record_id",
        "'metadata' AS kind",
        "content",
        "url",
        "crawl_session",
        "date",
        "IF(http_status BETWEEN 200 AND 299, '1', '0') AS active",
        "string(NULL) AS corpus",
        "mime_type AS type",
        *(
            f"string(NULL) AS {column}"
            for column in ("client_country", "client_lang", "level")
        ),
    )


def _scan_files(
    scan: Callable[[dict], Iterator[dict]],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for file in (file for batch in batches for file in batch.to_pylist()):
        for record in scan(file):
            records.append(record | {"file_name": file["file_name"]})
            buffered_bytes += sum(
                len(value)
                for value in record.values()
                if isinstance(value, bytes | str)
            )
            if buffered_bytes >= _BATCH_BYTES or len(records) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def _scan_records(file: dict) -> Iterator[dict]:
    record_no = 0
    try:
        with _open(file) as raw_stream:
            stream = (
                gzip.GzipFile(fileobj=raw_stream, mode="rb")
                if file["file_name"].endswith(".gz")
                else raw_stream
            )
            while record := _read_record(stream):
                headers, block = record
                http_head, has_payload, payload = block.partition(_EMPTY_LINE)
                yield {
                    "record_no": record_no,
                    "headers": headers,
                    "http_head": http_head.decode("latin-1"),
                    "payload": payload if has_payload else None,
                }
                record_no += 1
    except (CorruptFileError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"record_no": record_no, "problem": str(error)}


def _scan_members(file: dict) -> Iterator[dict]:
    with _open(file) as raw_stream:
        offset, buffer = 0, b""
        while buffer := buffer or raw_stream.read(io.DEFAULT_BUFFER_SIZE):
            decompressor, chunks, member_offset = (
                zlib.decompressobj(16 + zlib.MAX_WBITS),
                [],
                offset,
            )
            while not decompressor.eof:
                if not (
                    compressed := buffer or raw_stream.read(io.DEFAULT_BUFFER_SIZE)
                ):
                    raise CorruptFileError(
                        f"{file['file_name']} ends within a gzip member"
                    )
                chunks.append(decompressor.decompress(compressed))
                offset, buffer = (
                    offset + len(compressed) - len(decompressor.unused_data),
                    decompressor.unused_data,
                )
            if record := _read_record(io.BytesIO(b"".join(chunks))):
                yield {
                    "headers": record[0],
                    "block": record[1],
                    "file_offset": member_offset,
                }


def _open(file: dict) -> BinaryIO:
    if "body" not in file:
        file_system, path = FileSystem.from_uri(
            file["file_name"].replace("s3a://", "s3://", 1)
        )
        return io.BufferedReader(file_system.open_input_file(path), _READ_SIZE)
    if file["body"] is None:
        raise CorruptFileError("the file has no body")
    return io.BytesIO(file["body"])


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    version_line = stream.readline(len(_VERSION_LINE))
    if not version_line:
        return None
    if version_line != _VERSION_LINE:
        raise CorruptFileError("no WARC/1.0 record starts here")
    headers = {}
    while (line := stream.readline()) != b"\r\n":
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon or not value.endswith("\r\n"):
            raise CorruptFileError("malformed or incomplete header line")
        headers[name.strip().lower()] = value.strip(" \t\r\n")
    content_length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", content_length):
        raise CorruptFileError("missing or unreadable Content-Length")
    block = _read_exactly(stream, int(content_length))
    if _read_exactly(stream, len(_EMPTY_LINE)) != _EMPTY_LINE:
        raise CorruptFileError("the record does not end where its length says")
    return headers, block


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes in chunks, so a corrupt length cannot allocate more memory than the file's size."""
    data = bytearray()
    while len(data) < size:
        chunk = stream.read(min(size - len(data), _READ_SIZE))
        if not chunk:
            raise CorruptFileError("the file ends inside a record")
        data += chunk
    return bytes(data)
