"""Export an archive as WARC 1.0 files, with each record in its own gzip member."""

from __future__ import annotations

import gzip
import string
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, when

from pagefold.functions.dates import format_iso_timestamp, parse_fetch_time
from pagefold.locations import Location
from pagefold.operators.captures import CAPTURE_ORDER, first_capture
from pagefold.operators.skew import skew_join
from pagefold.session import pickle_module_by_value

pickle_module_by_value(__name__)

TARGET_FILE_BYTES = 2**30

_RECORD_TEMPLATE = b"WARC/1.0\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n"
_ID_PREFIX = "<urn:pagefold:capture:"
# The standard WARC profile for a revisit whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def to_warc_records(captures: DataFrame, bodies: DataFrame) -> DataFrame:
    """Build the ``headers`` and ``block`` of a WARC record for each distinct capture.

    The first capture of a stored body is a ``resource`` that holds it, and the others are ``revisit`` records that
    refer to that one. A capture whose body is not stored is a ``metadata`` record.
    """
    first_captures = captures.groupBy("content").agg(
        first_capture("url", "mime_type").alias("first")
    )
    resources = first_captures.join(bodies, "content").selectExpr(
        "content",
        "first.*",
        "payload",
        "'resource' AS type",
        "concat('sha256:', sha2(payload, 256)) AS digest",
    )
    unique_captures = captures.select(*CAPTURE_ORDER, "content", "url").distinct()
    revisits_and_metadata = (
        skew_join(
            unique_captures,
            resources.selectExpr("content", "record_id AS original", "digest"),
            "content",
            "left",
        )
        .filter("record_id IS DISTINCT FROM original")
        .withColumn("type", expr("IF(original IS NULL, 'metadata', 'revisit')"))
    )
    headers = {
        "WARC-Type": col("type"),
        "WARC-Record-ID": expr(f"concat('{_ID_PREFIX}', url_encode(record_id), '>')"),
        "WARC-Date": format_iso_timestamp("captured_at"),
        "WARC-Target-URI": col("url"),
        "WARC-Refers-To": expr(f"concat('{_ID_PREFIX}', url_encode(original), '>')"),
        "WARC-Profile": when(col("type") == "revisit", _REVISIT_PROFILE),
        "WARC-Payload-Digest": col("digest"),
        "Content-Type": expr(
            "IF(type = 'resource', coalesce(mime_type, 'application/octet-stream'), NULL)"
        ),
    }
    header_map = create_map(
        *(part for name, value in headers.items() for part in (lit(name), value))
    )
    records = resources.unionByName(revisits_and_metadata, allowMissingColumns=True)
    return records.select(
        header_map.alias("headers"), expr("coalesce(payload, X'') AS block")
    )


def write_warc_files(
    records: DataFrame, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write records to ``.warc.gz`` files in a new folder. Each task rolls over to a new file after ``file_bytes``.

    Uses Spark's text writer, so any file system is supported and only successful tasks commit output. The writer
    appends a line separator to every row, so each gzip member's trailing zero byte serves as that separator.
    """
    members = records.mapInArrow(
        partial(_compress_batches, file_bytes), "file_no long, member binary"
    )
    members.selectExpr("file_no", "string(member)").write.partitionBy("file_no").text(
        folder, "none", "\0"
    )
    spark = records.sparkSession
    for subfolder in (
        name for name in Location(spark, folder).names() if name.startswith("file_no=")
    ):
        for name in Location(spark, f"{folder}/{subfolder}").names():
            final_name = f"{name.removesuffix('.txt')}-{subfolder.removeprefix('file_no=')}.warc.gz"
            Location(spark, f"{folder}/{subfolder}/{name}").move_to(
                f"{folder}/{subfolder}/{final_name}"
            )


def extract_record_locations(members: DataFrame) -> DataFrame:
    """Extract each exported record's capture metadata, file name and offset from ``parse_warc_members`` output."""

    def build_record_id_sql(header: str) -> str:
        return f"url_decode(regexp_extract(headers['{header}'], '^{_ID_PREFIX}(.*)>$'))"

    return members.select(
        expr(f"{build_record_id_sql('warc-record-id')} AS record_id"),
        expr("headers['warc-type'] AS warc_type"),
        expr("headers['warc-target-uri'] AS target_uri"),
        parse_fetch_time(expr("headers['warc-date']")).alias("captured_at"),
        expr(f"{build_record_id_sql('warc-refers-to')} AS refers_to"),
        expr("bigint(octet_length(block)) AS n_bytes"),
        expr("sha2(block, 256) AS block_sha"),
        "file_name",
        "file_offset",
    )


def _compress_batches(
    file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bytes_written = 0
    for batch in batches:
        file_numbers, members = [], []
        for headers, block in zip(
            _encode_headers(batch["headers"]), batch["block"].to_pylist()
        ):
            member = gzip.compress(
                _RECORD_TEMPLATE % (headers, len(block), block), 6, mtime=0
            )
            # The last byte is the high byte of the record size. From 16 MB up, an empty member must supply the zero.
            members.append(
                (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]
            )
            file_numbers.append(bytes_written // file_bytes)
            bytes_written += len(member)
        yield pa.record_batch({"file_no": file_numbers, "member": members})


def _encode_headers(headers: pa.MapArray) -> list[bytes]:
    """Serialize each record's headers, percent-encoding bytes outside printable ASCII, and spaces in URIs."""
    names = headers.keys.cast(pa.string())
    values = headers.items.cast(pa.string())
    needs_escaping = pc.match_substring_regex(values, "[^!-~]").fill_null(False)
    to_escape = zip(
        names.filter(needs_escaping).to_pylist(),
        values.filter(needs_escaping).to_pylist(),
    )
    escaped = [
        quote(value, string.punctuation + ("" if name.endswith("URI") else " "))
        for name, value in to_escape
    ]
    values = pc.replace_with_mask(
        values, needs_escaping, pa.array(escaped, pa.string())
    )
    lines = pc.binary_join_element_wise(names, ": ", values, "\r\n", "").fill_null("")
    return (
        pc.binary_join(pa.ListArray.from_arrays(headers.offsets, lines), "")
        .cast(pa.binary())
        .to_pylist()
    )
