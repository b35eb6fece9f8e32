"""Helpers for building small test archives and comparing results."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from hashlib import md5
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pagefold.sinks.reports import REPORT_FILE
from pagefold.sources.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "bigint": pa.int64(),
    "int": pa.int32(),
}


def fetch(
    content="c",
    url="http://a.example/",
    date="2010-05-01T10:00:00Z",
    site="a.example",
    **fields,
) -> dict:
    """Build a metadata record. Its id is a hash of its fields, so only identical records share an id."""
    record = {
        "kind": "metadata",
        "content": content,
        "url": url,
        "date": date,
        "active": "1",
    }
    record |= {"crawl_session": f"{site}@20100101T000000Z"} | fields
    return {
        "record_id": md5(repr(sorted(record.items())).encode()).hexdigest()
    } | record


def body(content: str, payload: str | bytes | None, kind: str | None = "data") -> dict:
    """Build a content record."""
    return {
        "record_id": content,
        "kind": kind,
        "payload": payload.encode() if isinstance(payload, str) else payload,
    }


def reply(reply_id: int, content: str | None, *fragments: dict) -> dict:
    """Build a valid response from the segmentation service."""
    return {
        "reply_id": reply_id,
        "content": content,
        "reply": json.dumps([{"date": []} | fragment for fragment in fragments]),
    }


def write_rows(path: Path, table: str, records: list[dict]) -> None:
    """Write records to a single Parquet file using the schema of the given archive table."""
    columns = (column.split() for column in TABLE_SCHEMAS[table].split(", "))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns)
        ),
        path,
    )


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write an archive with the given rows and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(archive_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(archive_dir)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sort_rows(
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    )


def sort_rows(tuples) -> list[tuple]:
    """Sort rows by their non-float values, nulls first."""
    return sorted(
        tuples,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def query(archive_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against an archive and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{archive_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return result.columns, sort_rows(result.fetchall())


def assert_matches_sql(df: DataFrame, archive_dir: str, sql: str) -> None:
    """Assert that columns and rows match the SQL result, comparing floats to nine significant digits."""
    columns, expected = query(archive_dir, sql)
    actual = rows(df)
    assert df.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def load_report(output_dir: str) -> dict:
    """Load the metrics report from a job's output directory."""
    return json.loads(Path(output_dir, REPORT_FILE).read_text())


def get_data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def lines(directory: str | Path) -> list[str]:
    """Return the sorted lines of all text part files under a directory."""
    return sorted(
        line
        for path in get_data_file_mtimes(directory)
        for line in path.read_text("utf-8").split("\n")[:-1]
    )


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on the DataFrame, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def shuffled_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the row data shuffled by the last action on the DataFrame."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("dataSize").value()
        children = node.children()
        nodes += (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else map(children.apply, range(children.size()))
        )
    return total


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def _normalize_value(value):
    if isinstance(value, list):
        return [_normalize_value(item) for item in value]
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return got == wanted
