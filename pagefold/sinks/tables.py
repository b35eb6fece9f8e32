"""Outputs that a rerun overwrites: whole tables, and folders partitioned by date window."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from pagefold.functions.dates import ISO_FORMAT
from pagefold.locations import Location
from pagefold.session import run_concurrently

DEFAULT_BATCH_SIZE = 5000
# Most tables consist largely of hexadecimal ids, which zstd halves in size and Snappy does not compress.
CODEC = "zstd"


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    *partition_by: str,
    keep_others: bool = False,
) -> DataFrame:
    """Write rows to the Parquet table ``name`` in a folder and read the table back.

    An existing table of that name is overwritten; the rest of the folder is unchanged. With
    ``keep_others``, only partitions that have new rows are replaced (dynamic partition overwrite).
    """
    path = table_path(folder, name)
    writer = rows.write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.parquet(path, "overwrite", partition_by or None, CODEC)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.selectExpr(*rows.columns) if partition_by else stored


def write_new_tables(folder: str, **tables: DataFrame) -> list[DataFrame]:
    """Write related tables that cannot be recomputed, such as an archive's, and read them back.

    They are staged, committed with a single marker and then moved into place. A retry after an interruption starts
    over if there is no marker, and otherwise completes the moves. An existing table is never overwritten.
    """
    spark = next(iter(tables.values())).sparkSession
    commit_marker = Location(spark, f"{folder}/_committed")

    def list_existing_tables(base_path: str) -> list[str]:
        return [
            name
            for name in tables
            if Location(spark, table_path(base_path, name)).exists()
        ]

    staging = commit_marker.read_text() if commit_marker.exists() else ""
    if not (staging and list_existing_tables(f"{folder}/{staging}")):
        if existing := list_existing_tables(folder):
            raise FileExistsError(f"{folder} already has the table {existing[0]}")
        staging = f"_staging-{uuid4().hex}"
        writes = (
            partial(write_table, rows, f"{folder}/{staging}", name)
            for name, rows in tables.items()
        )
        run_concurrently(spark, *writes)
        commit_marker.write_text(staging)
    for name in list_existing_tables(f"{folder}/{staging}"):
        Location(spark, table_path(f"{folder}/{staging}", name)).move_to(
            table_path(folder, name)
        )
    return [
        spark.read.schema(rows.schema).parquet(table_path(folder, name))
        for name, rows in tables.items()
    ]


@contextmanager
def new_generation(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new generation's path and commit it as current if the block succeeds. Older generations are kept."""
    name = f"{len(Location(spark, f'{folder}/_generations').names()):06d}-{uuid4().hex[:12]}"
    yield f"{folder}/{name}"
    Location(spark, f"{folder}/_generations/{name}").write_text()


def list_generations(spark: SparkSession, folder: str) -> list[str]:
    """List the names of all generation subfolders, committed or not."""
    return [
        name
        for name in Location(spark, folder).names()
        if re.fullmatch(r"[0-9]{6,}-[0-9a-f]{12}", name)
    ]


def get_current_generation(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed generation."""
    if not (committed := Location(spark, f"{folder}/_generations").names()):
        raise FileNotFoundError(f"nothing has been finished in {folder}")
    return f"{folder}/{committed[-1]}"


def large_array_options(columns: Sequence[str]) -> dict[str, str]:
    """Return Parquet write options that let any session read back arrays with millions of elements.

    Spark's vectorized reader decodes a row group's rows together. Dictionary encoding or a strong codec shrinks such
    arrays to almost nothing, so avoiding both and checking the size after every row keeps decoded row groups small.
    """
    return {
        f"parquet.enable.dictionary#{column}.list.element": "false"
        for column in columns
    } | {
        "compression": "snappy",
        "parquet.block.size": str(8 * 2**20),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
    }


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in a folder."""
    return f"{folder}/{name}.parquet"


def write_lines(rows: DataFrame, folder: str, name: str) -> None:
    """Write the ``line`` column as UTF-8 text files, overwriting the subfolder ``name``."""
    rows.select("line").write.mode("overwrite").text(f"{folder}/{name}")


def write_window_lines(rows: DataFrame, folder: str, windows: Sequence[date]) -> None:
    """Write the ``line`` column as UTF-8 text files, overwriting the windows with the given start dates."""
    WindowedOutput(rows.sparkSession, folder, "text").replace(
        rows.select("line", "window_from"), windows
    )


@dataclass(frozen=True)
class WindowedOutput:
    """A folder of Parquet, JSON or text files, partitioned by window start date.

    Each file holds at most ``batch_size`` rows; 0 means no limit.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    batch_size: int = 0

    def replace(
        self, rows: DataFrame, windows: Sequence[date], long_lists: Sequence[str] = ()
    ) -> None:
        """Overwrite the windows that start on the given dates with ``rows``.

        Other windows are unchanged, and nothing changes if the job fails before its commit.
        ``long_lists`` names the array columns of unbounded size.
        """
        existing_partitions = {f"{self._key}={window}" for window in windows} & set(
            Location(self.spark, self.folder).names()
        )
        old_files = {
            name: Location(self.spark, f"{self.folder}/{name}").any_name()
            for name in existing_partitions
        }
        writer = self._writer(rows.withColumn(self._key, rows["window_from"]))
        if long_lists and self.file_format == "parquet":
            writer = writer.options(**large_array_options(long_lists))
        writer.save(
            self.folder, partitionBy=self._key, partitionOverwriteMode="dynamic"
        )
        # Dynamic partition overwrite skips windows without new rows, which would leave stale rows from an earlier run.
        for name, old_file in old_files.items():
            if (
                old_file
                and Location(self.spark, f"{self.folder}/{name}/{old_file}").exists()
            ):
                self._writer(rows.drop(self._key).limit(0)).save(
                    f"{self.folder}/{name}"
                )

    def read(self, schema: str, windows: Sequence[date] | None = None) -> DataFrame:
        """Read the Parquet or JSON rows of the windows with the given start dates, or of all windows."""
        columns = StructType.fromDDL(schema).fieldNames()
        read_schema = schema if self._key in columns else f"{schema}, {self._key} date"
        rows = self.spark.read.load(
            self.folder, self.file_format, read_schema, timestampFormat=ISO_FORMAT
        )
        if windows is not None:
            rows = rows.filter(rows[self._key].isin(list(windows)))
        return rows.selectExpr(*columns)

    @property
    def _key(self) -> str:
        # Spark omits the partition column from the data files, but each JSON line must be self-contained.
        return "window" if self.file_format == "json" else "window_from"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = rows.write.format(self.file_format).mode("overwrite")
        return writer.options(
            maxRecordsPerFile=self.batch_size, timestampFormat=ISO_FORMAT
        )
