"""Read plain files into DataFrames that match the archive's table schemas."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from pagefold.locations import Location
from pagefold.sources.schemas import TABLE_SCHEMAS


def read_site_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file with one site per line."""
    return spark.read.text(path).selectExpr("value AS line")


def read_config_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read one JSON run configuration per file, named by its path. Avoids Spark's readers, which skip empty files."""
    bodies = [Location(spark, path).read_text() for path in paths]
    return spark.createDataFrame(
        pa.table({"config_name": paths, "body": bodies}), TABLE_SCHEMAS["job_configs"]
    )


def read_delivery_files(
    spark: SparkSession, folder: str, delivery_no: int = 1
) -> DataFrame:
    """Read a folder of JSON Lines files as one delivery. Line ids increase by file name and position in the file."""
    lines = spark.read.text(folder).selectExpr(
        "value AS line",
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS place",
    )
    sorted_lines = lines.orderBy("file_path", "file_block_start", "place")
    return sorted_lines.select(
        monotonically_increasing_id().alias("line_id"),
        lit(delivery_no).alias("delivery_no"),
        "line",
    )


def read_html_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all HTML files in a folder. A file's path serves as both its ``page_id`` and its ``url``."""
    files = _read_binary_files(spark, folder, "*.{html,htm,xhtml,HTML,HTM}")
    return files.selectExpr("path AS page_id", "path AS url", "content AS payload")


def list_warc_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the URIs of all WARC files in a folder, without reading their contents."""
    return _read_binary_files(spark, folder, "*.{warc,warc.gz}").selectExpr(
        "_metadata.file_path AS file_name"
    )


def _read_binary_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
