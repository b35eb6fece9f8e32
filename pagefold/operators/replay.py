"""A sorted URL index for looking up all captures of a page or domain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    startswith,
    substring_index,
)

from pagefold.functions.urls import url_key
from pagefold.operators.skew import skew_join
from pagefold.sinks.tables import get_current_generation, new_generation

LINES_PER_FILE = 2**20

_SORT_COLUMNS = ("url_key", "captured_at", "record_id")
_DETAIL_COLUMNS = ("url", "content", "active", "n_bytes")
_LINE_SCHEMA = (
    "url_key string, captured_at timestamp, record_id string, url string, content string, active boolean, "
    "n_bytes bigint, place bigint, file_no bigint"
)
_SUMMARY_SCHEMA = "file_no bigint, first_key string, last_key string, first_place bigint, first_line bigint"


@dataclass(frozen=True)
class ReplayIndex:
    """Sorted index ``lines``, range-partitioned into files, and a ``summary`` with one row per file."""

    lines: DataFrame
    summary: DataFrame

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        page_sizes: DataFrame,
        path: str,
        lines_per_file: int = LINES_PER_FILE,
    ) -> ReplayIndex:
        """Index the distinct captures with their page sizes and publish the result as the current index at ``path``.

        The files are written by one global sort, so a heavily captured page can span many files. Line numbers
        are derived from the summary, which avoids a second pass to write them.
        """
        deduplicated = captures.select(
            "record_id", "content", "url", "captured_at", "active"
        ).distinct()
        keyed = skew_join(deduplicated, page_sizes, "content", "left").withColumn(
            "url_key", url_key(col("url"))
        )
        sorted_lines = keyed.orderBy(*_SORT_COLUMNS).withColumn(
            "place", monotonically_increasing_id()
        )
        with_file_no = sorted_lines.withColumn(
            "file_no", expr(f"place div {lines_per_file}")
        ).sortWithinPartitions("file_no", "place")
        with new_generation(captures.sparkSession, path) as generation:
            with_file_no.write.parquet(f"{generation}/lines", partitionBy="file_no")
            stored_lines = captures.sparkSession.read.schema(_LINE_SCHEMA).parquet(
                f"{generation}/lines"
            )
            summary = stored_lines.groupBy("file_no").agg(
                expr("min(url_key) AS first_key"),
                expr("max(url_key) AS last_key"),
                expr("min(place) AS first_place"),
                expr(
                    "sum(count(*)) OVER (ORDER BY file_no) - count(*) + 1 AS first_line"
                ),
            )
            summary.write.parquet(f"{generation}/summary")
        return cls.open(captures.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ReplayIndex:
        """Open the most recently built index at ``path``."""
        generation = get_current_generation(spark, path)
        lines = spark.read.schema(_LINE_SCHEMA).parquet(f"{generation}/lines")
        return cls(
            lines, spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{generation}/summary")
        )

    def read(self) -> DataFrame:
        """Return all index lines with their 1-based ``line_no``."""
        return self._numbered(self.lines)

    def of_url(self, url: str) -> DataFrame:
        """Return the index lines for a URL, including all variants with the same canonical URL key."""
        key = url_key(lit(url))
        return self._between(key, key)

    def of_domain(self, domain: str) -> DataFrame:
        """Return the index lines for a domain and its subdomains."""
        domain_key = substring_index(url_key(lit(f"http://{domain}")), ")", 1)
        domain_prefix, subdomain_prefix, upper_bound = (
            concat(domain_key, lit(suffix)) for suffix in "),-"
        )
        return self._between(domain_prefix, upper_bound).filter(
            startswith("url_key", domain_prefix)
            | startswith("url_key", subdomain_prefix)
        )

    def _between(self, min_key: Column, max_key: Column) -> DataFrame:
        matching_files = self.summary.filter(
            (col("last_key") >= min_key) & (col("first_key") <= max_key)
        )
        partition_filter = col("file_no").between(
            *matching_files.agg(F.min("file_no"), F.max("file_no")).first()
        )
        return self._numbered(
            self.lines.filter(
                partition_filter & col("url_key").between(min_key, max_key)
            )
        )

    def _numbered(self, lines: DataFrame) -> DataFrame:
        line_no = "first_line + place - first_place AS line_no"
        return lines.join(self.summary, "file_no").selectExpr(
            "record_id", line_no, "url_key", "captured_at", *_DETAIL_COLUMNS
        )
