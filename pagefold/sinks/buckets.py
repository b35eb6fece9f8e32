"""Bucketed Parquet tables, so that a join on the bucket key shuffles only the other side.

Spark reads bucketing metadata only from its catalog. Here the bucket spec is stored in a sidecar file instead,
and each read or write temporarily registers the folder in the catalog as an external table.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pagefold.locations import Location
from pagefold.sinks.tables import table_path

_LAYOUT_FILE = "_buckets.json"


def write_buckets(
    rows: DataFrame, folder: str, name: str, key: str, num_buckets: int
) -> DataFrame:
    """Write a table like ``tables.write_table``, bucketed by ``key`` with one file per bucket."""
    spark = rows.sparkSession
    path = table_path(folder, name)
    with _temporary_table_name(spark) as temp_table:
        writer = (
            rows.repartition(num_buckets, key)
            .write.bucketBy(num_buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            temp_table, "parquet", "overwrite", path=Location(spark, path).address()
        )
    Location(spark, f"{path}/{_LAYOUT_FILE}").write_text(json.dumps({key: num_buckets}))
    return read_buckets(spark, path, rows.schema.toDDL(), key)


def read_buckets(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """Read a Parquet table, with its bucketing metadata if ``write_buckets`` bucketed it by ``key``."""
    layout_file = Location(spark, f"{path}/{_LAYOUT_FILE}")
    num_buckets = (
        json.loads(layout_file.read_text()).get(key) if layout_file.exists() else None
    )
    if not num_buckets:
        return spark.read.schema(schema).parquet(path)
    with _temporary_table_name(spark) as temp_table:
        bucket_spec = (
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(num_buckets)} BUCKETS"
        )
        uri = Location(spark, path).address()
        spark.sql(
            f"CREATE TABLE {temp_table} ({schema}) USING parquet {bucket_spec} LOCATION :address",
            {"address": uri},
        )
        return spark.table(temp_table)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Its files and plans that read them stay valid."""
    table_name = f"pagefold_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
