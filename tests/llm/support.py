"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "aa": ["th", "er", "ing", "on", "wh", "ly", "sh", "ea"],
    "bb": ["sch", "ung", "ü", "keit", "pf", "zu", "ie", "ß"],
    "cc": ["ра", "но", "ст", "ли", "ко", "же", "ть", "вы"],
}
# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row key place found score spans draw part bytes cuts chunk digest position recipe fingerprint kept order "
    "text_hash text_sha256 start end ids good traits norm block tree node total depth _route"
).split()


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that collide with the operators' internal names."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("extra")))
    )


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_table_rows(
    data_dir: str, table_name: str, rows: list[tuple], **column_types: pa.DataType
) -> None:
    """Write rows to a Parquet table with the given column types."""
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    pq.write_table(table, f"{data_dir}/{table_name}.parquet")
