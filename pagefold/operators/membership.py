"""A Bloom filter over ids, used to drop unneeded payloads while scanning the content archive.

Spark skips its own runtime filter once the ids exceed a few megabytes, and a join would shuffle
every payload in the archive. This filter takes about one byte per id, is built with a regular
aggregation and is itself a table, so it can be stored and reused.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, broadcast, expr, pmod, xxhash64

from pagefold.operators.skew import skew_join

# The size of a Spark bitmap. All bits for a given id fall in the same bitmap.
BLOCK_BITS = 32768
MAX_BROADCAST_BYTES = 256 * 2**20

_SCHEMA = "block bigint, bits binary, n_blocks bigint, n_hashes int"


@dataclass(frozen=True)
class IdBloomFilter:
    """A blocked Bloom filter, with no false negatives and few false positives."""

    blocks: DataFrame
    n_blocks: int
    n_hashes: int

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        id_column: str,
        false_positive_rate: float = 0.03,
        max_bytes: float = math.inf,
    ) -> IdBloomFilter:
        """Build a filter from the ids in ``id_column``. Duplicate ids take no extra space.

        A filter that would exceed ``max_bytes`` is capped at that size and exceeds ``false_positive_rate``.
        """
        n_ids = rows.agg(approx_count_distinct(id_column, 0.03)).first()[0]
        bits_per_id = -math.log(false_positive_rate) / math.log(2) ** 2
        bits_per_id = min(bits_per_id, (8 * max_bytes - 1) / max(n_ids, 1))
        n_blocks = math.floor(n_ids * bits_per_id / BLOCK_BITS) + 1
        n_hashes = max(1, int(bits_per_id * math.log(2)))
        # Repartition by block first; otherwise every task would shuffle a partial bitmap for every block.
        hashes = _with_block(
            _with_hash(rows, id_column).select("hash").distinct(), n_blocks
        ).repartition("block")
        positions = ", ".join(map(_bit_position_sql, range(n_hashes)))
        bits = hashes.selectExpr("block", f"explode(array({positions})) AS position")
        return cls(
            bits.groupBy("block").agg(expr("bitmap_construct_agg(position) AS bits")),
            n_blocks,
            n_hashes,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IdBloomFilter:
        """Load a filter from a Parquet table written from ``as_table``."""
        table = spark.read.schema(_SCHEMA).parquet(path)
        n_blocks, n_hashes = table.select("n_blocks", "n_hashes").first() or (1, 1)
        return cls(table.select("block", "bits"), n_blocks, n_hashes)

    def as_table(self) -> DataFrame:
        """Return the filter's blocks and parameters as a DataFrame for storage."""
        return self.blocks.selectExpr(
            "*", f"{self.n_blocks}L AS n_blocks", f"{self.n_hashes} AS n_hashes"
        )

    @property
    def n_bytes(self) -> int:
        """The size of the filter in bytes."""
        return self.n_blocks * BLOCK_BITS // 8

    @property
    def fits_broadcast(self) -> bool:
        """Whether the filter is small enough to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    def keep_probable(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Keep rows whose id may be in the set. Rows are shuffled only if the filter is too large to broadcast."""
        hashed = _with_block(_with_hash(rows, id_column), self.n_blocks)
        if self.fits_broadcast:
            joined = hashed.join(broadcast(self.blocks), "block")
        else:
            joined = skew_join(hashed, self.blocks, "block")
        all_bits_set = " AND ".join(
            _is_bit_set_sql(_bit_position_sql(probe)) for probe in range(self.n_hashes)
        )
        return joined.filter(all_bits_set).drop("hash", "block", "bits")


def _with_hash(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.withColumn("hash", xxhash64(id_column))


def _with_block(hashed: DataFrame, n_blocks: int) -> DataFrame:
    return hashed.withColumn("block", pmod("hash", n_blocks))


def _bit_position_sql(probe: int) -> str:
    return f"pmod(xxhash64(hash, {probe}), {BLOCK_BITS})"


def _is_bit_set_sql(position: str) -> str:
    byte = f"int(conv(hex(substring(bits, int({position} div 8) + 1, 1)), 16, 10))"
    return f"bit_get({byte}, int({position} % 8)) = 1"
