"""Sharded Parquet tables that support hard deletes without a full rewrite.

Every row belongs to a shard, a folder of files numbered by the ``shelf`` column. An update writes only the affected
shards into a new generation, whose single commit marker then switches all tables atomically.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pagefold.locations import Location
from pagefold.operators.skew import skew_join
from pagefold.session import run_concurrently
from pagefold.sinks.tables import (
    get_current_generation,
    list_generations,
    new_generation,
)

_MANIFEST_FILE = "_contents.json"


class ShardUpdate(NamedTuple):
    """Rows to write, each with its shard id in ``shelf``, and the shards whose existing rows they replace.

    Set ``gathered`` if the rows are already partitioned by shard, to write them without a shuffle.
    """

    rows: DataFrame
    replaced: Sequence[int] = ()
    gathered: bool = False


class ShardedTables:
    """Tables in one folder that are updated together atomically. ``options`` are per-table Parquet write options."""

    def __init__(
        self, spark: SparkSession, folder: str, **options: Mapping[str, str]
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._options = options
        self._own_generations: set[str] = set()

    def exist(self) -> bool:
        """Return whether any update has been committed."""
        return bool(self._contents())

    def read(self, table: str, shards: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows of the given shards (all by default), including the ``shelf`` column."""
        entry = self._contents()[table]
        schema = StructType.fromJson(entry["schema"])
        paths = [
            f"{self._folder}/{name}"
            for name in entry["folders"]
            if shards is None or _shelf(name) in shards
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def without(self, table: str, key: str, keys_to_delete: DataFrame) -> ShardUpdate:
        """Build an update that deletes the rows whose ``key`` appears in ``keys_to_delete``."""
        affected_shards = (
            skew_join(self.read(table), keys_to_delete, key, "left_semi")
            .select("shelf")
            .distinct()
        )
        shards = [shard for (shard,) in affected_shards.collect()]
        return ShardUpdate(
            skew_join(self.read(table, shards), keys_to_delete, key, "left_anti"),
            shards,
        )

    def apply(self, **updates: ShardUpdate) -> None:
        """Update the named tables atomically; if the job is interrupted, none of them changes."""
        manifest = self._contents()
        with new_generation(self._spark, self._folder) as path:
            generation = path.rpartition("/")[2]
            self._own_generations.add(generation)
            run_concurrently(
                self._spark,
                *(
                    partial(self._write, path, table, update)
                    for table, update in updates.items()
                ),
            )
            for table, (rows, replaced, _) in updates.items():
                retained = [
                    name
                    for name in manifest.get(table, {}).get("folders", [])
                    if _shelf(name) not in replaced
                ]
                written = self._below(f"{generation}/{table}")
                manifest[table] = {
                    "schema": rows.schema.jsonValue(),
                    "folders": retained + written,
                }
            Location(self._spark, f"{path}/{_MANIFEST_FILE}").write_text(
                json.dumps(manifest)
            )

    def erase_replaced(self) -> list[str]:
        """Delete the folders that this instance wrote and the manifest no longer references.

        Data from earlier runs is never deleted. Their unreferenced folders are returned for the owner to delete.
        """
        referenced = {
            name for entry in self._contents().values() for name in entry["folders"]
        }
        generations = list_generations(self._spark, self._folder)
        stored = {
            name
            for gen in generations
            for table in self._below(gen)
            for name in self._below(table)
        }
        stale_paths = []
        for name in sorted(stored - referenced):
            folder = Location(self._spark, f"{self._folder}/{name}")
            is_owned = name.partition("/")[0] in self._own_generations
            if not (is_owned and folder.file_system.delete(folder.hadoop_path, True)):
                stale_paths.append(f"{self._folder}/{name}")
        return stale_paths

    def _contents(self) -> dict[str, dict]:
        try:
            generation_path = get_current_generation(self._spark, self._folder)
        except FileNotFoundError:
            return {}
        return json.loads(
            Location(self._spark, f"{generation_path}/{_MANIFEST_FILE}").read_text()
        )

    def _write(self, generation_path: str, table: str, update: ShardUpdate) -> None:
        df = update.rows.withColumn("on_shelf", col("shelf"))
        if not update.gathered:
            # Rebalancing avoids small files in each shard, and splits a shard that is too large for one task.
            df = df.hint("rebalance", col("on_shelf"))
        df.write.options(**self._options.get(table, {})).parquet(
            f"{generation_path}/{table}", partitionBy="on_shelf"
        )

    def _below(self, relative_path: str) -> list[str]:
        entries = Location(self._spark, f"{self._folder}/{relative_path}").names()
        return [
            f"{relative_path}/{entry}"
            for entry in entries
            if entry not in ("_SUCCESS", _MANIFEST_FILE)
        ]


def _shelf(folder: str) -> int:
    return int(folder.rpartition("=")[2])
