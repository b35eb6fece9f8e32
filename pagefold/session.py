"""Session settings that the jobs depend on, and helpers for running work in a session."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Days, weeks and months are UTC in every result.
    "spark.sql.session.timeZone": "UTC",
    # Joins on a hot key (content, URL or term) rely on Spark splitting skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A JSON object with duplicate keys is still valid; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance.
PREFERRED_SETTINGS = {
    # Parsing is slow per byte, so even a few megabytes of pages are worth spreading over all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Pages, replies and documents expand to many times their shuffle size, so larger partitions would spill.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Lets identical stages of an iterative job share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # A task that writes to a few partitions keeps a file open in each, instead of sorting and spilling all its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

INPUT_BYTES_PER_PARTITION = 128 * 2**20
MAX_SHUFFLE_PARTITIONS = 200_000
MAX_CONCURRENT_ACTIONS = 4


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and the preferred settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return apply_default_settings(spark, PREFERRED_SETTINGS)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Apply each setting that is not already set in the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings like ``apply_default_settings``, and unset the applied ones on exit."""
    missing_settings = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    apply_default_settings(spark, missing_settings)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


def tune_shuffle_partitions(
    spark: SparkSession,
    input_bytes: int,
    partition_bytes: int = INPUT_BYTES_PER_PARTITION,
) -> None:
    """Raise the initial shuffle partition count to suit the input size; AQE coalesces small partitions."""
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    target_partitions = min(input_bytes // partition_bytes, MAX_SHUFFLE_PARTITIONS)
    if target_partitions > int(
        spark.conf.get(config_key, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(config_key, target_partitions)


def build_session(
    name: str = "pagefold", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session. Master and resources are left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def local_settings(cores: int, memory: str = "6g") -> dict[str, str]:
    """Return settings for a local session with minimal logging, and GC tuned for throughput over pause time."""
    java_options = (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn2g -XX:MetaspaceSize=512m"
    )
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": f"-XX:+IgnoreUnrecognizedVMOptions {java_options}",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that one can use the cores another leaves idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with their tasks, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
