"""Intermediate tables in the cluster's shared checkpoint folder.

They survive executor loss, truncate the lineage of iterative jobs and give Spark exact sizes for
query planning. Each application uses its own subfolder, which it deletes on exit.
"""

from __future__ import annotations

import atexit
import logging
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from pagefold.locations import Location
from pagefold.sinks.reports import ObservedCounts

_log = logging.getLogger(__name__)
_owned_folders: dict[str, str] = {}
_lock = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pagefold-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, valid until this application exits."""
    with _lock:
        checkpoint_folder = get_checkpoint_folder(spark)
        if checkpoint_folder not in _owned_folders:
            _owned_folders[checkpoint_folder] = (
                f"{checkpoint_folder.rstrip('/')}/pagefold-{uuid4().hex}"
            )
            atexit.register(
                _remove_scratch_folder,
                Location(spark, _owned_folders[checkpoint_folder]),
            )
    return f"{_owned_folders[checkpoint_folder]}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame, prefix: str = "table") -> DataFrame:
    """Write the rows to a scratch table and read them back, so they are computed only once."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(
    rows: DataFrame, prefix: str = "table"
) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the number of rows written."""
    observed = ObservedCounts(rows, n_rows="count(*)")
    return materialize(observed.rows, prefix), observed.counts()["n_rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse across actions and unpersist them on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _remove_scratch_folder(folder: Location) -> None:
    try:
        folder.file_system.delete(folder.hadoop_path, True)
    except (Py4JError, OSError) as error:
        _log.warning("the scratch folder of this run was left behind: %s", error)
