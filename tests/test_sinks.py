from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from pagefold.locations import Location
from pagefold.sinks.scratch import materialize, get_checkpoint_folder
from pagefold.sinks.tables import WindowedOutput, write_new_tables
from tests.support import lines, rows

JANUARY, FEBRUARY, MARCH = (date(2010, month, 1) for month in (1, 2, 3))
SCHEMA = "id int, value string"


def pairs(spark, values_sql: str):
    return spark.sql(
        f"SELECT id, string(value) FROM VALUES {values_sql} AS pairs(id, value)"
    )


def test_rerun_overwrites_only_target_windows_including_empty_ones(spark, output):
    def create_df(*records):
        return spark.createDataFrame(list(records), "line string, window_from date")

    sink = WindowedOutput(spark, output, "text")
    sink.replace(
        create_df(("a", JANUARY), ("b", FEBRUARY), ("c", MARCH)),
        [JANUARY, FEBRUARY, MARCH],
    )
    unrelated_file = Path(output, "_notes.txt")
    unrelated_file.write_text("kept")
    sink.replace(create_df(("new", FEBRUARY)), [FEBRUARY, MARCH])
    assert lines(output) == ["a", "new"]
    assert rows(sink.read("line string, window_from date")) == [
        ("a", JANUARY),
        ("new", FEBRUARY),
    ]
    assert unrelated_file.exists()


def test_multi_table_write_can_be_retried_after_failure(spark, output, monkeypatch):
    valid_df = spark.range(3)
    failing_df = spark.range(3).selectExpr("1 div (id - 2) AS id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_new_tables(output, first=valid_df, second=failing_df)
    assert not list(Path(output).glob("*.parquet"))

    def move_then_fail(self, path, original_move=Location.move_to):
        original_move(self, path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_then_fail)
        write_new_tables(output, first=valid_df, second=valid_df)
    assert [
        rows(df) for df in write_new_tables(output, first=valid_df, second=valid_df)
    ] == [rows(valid_df)] * 2


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
