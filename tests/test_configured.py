"""Tests for config files, the CLI and external services. No test opens a network connection."""

from __future__ import annotations

import io
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pagefold import cli
from pagefold.session import tune_shuffle_partitions
from pagefold.sinks.scratch import materialize
from pagefold.sinks.tables import WindowedOutput
from tests.support import (
    body,
    get_data_file_mtimes,
    fetch,
    lines,
    physical_plan,
    load_report,
    rows,
    write_archive,
)


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    records = [
        fetch("a"),
        fetch("b"),
        fetch("a", url="http://a.example/later", date="2010-11-01T00:00:00Z"),
    ]
    page = '<head><title>T</title></head><p>one<p><time datetime="2010-01-02">two</time><p>three'
    bodies = [
        body("a", page),
        body("a", page),
        body("b", "refused"),
        body("unselected", "x"),
    ]
    return write_archive(
        tmp_path_factory.mktemp("archive"), meta_records=records, data_records=bodies
    )


def write_config_file(config_dir: Path, name: str, **overrides) -> str:
    config = {
        "metaPath": "meta_records.parquet",
        "dataPath": "data_records.parquet",
        "filePath": name,
    }
    config |= {
        "partitionSize": 2,
        "dates": "2010-04-01 2010-10-01 2010-12-01",
    } | overrides
    (config_dir / f"{name}.json").write_text(json.dumps(config))
    return str(config_dir / f"{name}.json")


def test_cli_runs_valid_configs_and_reports_invalid_ones(
    spark, archive, tmp_path, output, capsys
):
    config_paths = [
        write_config_file(tmp_path, "documents"),
        write_config_file(tmp_path, "events", type="events"),
        write_config_file(tmp_path, "days", type="meta", url="http://a.example/later"),
        write_config_file(tmp_path, "faulty", type="links"),
        str(tmp_path / "empty.json"),
    ]
    (tmp_path / "empty.json").touch()
    assert (
        cli.main(
            ["run", *config_paths, "--input-root", archive, "--output-root", output]
        )
        == 1
    )
    entries = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [entry["problem"] for entry in entries if "problem" in entry] == [
        "type",
        "json",
    ]
    assert [
        entry["n_rows"] for entry in entries if entry.get("job_type") == "fragments"
    ] == [4, 3]
    assert sorted(path.name for path in Path(output).iterdir()) == [
        "days",
        "documents",
        "events",
    ]
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in get_data_file_mtimes(f"{output}/documents")
        )
        == 2
    )
    assert [line.split(";")[-1] for line in lines(f"{output}/events")] == [
        "2010-01-02T00:00:00Z"
    ] * 2
    assert lines(f"{output}/days/window_from=2010-10-01") == ["2010-11-01;True"]


def test_cli_lists_and_runs_individual_jobs(spark, archive, output, capsys):
    assert cli.main(["list"]) == 0
    assert "fold_versions: One version" in capsys.readouterr().out
    job_args = ["dates=2010-10-01 2011-01-01", 'sites=["a.example"]']
    assert (
        cli.main(["job", "fold_versions", archive, *job_args, "--result", output]) == 0
    )
    assert rows(spark.read.parquet(output), "url") == [("http://a.example/later",)]


def test_resume_does_not_rewrite_output(spark, archive, tmp_path, output):
    config_path = write_config_file(
        tmp_path, "documents", dates="2010-10-01 2010-12-01"
    )
    command = [
        "run",
        config_path,
        "--input-root",
        archive,
        "--output-root",
        output,
        "--resume",
        "--cut-by",
        "structure",
    ]
    assert cli.main(command) == 0
    mtimes = get_data_file_mtimes(output)
    assert cli.main(command) == 0
    assert mtimes and get_data_file_mtimes(output) == mtimes


@pytest.mark.parametrize("as_flags", [True, False])
def test_flags_or_config_set_partitions_and_windows_per_pass(
    spark, archive, tmp_path, output, monkeypatch, as_flags
):
    passes = []
    original_replace = WindowedOutput.replace

    def spy_replace(target, documents, windows, **kwargs):
        passes.append((len(windows), physical_plan(documents)))
        original_replace(target, documents, windows, **kwargs)

    def spy_materialize(parsed, *args):
        passes.append((0, physical_plan(parsed)))
        return materialize(parsed, *args)

    monkeypatch.setattr(WindowedOutput, "replace", spy_replace)
    monkeypatch.setattr("pagefold.plans.run.materialize", spy_materialize)
    flags = (
        ["--partitions", "3", "--parse-partitions", "5", "--windows-per-pass", "2"]
        if as_flags
        else []
    )
    overrides = (
        {} if as_flags else {"partitions": 3, "parsePartitions": 5, "windowsPerPass": 2}
    )
    config_path = write_config_file(tmp_path, "documents", **overrides)
    assert (
        cli.main(
            [
                "run",
                config_path,
                "--input-root",
                archive,
                "--output-root",
                output,
                "--resume",
                *flags,
            ]
        )
        == 0
    )
    (_, parse_plan), (n_windows, write_plan) = passes
    assert (
        n_windows == 2
        and ", 5), REPARTITION_BY_NUM" in parse_plan
        and ", 3), REPARTITION_BY_NUM" in write_plan
    )
    assert [
        window["documents"]
        for window in load_report(f"{output}/documents")["windows"].values()
    ] == [4, 3]


def test_config_accepts_landed_captures_as_input(
    spark, archive, empty_archive, tmp_path, output
):
    assert cli.main(["job", "land_captures", archive, f"output={tmp_path}"]) == 0
    paths = {
        "metaPath": f"{empty_archive}/meta_records.parquet",
        "capturesPath": f"{tmp_path}/captures.parquet",
    }
    config_path = write_config_file(tmp_path, "events", type="events", **paths)
    assert (
        cli.main(["run", config_path, "--input-root", archive, "--output-root", output])
        == 0
    )
    assert len(lines(f"{output}/events")) == 2


def test_config_accepts_bucketed_landed_pages_as_input(
    spark, archive, empty_archive, tmp_path, output
):
    assert (
        cli.main(["job", "land_pages", archive, f"output={tmp_path}", "buckets=2"]) == 0
    )
    paths = {
        "dataPath": f"{empty_archive}/data_records.parquet",
        "pagesPath": f"{tmp_path}/decoded_pages.parquet",
    }
    config_path = write_config_file(tmp_path, "events", type="events", **paths)
    assert (
        cli.main(["run", config_path, "--input-root", archive, "--output-root", output])
        == 0
    )
    assert len(lines(f"{output}/events")) == 2


def test_shuffle_partitions_scale_with_input_and_never_decrease(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    for input_bytes, expected in ((2**20, None), (2**40, "8192"), (2**35, "8192")):
        tune_shuffle_partitions(session, input_bytes)
        assert session.conf.get(conf_key, None) == expected


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in cli.get_jobs() if f"`{name}`" not in readme] == []
