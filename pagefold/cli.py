"""Command-line interface for running JSON configurations, or a single job or stream by name."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from pagefold import plans
from pagefold.locations import Location
from pagefold.operators.selection import STANDARD_DATES
from pagefold.plans import configured
from pagefold.plans.run import Fragmenter, Run
from pagefold.services.calls import collection_at, segmenter_at
from pagefold.session import build_session, tune_shuffle_partitions
from pagefold.streaming.captures import (
    AvailabilityTrackingJob,
    CaptureIngestionJob,
    PagePairingJob,
    VersionTrackingJob,
)
from pagefold.streaming.indexing import EventTracking, SearchIndexing
from pagefold.streaming.job import StreamJob, read_inbox
from pagefold.streaming.monitoring import (
    CrawlActivityJob,
    OutageAlertJob,
    UrlTrackingJob,
)

_JOB_MODULES = [
    import_module(f"{plans.__name__}.{module.name}")
    for module in iter_modules(plans.__path__)
]

# Streaming job factories. Each takes a run (which supplies sites, dates and static tables) and an output directory.
STREAMS: dict[str, Callable[[Run, str], StreamJob]] = {
    "captures": lambda run, output: CaptureIngestionJob(run.spark, output),
    "versions": lambda run, output: VersionTrackingJob(
        run.spark, output, run.selection
    ),
    "availability": lambda run, output: AvailabilityTrackingJob(
        run.spark, output, run.selection.sites
    ),
    "page_pairs": lambda run, output: PagePairingJob(run.spark, output),
    "search_index": SearchIndexing,
    "events": EventTracking,
    "url_states": lambda run, output: UrlTrackingJob(run.spark, output),
    "crawl_activity": lambda run, output: CrawlActivityJob(run.spark, output),
    "outage_alerts": lambda run, output: OutageAlertJob(run.spark, output),
}


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that require only a Spark session and an archive directory, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a configuration was rejected or a window failed."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pagefold").setLevel(logging.INFO)
    if options.command == "list":
        for name, job in sorted(get_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    return {"run": _run_configs, "job": _run_job, "stream": _run_stream}[
        options.command
    ](build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pagefold", description="Spark jobs for web archives."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser(
        "run",
        help="run the fragments, events or meta job that each configuration asks for",
    )
    run.add_argument(
        "configs", nargs="+", metavar="CONFIG", help="path of a JSON configuration"
    )
    run.add_argument("--input-root", help="folder that relative input paths start from")
    run.add_argument(
        "--output-root", help="folder below which every filePath is placed"
    )
    run.add_argument(
        "--segmenter-url",
        help="ask this service about pages that have no usable stored reply",
    )
    run.add_argument("--segmenter-method", choices=("POST", "GET"), default="POST")
    run.add_argument(
        "--cut-by",
        choices=("blocks", "structure"),
        default="blocks",
        help="used without any replies",
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="index window by window and skip those already finished",
    )
    run.add_argument(
        "--search-url",
        help="also send the documents to this update address of a search collection",
    )
    run.add_argument(
        "--partitions",
        type=int,
        help="the number of tasks that write documents or events",
    )
    run.add_argument(
        "--parse-partitions",
        type=int,
        help="the number of tasks that cut pages up or ask the segmenter",
    )
    run.add_argument(
        "--windows-per-pass",
        type=int,
        default=1,
        help="with --resume: the windows that share one scan",
    )

    stream = subparsers.add_parser(
        "stream", help="keep a table current while files arrive"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "inbox", help="folder with a subfolder of Parquet files for each arriving table"
    )
    stream.add_argument(
        "output", help="folder for the stream's tables and its saved progress"
    )
    stream.add_argument(
        "--archive", help="folder with the site list and the tables that do not arrive"
    )
    stream.add_argument(
        "--dates",
        default=STANDARD_DATES,
        help="the days that bound the windows, separated by spaces",
    )
    stream.add_argument(
        "--every",
        help="keep running with a batch at this interval, such as '5 minutes'",
    )

    job = subparsers.add_parser("job", help="run one job over an archive")
    job.add_argument(
        "name",
        choices=sorted(get_jobs()),
        metavar="NAME",
        help="one of the names that 'list' prints",
    )
    job.add_argument("archive", help="folder with the archive's tables")
    job.add_argument(
        "parameters",
        nargs="*",
        type=_parameter,
        metavar="KEY=VALUE",
        help="VALUE is JSON or plain text",
    )
    for subparser in (stream, job):
        subparser.add_argument(
            "--result",
            help="new folder for the result as Parquet; else its first rows are shown",
        )
    return parser


def _parameter(text: str) -> tuple[str, object]:
    key, value = text.split("=", 1)
    try:
        return key, json.loads(value)
    except json.JSONDecodeError:
        return key, value


def _run_configs(spark: SparkSession, options: argparse.Namespace) -> int:
    runtime_options = configured.Surroundings(
        input_root=options.input_root,
        output_root=options.output_root,
        segmenter=options.segmenter_url
        and segmenter_at(options.segmenter_url, method=options.segmenter_method),
        collection=options.search_url and collection_at(options.search_url),
        own_fragmenter=Fragmenter[options.cut_by.upper()],
        resume=options.resume,
        segmenter_method=options.segmenter_method,
        partitions=options.partitions,
        parse_partitions=options.parse_partitions,
        windows_per_pass=options.windows_per_pass,
    )
    config_errors, results = configured.run_config_files(
        spark, options.configs, runtime_options
    )
    for name, error in config_errors.items():
        print(json.dumps({"config_name": name, "problem": error}))
    for result in results:
        print(json.dumps(result._asdict(), default=str))
    return int(bool(config_errors) or any(result.error for result in results))


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    tune_shuffle_partitions(spark, Location(spark, options.archive).size())
    return _output_result(
        get_jobs()[options.name](spark, options.archive, **dict(options.parameters)),
        options.result,
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    sites = None if options.archive else []
    run = Run.over(spark, options.archive or options.inbox, sites, options.dates)
    job = STREAMS[options.name](run, options.output)
    input_streams = (
        read_inbox(spark, f"{options.inbox}/{table}", table) for table in job.inputs
    )
    job.start(*input_streams, every=options.every).awaitTermination()
    return _output_result(job.read(), options.result)


def _output_result(df: DataFrame, output_dir: str | None) -> int:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)
    return 0
