"""Command-line interface. See `python -m cardmart --help`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart.incremental.month_end import FEEDS, close_month
from cardmart.jobs import JOBS
from cardmart.model.star import StarSchema
from cardmart.plans.build import STAGES, Build
from cardmart.plans.export import register_export_views
from cardmart.plans.inputs import BuildInputs
from cardmart.plans.warehouse import LAYERS, Warehouse
from cardmart.reports.measures import ALL_MEASURES, KPIS, compute_measures
from cardmart.rules import SNAPSHOT_DATE
from cardmart.session import create_session
from cardmart.sources import files, schemas
from cardmart.sources.csv_lines import ingest_lines, read_lines
from cardmart.sources.label_file import convert_label_file, load_label_file
from cardmart.streaming.daily_kpis import DailyChannelKpis
from cardmart.streaming.fact_load import FactLoad
from cardmart.streaming.feed_checks import FeedChecks
from cardmart.streaming.segment_fraud import SegmentFraud
from cardmart.streaming.velocity_bursts import VelocityBursts

STREAMS = {job.name: job for job in (FactLoad, DailyChannelKpis, VelocityBursts)}
STREAMS_WITH_DIMENSIONS = {job.name: job for job in (SegmentFraud, FeedChecks)}

# Parsers for `--set` values, keyed by the type of the job parameter's default.
ARGUMENT_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    bool: lambda text: {"true": True, "false": False}[text],
    tuple: lambda text: tuple(
        int(item) if item.isdigit() else item for item in text.split(",")
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in JOBS.items():
            print(f"{name:28} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cardmart").setLevel(logging.INFO)
    return options.command(create_session(options.master), options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cardmart", description="Card analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: object, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        return subparser

    build = add_command(
        "build", _build, "Build and export the whole model from the five sources."
    )
    build.add_argument("source", help="folder of the sources")
    build.add_argument("warehouse")
    build.add_argument(
        "--format",
        choices=["raw", "csv", "parquet"],
        default="raw",
        help="raw: 3 CSV and 2 JSON",
    )
    build.add_argument(
        "--snapshot",
        type=date.fromisoformat,
        default=SNAPSHOT_DATE,
        help="the sources' last day",
    )
    build.add_argument("--resume", action="store_true", help="continue the last build")
    build.add_argument(
        "--stage", choices=STAGES, help="run only this stage of the last build"
    )
    build.add_argument(
        "--strict",
        action="store_true",
        help="stop at unreadable text; exit with 1 if a check fails",
    )
    build.add_argument(
        "--multiline",
        action="append",
        default=[],
        metavar="FILE",
        help="a CSV with line breaks",
    )
    build.add_argument(
        "--expect",
        action="append",
        default=[],
        metavar="TABLE=ROWS",
        help="rows due in any table",
    )

    merge = add_command(
        "merge",
        _merge,
        "Merge feed deliveries into a built model, refresh it and export it.",
    )
    merge.add_argument("warehouse")
    merge.add_argument(
        "--snapshot",
        type=date.fromisoformat,
        required=True,
        help="the new last day of the model",
    )
    merge.add_argument(
        "--no-export",
        action="store_true",
        help="skip the export, which rewrites the whole fact",
    )
    for feed in FEEDS:
        merge.add_argument(f"--{feed.replace('_', '-')}", metavar="PARQUET")

    publish = add_command(
        "publish", _publish, "Give the exported tables views in the catalog."
    )
    publish.add_argument("warehouse")
    publish.add_argument("database")

    stream = add_command(
        "stream", _stream, "Run a streaming job on the feeds in a landing folder."
    )
    stream.add_argument("job", choices=[*STREAMS, *STREAMS_WITH_DIMENSIONS])
    stream.add_argument("landing")
    stream.add_argument("output")
    stream.add_argument(
        "--dimensions", help="stored star or extract, for the jobs that look keys up"
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; by default, catch up and stop"
    )

    ingest = add_command(
        "ingest",
        _ingest,
        "Stage damaged transaction CSV files, and quarantine their bad lines.",
    )
    ingest.add_argument("files")
    ingest.add_argument("output")

    convert = add_command(
        "convert-labels", _convert_labels, "Convert the JSON label file to CSV."
    )
    convert.add_argument("file")
    convert.add_argument("output")

    load = add_command(
        "load-labels",
        _load_labels,
        "Stage a JSON label file; exit with 1 and change nothing if damaged.",
    )
    load.add_argument("file")
    load.add_argument("warehouse")

    measure = add_command(
        "measure", _measure, "Evaluate measures for any grouping and slicers."
    )
    measure.add_argument("data", help="stored star or extract")
    measure.add_argument(
        "--measures", nargs="+", choices=ALL_MEASURES, default=KPIS, metavar="MEASURE"
    )
    measure.add_argument("--by", nargs="+", default=[], metavar="ATTRIBUTE")
    measure.add_argument(
        "--where", action="append", default=[], metavar="ATTRIBUTE=MEMBER"
    )

    run = add_command("run", _run, "Run one job by name.")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data", help="extract or, for reports, stored star")
    run.add_argument("--output", help="folder for the tables of a job that stores some")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="join a list by commas",
    )

    sql = add_command(
        "sql",
        _sql,
        "Run a Spark SQL query over the staging, quarantine and model tables.",
    )
    sql.add_argument("warehouse")
    sql.add_argument("query")

    for subparser in (measure, run, sql):
        subparser.add_argument(
            "--save",
            help="new folder for the whole result as Parquet; by default it is shown",
        )

    tables = add_command(
        "tables",
        _tables,
        "Show where each table is now, and which folders are superseded.",
    )
    tables.add_argument("warehouse")
    add_command("jobs", None, "List the jobs.")
    return parser


def _build(spark: SparkSession, options: argparse.Namespace) -> int:
    if options.format == "parquet":
        inputs = BuildInputs.from_extract(spark, options.source)
    else:
        read_inputs = (
            BuildInputs.from_raw_files
            if options.format == "raw"
            else BuildInputs.from_csv_files
        )
        inputs = read_inputs(spark, options.source, multiline=options.multiline)
    expected_counts = {
        table: int(row_count)
        for table, row_count in (pair.split("=") for pair in options.expect)
    }
    warehouse = Warehouse(spark, options.warehouse)
    resume = options.resume or options.stage is not None
    build = Build(
        warehouse,
        inputs,
        resume=resume,
        snapshot=options.snapshot,
        expected=expected_counts,
        strict=options.strict,
    )
    checks_by_stage = (
        {options.stage: build.run_stage(options.stage)}
        if options.stage
        else build.run()
    )
    return int(
        options.strict
        and not all(
            check.passed for checks in checks_by_stage.values() for check in checks
        )
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    feeds = {
        feed: spark.read.schema(schemas.to_ddl(schemas.TABLES[feed])).parquet(path)
        for feed in FEEDS
        if (path := getattr(options, feed))
    }
    close_month(
        Warehouse(spark, options.warehouse),
        feeds,
        options.snapshot,
        export=not options.no_export,
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    register_export_views(Warehouse(spark, options.warehouse), options.database)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    if options.job in STREAMS:
        job = STREAMS[options.job](spark, options.output)
    elif options.dimensions:
        job = STREAMS_WITH_DIMENSIONS[options.job](
            StarSchema.open(spark, options.dimensions), options.output
        )
    else:
        raise SystemExit(f"{options.job} needs --dimensions")
    job.start(options.landing, options.every).awaitTermination()


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    ingest_lines(read_lines(spark, options.files), options.output)


def _convert_labels(spark: SparkSession, options: argparse.Namespace) -> None:
    convert_label_file(spark, options.file, options.output)


def _load_labels(spark: SparkSession, options: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, options.warehouse)
    return int(
        not load_label_file(
            warehouse.table("staging", "fraud_labels"), options.file, warehouse.root
        )
    )


def _measure(spark: SparkSession, options: argparse.Namespace) -> None:
    filters = defaultdict(list)
    for attribute, member in (pair.split("=", 1) for pair in options.where):
        filters[attribute].append(member)
    _write_or_show(
        compute_measures(
            StarSchema.open(spark, options.data), options.measures, options.by, filters
        ),
        options.save,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    parameters = inspect.signature(job).parameters
    parsers = {
        name: ARGUMENT_PARSERS[type(param.default)]
        for name, param in parameters.items()
        if type(param.default) in ARGUMENT_PARSERS
    }
    job_kwargs = {"output_dir": options.output} if "output_dir" in parameters else {}
    for name, _, raw_value in (pair.partition("=") for pair in options.set):
        if name not in parsers:
            raise SystemExit(
                f"{options.job} takes no '{name}'. It takes: {', '.join(parsers) or 'nothing'}"
            )
        job_kwargs[name] = parsers[name](raw_value)
    _write_or_show(job(spark, options.data, **job_kwargs), options.save)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    Warehouse(spark, options.warehouse).register_views()
    _write_or_show(spark.sql(options.query), options.save)


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    for layer in LAYERS:
        for table in warehouse.tables(layer).values():
            for path in table.locations():
                print(f"current     {path}")
            for path in table.superseded():
                print(f"superseded  {path}")
    for status, layer in (("current", "export"), ("superseded", "former_exports")):
        for name in files.list_names(spark, warehouse.layer(layer)):
            print(f"{status:12}{warehouse.layer(layer)}/{name}")


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(100, truncate=False)
