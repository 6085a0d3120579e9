"""Clean daily price bars, engineer features, and keep views and a training table up to date."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from barframe.plans.refresh import apply_delivery, compact
from barframe.plans.run import STAGES, run, run_stage
from barframe.plans.stages import report_rejected_files
from barframe.plans.warehouse import Options, Warehouse
from barframe.queries.catalogue import all_queries
from barframe.schemas import INPUT_SCHEMAS
from barframe.session import create_session
from barframe.sources.bucketing import estimate_bucket_count, read_bucket_count
from barframe.sources.completion import UnfinishedOutputError
from barframe.sources.csv_files import files_to_feed, read_download_folder
from barframe.streaming.refresh import RefreshJob


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.command(options)
    except (
        FileExistsError,
        FileNotFoundError,
        UnfinishedOutputError,
        ValueError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or create_session()


def _run(options: argparse.Namespace) -> None:
    """Build every output from CSV downloads or from a Parquet table of raw bars."""
    spark = _get_session()
    path = options.csv or options.bars
    source = (
        read_download_folder(spark, path) if options.csv else spark.read.parquet(path)
    )
    root = options.warehouse
    buckets = (
        options.buckets
        or read_bucket_count(spark, root)
        or estimate_bucket_count(spark, path)
    )
    extras = dict(column.rsplit(":", 1) for column in options.extra)
    chosen = Options(
        options.time_zone, extras, options.export_keys, not options.no_refresh
    )
    warehouse = Warehouse(spark, root, buckets, None if chosen == Options() else chosen)
    run(warehouse, source, stop_after=options.stop_after)


def _resume(options: argparse.Namespace) -> None:
    """Finish the stages that are missing, unfinished or stale."""
    run(Warehouse(_get_session(), options.warehouse), resume=True)


def _rerun(options: argparse.Namespace) -> None:
    """Run one stage again from its saved input."""
    run_stage(Warehouse(_get_session(), options.warehouse), options.stage)


def _refresh(options: argparse.Namespace) -> None:
    """Fold newer CSV downloads or a Parquet delivery of the feed into every output."""
    spark = _get_session()
    warehouse = Warehouse(spark, options.warehouse)
    if options.csv:
        files = read_download_folder(spark, options.csv)
        apply_delivery(warehouse, options.name, files_to_feed(files))
        report_rejected_files(files, f"{warehouse.refused_files_path}-{options.name}")
    else:
        bars = spark.read.schema(_get_feed_schema(warehouse)).parquet(options.bars)
        apply_delivery(warehouse, options.name, bars)


def _get_feed_schema(warehouse: Warehouse) -> StructType:
    """A Parquet feed has the columns of a Parquet history, such as its kind of date."""
    history = warehouse.raw.history().schema
    fields = [*StructType.fromDDL(INPUT_SCHEMAS["bar_updates"])]
    fields += history.fields if "seq" in history.names else []
    return StructType(list({field.name: field for field in fields}.values()))


def _stream(options: argparse.Namespace) -> None:
    """Fold in the Parquet files of new bars that land in a folder."""
    spark = _get_session()
    job = RefreshJob(Warehouse(spark, options.warehouse))
    feed = spark.readStream.schema(_get_feed_schema(job.warehouse)).parquet(
        options.inbox
    )
    if options.every:
        job.start(feed, processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.drain(feed)


def _compact(options: argparse.Namespace) -> None:
    """Rebuild all outputs from the raw stage, merging settled months or changing the buckets."""
    compact(Warehouse(_get_session(), options.warehouse), options.buckets)


def _status(options: argparse.Namespace) -> None:
    """Show the state of each stage."""
    log = Warehouse(_get_session(), options.warehouse).log
    for name in STAGES:
        record = log.read(name)
        print(
            f"{name:10}{record['state']:10}{record.get('at', '')} {record.get('error', '')}"
        )


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder, and show or save its result."""
    result = all_queries()[options.name](_get_session(), options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__.splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barframe", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for command in (
        _run,
        _resume,
        _rerun,
        _refresh,
        _stream,
        _compact,
        _status,
        _query,
        _list,
    ):
        name, purpose = command.__name__.lstrip("_"), command.__doc__
        commands[name] = subparsers.add_parser(name, help=purpose, description=purpose)
        commands[name].set_defaults(command=command)
        if command not in (_query, _list):
            commands[name].add_argument(
                "warehouse", help="the folder that holds all outputs"
            )

    for name in ("run", "refresh"):
        source = commands[name].add_mutually_exclusive_group(required=True)
        source.add_argument("--csv", help="a SYMBOL_*.csv file, or a folder of them")
        source.add_argument(
            "--bars", help="a Parquet table of bars, numbered by arrival in seq"
        )
    commands["run"].add_argument(
        "--buckets", type=int, help="default: from the input's size"
    )
    commands["run"].add_argument(
        "--stop-after", help="a stage, or one output as views/daily_trend"
    )
    commands["run"].add_argument(
        "--time-zone", default="UTC", help="for dates given as instants"
    )
    commands["run"].add_argument(
        "--extra",
        action="append",
        default=[],
        metavar="NAME:TYPE",
        help="a column to carry along",
    )
    commands["run"].add_argument(
        "--export-keys", action="store_true", help="export symbol, date"
    )
    commands["run"].add_argument(
        "--no-refresh", action="store_true", help="no delivery follows"
    )
    commands["compact"].add_argument("--buckets", type=int, help="default: as before")
    commands["rerun"].add_argument(
        "stage", choices=[name for name in STAGES if name != "raw"]
    )
    commands["refresh"].add_argument(
        "--name", required=True, help="each name is applied once"
    )
    commands["stream"].add_argument(
        "--inbox", required=True, help="the folder to watch"
    )
    commands["stream"].add_argument(
        "--every", help="such as '5 minutes'; default: stop when idle"
    )
    commands["query"].add_argument("name", choices=all_queries(), metavar="name")
    commands["query"].add_argument(
        "--data", required=True, help="the folder of input tables"
    )
    commands["query"].add_argument(
        "--out", help="a new folder for the result as Parquet"
    )
    return parser
