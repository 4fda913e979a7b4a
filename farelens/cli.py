"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date, datetime, timedelta
from typing import Any, Literal, get_args

from pyspark.sql import DataFrame

from farelens.forest.training import DEFAULT_FOREST_SETTINGS, ForestSettings
from farelens.operators.cleaning import clean_trips, conform_to_schema
from farelens.operators.windows import LoadWindow, daily_windows, monthly_windows
from farelens.plans import (
    checks,
    detection,
    exports,
    file_loading,
    loading,
    marts,
    refresh,
)
from farelens.plans.compaction import TARGET_FILE_BYTES, compact_days
from farelens.plans.registry import ModelStore, score_days
from farelens.plans.repair import repair as repair_period
from farelens.queries import all_queries
from farelens.schema import BATCH_LINE_SCHEMA, FEED_SCHEMA, to_ddl
from farelens.session import build_session
from farelens.sources.batch_lines import read_batch_lines
from farelens.sources.key_index import rebuild_key_index
from farelens.sources.rewrite import list_partition_folders
from farelens.sources.warehouse import Warehouse
from farelens.streaming import alerts, corrections, monitors, scoring
from farelens.streaming import loading as stream_loading
from farelens.streaming.messages import Receipts, message_table
from farelens.streaming.replay import (
    BYTES_PER_TRIGGER,
    read_landing_stream,
    run_available_now,
)

log = logging.getLogger(__name__)

StreamJobName = Literal[
    "load", "upsert", "files", "summary", "score", "quality", "alerts", "gaps"
]

_TIME_FORMATS = {date: "YYYY-MM-DD", datetime: "YYYY-MM-DDTHH:MM"}


def load(warehouse: Warehouse, source: str, first_day: date) -> None:
    """Load the 31-day window starting on the first day into the raw table."""
    loading.load_window(_trips(warehouse, source), first_day, warehouse.raw_trips())


def backfill(
    warehouse: Warehouse, source: str, first_month: date, last_month: date
) -> None:
    """Load one window per month, skipping windows completed by a previous run."""
    windows = monthly_windows(first_month, last_month)
    journal = warehouse.table("load_journal")
    validation_results = loading.resume_backfill(
        _trips(warehouse, source), windows, warehouse.raw_trips(), journal
    )
    if failed := [
        str(result.window.start) for result in validation_results if result.problems
    ]:
        raise loading.GateError(f"These windows were skipped: {', '.join(failed)}")


def catch_up(
    warehouse: Warehouse, source: str, first_day: date, last_day: date
) -> None:
    """Backfill days with source trips that are missing from the raw table."""
    report = loading.backfill_incomplete_days(
        _trips(warehouse, source), first_day, last_day, warehouse.raw_trips()
    )
    report.filter("outcome = 'loaded'").show(len(daily_windows(first_day, last_day)))


def export(warehouse: Warehouse, source: str, first_day: date) -> None:
    """Export the 31-day window starting on the first day as CSV to the warehouse's exports directory."""
    exports.export_windows(
        _trips(warehouse, source),
        [LoadWindow.opening(first_day)],
        f"{warehouse.location}/exports",
    )


def load_exports(warehouse: Warehouse, first_month: date, last_month: date) -> None:
    """Load the exports for a range of months, skipping those loaded by a previous run."""
    windows = monthly_windows(first_month, last_month)
    progress = warehouse.table("export_progress")
    if rejected := exports.load_exports(
        f"{warehouse.location}/exports", windows, warehouse.raw_trips(), progress
    ):
        raise loading.GateError(
            f"These exports were rejected: {', '.join(str(window.start) for window in rejected)}"
        )


def load_files(warehouse: Warehouse, folder: str) -> None:
    """Validate the numbered CSV batch files in a folder, load the valid ones, and save each file's validation result."""
    validation_results = file_loading.load_files(
        read_batch_lines(warehouse.spark, folder), warehouse.raw_trips()
    )
    warehouse.table("file_grades").replace(validation_results)


def repair(warehouse: Warehouse, source: str, first_day: date, last_day: date) -> None:
    """Reconcile a date range with the source: insert missing trips, update corrected ones and delete withdrawn ones."""
    repair_period(
        _trips(warehouse, source),
        LoadWindow(first_day, last_day + timedelta(1)),
        warehouse.raw_trips(),
    )


def compact(
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact the raw table's small files for a date range."""
    compact_days(
        warehouse.raw_trips(),
        [window.start for window in daily_windows(first_day, last_day)],
        file_bytes,
    )


def reindex(warehouse: Warehouse) -> None:
    """Rebuild the raw table's key index, compacting its small files and scaling its buckets to the table size."""
    rebuild_key_index(warehouse.raw_trips())


def build_marts(warehouse: Warehouse) -> None:
    """Publish the cleaned view and rebuild the summary and feature marts."""
    marts.build_marts(warehouse, warehouse.raw_trips().name)


def check_keys(warehouse: Warehouse) -> None:
    """Check that the keys of the raw table and the marts are unique and non-null."""
    if failed := checks.check_keys(warehouse):
        raise loading.GateError(f"These tests failed: {', '.join(failed)}")


def check_freshness(warehouse: Warehouse, as_of: datetime) -> None:
    """Check the age of the latest raw trip as of a UTC timestamp, overall and per company."""
    if checks.check_freshness(warehouse, as_of) == "error":
        raise loading.GateError("The raw table is out of date.")


def detect(warehouse: Warehouse, settings: ForestSettings) -> None:
    """Train a forest on the feature mart and overwrite the results table."""
    features = warehouse.table(marts.FEATURE_TABLE)
    results = warehouse.table(detection.RESULTS_TABLE)
    detection.detect_anomalies(features, results, settings)


def write_reports(warehouse: Warehouse) -> None:
    """Overwrite the seven report tables."""
    refresh.write_reports(warehouse)


def full_refresh(
    warehouse: Warehouse,
    source: str,
    first_month: date,
    last_month: date,
    settings: ForestSettings,
) -> None:
    """Backfill, build the marts, detect anomalies and write the reports."""
    refresh.full_refresh(
        _trips(warehouse, source), first_month, last_month, warehouse, settings
    )


def retrain(warehouse: Warehouse, version: int, settings: ForestSettings) -> None:
    """Train a forest on the raw table and register it under a version number."""
    ModelStore.open(warehouse).retrain(
        clean_trips(warehouse.raw_trips().read()), version, settings
    )


def score(warehouse: Warehouse, first_day: date, last_day: date) -> None:
    """Score a date range of the raw table with the latest registered model, reading only those partitions."""
    days = [window.start for window in daily_windows(first_day, last_day)]
    scored_table = warehouse.table("scored_trips", partition_by="trip_date")
    score_days(warehouse.raw_trips(), days, ModelStore.open(warehouse), scored_table)


def stream(
    warehouse: Warehouse,
    job: StreamJobName,
    landing: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> None:
    """Run a streaming job on the new Parquet files in the landing folder, then stop."""
    input_stream = read_landing_stream(
        warehouse.spark,
        landing,
        to_ddl(BATCH_LINE_SCHEMA if job == "files" else FEED_SCHEMA),
        bytes_per_trigger,
    )
    match job:
        case "load":
            writer = stream_loading.load_feed(input_stream, warehouse.raw_trips())
        case "upsert":
            writer = corrections.upsert_feed(input_stream, warehouse.raw_trips())
        case "files":
            writer = stream_loading.load_arriving_files(
                input_stream, warehouse.raw_trips(), warehouse.table("file_ledger")
            )
        case "summary":
            trips = warehouse.raw_trips("feed_trips")
            summary = marts.get_or_create_summary_table(warehouse, "feed_summary")
            writer = stream_loading.summarize_feed(input_stream, trips, summary)
        case "score":
            store = ModelStore.open(warehouse)
            detector = store.detector(store.newest_version())
            writer = scoring.score_feed(
                input_stream, detector, message_table(warehouse, "scored_messages")
            )
        case "quality":
            writer = monitors.monitor_quality(
                input_stream, monitors.quality_increments_table(warehouse)
            )
        case "alerts":
            writer = alerts.alert_on_fares(
                input_stream, message_table(warehouse, "fare_alerts")
            )
        case "gaps":
            writer = monitors.monitor_freshness(
                input_stream, warehouse.table("feed_activity")
            )
    run_available_now(writer, f"{warehouse.location}/_checkpoints/{job}")
    if job == "gaps":
        warehouse.table("feed_gaps").replace(
            monitors.find_activity_gaps(warehouse.table("feed_activity").read())
        )


def compact_streams(warehouse: Warehouse, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact the files and rows written by the score, quality, alerts and gaps streams. Stop those streams first."""
    increments = monitors.quality_increments_table(warehouse)
    fare_alerts = message_table(warehouse, "fare_alerts")
    monitors.compact_increments(increments)
    monitors.compact_activity(warehouse.table("feed_activity"))
    receipt_tables = (
        Receipts.beside(output).table for output in (increments, fare_alerts)
    )
    for table in (
        message_table(warehouse, "scored_messages"),
        fare_alerts,
        *receipt_tables,
    ):
        if list_partition_folders(table, table.folder()):
            compact_days(table, file_bytes=file_bytes)


def query(warehouse: Warehouse, name: str, data: str) -> None:
    """Run a predefined query on a folder of input tables and save the result as the table NAME_result."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(
            f"There is no query named {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    warehouse.table(f"{name}_result").replace(
        queries[name](warehouse.spark, data)
    ).show()


COMMANDS = (
    load,
    backfill,
    catch_up,
    export,
    load_exports,
    load_files,
    repair,
    compact,
    reindex,
    build_marts,
    check_keys,
    check_freshness,
    detect,
    write_reports,
    full_refresh,
    retrain,
    score,
    stream,
    compact_streams,
    query,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a batch or table fails its data quality checks."""
    options = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelens").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(options.pop("local"))
    try:
        command(
            Warehouse.open(spark, options.pop("namespace"), options.pop("warehouse")),
            **options,
        )
    except loading.GateError as exc:
        log.error("%s", exc)
        return 1
    return 0


def _parse_args(argv: Sequence[str] | None) -> dict[str, Any]:
    """Parse the arguments into a dict, grouping the forest options under ``settings``."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    if forest_options := {
        name: options.pop(name)
        for name in asdict(DEFAULT_FOREST_SETTINGS)
        if name in options
    }:
        try:
            options["settings"] = ForestSettings(**forest_options)
        except ValueError as exc:
            parser.error(str(exc))
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="farelens", description="Load taxi trips, build marts and find anomalies."
    )
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--namespace",
        default="taxi",
        help="catalog namespace of the tables (default: taxi)",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        _add_command_options(
            command,
            subcommands.add_parser(
                name, help=command.__doc__, description=command.__doc__
            ),
        )
    return parser


def _add_command_options(command: Callable, parser: argparse.ArgumentParser) -> None:
    """Add an option for each parameter after ``warehouse``, required unless the parameter has a default."""
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        if parameter.annotation is ForestSettings:
            for field in fields(ForestSettings):
                parser.add_argument(
                    _option_flag(field.name),
                    type=field.type,
                    default=field.default,
                    help="default: %(default)s",
                )
        elif parameter.default is parameter.empty:
            parser.add_argument(
                _option_flag(parameter.name),
                required=True,
                **_argument_kwargs(parameter.annotation),
            )
        else:
            kwargs = _argument_kwargs(parameter.annotation)
            parser.add_argument(
                _option_flag(parameter.name),
                default=parameter.default,
                help="default: %(default)s",
                **kwargs,
            )


def _option_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _argument_kwargs(annotation: type) -> dict[str, Any]:
    if choices := get_args(annotation):
        return {"choices": choices}
    if annotation in _TIME_FORMATS:
        return {"type": annotation.fromisoformat, "metavar": _TIME_FORMATS[annotation]}
    return {"type": annotation}


def _trips(warehouse: Warehouse, path: str) -> DataFrame:
    return conform_to_schema(warehouse.spark.read.parquet(path))
