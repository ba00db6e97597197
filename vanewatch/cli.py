"""Command-line interface: one subcommand per job, with options from its signature, and one for predefined queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from vanewatch.jobs import archive, backfill, dashboard, flows, repair, results, series
from vanewatch.operators.dashboard import MIN_ROWS, MAX_ROWS
from vanewatch.plans.catalog import QUERIES
from vanewatch.session import get_or_create_session
from vanewatch.sources.archives import OBJECT_LAYOUTS
from vanewatch.sources.messages import open_messages
from vanewatch.sources.serving import DATABASE_TABLES, open_serving_store
from vanewatch.sources.tables import write_table
from vanewatch.streaming import alerts, city_tables, ingest, measurements
from vanewatch.streaming.series import WINDOW_VIEWS, track_windows

JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "publish": ingest.publish_responses,
    "republish": repair.republish_lost,
    "relay": ingest.relay_messages,
    "screen": ingest.screen_messages,
    "archive-parquet": ingest.archive_as_parquet,
    "archive-json": ingest.archive_as_json,
    "subscribe": ingest.subscribe_to_readings,
    "serve": dashboard.serve_dashboard,
    "track-windows": track_windows,
    "track-conditions": city_tables.track_current_conditions,
    "track-averages": city_tables.track_city_averages,
    "track-publishing": measurements.track_publishing,
    "first-copies": measurements.pass_first_copies,
    "alert-jumps": alerts.alert_on_jumps,
    "alert-departures": alerts.alert_on_departures,
    "read": results.read_result,
    "snapshot": archive.rebuild_snapshot,
    "validate": archive.validate_archive,
    "compact": archive.compact_objects,
    "summarise": archive.summarise_days,
    "backfill-counts": backfill.backfill_counts,
    "backfill-temperatures": backfill.backfill_temperatures,
    "deduplicate": series.write_deduplicated,
    "downsample": series.write_downsampled,
    "merge-spellings": series.write_respelt,
    "active-cities": series.count_active_cities,
    "dashboard": dashboard.refresh_dashboard,
    "chart": dashboard.temperature_chart,
    "live-path": flows.run_live_path,
    "dashboard-path": flows.run_dashboard_path,
    "archive-path": flows.run_archive_path,
    "dated-path": flows.run_dated_path,
    "all-paths": flows.run_all_paths,
    "replay-dashboard": flows.replay_dashboard,
}


def row_limit(text: str) -> int:
    """Parse and validate the dashboard row limit before Spark starts."""
    if not MIN_ROWS <= int(text) <= MAX_ROWS:
        raise argparse.ArgumentTypeError(f"must be from {MIN_ROWS} to {MAX_ROWS}")
    return int(text)


_MESSAGE_SOURCE_HELP = (
    "a folder or kafka://host:port/topic, with any options of the source as ?name=value"
)

# argparse settings keyed by job parameter name. A given name has the same meaning in every job.
_OPTIONS = {
    "source": {
        "type": open_messages,
        "help": f"messages to read: {_MESSAGE_SOURCE_HELP}",
    },
    "messages": {
        "type": open_messages,
        "help": f"where messages are published: {_MESSAGE_SOURCE_HELP}",
    },
    "serving": {"help": "the serving tables: a folder, or a jdbc: URL"},
    "responses": {"help": "folder of landed API responses"},
    "objects": {"help": "the dated JSON archive"},
    "layout": {
        "choices": list(OBJECT_LAYOUTS),
        "help": "objects as rows of a Parquet table, JSON lines or files",
    },
    "days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "read only the folders of these days, as YYYY-MM-DD",
    },
    "roster": {"help": "table of the polled cities"},
    "archive": {"help": "folder of the columnar archive"},
    "snapshot": {"help": "folder of the city snapshot; it is replaced"},
    "sketches": {"help": "folder of the per-minute sketches"},
    "target": {"help": "folder the job writes to"},
    "job": {"choices": list(results.READERS), "help": "the job that keeps the table"},
    "table": {"help": "that job's target folder"},
    "quarantine": {"help": "folder for the rows that are set aside"},
    "progress": {
        "help": "durable, shared folder for offsets and state; keep it to resume"
    },
    "every": {
        "help": "run continuously at an interval such as '10 seconds'; otherwise catch up and stop"
    },
    "file_format": {
        "choices": ["parquet", "json"],
        "help": "format of the landed files",
    },
    "series": {
        "nargs": "+",
        "choices": list(DATABASE_TABLES),
        "help": "which series to serve",
    },
    "view": {"choices": list(WINDOW_VIEWS), "help": "which windows to keep"},
    "lateness_s": {"type": int, "help": "seconds a window stays open after its end"},
    "jump_c": {
        "type": float,
        "help": "largest change, in degrees, that raises no alert",
    },
    "departure_c": {
        "type": float,
        "help": "largest departure, in degrees, that raises no alert",
    },
    "recent_hours": {"type": int, "help": "whole hours that keep their minutes"},
    "limit": {
        "type": row_limit,
        "help": f"recent rows to load, {MIN_ROWS} to {MAX_ROWS}",
    },
    "city": {"help": "narrow the temperature panels to this city"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or query. If it returns a DataFrame, print a preview or write it to `--output`."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    output_path = options.pop("output", None)
    preview_rows = options.pop("show", None)
    if "serving" in options:
        jdbc_file = options.pop("jdbc_options")
        options["serving"] = open_serving_store(
            options["serving"], json.loads(jdbc_file.read_text()) if jdbc_file else None
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vanewatch").setLevel(logging.INFO)
    run = QUERIES[options.pop("name")].run if command == "query" else JOBS[command]
    result_df = run(get_or_create_session(f"vanewatch {command}"), **options)
    if output_path:
        write_table(result_df, output_path)
    elif result_df is not None:
        result_df.show(preview_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="vanewatch", description="Jobs and queries over weather observations."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )

    query_parser = subparsers.add_parser(
        "query",
        help="Run a ready-made query over a data folder.",
        epilog="queries:\n"
        + "\n".join(
            f"  {name}\n      {entry.summary}" for name, entry in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument(
        "--data-dir", required=True, help="folder holding the tables"
    )
    _add_result_options(query_parser)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    signature = inspect.signature(job)
    for parameter in list(signature.parameters.values())[1:]:
        required_or_default = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **required_or_default,
            **_OPTIONS[parameter.name],
        )
    if "serving" in signature.parameters:
        parser.add_argument(
            "--jdbc-options",
            type=Path,
            help="JSON file of JDBC options, such as user and password",
        )
    if signature.return_annotation is DataFrame:
        _add_result_options(parser)


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="save the result as a new Parquet table")
    parser.add_argument(
        "--show", type=int, default=20, help="rows of the result to print otherwise"
    )
