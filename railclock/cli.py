"""CLI for loading rail data, publishing reports, running plans and starting streams."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from railclock.datasets.tables import TABLE_SPECS, Selection, Tables
from railclock.errors import AuditError
from railclock.jobs import (
    archive,
    delivery,
    dimensions,
    normalize,
    publish,
    resume,
    training,
    trip_load,
)
from railclock.model.tree import LateModel
from railclock.plans.catalog import discover_plans, parse_options, get_plan_options
from railclock.schemas import SERVICES, PARTITION_COLUMNS
from railclock.session import build_session
from railclock.sources.csv_files import explained_refusals
from railclock.sources.layouts import PLAIN_TABLES
from railclock.sources.parquet import write_table
from railclock.sources.yearly_files import read_stop_events
from railclock.streaming import scores, stations, trips, weather
from railclock.streaming.feed import StreamConfig
from railclock.units import units_for

log = logging.getLogger(__name__)

_YEARLY_REPORTS = {
    "annual": publish.publish_annual_report,
    "dashboard-extract": publish.refresh_dashboard_extract,
}
_ALL_YEARS_REPORTS = {
    "multi-year": publish.publish_multi_year_report,
    "weather": publish.publish_weather_report,
    "weather-sample": publish.publish_balanced_sample,
    "dashboard-rollup": publish.publish_dashboard_rollup,
    "trips-csv": publish.csv_round_trip,
}
_EVENT_STREAMS = {
    "trips": trips.start_trips,
    "open-trips": trips.start_open_trips,
    "daily-punctuality": trips.start_daily_punctuality,
    "station-windows": stations.start_station_windows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Input errors print a short message to stderr."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in discover_plans().items():
            options = ", ".join(get_plan_options(plan))
            print(
                f"{name:30} {plan.__doc__}"
                + (f" Options: {options}." if options else "")
            )
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        with explained_refusals():
            args.run(spark, args)
    except (FileNotFoundError, ValueError, AuditError) as error:
        print(f"railclock: {error}", file=sys.stderr)
        return 1
    return 0


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan on raw or clean tables, and show or write its result."""
    plan = discover_plans()[args.plan]
    options = parse_options(plan, dict(args.set))
    result = plan(spark, Selection(args.data, args.services, args.years), **options)
    if args.output:
        write_table(result, Tables(spark, args.output).path(args.plan))
    else:
        sort_columns = sorted(result.columns, key=lambda name: name != "sort_order")
        result.orderBy(*sort_columns).show(args.rows, truncate=False)


def _ingest_trips(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load yearly stop-event files into the clean trip table."""
    units = units_for(args.services, args.years)
    csv_options = {"exact": args.exact, "line_breaks": args.line_breaks}
    if args.wide:
        trip_load.ingest_files(
            spark, args.input, args.clean, units, wide=True, **csv_options
        )
    else:
        reader = partial(read_stop_events, spark, args.input, **csv_options)
        resume.resume_load(
            reader, Tables(spark, args.clean), units, reload=not args.resume
        )


def _archive_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive raw yearly stop-event files for audits and delay analysis at intermediate stops."""
    units = units_for(args.services, args.years)
    clean_tables = Tables(spark, args.clean)
    archive.archive_stop_events(
        clean_tables, args.input, units, args.exact, args.line_breaks
    )


def _ingest_stations(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the station table."""
    dimensions.ingest_stations(
        Tables(spark, args.clean), args.stations, args.departments
    )


def _ingest_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the regional daily weather table; import places and label_maps first."""
    dimensions.ingest_weather(Tables(spark, args.clean), args.files, args.years)


def _import_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a CSV table as is, using its declared schema."""
    dimensions.import_table(Tables(spark, args.clean), args.table, args.files)


def _build_clean_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the clean tables from a folder of raw Parquet tables."""
    raw_tables = Tables(spark, args.data)
    clean_tables = Tables(spark, args.clean)
    archive.build_clean_folder(
        raw_tables, clean_tables, args.tables or list(TABLE_SPECS)
    )


def _show_load_status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the yearly files that have been loaded, and by which run."""
    resume.get_load_status(Tables(spark, args.clean)).orderBy(*PARTITION_COLUMNS).show(
        args.rows
    )


def _normalize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Normalize archived stop events into a table of runs and a narrow table of timing points."""
    normalize.normalize_stop_events(
        Tables(spark, args.data).read("stop_events"), args.output
    )


def _merge_delivery(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate an incremental delivery and merge its trips into the clean trip table."""
    outcomes = delivery.merge_delivery(spark, args.input, args.clean, args.screened)
    for outcome, n_trips in sorted(outcomes.groupBy("outcome").count().collect()):
        log.info("%d trips %s", n_trips, outcome)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a report, a dashboard table or the CSV export of the trips."""
    if args.report in _YEARLY_REPORTS:
        _YEARLY_REPORTS[args.report](spark, args.clean, args.output, args.years)
    elif args.years:
        raise ValueError(f"--years applies only to {' and '.join(_YEARLY_REPORTS)}")
    else:
        _ALL_YEARS_REPORTS[args.report](spark, args.clean, args.output)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and save the decision tree for delays, and evaluate it on the held-out years."""
    training.train_and_evaluate(Tables(spark, args.data), args.model)


def _stream_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update a table from a stream of stop-event Parquet files."""
    _EVENT_STREAMS[args.table](_build_feed(spark, args)).awaitTermination()


def _stream_weather(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update regional daily weather from a stream of observation Parquet files."""
    lookups = map(Tables(spark, args.data).read, ("places", "label_maps"))
    weather.start_weather(_build_feed(spark, args), *lookups).awaitTermination()


def _stream_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score Parquet files of announced trips with a saved model."""
    scores.start_scoring(
        _build_feed(spark, args), LateModel.load(spark, args.model)
    ).awaitTermination()


def _build_feed(spark: SparkSession, args: argparse.Namespace) -> StreamConfig:
    return StreamConfig(
        spark, args.inbox, args.output, args.files_per_batch, args.interval
    )


_FOLDER_ARG_HELP = {
    "data": "folder of raw or clean Parquet tables",
    "input": "folder of delivered CSV files",
    "clean": "folder of clean tables",
    "output": "folder to write to",
    "screened": "folder for the delivery's typed rows and its quarantine",
    "stations": "CSV file of stations",
    "departments": "CSV file of departments",
    "model": "folder of the saved model",
    "inbox": "folder in which files arrive",
}


def _parse_key_value(text: str) -> tuple[str, str]:
    return text.partition("=")[::2]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="railclock", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    key_value_opts = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    parser.add_argument(
        "--conf",
        help="a Spark setting; overrides railclock's defaults",
        **key_value_opts,
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the plans and what they answer.")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_FOLDER_ARG_HELP[path_arg]
            )
        return subparser

    run_parser = add_command("run", _run_plan, "data")
    run_parser.add_argument(
        "plan", choices=list(discover_plans()), metavar="PLAN", help="see 'list'"
    )
    run_parser.add_argument("--services", nargs="+", help="look only at these services")
    run_parser.add_argument(
        "--years", nargs="+", type=int, help="look only at these yearly files"
    )
    run_parser.add_argument(
        "--set",
        help="an option of the plan; separate lists by commas",
        **key_value_opts,
    )
    run_parser.add_argument("--output", help="store the result here as PLAN.parquet")
    run_parser.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )

    ingest_parser = add_command("ingest-trips", _ingest_trips, "input", "clean")
    for load_parser in (
        ingest_parser,
        add_command("archive-events", _archive_events, "input", "clean"),
    ):
        load_parser.add_argument(
            "--services", nargs="+", default=SERVICES, help="by default all"
        )
        load_parser.add_argument("--years", nargs="+", type=int, required=True)
        load_parser.add_argument(
            "--exact", action="store_true", help="keep NA and empty text as text"
        )
        load_parser.add_argument(
            "--line-breaks", action="store_true", help="values may span lines"
        )
    mode_group = ingest_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--wide", action="store_true", help="run the audited variant"
    )
    mode_group.add_argument(
        "--resume", action="store_true", help="skip files on record as finished"
    )

    add_command("ingest-stations", _ingest_stations, "stations", "departments", "clean")
    weather_parser = add_command("ingest-weather", _ingest_weather, "clean")
    weather_parser.add_argument("files", nargs="+", help="CSV files or folders of them")
    weather_parser.add_argument("--years", nargs="+", type=int)

    import_parser = add_command("import-table", _import_table, "clean")
    import_parser.add_argument("table", choices=list(PLAIN_TABLES))
    import_parser.add_argument("files", nargs="+", help="CSV files or folders of them")

    store_parser = add_command("store", _build_clean_tables, "data", "clean")
    store_parser.add_argument(
        "tables", nargs="*", choices=list(TABLE_SPECS), help="by default all"
    )
    add_command("load-status", _show_load_status, "clean").add_argument(
        "--rows", type=int, default=200
    )
    add_command("normalize", _normalize, "data", "output")
    add_command("merge-delivery", _merge_delivery, "input", "clean", "screened")

    publish_parser = add_command("publish", _publish, "clean", "output")
    publish_parser.add_argument(
        "report", choices=[*_YEARLY_REPORTS, *_ALL_YEARS_REPORTS]
    )
    publish_parser.add_argument("--years", nargs="+", type=int)
    add_command("train", _train, "data", "model")

    events_parser = add_command("stream-events", _stream_events, "inbox", "output")
    events_parser.add_argument("table", choices=list(_EVENT_STREAMS))
    for stream_parser in (
        events_parser,
        add_command("stream-weather", _stream_weather, "inbox", "output", "data"),
        add_command("stream-scores", _stream_scores, "inbox", "output", "model"),
    ):
        stream_parser.add_argument("--files-per-batch", type=int)
        stream_parser.add_argument(
            "--interval", help="such as '1 minute'; without it, catch up and stop"
        )
    return parser
