"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from daytally import inventory
from daytally.jobs import (
    daily_close,
    dashboard,
    database_load,
    full_refresh,
    loading,
    register,
    reissue,
    restate,
    roll_forward,
    training,
    variance_table,
)
from daytally.operators import views
from daytally.operators.reconcile import reconcile_source
from daytally.plans.catalog import all_queries
from daytally.session import build_session
from daytally.sources import tables
from daytally.sources.database import Database
from daytally.sources.folder import Folder
from daytally.sources.store import Store
from daytally.streaming import ingest, watch
from daytally.streaming.inbox import Inbox

log = logging.getLogger(__name__)

# A JDBC URL can contain a password, so it is read from the environment to keep it out of the process list.
DATABASE_URL_ENV_VAR = "DAYTALLY_DATABASE_URL"
EXIT_VALIDATION_FAILED = 3

OPTIONS = {
    "--store": {"required": True, "help": "the store's root folder"},
    "--daily-folders": {
        "action": "store_true",
        "help": "write one folder per day instead of per month",
    },
    "--input": {
        "required": True,
        "help": "a folder with the input tables, each as NAME.parquet",
    },
    "--inbox": {
        "required": True,
        "help": "a folder with one subfolder of arriving files per feed",
    },
    "--every": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "--parts": {
        "type": int,
        "default": 1,
        "help": "the number of batches to cut the archive's time span into",
    },
    "--date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the date, as YYYY-MM-DD",
    },
    "--as-of": {
        "action": "store_true",
        "help": "grow only from projections before the date",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a named parameter",
    },
    "--output": {
        "help": "a new folder for the result as Parquet; otherwise it is printed"
    },
    "statement": {
        "help": "SQL over the two views and the store's tables, with :NAME markers"
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
}


def import_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a store from the four tables in a folder, after checking their constraints."""
    full_refresh.import_tables(_open_store(spark, args), Folder(spark, args.input))


def import_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a store from the four tables in the database whose JDBC URL is in DAYTALLY_DATABASE_URL."""
    full_refresh.import_tables(_open_store(spark, args), _open_database(spark))


def export_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Insert stored rows missing from the database at DAYTALLY_DATABASE_URL. Fails if existing rows conflict."""
    database_load.export_tables(_open_store(spark, args), _open_database(spark))


def load_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder's tables and daily feeds into the database, writing rejects and conflicts to the store."""
    database_load.load_database(
        _open_database(spark), Folder(spark, args.input), _open_store(spark, args)
    )


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clear the store and reload it from raw input, assigning new ids."""
    full_refresh.full_refresh(_open_store(spark, args), Folder(spark, args.input))


def close(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, validate and report one date."""
    lines = daily_close.close_date(
        _open_store(spark, args), Folder(spark, args.input), args.date
    )
    _output_result(lines.orderBy("line_no").select("message"), args)


def run_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Close one date, first rolling the plan forward for locations that did not submit one on time."""
    lines = daily_close.run_day(
        _open_store(spark, args), Folder(spark, args.input), args.date
    )
    _output_result(lines.orderBy("line_no").select("message"), args)


def report_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and report every stored date, so that restatements keep all of them up to date."""
    reissue.report_history(_open_store(spark, args))


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Close every date that has pending messages."""
    _output_result(
        daily_close.catch_up(
            _open_store(spark, args), Folder(spark, args.input)
        ).orderBy("date"),
        args,
    )


def roll_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill in a date's missing plans by applying growth rates to each location's latest projection."""
    rates = Folder(spark, args.input).read(tables.GROWTH_RATES)
    roll_forward.roll_plan_forward(
        _open_store(spark, args), rates, args.date, args.as_of
    )


def restate_actuals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert the actuals feed, keeping the latest message per key, and reissue the affected reports."""
    messages = Folder(spark, args.input).read(tables.ACTUALS_FEED)
    _output_result(restate.restate_actuals(_open_store(spark, args), messages), args)


def onboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new locations from the register and reprocess the messages they sent before being registered."""
    store = _open_store(spark, args)
    loading.onboard_locations(
        store, Folder(spark, args.input).read(tables.LOCATION_FEED)
    )
    for side in tables.SIDES:
        loading.readmit_rejects(store, side)


def apply_register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply new locations, renames and moves from the register, and record the change history."""
    register.apply_register(
        _open_store(spark, args), Folder(spark, args.input).read(tables.LOCATION_FEED)
    )


def load_members(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load members from sign-up messages."""
    loading.load_members(
        _open_store(spark, args), Folder(spark, args.input).read(tables.MEMBER_FEED)
    )


def load_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse spreadsheet lines into typed rows."""
    loading.load_sheet_lines(
        _open_store(spark, args), Folder(spark, args.input).read(tables.SHEET_LINES)
    )


def backfill_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the daily tables from the typed spreadsheet rows."""
    loading.backfill_from_sheets(_open_store(spark, args))


def update_variance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the variance table, or append newly completed plan/actual pairs under the given date."""
    variance_table.update(_open_store(spark, args), args.date)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the dashboard tables."""
    store = _open_store(spark, args)
    dashboard.refresh_dashboard(store, reconcile_source(store))


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on data before a date, and store forecasts, prediction intervals, risks and segments."""
    store = _open_store(spark, args)
    for job in (
        training.publish_forecast,
        training.publish_bands,
        training.publish_risks,
    ):
        job(store, args.date)
    training.publish_segments(store)


def stream_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new inbox files into the daily tables."""
    ingest.ingest(_open_store(spark, args), Inbox(spark, args.inbox, args.every))


def stream_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the live variances, alerts, KPIs, statuses, notices and feed health from the inbox."""
    watch.update_live_tables(
        _open_store(spark, args), Inbox(spark, args.inbox, args.every)
    )


def stream_replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the live tables by replaying a folder's archived feeds through the inbox in batches."""
    store = _open_store(spark, args)
    inbox = Inbox(spark, args.inbox)
    for _ in inbox.replay(
        Folder(spark, args.input), [side.feed for side in tables.SIDES], args.parts
    ):
        watch.update_live_tables(store, inbox)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact each table's loads into one, and print the superseded folders that can be expired."""
    for folder in inventory.compact(_open_store(spark, args)):
        print(folder)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL over the store."""
    store = _open_store(spark, args)
    inventory.register_tables(store)
    views.register_views(reconcile_source(store))
    _output_result(views.query(spark, args.statement, **_parse_settings(args)), args)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    query_fn = all_queries()[args.name]
    parameters = inspect.signature(query_fn).parameters
    settings = _parse_settings(args)
    if unknown := settings.keys() - list(parameters)[2:]:
        sys.exit(f"{args.name} has no parameter {', '.join(sorted(unknown))}.")
    kwargs = {
        name: _parse_argument(text, parameters[name].annotation)
        for name, text in settings.items()
    }
    _output_result(query_fn(spark, args.input, **kwargs), args)


_STORE_OPTIONS = ("--store", "--daily-folders")
COMMANDS: dict[Callable[[SparkSession, argparse.Namespace], None], tuple[str, ...]] = {
    import_tables: (*_STORE_OPTIONS, "--input"),
    import_database: _STORE_OPTIONS,
    export_database: _STORE_OPTIONS,
    load_database: (*_STORE_OPTIONS, "--input"),
    refresh: (*_STORE_OPTIONS, "--input"),
    close: (*_STORE_OPTIONS, "--input", "--date", "--output"),
    run_day: (*_STORE_OPTIONS, "--input", "--date", "--output"),
    report_history: _STORE_OPTIONS,
    catch_up: (*_STORE_OPTIONS, "--input", "--output"),
    roll_plan: (*_STORE_OPTIONS, "--input", "--date", "--as-of"),
    restate_actuals: (*_STORE_OPTIONS, "--input", "--output"),
    onboard: (*_STORE_OPTIONS, "--input"),
    apply_register: (*_STORE_OPTIONS, "--input"),
    load_members: (*_STORE_OPTIONS, "--input"),
    load_sheets: (*_STORE_OPTIONS, "--input"),
    backfill_sheets: _STORE_OPTIONS,
    update_variance: (*_STORE_OPTIONS, "--date"),
    publish: _STORE_OPTIONS,
    train: (*_STORE_OPTIONS, "--date"),
    stream_load: (*_STORE_OPTIONS, "--inbox", "--every"),
    stream_watch: (*_STORE_OPTIONS, "--inbox", "--every"),
    stream_replay: (*_STORE_OPTIONS, "--inbox", "--input", "--parts"),
    compact: _STORE_OPTIONS,
    sql: ("statement", *_STORE_OPTIONS, "--set", "--output"),
    query: ("name", "--input", "--set", "--output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code, which is 3 if a date failed validation."""
    parser = argparse.ArgumentParser(prog="daytally", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("daytally").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except daily_close.ValidationFailed as error:
        log.error(error)
        return EXIT_VALIDATION_FAILED
    return 0


def _open_store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, daily_folders=args.daily_folders)


def _open_database(spark: SparkSession) -> Database:
    return Database(
        spark,
        os.environ.get(DATABASE_URL_ENV_VAR)
        or sys.exit(f"{DATABASE_URL_ENV_VAR} is not set."),
    )


def _parse_settings(args: argparse.Namespace) -> dict[str, str]:
    return {
        name: value
        for name, _, value in (setting.partition("=") for setting in args.set)
    }


def _parse_argument(text: str, annotation: object) -> object:
    parsers = {
        date: date.fromisoformat,
        int: int,
        int | None: int,
        int | Decimal: Decimal,
    }
    return parsers.get(annotation, str)(text)


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
        return
    # Print all rows one partition at a time, so the result need not fit in driver memory.
    print(*df.columns, sep="\t")
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    for row in renamed_df.selectExpr(
        *(f"nvl(string({name}), 'NULL')" for name in renamed_df.columns)
    ).toLocalIterator():
        print(*row, sep="\t")
