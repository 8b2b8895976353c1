"""Command-line interface. See ``python -m carrel --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carrel import rules
from carrel.feeds import Delivery
from carrel.plans import load, maintenance, migration, publishing, upkeep
from carrel.reports import publish
from carrel.schema import LOANS
from carrel.session import build_session
from carrel.sources.csv_export import export_csv
from carrel.sources.jdbc import Database
from carrel.sources.parquet import write_table
from carrel.sources.store import TableStore
from carrel.staging.loans import read_loan_dump
from carrel.warehouse import Warehouse

_JOB_PACKAGES = (
    "plans",
    "staging",
    "reports",
    "quality",
    "analytics",
    "streaming",
    "models",
)
_PUBLISHERS = {
    "reports": publish.publish_reports,
    "olap": publish.publish_olap_views,
    "pivots": publish.publish_pivots,
    "dashboards": publish.export_dashboards,
}
_WRITERS = {"parquet": write_table, "csv": export_csv}
_REPAIRS = {
    "replayed-loads": maintenance.remove_replayed_loads,
    "junk-rooms": maintenance.remap_purged_rooms,
    "serial-dates": maintenance.rekey_serial_dates,
    "booking-departments": maintenance.backfill_booking_departments,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each job package's ``queries`` module, keyed by name."""
    modules = (import_module(f"carrel.{package}.queries") for package in _JOB_PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_load_policy(args: argparse.Namespace) -> rules.LoadPolicy:
    formats = rules.RECOVERY_DATE_FORMATS if args.recover_dates else {}
    return rules.LoadPolicy(formats, args.source_departments, args.time_slots)


def _build_database(url: str, args: argparse.Namespace) -> Database:
    return Database(
        url,
        json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {},
        args.connections,
    )


def _print_audit(result: load.LoadResult) -> None:
    print(json.dumps({"load_id": result.load_id, **result.counts}, indent=2))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load three Parquet feed tables into a warehouse."""
    delivery = Delivery.read(spark, args.feeds)
    _print_audit(
        load.load_warehouse(
            spark, delivery, args.warehouse, args.load_id, _build_load_policy(args)
        )
    )


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the loan table and two folders of export files into a warehouse."""
    if args.loans_csv:
        loans = read_loan_dump(spark, args.loans_csv)
    else:
        loans = _build_database(args.loans_url, args).table(args.loans_table)
    folders = args.sessions, args.bookings
    _print_audit(
        load.load_from_files(
            spark,
            loans,
            *folders,
            args.warehouse,
            args.load_id,
            _build_load_policy(args),
        )
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse from the six star schema tables of a database."""
    migration.import_warehouse(spark, _build_database(args.url, args), args.warehouse)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a warehouse's dimensions and facts to a database and show the published fact count per member."""
    publishing.publish_star(
        spark, args.warehouse, _build_database(args.url, args)
    ).show(args.rows, truncate=False)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query over the tables of a warehouse."""
    Warehouse.open(spark, args.warehouse).create_views()
    spark.sql(args.query).show(args.rows, truncate=False)


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the reports, OLAP views, pivots or dashboards of a warehouse to a new folder."""
    writer_kwargs = {"write": _WRITERS[args.format]} if args.format else {}
    written = _PUBLISHERS[args.what](
        spark, args.warehouse, args.output, **writer_kwargs
    )
    print(f"Wrote {', '.join(written)} to {args.output}")


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop replayed loads, or remap facts that reference invalid rooms, serial date keys or the unknown department."""
    _REPAIRS[args.what](spark, args.warehouse).show(args.rows, truncate=False)


def _drop_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete one load's facts from a warehouse."""
    maintenance.drop_load(spark, args.warehouse, args.load_id)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files produced by frequent loads."""
    upkeep.compact_warehouse(spark, args.warehouse, args.facts)


def _summarize(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pre-aggregate new facts into daily totals so that most reports can avoid scanning them."""
    upkeep.store_daily_totals(spark, args.warehouse)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the warehouse folders that are no longer referenced by the latest versions."""
    for folder in TableStore(spark, args.warehouse).unused_folders(args.keep_versions):
        print(folder)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job by name and show the result. The input folder is not modified."""
    job_kwargs = {"output": args.output} if args.output else {}
    discover_jobs()[args.job](spark, args.data_dir, **job_kwargs).show(
        args.rows, truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "carrel", description="A library usage warehouse on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="command")

    def add_command(
        name: str, action: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if action is not _run:
            subparser.add_argument(
                "--warehouse", required=True, help="location of the warehouse"
            )
        return subparser

    load_parser = add_command("load", _load)
    load_parser.add_argument(
        "--feeds", required=True, help="folder of the three feed tables"
    )

    load_files_parser = add_command("load-files", _load_files)
    loan_source_group = load_files_parser.add_mutually_exclusive_group(required=True)
    loan_source_group.add_argument(
        "--loans-url", help="JDBC url of the database with the loans"
    )
    loan_source_group.add_argument("--loans-csv", help="CSV dump of the loan table")
    load_files_parser.add_argument(
        "--loans-table", default=LOANS.name, help="default: %(default)s"
    )
    load_files_parser.add_argument(
        "--sessions", required=True, help="folder of session exports"
    )
    load_files_parser.add_argument(
        "--bookings", required=True, help="folder of booking exports"
    )

    for command_parser in (load_parser, load_files_parser):
        command_parser.add_argument(
            "--load-id",
            type=int,
            help="replaces the load of this id; default: the next free id",
        )
        command_parser.add_argument(
            "--recover-dates",
            action="store_true",
            help="read month names and month-first sessions",
        )
        command_parser.add_argument(
            "--source-departments",
            action="store_true",
            help="keep the departments of the feeds",
        )
    load_parser.add_argument(
        "--time-slots",
        action="store_true",
        help="give bookings the key of their time slot",
    )
    load_files_parser.set_defaults(time_slots=False)

    import_parser = add_command("import", _import)
    export_parser = add_command("export", _export)
    for command_parser in (import_parser, export_parser):
        command_parser.add_argument(
            "--url", required=True, help="JDBC url of the database"
        )

    for command_parser in (load_files_parser, import_parser, export_parser):
        command_parser.add_argument(
            "--jdbc-options",
            type=Path,
            help="JSON file with options such as user and password",
        )
        command_parser.add_argument(
            "--connections",
            type=int,
            default=8,
            help="most per table (default: %(default)s)",
        )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("what", choices=_PUBLISHERS)
    publish_parser.add_argument("--output", required=True, help="folder to write to")
    publish_parser.add_argument(
        "--format", choices=_WRITERS, help="default: csv for dashboards, else parquet"
    )

    repair_parser = add_command("repair", _repair)
    repair_parser.add_argument("what", choices=_REPAIRS)

    drop_load_parser = add_command("drop-load", _drop_load)
    drop_load_parser.add_argument("load_id", type=int)

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument(
        "--facts", action="store_true", help="rewrite the fact table too"
    )

    add_command("summarize", _summarize)
    add_command("unused", _unused).add_argument(
        "--keep-versions", type=int, default=10, help="default: %(default)s"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="one of %(choices)s"
    )
    run_parser.add_argument(
        "data_dir", help="a warehouse, or a folder of feed and warehouse tables"
    )
    run_parser.add_argument("--output", help="where a job that writes keeps its tables")

    for command_parser in (sql_parser, export_parser, repair_parser, run_parser):
        command_parser.add_argument(
            "--rows", type=int, default=50, help="rows to show (default: %(default)s)"
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "run"
        and args.output
        and "output" not in inspect.signature(discover_jobs()[args.job]).parameters
    ):
        parser.error(f"{args.job} writes no files, so it takes no --output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carrel").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        if args.action in (_repair, _drop_load, _compact, _summarize, _unused):
            # Fail fast on a mistyped path, which would otherwise be treated as an empty warehouse.
            Warehouse.open(spark, args.warehouse)
        args.action(spark, args)
    except (FileNotFoundError, FileExistsError, load.NoValidRowsError) as error:
        raise SystemExit(f"carrel: {error}") from error
