"""Command-line interface to list jobs, run a job, refresh the lake, or load a database from the lake."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs import JOBS
from wardlake.plans.daily import Sources, refresh_lake
from wardlake.plans.database_load import load_database
from wardlake.plans.run import RunContext
from wardlake.session import build_session
from wardlake.sources import formats
from wardlake.sources.database import Database
from wardlake.sources.lab_files import read_drop_folder
from wardlake.sources.lake import Lake
from wardlake.sources.payloads import read_payload_folder

_SHOWN_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, or write the result to `--output` if given."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<30} {job.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlake").setLevel(logging.INFO)
    result_df = arguments.action(build_session(), arguments)
    if arguments.output:
        formats.writer(result_df, formats.resolve_format(arguments.output)).save(
            arguments.output
        )
    else:
        result_df.show(_SHOWN_ROWS, truncate=False)


def _run_job_command(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    if not (arguments.bronze or arguments.lake):
        raise SystemExit("Give --lake, --bronze or both")
    bronze_dir = arguments.bronze or Lake(spark, arguments.lake).bronze.folder
    return JOBS[arguments.job](
        spark, bronze_dir, lake_root=arguments.lake, as_of=arguments.as_of
    )


def _refresh_command(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    sources = Sources(
        _database_from_args(spark, arguments),
        read_payload_folder(spark, arguments.payloads),
        read_drop_folder(spark, arguments.lab_files),
    )
    return refresh_lake(
        spark, sources, arguments.lake, arguments.as_of, arguments.warehouse
    )


def _load_database_command(
    spark: SparkSession, arguments: argparse.Namespace
) -> DataFrame:
    context = RunContext(
        spark,
        Lake(spark, arguments.lake).bronze.folder,
        arguments.lake,
        arguments.as_of,
    )
    return load_database(context, _database_from_args(spark, arguments))


def _database_from_args(spark: SparkSession, arguments: argparse.Namespace) -> Database:
    lines = (
        arguments.jdbc_properties.read_text().splitlines()
        if arguments.jdbc_properties
        else []
    )
    jdbc_options = dict(
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return Database(
        spark,
        arguments.jdbc_url,
        jdbc_options,
        arguments.connections,
        text_type=arguments.text_type,
        split_columns=dict(arguments.split_column),
    )


def _parse_utc_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def _validate_output_path(path: str) -> str:
    formats.resolve_format(path)
    return path


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    now = datetime.now(UTC).isoformat(timespec="seconds")
    common_parser.add_argument(
        "--as-of",
        type=_parse_utc_datetime,
        default=now,
        help="the run time, in UTC (default: now)",
    )
    common_parser.add_argument(
        "--output",
        type=_validate_output_path,
        help="a new .parquet, .csv or .json folder for the result",
    )

    db_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    db_parser.add_argument(
        "--lake", required=True, help="the lake's root folder or URI"
    )
    db_parser.add_argument("--jdbc-url", required=True)
    db_parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a file of name=value lines, such as user and password",
    )
    db_parser.add_argument(
        "--connections",
        type=int,
        default=Database.max_connections,
        help="the most per table",
    )
    db_parser.add_argument(
        "--text-type",
        default=Database.text_type,
        help="the database's type for text of any length",
    )
    db_parser.add_argument(
        "--split-column",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "COLUMN"),
        help="an evenly spread column by which a table is read in parallel",
    )

    parser = argparse.ArgumentParser(
        prog="wardlake", description="Hospital operations analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--lake", help="the lake's root folder or URI (default: scratch space)"
    )
    run_parser.add_argument(
        "--bronze", help="the folder of input tables (default: the lake's bronze layer)"
    )
    run_parser.set_defaults(action=_run_job_command)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[db_parser], help="run the whole daily job from the sources"
    )
    refresh_parser.add_argument(
        "--payloads", required=True, help="the folder of fetched stock API responses"
    )
    refresh_parser.add_argument(
        "--lab-files",
        required=True,
        help="the folder into which labs drop their CSV files",
    )
    refresh_parser.add_argument(
        "--warehouse", help="the catalog database for the warehouse tables"
    )
    refresh_parser.set_defaults(action=_refresh_command)

    load_parser = subparsers.add_parser(
        "load-database",
        parents=[db_parser],
        help="push the stored gold tables into a database",
    )
    load_parser.set_defaults(action=_load_database_command)
    return parser
