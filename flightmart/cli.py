"""The command line: list the jobs, run one, or operate a warehouse."""

import argparse
import difflib
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from flightmart.catalog import JOBS, get_job_summary
from flightmart.plans.database import flights_with_delays, refresh_from, snapshot
from flightmart.plans.flight_fact import load_fact_only
from flightmart.plans.publishing import publish_warehouse
from flightmart.plans.refresh import refresh
from flightmart.runtime import build_session
from flightmart.schemas.star import WAREHOUSE_TABLES
from flightmart.sources.jdbc import Database
from flightmart.sources.operational import Sources
from flightmart.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flightmart").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flightmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="describe every job").set_defaults(
        command=_list_jobs
    )

    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", type=_validate_job_name, help="a name from 'flightmart list'"
    )
    run_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    run_parser.add_argument(
        "--warehouse", help="warehouse folder; without it a load is a trial run"
    )
    run_parser.add_argument(
        "--database", type=Path, help="JSON file with connection settings"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result; without it, first rows are shown"
    )
    run_parser.add_argument(
        "--set",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="job option",
    )

    refresh_parser = subparsers.add_parser(
        "refresh", help="refresh the warehouse, from or to a database"
    )
    refresh_parser.set_defaults(command=_run_refresh)
    refresh_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    refresh_parser.add_argument("--warehouse", required=True, help="warehouse folder")
    refresh_parser.add_argument(
        "--from-database", type=Path, help="read flights, customers and delays here"
    )
    refresh_parser.add_argument(
        "--to-database", type=Path, help="publish the ten warehouse tables here"
    )

    fact_parser = subparsers.add_parser(
        "fact", help="load the flight fact against the stored dimensions"
    )
    fact_parser.set_defaults(command=_run_fact_load)
    fact_parser.add_argument(
        "--source", required=True, help="folder of the source tables"
    )
    fact_parser.add_argument("--warehouse", required=True, help="warehouse folder")

    register_parser = subparsers.add_parser(
        "register", help="let SQL users read the warehouse by name"
    )
    register_parser.set_defaults(command=_register_tables)
    register_parser.add_argument("--warehouse", required=True, help="warehouse folder")
    register_parser.add_argument(
        "--name", required=True, help="database in Spark's catalog"
    )

    publish_parser = subparsers.add_parser(
        "publish", help="copy the warehouse to a relational database"
    )
    publish_parser.set_defaults(command=_publish)
    publish_parser.add_argument("--warehouse", required=True, help="warehouse folder")
    publish_parser.add_argument(
        "--to-database", type=Path, required=True, help="connection settings"
    )

    snapshot_parser = subparsers.add_parser(
        "snapshot", help="copy the operational tables out of a database"
    )
    snapshot_parser.set_defaults(command=_run_snapshot)
    snapshot_parser.add_argument(
        "--from-database", type=Path, required=True, help="connection settings"
    )
    snapshot_parser.add_argument(
        "--target", required=True, help="folder for the copies"
    )

    extract_parser = subparsers.add_parser(
        "extract", help="read flights and their delays from a database"
    )
    extract_parser.set_defaults(command=_run_extract)
    extract_parser.add_argument(
        "--from-database", type=Path, required=True, help="connection settings"
    )
    extract_parser.add_argument(
        "--output", required=True, help="new folder for the result"
    )
    return parser


def _list_jobs(_arguments: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name}\n    {get_job_summary(job)}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    cli_options = {"warehouse_dir": arguments.warehouse, "database": arguments.database}
    options = {name: value for name, value in cli_options.items() if value} | dict(
        arguments.set
    )
    supported = list(inspect.signature(job).parameters)[2:]
    if unknown := sorted(set(options) - set(supported)):
        raise SystemExit(
            f"{arguments.job} takes no {', '.join(unknown)}; it takes {supported}"
        )
    spark = build_session()
    if arguments.database:
        options["database"] = _database_from_config(spark, arguments.database)
    result_df = job(spark, arguments.source, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _run_refresh(arguments: argparse.Namespace) -> None:
    spark = build_session()
    sources = Sources(spark, arguments.source)
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.from_database:
        refresh_from(
            _database_from_config(spark, arguments.from_database), sources, warehouse
        )
    else:
        refresh(sources, warehouse)
    if arguments.to_database:
        _publish(arguments)
    warehouse.row_counts(WAREHOUSE_TABLES).show(truncate=False)


def _run_fact_load(arguments: argparse.Namespace) -> None:
    spark = build_session()
    load_fact_only(
        Sources(spark, arguments.source), Warehouse(spark, arguments.warehouse)
    )


def _register_tables(arguments: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), arguments.warehouse)
    for table in WAREHOUSE_TABLES:
        warehouse.require(table)
    warehouse.register(arguments.name, WAREHOUSE_TABLES)


def _publish(arguments: argparse.Namespace) -> None:
    spark = build_session()
    database = _database_from_config(spark, arguments.to_database)
    publish_warehouse(Warehouse(spark, arguments.warehouse), database)


def _run_snapshot(arguments: argparse.Namespace) -> None:
    spark = build_session()
    snapshot(
        _database_from_config(spark, arguments.from_database),
        Warehouse(spark, arguments.target),
    )


def _run_extract(arguments: argparse.Namespace) -> None:
    database = _database_from_config(build_session(), arguments.from_database)
    flights_with_delays(database).write.parquet(arguments.output)


def _database_from_config(spark: SparkSession, config_path: Path) -> Database:
    return Database(spark, **json.loads(config_path.read_text(encoding="utf-8")))


def _validate_job_name(name: str) -> str:
    if name not in JOBS:
        (closest,) = difflib.get_close_matches(name, JOBS, n=1, cutoff=0)
        raise argparse.ArgumentTypeError(
            f"there is no job {name}; did you mean {closest}?"
        )
    return name


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
