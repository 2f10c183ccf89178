"""The command line: `python -m reelmart <command> --help`."""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from reelmart.operators.constraints import (
    ConstraintViolation,
    require_no_violations,
    violations,
)
from reelmart.plans.etl import bulk, cleaning, external, incremental
from reelmart.plans.etl.recovery import recover_rejected_ratings
from reelmart.plans.etl.refresh import LoadRefused, refresh_warehouse
from reelmart.plans.ingest import jobs
from reelmart.plans.listings.catalog import export_catalog, export_users
from reelmart.plans.marts import views
from reelmart.plans.marts.external import publish_marts
from reelmart.plans.marts.report import SECTIONS, Report
from reelmart.registry import all_queries
from reelmart.schemas import DATASET_SCHEMAS, TABLES
from reelmart.session import build_session, run_concurrently
from reelmart.sources.database import configured_database
from reelmart.sources.drops import read_drops
from reelmart.sources.exports import ResultExport
from reelmart.sources.files import Folder
from reelmart.sources.lake import DeliveryChanged, Lake
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.loading import Intake, RatingIntake, UserIntake


def _print_records(rows: DataFrame) -> None:
    """Every row as one line of JSON with its whole values. The rows arrive one partition at a time."""
    for (record,) in rows.select(
        to_json(struct("*"), {"ignoreNullFields": "false"})
    ).toLocalIterator():
        print(record)


def _write_or_print(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        _print_records(rows)


def _validate_output_path(spark: SparkSession, options: Namespace) -> None:
    """Fail before a job changes anything, or its answers would be lost."""
    if options.output and Folder(spark, options.output).exists():
        raise FileExistsError(f"{options.output} exists already")


def _show_report(report: Report) -> None:
    for name in SECTIONS:
        print(name)
        report.section(name).show(truncate=False)


def _lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(
        spark,
        options.lake,
        {table: getattr(options, f"{table}_file") for table in TABLES},
    )


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Replace the warehouse with the cleaned lake, publish the marts and show the report."""
    try:
        result = refresh_warehouse(
            _lake(spark, options), _get_warehouse(spark, options), options.strict
        )
    except LoadRefused as refusal:
        refusal.faults.show()
        raise
    result.counts.show()
    _show_report(result.report)


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the cleaned lake into the warehouse: upsert movies, version users, append new ratings."""
    lake = _lake(spark, options)
    warehouse = _get_warehouse(spark, options)
    warehouse.create()
    cleaned = {
        table: materialize(cleaning.Cleaning.of(table, lake.read(table)).loaded())
        for table in TABLES
    }
    incremental.upsert("movies", cleaned["movies"], warehouse)
    incremental.merge_user_history(cleaned["users"], warehouse)
    incremental.append_new_ratings(cleaned, warehouse).groupBy("outcome").count().show()


def bulk_load(spark: SparkSession, options: Namespace) -> None:
    """Append the lake's three files to the warehouse by column position, without cleaning."""
    outcome = bulk.bulk_load_lake(_lake(spark, options), _get_warehouse(spark, options))
    outcome.show()
    require_no_violations(outcome.filter("NOT loaded"), "files were not loaded")


def load_drops(spark: SparkSession, options: Namespace) -> None:
    """Append a folder of files named <table>-<number>.csv to the warehouse, each whole or not at all."""
    _validate_output_path(spark, options)
    _write_or_print(
        bulk.bulk_load(
            read_drops(spark, options.drops), _get_warehouse(spark, options)
        ),
        options,
    )


def check(spark: SparkSession, options: Namespace) -> None:
    """Fail if the stored warehouse breaks a key, a required value or the score range."""
    require_no_violations(
        violations(_get_warehouse(spark, options).tables()),
        "the warehouse breaks its constraints",
    )


def report(spark: SparkSession, options: Namespace) -> None:
    """Show the top movies, the best genre, the busiest country and the means by age band."""
    _show_report(Report.run(**_get_warehouse(spark, options).tables()))


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL over the warehouse's tables and marts, by default the analysts' questions, and deliver every row."""
    warehouse = _get_warehouse(spark, options)
    session = views.create_session_with_views(
        warehouse.tables()
        | {name: warehouse.table(name) for name in warehouse.table_names()}
    )
    script = (
        Path(options.script).read_text(encoding="utf-8")
        if options.script
        else options.statement
    )
    results = (
        answer
        for answer in views.run_script(session, script or views.read_bundled_script())
        if answer.columns
    )
    for number, rows in enumerate(results, 1):
        if options.output:
            export = ResultExport(
                spark,
                options.output if options.statement else f"{options.output}/{number}",
            )
            export.write(rows)
            print(export.path())
        else:
            _print_records(rows)


def export_database(spark: SparkSession, options: Namespace) -> None:
    """Replace the tables of a JDBC database with the warehouse's, publish the marts there and show control totals."""
    with configured_database(spark, options.url) as database:
        external.load_external_database(
            _get_warehouse(spark, options).tables(), database
        ).show()
        publish_marts(database)


def recover(spark: SparkSession, options: Namespace) -> None:
    """Add the valid ratings that the last refresh set aside, with new ids and placeholder users and movies."""
    _validate_output_path(spark, options)
    _write_or_print(
        recover_rejected_ratings(
            _get_warehouse(spark, options), _lake(spark, options).top_id("ratings")
        ),
        options,
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the delivered files and appended batches of lake tables into one copy each."""
    run_concurrently(spark, options.table or TABLES, _lake(spark, options).compact)


def list_movies(spark: SparkSession, options: Namespace) -> None:
    """Export the movie catalog of the lake as JSON records."""
    lake = _lake(spark, options)
    export_catalog(
        lake.read_or_empty("movies"), lake.read_or_empty("ratings"), options.json
    )


def list_users(spark: SparkSession, options: Namespace) -> None:
    """Export the users of the lake as JSON records."""
    export_users(_lake(spark, options).read_or_empty("users"), options.json)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Decode a Parquet table of request bodies, append the accepted requests to the lake, and answer each."""
    _validate_output_path(spark, options)
    bodies = spark.read.schema(DATASET_SCHEMAS["request_bodies"]).parquet(
        options.bodies
    )
    _write_or_print(jobs.ingest_request_bodies(bodies, _lake(spark, options)), options)


def _run_streaming_ingest(
    spark: SparkSession, options: Namespace, intake: type[Intake], table: str
) -> None:
    requests = spark.readStream.schema(DATASET_SCHEMAS[table]).parquet(options.landing)
    intake(spark, options.state, _lake(spark, options)).start(
        requests, every=options.every
    ).awaitTermination()


def watch_ratings(spark: SparkSession, options: Namespace) -> None:
    """Append the rating requests that land in a folder as Parquet files to the lake."""
    _run_streaming_ingest(spark, options, RatingIntake, "rating_requests")


def watch_users(spark: SparkSession, options: Namespace) -> None:
    """Append the sign-ups that land in a folder as Parquet files to the lake."""
    _run_streaming_ingest(spark, options, UserIntake, "user_requests")


def query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the named queries over a dataset folder of Parquet tables."""
    _write_or_print(all_queries()[options.name](spark, options.data), options)


def _build_parser() -> argparse.ArgumentParser:
    lake, warehouse, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake.add_argument("--lake", required=True, help="folder of the CSV lake")
    for table in TABLES:
        lake.add_argument(
            f"--{table}-file",
            default=f"{table}.csv",
            help="name within the lake (%(default)s)",
        )
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    warehouse.add_argument(
        "--database", help="catalog database for the warehouse's tables and views"
    )
    output.add_argument(
        "--output",
        help="new folder for the result as Parquet, instead of printing it as JSON lines",
    )

    parser = argparse.ArgumentParser(
        prog="reelmart", description="Movie-rating analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *shared: argparse.ArgumentParser
    ) -> Callable:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added.add_argument

    command(refresh, lake, warehouse)(
        "--strict", action="store_true", help="refuse the load if any row is faulty"
    )
    command(merge, lake, warehouse)
    command(bulk_load, lake, warehouse)
    command(load_drops, warehouse, output)(
        "--drops", required=True, help="folder of delivered files"
    )
    command(check, warehouse)
    command(report, warehouse)
    command(recover, lake, warehouse, output)
    command(compact, lake)(
        "--table", choices=TABLES, action="append", help="only this table"
    )
    argument = command(sql, warehouse)
    argument("statement", nargs="?", help="one query")
    argument("--script", help="local file of statements separated by semicolons")
    argument(
        "--output",
        help="folder for the result, or a script's numbered results, replacing earlier ones",
    )
    command(export_database, warehouse)("--url", required=True, help="JDBC address")
    for listing in (list_movies, list_users):
        command(listing, lake)(
            "--json", required=True, help="new folder for the records"
        )
    command(ingest, lake, output)(
        "--bodies",
        required=True,
        help="table of seq, sent_at, route, content_type, body",
    )
    for watch in (watch_ratings, watch_users):
        argument = command(watch, lake)
        argument("--landing", required=True, help="folder to watch")
        argument(
            "--state",
            required=True,
            help="folder for the stream's progress and answers",
        )
        argument("--every", help="keep running at this interval, such as '5 minutes'")
    argument = command(query, output)
    argument("name", choices=all_queries(), metavar="name", help="%(choices)s")
    argument("--data", required=True, help="dataset folder")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Returns 1 if a load is refused, its input is absent or has changed, or its output is taken."""
    options = _build_parser().parse_args(arguments)
    try:
        options.run(build_session(), options)
    except (
        LoadRefused,
        ConstraintViolation,
        DeliveryChanged,
        FileNotFoundError,
        FileExistsError,
    ) as problem:
        print(f"reelmart: {problem}", file=sys.stderr)
        return 1
    return 0
