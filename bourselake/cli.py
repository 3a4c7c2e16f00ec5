"""Command-line interface: one command per job, plus commands for saved files, warehouses and databases."""

import argparse
import datetime
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bourselake.jobs import STREAMS, discover_jobs
from bourselake.operators.quality import DataQualityError, all_passed
from bourselake.plans.broker_ingest import CSV_LOAD_MODES, load_csv_path
from bourselake.plans.exports import export_database, export_query
from bourselake.schemas import SOURCE_SCHEMAS
from bourselake.scratch import materialize
from bourselake.session import build_session
from bourselake.sinks.tables import AppendOnlyTable
from bourselake.sources.database import Database
from bourselake.sources.saved_files import FILE_TABLE_EXPRS, read_saved_files
from bourselake.sources.tables import read_table, get_table_path
from bourselake.warehouse import NIGHTLY_TABLES, TABLES, Warehouse, get_raw_inputs

log = logging.getLogger(__name__)

# argparse options for parameters that are not free-form strings.
_ARGUMENT_OPTIONS = {
    "strict": {"action": "store_true"},
    "today": {"type": datetime.date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "windows": {"type": int, "nargs": "+", "metavar": "DAYS"},
    "up_to": {"nargs": "+", "choices": list(TABLES), "metavar": "TABLE"},
    "source_table": {"choices": list(FILE_TABLE_EXPRS)},
    "stream": {"choices": list(STREAMS)},
    "mode": {"choices": list(CSV_LOAD_MODES)},
    "file_bytes": {"type": int},
    "connections": {"type": int},
    "files_per_batch": {"type": int},
}


def collect_files(
    spark: SparkSession, source_table: str, files_dir: str, source_dir: str
) -> DataFrame:
    """Append a folder's saved responses, pages or files to a source table, skipping those already ingested."""
    files_df = read_saved_files(spark, files_dir, source_table)
    table = AppendOnlyTable(
        spark, get_table_path(source_dir, source_table), SOURCE_SCHEMAS[source_table]
    )
    return table.append(files_df.join(table.read(), files_df.columns[0], "left_anti"))


def refresh_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    up_to: Sequence[str] = NIGHTLY_TABLES,
) -> None:
    """Refresh the given warehouse tables (default: the nightly tables) and their dependencies from raw data."""
    raw_tables = {
        name: read_table(spark, raw_dir, name) for name in get_raw_inputs(up_to)
    }
    Warehouse(spark, warehouse_dir).run(raw_tables, up_to)


def publish_warehouse(spark: SparkSession, warehouse_dir: str) -> None:
    """Register warehouse tables in the SQL catalog as layer.table. Later refreshes keep the entries up to date."""
    Warehouse(spark, warehouse_dir).publish()


def compact_table(
    spark: SparkSession, table_dir: str, file_bytes: int = 128 << 20
) -> None:
    """Compact the small batches of an append-only table into files of roughly the target size.

    Replaced folders are logged and excluded from future reads, but not deleted.
    """
    replaced_folders = AppendOnlyTable(spark, table_dir).compact(file_bytes)
    if replaced_folders:
        log.info(
            "Replaced %d folders, from %s to %s",
            len(replaced_folders),
            replaced_folders[0],
            replaced_folders[-1],
        )


def check_warehouse(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Run the declared data quality tests on a stored warehouse and raise an error if any fail."""
    results_df = materialize(Warehouse(spark, warehouse_dir).test())
    if not all_passed(results_df):
        results_df.filter("NOT passed").show(truncate=False)
        raise DataQualityError("Quality tests failed")
    return results_df


def export_selection(
    spark: SparkSession,
    warehouse_dir: str,
    query: str,
    destination: str,
    date_column: str = "trade_date",
) -> DataFrame:
    """Export the result of a SQL query over the warehouse tables, partitioned by day."""
    Warehouse(spark, warehouse_dir).create_views()
    return export_query(spark, query, destination, date_column)


def export_jdbc(
    spark: SparkSession,
    connection_file: str,
    destination: str,
    date_column: str = "trade_date",
    table: str | None = None,
    query: str | None = None,
    split_column: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Export a database table or query result, partitioned by day.

    The connection file is a JSON object with the JDBC `url` and any additional options, such as `user` and
    `password`. This keeps credentials off the command line.
    """
    options = json.loads(Path(connection_file).read_text())
    database = Database(options.pop("url"), options)
    return export_database(
        spark,
        database,
        destination,
        date_column,
        table,
        query,
        split_column,
        connections,
    )


def follow(
    spark: SparkSession,
    stream: str,
    source_dir: str,
    output_dir: str,
    every: str = "1 minute",
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job indefinitely, polling for new files and committed appends at the given interval."""
    job = STREAMS[stream](spark, output_dir)
    poll_interval = spark.sql(f"SELECT INTERVAL '{every}'").first()[0]
    while True:
        job.catch_up(source_dir, files_per_batch)
        time.sleep(poll_interval.total_seconds())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the warehouse commands."""
    load_commands = (collect_files, load_csv_path, follow, compact_table)
    serving_commands = (
        refresh_warehouse,
        check_warehouse,
        publish_warehouse,
        export_selection,
        export_jdbc,
    )
    functions = (*load_commands, *serving_commands, *discover_jobs().values())
    return build_command_parser(
        "bourselake", "A stock-exchange warehouse on Spark.", functions
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a warehouse command and return its exit code."""
    return run_command(build_parser(), argv)


def build_command_parser(
    program: str, description: str, functions: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function and one argument per parameter after the SparkSession."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder, not the screen",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions:
        doc = inspect.getdoc(function)
        _add_arguments(
            subparsers.add_parser(
                function.__name__, help=doc.splitlines()[0], description=doc
            ),
            function,
        )
    return parser


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Run a command and preview or save its result. Return 1 if a strict data quality check fails."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bourselake").setLevel(logging.INFO)
    arguments = vars(parser.parse_args(argv))
    function, master, save_path = (
        arguments.pop(name) for name in ("function", "master", "save")
    )
    try:
        result = function(
            SparkSession.getActiveSession() or build_session(master), **arguments
        )
    except DataQualityError as error:
        log.error("%s", error)
        return 1
    if result is not None and save_path:
        result.write.parquet(save_path)
    elif result is not None:
        result.show()
    return 0


def _add_arguments(subparser: argparse.ArgumentParser, function: Callable) -> None:
    subparser.set_defaults(function=function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        options = _ARGUMENT_OPTIONS.get(name, {})
        if parameter.default is parameter.empty:
            subparser.add_argument(name, **options)
        else:
            subparser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **options
            )
