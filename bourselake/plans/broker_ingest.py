"""Jobs that ingest stored broker pages and CSV files into the raw broker table.

They write dated CSV to `<output_dir>/csv` and the raw table to `<output_dir>/raw`.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.models import brokers
from bourselake.plans.common import read_latest_broker_summary, store
from bourselake.raw_zone import RawZone
from bourselake.schemas import BROKER_ROW_SCHEMA
from bourselake.scratch import materialize, resolve_output_folder
from bourselake.session import cached, run_concurrently
from bourselake.sinks.dated_csv import (
    build_output_name,
    read_dated_csv,
    write_dated_csv,
)
from bourselake.sources import broker_csv, pages
from bourselake.sources.csv_paths import read_csv_records
from bourselake.sources.tables import read_documents, read_table
from bourselake.warehouse import Warehouse

log = logging.getLogger(__name__)

CSV_LOAD_MODES = {
    "strict": (broker_csv.check_strictly, broker_csv.rows_by_name),
    "lenient": (broker_csv.check_leniently, broker_csv.rows_by_position),
}


def symbol_menu_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the symbols to scrape from each stored drop-down menu, in menu order."""
    return pages.extract_menu_symbols(read_documents(spark, source_dir, "symbol_menus"))


def broker_pages_to_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the broker page rows as one CSV output per day and return a daily report.

    The report has total and skipped page counts, plus row counts and quantities read back from the files.
    """
    parsed = materialize(
        pages.parse_broker_pages(read_documents(spark, source_dir, "broker_pages"))
    )
    csv_rows = _round_trip_csv(parsed, resolve_output_folder(spark, output_dir))
    page_counts = parsed.groupBy("scrape_date").agg(
        F.count("*").alias("pages"),
        F.count_if(F.isnull("holdings")).alias("skipped_pages"),
    )
    csv_stats = csv_rows.groupBy("output_name").agg(
        F.count("*").alias("csv_rows"),
        F.expr("sum(quantity) FILTER (WHERE type = 'Buy') AS buy_quantity"),
        F.expr("sum(quantity) FILTER (WHERE type = 'Sell') AS sell_quantity"),
    )
    report = page_counts.join(
        csv_stats,
        build_output_name(F.col("scrape_date")) == F.col("output_name"),
        "left",
    ).fillna(0)
    return report.select(
        "scrape_date",
        "output_name",
        "pages",
        "skipped_pages",
        "csv_rows",
        "buy_quantity",
        "sell_quantity",
    )


def broker_scrape_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse new broker pages, stage their rows as dated CSV, and load them into the raw table.

    Returns all scraped rows in the table. Invalid pages are skipped, and nothing is written if no page has rows.
    Identical pages with different ids produce duplicate rows, which the broker summaries deduplicate.
    """
    folder = resolve_output_folder(spark, output_dir)
    zone = RawZone(spark, f"{folder}/raw")
    load_new_pages(zone, source_dir, folder)
    return (
        zone.table("broker_holding")
        .read()
        .filter("scrape_id IS NOT NULL")
        .select(*BROKER_ROW_SCHEMA)
    )


def load_new_pages(zone: RawZone, source_dir: str, csv_dir: str) -> None:
    """Incrementally load new pages into the raw zone, staging them as dated CSV under `csv_dir`.

    A previously loaded page is reparsed only if its date has a new page, to keep that date's CSV complete.
    """
    zone.start("broker_holding")
    source_pages = read_documents(zone.spark, source_dir, "broker_pages")
    loaded_ids = zone.loaded_pages()
    if loaded_ids is not None:
        scrape_date = F.to_date("scraped_at")
        # Safe to collect: the result has at most one value per calendar day.
        affected_dates = (
            source_pages.join(loaded_ids, "page_id", "left_anti")
            .select(F.collect_set(scrape_date))
            .first()[0]
        )
        if not affected_dates:
            return
        source_pages = source_pages.filter(scrape_date.isin(affected_dates))
    parsed = materialize(pages.parse_broker_pages(source_pages))
    new_pages = (
        parsed
        if loaded_ids is None
        else parsed.join(loaded_ids, "page_id", "left_anti")
    )
    page_statuses = new_pages.selectExpr(
        "page_id", "coalesce(array_size(holdings) > 0, false) AS has_rows"
    )
    if page_statuses.filter("has_rows").isEmpty():
        log.warning("No new broker page gave a row, so nothing was written")
        return
    rows = _round_trip_csv(parsed, csv_dir).select(*BROKER_ROW_SCHEMA)
    if loaded_ids is not None:
        rows = rows.exceptAll(
            pages.broker_rows(parsed.join(loaded_ids, "page_id", "left_semi")).select(
                *BROKER_ROW_SCHEMA
            )
        )
    zone.append_scraped_rows(rows, page_statuses)


def broker_csv_strict_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files into the raw table by column name and return their rows.

    A malformed file is rejected entirely and listed, with the reason, in `<output_dir>/rejected_csv_files`.
    """
    folder = resolve_output_folder(spark, output_dir)
    zone = RawZone(spark, f"{folder}/raw")
    with cached(
        broker_csv.check_strictly(_read_new_csv_files(zone, source_dir))
    ) as validated:
        _report_rejected_files(broker_csv.get_rejected_files(validated), folder)
        zone.append_csv_rows(broker_csv.rows_by_name(validated))
    return _read_rows_for_files(zone, read_table(spark, source_dir, "broker_csv_files"))


def broker_csv_lenient_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV files into the raw table by position and return their rows, skipping records with extra fields."""
    zone = RawZone(spark, f"{resolve_output_folder(spark, output_dir)}/raw")
    zone.append_csv_rows(
        broker_csv.rows_by_position(
            broker_csv.check_leniently(_read_new_csv_files(zone, source_dir))
        )
    )
    return _read_rows_for_files(zone, read_table(spark, source_dir, "broker_csv_files"))


def load_csv_path(
    spark: SparkSession, path: str, mode: str, output_dir: str
) -> DataFrame:
    """Load a CSV file of any size, or a folder of them, directly from `path` and return the stored rows.

    `mode` is 'strict' (columns by name) or 'lenient' (by position). A rejected file contributes no rows, wherever
    the error occurs, and is listed in `<output_dir>/rejected_csv_files`. Each file is loaded only once, and is
    identified by its name if that is numeric, otherwise by its path.
    """
    (validate, extract_rows), zone = CSV_LOAD_MODES[mode], RawZone(
        spark, f"{output_dir}/raw"
    )
    records = read_csv_records(spark, path)
    valid_records, rejected_files = broker_csv.split_valid_and_rejected(
        validate(zone.without_loaded_files(records))
    )
    _report_rejected_files(rejected_files, output_dir)
    zone.append_csv_rows(extract_rows(valid_records))
    return _read_rows_for_files(zone, records)


def pages_to_broker_pressure(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the broker pipeline: load new pages, recompute pressure, then update and return its history.

    On the first run, the raw table and the history are seeded from the broker rows in `source_dir`.
    """
    folder = resolve_output_folder(spark, output_dir)
    warehouse = Warehouse(spark, folder)
    zone = RawZone(spark, f"{folder}/raw", seed_dir=source_dir)
    table_name = "broker_pressure_history"

    def bootstrap_history() -> None:
        if not warehouse.history(table_name).exists():
            warehouse.store(
                table_name,
                brokers.pressure(read_latest_broker_summary(spark, source_dir)),
            )

    run_concurrently(
        spark, bootstrap_history, lambda: load_new_pages(zone, source_dir, folder)
    )
    return warehouse.run(
        {"broker_holding": zone.read("broker_holding")}, up_to=[table_name]
    )[table_name].drop("loaded_at")


def _round_trip_csv(parsed: DataFrame, folder: str) -> DataFrame:
    """Write the page rows as dated CSV and read back only the outputs for those dates."""
    non_empty_pages = parsed.filter("array_size(holdings) > 0")
    output_names = non_empty_pages.select(
        F.collect_set(build_output_name(F.col("scrape_date")))
    ).first()[0]
    if output_names:
        write_dated_csv(pages.broker_rows(non_empty_pages), f"{folder}/csv")
    else:
        log.warning("No broker page gave a row, so no CSV was written")
    return read_dated_csv(parsed.sparkSession, f"{folder}/csv", output_names)


def _read_new_csv_files(zone: RawZone, source_dir: str) -> DataFrame:
    source_files = read_documents(zone.spark, source_dir, "broker_csv_files")
    return broker_csv.parse_csv_contents(zone.without_loaded_files(source_files))


def _report_rejected_files(rejected_files: DataFrame, folder: str) -> None:
    if not store("rejected_csv_files", rejected_files, folder).isEmpty():
        log.warning("Some CSV files were refused; see the table rejected_csv_files")


def _read_rows_for_files(zone: RawZone, source_files: DataFrame) -> DataFrame:
    rows = zone.table("broker_holding").read()
    return rows.join(
        source_files.select("file_id").distinct(), "file_id", "left_semi"
    ).select("file_id", *BROKER_ROW_SCHEMA)
