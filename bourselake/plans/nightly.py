"""The end-to-end nightly pipeline as a single job."""

from pyspark.sql import DataFrame, SparkSession

from bourselake.plans.broker_ingest import load_new_pages
from bourselake.plans.feed_ingest import land_responses
from bourselake.plans.warehouse_runs import report_quality
from bourselake.raw_zone import RawZone
from bourselake.scratch import resolve_output_folder
from bourselake.session import run_concurrently
from bourselake.sinks.day_folders import export_by_day
from bourselake.warehouse import (
    RAW_TABLES,
    TABLES,
    Warehouse,
    get_raw_inputs,
    count_table_rows,
)


def nightly_feeds_to_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    raw_dir: str | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Ingest new responses and pages, refresh the warehouse, run data quality tests, and export the latest bars.

    `output_dir` holds the warehouse and, by default, the `raw` and `export` folders. The first run seeds
    storage from any raw tables in `source_dir`. Test failures are reported but do not fail the job,
    and ingestion is idempotent across reruns and restarts.

    Returns (stage, item, value): the row count of each raw table, warehouse table and export folder, and the
    failure count of each test, all computed from the stored data.
    """
    folder = resolve_output_folder(spark, output_dir)
    zone = RawZone(spark, raw_dir or f"{folder}/raw", seed_dir=source_dir)
    warehouse = Warehouse(spark, folder)
    run_concurrently(
        spark,
        lambda: _bootstrap_history_tables(warehouse, zone),
        lambda: land_responses(zone, source_dir, folder),
        lambda: load_new_pages(zone, source_dir, folder),
    )
    raw_tables = {name: zone.read(name) for name in RAW_TABLES}
    warehouse_tables = warehouse.run(raw_tables)
    test_results = report_quality(warehouse.test(), folder)
    exported_bars = export_by_day(
        warehouse_tables["live_bars"].drop("loaded_at"),
        export_dir or f"{folder}/export",
    )

    row_counts = count_table_rows(spark, raw_tables | warehouse_tables)
    return (
        row_counts.selectExpr(
            "if(layer = 'raw', layer, 'warehouse') AS stage",
            "table_name AS item",
            "row_count AS value",
        )
        .union(
            test_results.selectExpr(
                "'test'", "concat_ws('.', table_name, column_name, test)", "failures"
            )
        )
        .union(
            exported_bars.groupBy("folder")
            .count()
            .selectExpr("'export'", "folder", "count")
        )
    )


def _bootstrap_history_tables(warehouse: Warehouse, zone: RawZone) -> None:
    """Build missing history tables from seed data. The subsequent refresh overwrites all other tables anyway."""
    seeds = {name: zone.seed(name) for name in RAW_TABLES if zone.has_seed(name)}
    missing_histories = [
        name
        for name, table in TABLES.items()
        if table.mark and not warehouse.history(name).exists()
    ]
    warehouse.run(
        seeds,
        up_to=[
            name for name in missing_histories if get_raw_inputs([name]) <= seeds.keys()
        ],
    )
