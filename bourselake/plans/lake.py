"""Jobs that copy broker rows to the lake and report on the lake's manifest and metadata files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.functions.arithmetic import round_to_bigint
from bourselake.functions.parsing import to_timestamp
from bourselake.models import histories, lake
from bourselake.plans.common import store
from bourselake.schemas import BROKER_ROW_SCHEMA, TIMESTAMP
from bourselake.scratch import materialize, resolve_output_folder
from bourselake.sinks.append_log import update_append_log
from bourselake.sinks.tables import AppendOnlyTable, HistoryTable
from bourselake.sources import lake_files
from bourselake.sources.tables import read_documents, read_table

log = logging.getLogger(__name__)

_LAKE_ROW_SCHEMA = {
    **BROKER_ROW_SCHEMA,
    "quantity": "bigint",
    "scraped_at": TIMESTAMP,
    "append_no": "int",
    "landed_at": TIMESTAMP,
}


def broker_lake_append(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new raw broker rows to a typed, zstd-compressed lake table and return the table.

    A new table is backfilled with rows before the last landing day as append 1, and gets the rest as append 2.
    Per-append and cumulative record, file and byte counts are written to `broker_rows_appends`.
    """
    table, _ = _append_to_lake(spark, source_dir, output_dir)
    return table.read().drop("landed_at")


def broker_lake_append_log(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the `broker_lake_append` load and return its log of added and total records, files and bytes per append."""
    _, append_log = _append_to_lake(spark, source_dir, output_dir)
    return append_log


def lake_manifest_entries(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the data file entries of all Avro manifests. Corrupt manifests are listed in `unreadable_manifests`."""
    manifests = materialize(
        lake_files.decode_manifests(
            read_documents(spark, source_dir, "lake_manifest_files")
        )
    )
    if not store(
        "unreadable_manifests", lake_files.unreadable_manifests(manifests), output_dir
    ).isEmpty():
        log.warning(
            "Some manifests could not be read; see the table unreadable_manifests"
        )
    return lake_files.explode_manifest_entries(manifests)


def lake_snapshot_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each lake table's snapshots and whether each record total reconciles with the parent snapshot's."""
    return lake.build_snapshot_lineage(
        read_documents(spark, source_dir, "lake_metadata_files")
    )


def lake_metadata_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each lake table's previous metadata versions as 'readable', 'unreadable' or 'missing'."""
    return lake.build_metadata_log(
        read_documents(spark, source_dir, "lake_metadata_files")
    )


def lake_snapshot_ancestry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the ancestors of each lake table's current snapshot and the snapshots that were rolled back."""
    return lake.build_snapshot_ancestry(
        read_documents(spark, source_dir, "lake_metadata_files")
    )


def _append_to_lake(
    spark: SparkSession, source_dir: str, output_dir: str | None
) -> tuple[AppendOnlyTable, DataFrame]:
    folder = resolve_output_folder(spark, output_dir)
    raw = read_table(spark, source_dir, "broker_holding")
    table = HistoryTable(
        spark,
        f"{folder}/broker_rows",
        "landed_at",
        _LAKE_ROW_SCHEMA,
        "zstd",
        fills_when_empty=True,
    )
    typed_rows = raw.withColumns(
        {
            "quantity": round_to_bigint(F.col("quantity")),
            "scraped_at": to_timestamp("scraped_at"),
        }
    )
    if not table.exists():
        table.append(
            typed_rows.filter(histories.before_last_landing_day(raw)).withColumn(
                "append_no", F.lit(1)
            )
        )
    table.append(typed_rows.withColumn("append_no", F.lit(table.newest_batch() + 2)))
    return table, update_append_log(table, f"{folder}/broker_rows_appends")
