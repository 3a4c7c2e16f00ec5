"""History of the lake's Iceberg tables, reconstructed from their metadata files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.functions.arithmetic import as_decimal
from bourselake.functions.parsing import to_whole
from bourselake.operators.chains import compute_depth_from_head
from bourselake.operators.joins import lookup_join
from bourselake.operators.ranking import keep_first
from bourselake.scratch import materialize
from bourselake.sources.lake_files import (
    NO_SNAPSHOT,
    SNAPSHOT_NUMERIC_FIELDS,
    SUMMARY_COUNT_FIELDS,
    decode_metadata,
)


def snapshots(metadata_files: DataFrame) -> DataFrame:
    """Return one row per table and snapshot, including expired ones, from the latest file that lists it."""
    readable_files = decode_metadata(metadata_files, "snapshots").filter("readable")
    entries = readable_files.select(
        "*", F.posexplode("entries").alias("position", "snapshot")
    )
    valid_entries = entries.select(
        "*", _extract_bigint("snapshot", "snapshot-id")
    ).filter("snapshot_id IS NOT NULL")
    return keep_first(
        valid_entries,
        ["table_uuid", "snapshot_id"],
        [*_newest_first(), F.asc("position")],
    ).select(
        "table_uuid",
        *[_extract_bigint("snapshot", key) for key in SNAPSHOT_NUMERIC_FIELDS],
        "snapshot.summary.operation",
        *[_extract_bigint("snapshot.summary", key) for key in SUMMARY_COUNT_FIELDS],
    )


def build_snapshot_lineage(metadata_files: DataFrame) -> DataFrame:
    """Reconcile each snapshot's record total with its parent's. `totals_agree` is null if either is unknown."""
    commits = materialize(snapshots(metadata_files))
    parents = commits.selectExpr(
        "table_uuid",
        "snapshot_id AS parent_snapshot_id",
        "total_records AS parent_total",
    )
    parent_total = as_decimal(F.expr("if(parent_snapshot_id IS NULL, 0, parent_total)"))
    expected_total = (
        parent_total + F.zeroifnull("added_records") - F.zeroifnull("deleted_records")
    )
    joined = lookup_join(commits, parents, ["table_uuid", "parent_snapshot_id"])
    return joined.withColumn(
        "totals_agree", F.col("total_records") == expected_total
    ).drop("parent_total")


def build_snapshot_ancestry(metadata_files: DataFrame) -> DataFrame:
    """Compute each snapshot's depth from its table's current snapshot. Only that one and its ancestors are live."""
    edges = snapshots(metadata_files).selectExpr(
        "table_uuid AS chain", "snapshot_id AS node", "parent_snapshot_id AS parent"
    )
    latest_files = _get_latest_files(decode_metadata(metadata_files))
    heads = latest_files.selectExpr(
        "table_uuid AS chain", f"nullif(current_snapshot_id, {NO_SNAPSHOT}) AS head"
    )
    return compute_depth_from_head(edges, heads).selectExpr(
        "chain AS table_uuid",
        "node AS snapshot_id",
        "steps AS steps_back",
        "steps IS NOT NULL AS is_live",
    )


def build_metadata_log(metadata_files: DataFrame) -> DataFrame:
    """List the previous versions in each table's latest metadata file, marked readable, unreadable or missing."""
    decoded_files = materialize(decode_metadata(metadata_files, "metadata-log"))
    entries = _get_latest_files(decoded_files).select(
        "table_uuid", F.posexplode("entries").alias("position", "entry")
    )
    versions = entries.select(
        "table_uuid",
        F.expr("position + 1 AS entry_no"),
        _extract_bigint("entry", "timestamp-ms"),
        F.col("entry")["metadata-file"].alias("metadata_file"),
    )
    file_states = decoded_files.groupBy(F.col("file_path").alias("metadata_file")).agg(
        F.when(F.bool_or("readable"), "readable")
        .otherwise("unreadable")
        .alias("file_state")
    )
    return lookup_join(versions, file_states, ["metadata_file"]).fillna(
        {"file_state": "missing"}
    )


def _newest_first() -> list[Column]:
    return [F.desc("last_updated_ms"), F.desc("file_id")]


def _get_latest_files(decoded_files: DataFrame) -> DataFrame:
    return keep_first(decoded_files.filter("readable"), ["table_uuid"], _newest_first())


def _extract_bigint(column_path: str, key: str) -> Column:
    return to_whole(f"{column_path}.`{key}`").alias(key.replace("-", "_"))
