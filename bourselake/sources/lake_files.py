"""Decode Iceberg table metadata files (JSON) and manifests (Avro)."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bourselake.functions.avro import AvroDecodeError, read_container
from bourselake.functions.json_text import (
    is_single_object,
    parse_object,
    variant_as,
    deduplicate_keys,
)
from bourselake.operators.rows import with_column_evaluated_once
from bourselake.schemas import to_ddl

# Sentinel value of the current snapshot id when a table has no current snapshot.
NO_SNAPSHOT = -1
# Snapshot and snapshot summary fields in Iceberg table metadata.
SNAPSHOT_NUMERIC_FIELDS = (
    "snapshot-id",
    "sequence-number",
    "parent-snapshot-id",
    "timestamp-ms",
)
SUMMARY_COUNT_FIELDS = (
    "added-records",
    "deleted-records",
    "total-records",
    "added-data-files",
    "total-data-files",
    "added-files-size",
    "total-files-size",
)

_SUMMARY_DDL = to_ddl(dict.fromkeys(["operation", *SUMMARY_COUNT_FIELDS], "string"))
_METADATA_ARRAY_TYPES = {
    "snapshots": f"array<struct<{to_ddl(dict.fromkeys(SNAPSHOT_NUMERIC_FIELDS, 'string'))}, summary struct<{_SUMMARY_DDL}>>>",
    "metadata-log": "array<struct<`timestamp-ms` string, `metadata-file` string>>",
}

# Maps each manifest entry column to its Arrow type and its field path in the Avro record.
_ENTRY_FIELDS = {
    "status": (pa.int32(), ("status",)),
    "snapshot_id": (pa.int64(), ("snapshot_id",)),
    "sequence_number": (pa.int64(), ("sequence_number",)),
    "data_path": (pa.string(), ("data_file", "file_path")),
    "file_format": (pa.string(), ("data_file", "file_format")),
    "record_count": (pa.int64(), ("data_file", "record_count")),
    "file_size_in_bytes": (pa.int64(), ("data_file", "file_size_in_bytes")),
}
_ENTRY_TYPE = pa.struct(
    {name: data_type for name, (data_type, _) in _ENTRY_FIELDS.items()}
)
_MANIFEST_TYPE = pa.struct({"entries": pa.list_(_ENTRY_TYPE), "problem": pa.string()})


def decode_metadata(files_df: DataFrame, array_field: str | None = None) -> DataFrame:
    """Return one row per metadata file with its `table_uuid`, `last_updated_ms` and `current_snapshot_id`.

    A file is `readable` if it is a JSON object with a string `table-uuid` and an integer `last-updated-ms`.
    `array_field` selects the array to return as `entries`, either 'snapshots' or 'metadata-log'; the parser
    skips the rest. Fields are parsed as variants, so a type mismatch nulls only the affected field.
    For duplicate keys, the last value is used.
    """
    keys = [
        "table-uuid",
        "last-updated-ms",
        "current-snapshot-id",
        *([array_field] if array_field else []),
    ]
    schema_ddl = to_ddl(dict.fromkeys(keys, "variant"))
    content = F.col("content")
    document = F.col("document")
    objects_df = with_column_evaluated_once(
        files_df, "content", F.when(is_single_object(content), content)
    )
    parsed_df = with_column_evaluated_once(
        objects_df, "document", parse_object(content, schema_ddl)
    )
    fallback_document = parse_object(
        deduplicate_keys(F.when(document.isNull(), content)), schema_ddl
    )
    decoded_df = with_column_evaluated_once(
        parsed_df, "document", F.coalesce(document, fallback_document)
    ).select(
        "file_id",
        "file_path",
        variant_as(document["table-uuid"], "string").alias("table_uuid"),
        variant_as(document["last-updated-ms"], "bigint").alias("last_updated_ms"),
        variant_as(document["current-snapshot-id"], "bigint").alias(
            "current_snapshot_id"
        ),
        *(
            [
                document[array_field]
                .try_cast(_METADATA_ARRAY_TYPES[array_field])
                .alias("entries")
            ]
            if array_field
            else []
        ),
    )
    return decoded_df.withColumn(
        "readable", F.expr("table_uuid IS NOT NULL AND last_updated_ms IS NOT NULL")
    )


def decode_manifests(files_df: DataFrame) -> DataFrame:
    """Return one row per manifest with its `entries`, or with the error in `problem` if decoding fails."""
    manifest = F.arrow_udf(_read_manifests, from_arrow_type(_MANIFEST_TYPE))("content")
    return with_column_evaluated_once(files_df, "manifest", manifest).select(
        "file_id", "file_path", "manifest.*"
    )


def explode_manifest_entries(manifests_df: DataFrame) -> DataFrame:
    """Return one row per data file entry, numbered from 1 within each manifest."""
    entries_df = manifests_df.select(
        "file_id", F.posexplode("entries").alias("position", "entry")
    )
    return entries_df.selectExpr("file_id", "position + 1 AS entry_no", "entry.*")


def unreadable_manifests(manifests_df: DataFrame) -> DataFrame:
    """Return the manifests that failed to decode, with the error message as `reason`."""
    return manifests_df.where("problem IS NOT NULL").selectExpr(
        "file_id", "file_path", "problem AS reason"
    )


def _read_manifests(contents: pa.Array) -> pa.Array:
    return pa.array(
        [_read_manifest(content) for content in contents.to_pylist()], _MANIFEST_TYPE
    )


def _read_manifest(content: bytes) -> tuple[list[tuple] | None, str | None]:
    try:
        records = read_container(content)
    except AvroDecodeError as error:
        return None, str(error)
    return [
        tuple(_get_nested_value(record, *field) for field in _ENTRY_FIELDS.values())
        for record in records
    ], None


def _get_nested_value(value, data_type: pa.DataType, path: tuple[str, ...]):
    """Return the nested value at `path`, or None if it is missing, of the wrong type or out of range."""
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    if pa.types.is_string(data_type):
        return value if isinstance(value, str) else None
    return (
        value
        if type(value) is int and value >> data_type.bit_width - 1 in (0, -1)
        else None
    )
