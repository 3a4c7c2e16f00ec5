"""Decode stored responses from the company and price feeds.

A body is valid if it is JSON and every entry has all required keys; null values and extra keys are
allowed. Decoding parses `body` into `entries`, which is null for an invalid body, so a response is never
partially accepted.

Most bodies contain only a list of flat entries and are decoded in the JVM. Bodies that this fast path rejects, or
cannot decode losslessly, fall back to an exact Python decoder. For duplicate keys, the last value is used.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.functions import json_text
from bourselake.operators.rows import with_column_evaluated_once
from bourselake.schemas import COMPANY_SCHEMA, RAW_PRICE_SCHEMA, to_ddl

# Parse entries as maps, because a struct cannot distinguish a missing key from a null value.
_ENTRIES_TYPE = "array<map<string, string>>"
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64()}


def to_feed_key(column_name: str) -> str:
    """Convert a column name to the feed's camelCase key, e.g. as_of_date to asOfDate."""
    first, *rest = column_name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def decode_prices(payloads: DataFrame) -> DataFrame:
    """Decode price responses into `entries`, preserving the original text of each value."""
    return _decode_payloads(payloads, ["result", "stocks"], RAW_PRICE_SCHEMA)


def decode_companies(payloads: DataFrame) -> DataFrame:
    """Decode company pages into `entries`. A page is also invalid if an id is neither a 64-bit integer nor null."""
    return _decode_payloads(payloads, ["result"], COMPANY_SCHEMA)


def explode_price_rows(decoded_df: DataFrame) -> DataFrame:
    """Return one raw price row per entry, with its payload id, 1-based position and fetch time as `landed_at`."""
    entries_df = decoded_df.select(
        "payload_id", "fetched_at", F.posexplode("entries").alias("position", "entry")
    )
    return entries_df.selectExpr(
        "payload_id", "position + 1 AS entry_no", "entry.*", "fetched_at AS landed_at"
    )


def explode_company_rows(decoded_df: DataFrame) -> DataFrame:
    """Return one raw company row per entry, with the `fetched_at` of its page."""
    return decoded_df.select("fetched_at", F.inline("entries"))


def get_complete_fetches(decoded_df: DataFrame) -> DataFrame:
    """Return the `fetched_at` of each fetch whose pages are all valid."""
    fetches_df = decoded_df.groupBy("fetched_at").agg(
        F.bool_and(F.isnotnull("entries")).alias("complete")
    )
    return fetches_df.filter("complete").select("fetched_at")


def _decode_payloads(
    payloads: DataFrame, json_path: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Parse the array at `json_path` into an `entries` column of structs with the schema `columns`."""
    key_types = {to_feed_key(name): data_type for name, data_type in columns.items()}
    entry_type = pa.struct(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )

    def decode_losslessly(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [
                _parse_exact_entries(body, json_path, key_types)
                for body in bodies.to_pylist()
            ],
            pa.list_(entry_type),
        )

    fast_path_df = with_column_evaluated_once(
        payloads, "entries", _parse_flat_entries(F.col("body"), json_path, columns)
    )
    fallback_body = F.when(F.isnull("entries"), F.make_valid_utf8("body"))
    fallback_entries = F.arrow_udf(
        decode_losslessly, f"array<struct<{to_ddl(columns)}>>"
    )(fallback_body)
    return with_column_evaluated_once(
        fast_path_df, "entries", F.coalesce("entries", fallback_entries)
    )


def _parse_flat_entries(
    body: Column, json_path: Sequence[str], columns: Mapping[str, str]
) -> Column:
    """Parse the entries of a valid body that has no nested values, escaped or duplicate keys, or very long ids."""
    members = json_text.FLAT_MEMBERS
    pattern = rf"\[(?:[\s,]*+\{{{members}\}})*+\s*+\]"
    data_type = _ENTRIES_TYPE
    for key in reversed(json_path):
        pattern = rf"\{{{members}{pattern}{members}\}}"
        schema_ddl = f"{key} {data_type}"
        data_type = f"struct<{schema_ddl}>"
    string_keys, id_keys = (
        [to_feed_key(name) for name in columns if columns[name] == dtype]
        for dtype in ("string", "bigint")
    )
    use_fast_path = body.rlike(rf"\A[ \t\r\n]*+{pattern}[ \t\r\n]*+\z")
    if id_keys:
        use_fast_path &= ~body.rlike(
            rf'"(?:{"|".join(id_keys)})"\s*+:\s*+(?!(?:null|-?\d{{1,18}}+)\s*+[,}}])'
        )
    entries = json_text.parse_object(
        F.when(use_fast_path, json_text.quote_numbers(body, string_keys)), schema_ddl
    )
    for key in json_path:
        entries = entries[key]

    def is_valid_entry(entry: Column) -> Column:
        entry_keys = F.map_keys(entry)
        missing_keys = F.array_except(F.lit(string_keys + id_keys), entry_keys)
        has_unique_keys = (F.size(entry_keys) == len(columns)) | (
            F.size(entry_keys) == F.size(F.array_distinct(entry_keys))
        )
        return (F.array_size(missing_keys) == 0) & has_unique_keys

    def to_struct(entry: Column) -> Column:
        return F.struct(
            *[F.element_at(entry, to_feed_key(name)) for name in columns]
        ).cast(f"struct<{to_ddl(columns)}>")

    return F.transform(
        json_text.null_unless(entries, lambda items: F.forall(items, is_valid_entry)),
        to_struct,
    )


def _parse_exact_entries(
    body: str | None, json_path: Sequence[str], key_types: Mapping[str, str]
) -> list[tuple] | None:
    entries = body and json_text.parse_json_lossless(body)
    try:
        for key in json_path:
            entries = entries[key]
        rows = [
            tuple(
                _convert_exact_value(entry[key], data_type)
                for key, data_type in key_types.items()
            )
            for entry in entries
        ]
    except (TypeError, KeyError, ValueError, RecursionError):
        return None
    return rows if isinstance(entries, list) else None


def _convert_exact_value(value, data_type: str) -> bytes | int | None:
    if value is None:
        return None
    if data_type == "string":
        return json_text.encode_utf8(
            value if isinstance(value, str) else json_text.json_text(value)
        )
    if isinstance(value, json_text.RawNumber) and -(2**63) <= int(value) < 2**63:
        return int(value)
    raise ValueError("not a 64-bit integer")
