"""Strict, lossless JSON parsing. Uses `from_json` in the JVM where possible, with a Python fallback for edge cases."""

import json
from collections.abc import Callable, Iterable
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Matches object members with scalar values and no escape sequences in their keys.
FLAT_MEMBERS = r'(?:[^"{}\[\]]++|"[^"\\]*+"|"(?:[^"\\]++|\\.)*+"(?!\s*+:))*+'


def is_single_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object. `from_json` alone ignores trailing content.

    The text is wrapped in an array, followed by a sentinel holding its hash. The text cannot contain its own
    hash, so the sentinel is parsed as the second element only if exactly one value precedes it.
    """
    sentinel = F.sha1(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    return F.get(
        F.from_json(wrapped, "array<struct<seal string>>", _STRICT_JSON_OPTIONS), 1
    )["seal"].eqNullSafe(sentinel)


def parse_object(text: Column, schema: str) -> Column:
    """Parse the leading JSON object in `text` as a struct. Return null if it is malformed or does not fit `schema`."""
    return null_unless(
        F.from_json(text, f"{schema}, damage string", _STRICT_JSON_OPTIONS),
        lambda parsed: parsed["damage"].isNull(),
    )


def null_unless(parsed: Column, condition: Callable[[Column], Column]) -> Column:
    """Return `parsed` if it meets the condition, otherwise null. Unlike `when`, this avoids parsing twice."""
    return F.get(F.filter(F.array(parsed), condition), 0)


def quote_numbers(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric values of the given keys to preserve their original representation.

    `from_json` converts numbers through a double, even for string fields: 1.50 would become '1.5'
    and 15270540.0 would become '1.527054E7'.
    """
    return F.regexp_replace(
        text, rf'("(?:{"|".join(keys)})"\s*+:\s*+)({_NUMBER})', '$1"$2"'
    )


def variant_as(value: Column, data_type: str) -> Column:
    """Return a variant's value if its type is `data_type` ('string' or 'bigint'), otherwise null. Never coerces."""
    return F.when(
        F.schema_of_variant(value) == data_type.upper(), value.cast(data_type)
    )


def deduplicate_keys(text: Column) -> Column:
    """Deduplicate the keys of each JSON object, keeping the last value. Variants reject duplicate keys."""

    def deduplicate_text(text: str | None) -> bytes | None:
        with suppress(RecursionError):
            return text and encode_utf8(json_text(parse_json_lossless(text)))

    def deduplicate_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [deduplicate_text(text) for text in texts.to_pylist()], pa.string()
        )

    return F.arrow_udf(deduplicate_batch, "string")(F.make_valid_utf8(text))


class RawNumber(str):
    """A JSON number stored as its original source text."""


def parse_json_lossless(text: str):
    """Parse JSON, preserving numbers as `RawNumber`. Return None if the text is not valid JSON."""
    try:
        return json.loads(
            text, parse_int=RawNumber, parse_float=RawNumber, parse_constant=int
        )
    except (ValueError, RecursionError):
        return None


def json_text(value) -> str:
    """Serialize a value returned by `parse_json_lossless` as compact JSON."""
    if isinstance(value, list):
        return f"[{','.join(map(json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(key)}:{json_text(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        value if isinstance(value, RawNumber) else json.dumps(value, ensure_ascii=False)
    )


def encode_utf8(text: str) -> bytes:
    """Encode text as UTF-8, replacing unpaired surrogates with '?' as Spark does."""
    return text.encode(errors="replace")
