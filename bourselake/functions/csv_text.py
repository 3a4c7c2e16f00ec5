"""Split the contents of a CSV file, stored in a single column, into records and fields.

The dialect uses comma delimiters, LF or CRLF line endings, and double-quoted fields that may contain commas,
line breaks and doubled quotes. Quoting can only begin at the start of a field. `from_csv` is unsuitable
because it parses a single record and does not report its field count.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'
_EMPTY_LINES = r"(?:\r?\n)*+"


def strip_byte_order_mark(content: Column) -> Column:
    """Remove a leading byte-order mark (BOM), if present."""
    return F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )


def has_unclosed_quote(content: Column) -> Column:
    """Return whether the content ends inside a quoted field."""
    return content.contains('"') & ~content.rlike(
        rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
    )


def split_records(content: Column) -> Column:
    """Split the content into raw records, skipping empty lines. Check `has_unclosed_quote` first."""
    return F.regexp_extract_all(
        content, F.lit(rf"\G{_EMPTY_LINES}(?!\z)({_FIELD}(?:,{_FIELD})*+)")
    )


def fields(record: Column) -> Column:
    """Split a record into its unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_CONTENT})"'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.concat(unescaped, F.regexp_replace(field, quoted_pattern, ""))
