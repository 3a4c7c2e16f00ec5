"""Hashed surrogate keys and normalized keys for name matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for null surrogate key components. Keys in existing warehouses were hashed with this value.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*col_names: str) -> Column:
    """Return the hex MD5 hash of the given string columns concatenated with '-'."""
    return F.md5(
        F.concat_ws(
            "-", *[F.coalesce(name, F.lit(NULL_KEY_PLACEHOLDER)) for name in col_names]
        )
    )


def match_key(name: str) -> Column:
    """Normalize a string column by trimming spaces and lowercasing ASCII letters. Blank values become null."""
    return F.nullif(
        F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase),
        F.lit(""),
    )
