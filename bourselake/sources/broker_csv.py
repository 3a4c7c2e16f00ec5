"""Parse stored broker CSV files, strictly by column name or leniently by position.

In both modes a file is validated before it is exploded into rows: `rejection` holds the rejection reason, or
null if the file is valid. A file held in a single row is validated without a shuffle; a file that spans
multiple rows must also go through `split_valid_and_rejected`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourselake.functions import csv_text
from bourselake.functions.parsing import build_parse_sql
from bourselake.operators.joins import lookup_join
from bourselake.operators.rows import with_column_evaluated_once
from bourselake.schemas import BROKER_ROW_SCHEMA, QUANTITY
from bourselake.scratch import materialize

UNCLOSED_QUOTE = "open quote"
RECORD_TOO_LONG = "record longer than header"
INVALID_QUANTITY = "unreadable quantity"
INVALID_HEADER_WIDTH = "header without six fields"


def normalised_name(title: Column) -> Column:
    """Convert a header field to a column name: trim, lowercase and replace spaces with underscores."""
    return F.translate(F.lower(F.btrim(title, F.lit(" \t\r\n"))), " ", "_")


def check_strictly(split_files: DataFrame) -> DataFrame:
    """Set `rejection` for files with an unclosed quote, a record longer than the header or an invalid quantity."""
    quantity_sql = _build_field_sql("places.quantity")
    invalid_quantity_sql = (
        f"{quantity_sql} != 'NaN' AND {build_parse_sql(quantity_sql, QUANTITY)} IS NULL"
    )
    header_names = F.transform("header", normalised_name)
    positions = F.struct(
        *[
            F.array_position(header_names, name).cast("int").alias(name)
            for name in BROKER_ROW_SCHEMA
        ]
    )
    rejection = (
        F.when(F.isnull("records"), UNCLOSED_QUOTE)
        .when(
            F.expr("exists(records, record -> size(record) > size(header))"),
            RECORD_TOO_LONG,
        )
        .when(
            F.expr(f"exists(records, record -> {invalid_quantity_sql})"),
            INVALID_QUANTITY,
        )
    )
    return with_column_evaluated_once(
        with_column_evaluated_once(split_files, "places", positions),
        "rejection",
        rejection,
    )


def rows_by_name(checked: DataFrame) -> DataFrame:
    """Extract rows by column name from files that pass `check_strictly`. Missing string columns default to ''."""
    field_exprs = {
        name: f"if(places.{name} = 0, '', {_build_field_sql(f'places.{name}')})"
        for name in BROKER_ROW_SCHEMA
    }
    return _to_broker_rows(_explode_valid_records(checked), field_exprs)


def check_leniently(split_files: DataFrame) -> DataFrame:
    """Set `rejection` only for files with an unclosed quote or the wrong number of header fields."""
    rejection = F.when(F.isnull("records"), UNCLOSED_QUOTE).when(
        F.array_size("header") != len(BROKER_ROW_SCHEMA), INVALID_HEADER_WIDTH
    )
    return split_files.withColumn("rejection", rejection)


def rows_by_position(checked: DataFrame) -> DataFrame:
    """Extract rows by position from files that pass `check_leniently`, dropping records with too many fields."""
    records_df = _explode_valid_records(checked).filter(
        F.size("record") <= len(BROKER_ROW_SCHEMA)
    )
    return _to_broker_rows(
        records_df,
        {
            name: _build_field_sql(position)
            for position, name in enumerate(BROKER_ROW_SCHEMA, start=1)
        },
    )


def split_valid_and_rejected(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For files spanning multiple rows, return the rows of fully valid files and the rejected files with a `reason`."""
    severity_rank = F.array_position(
        F.lit(
            [UNCLOSED_QUOTE, INVALID_HEADER_WIDTH, RECORD_TOO_LONG, INVALID_QUANTITY]
        ),
        F.col("reason"),
    )
    errors_by_file = get_rejected_files(checked).groupBy("file_id", "file_path")
    rejected_df = materialize(
        errors_by_file.agg(F.min_by("reason", severity_rank).alias("reason"))
    )
    return (
        lookup_join(
            checked, rejected_df.select("file_path"), ["file_path"], "left_anti"
        ),
        rejected_df,
    )


def get_rejected_files(checked: DataFrame) -> DataFrame:
    """Return the rejected files, each with its `reason`."""
    return checked.filter("rejection IS NOT NULL").selectExpr(
        "file_id", "file_path", "rejection AS reason"
    )


def parse_csv_contents(files_df: DataFrame) -> DataFrame:
    """Parse each file into `header` and `records` as arrays of fields. Both are null if a quote is unclosed."""
    content = csv_text.strip_byte_order_mark(F.col("content"))
    lines = F.when(
        ~csv_text.has_unclosed_quote(content),
        F.transform(csv_text.split_records(content), csv_text.fields),
    )
    return with_column_evaluated_once(files_df, "lines", lines).selectExpr(
        "file_id",
        "file_path",
        "get(lines, 0) AS header",
        "slice(lines, 2, array_size(lines)) AS records",
    )


def _build_field_sql(position: int | str) -> str:
    """Build SQL for the field of `record` at a 1-based position. Empty or missing fields evaluate to null."""
    return f"nullif(get(record, {position} - 1), '')"


def _explode_valid_records(checked: DataFrame) -> DataFrame:
    return checked.filter("rejection IS NULL").withColumn(
        "record", F.explode("records")
    )


def _to_broker_rows(records_df: DataFrame, field_exprs: dict[str, str]) -> DataFrame:
    select_exprs = [
        f"{build_parse_sql(field_exprs[name], data_type)} AS {name}"
        for name, data_type in BROKER_ROW_SCHEMA.items()
    ]
    return records_df.selectExpr("file_id", *select_exprs)
