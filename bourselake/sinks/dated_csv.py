"""Read and write scraped broker rows as CSV, partitioned by scrape date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.functions.parsing import to_quantity
from bourselake.operators.rows import create_literal_df
from bourselake.schemas import BROKER_ROW_SCHEMA, to_ddl

# The header that consumers of these files expect.
HEADER = ("Broker", "Quantity", "Type", "Symbol", "Period_Range", "Scraped_At")
# Multiline CSV files are not splittable, so cap their size.
_RECORDS_PER_FILE = 1_000_000
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# By default Spark also reads a quoted empty string as null. With `nullValue` set to Unicode
# noncharacters, only unquoted empty fields are read as null.
_UNUSED_SENTINEL = "\uffff\ufffe"


def build_output_name(scrape_date: Column) -> Column:
    """Build the output name for a scrape date: broker_holding_YYYY-MM-DD."""
    return F.concat(F.lit("broker_holding_"), scrape_date.cast("string"))


def write_dated_csv(df: DataFrame, folder: str) -> None:
    """Write broker rows to one partition per `scrape_date`, overwriting only the dates present in `df`."""
    output_cols = [
        F.col(name).alias(header_name)
        for name, header_name in zip(BROKER_ROW_SCHEMA, HEADER, strict=True)
    ]
    (
        df.select(
            *output_cols, build_output_name(F.col("scrape_date")).alias("output_name")
        )
        .hint("rebalance", "output_name")
        .write.mode("overwrite")
        .options(
            **_CSV_OPTIONS,
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=_RECORDS_PER_FILE,
        )
        .partitionBy("output_name")
        .csv(folder)
    )


def read_dated_csv(
    spark: SparkSession, folder: str, output_names: Sequence[str]
) -> DataFrame:
    """Read the given outputs, with normalised column names and an `output_name` column."""
    if not output_names:
        return create_literal_df(spark, {**BROKER_ROW_SCHEMA, "output_name": "string"})
    raw_df = (
        spark.read.schema(to_ddl(dict.fromkeys([*HEADER, "output_name"], "string")))
        .options(
            **_CSV_OPTIONS,
            multiLine="true",
            enforceSchema="false",
            nullValue=_UNUSED_SENTINEL,
            basePath=folder,
        )
        .csv([f"{folder}/output_name={name}" for name in output_names])
    )
    return raw_df.toDF(*map(str.lower, raw_df.columns)).withColumn(
        "quantity", to_quantity("quantity")
    )
