"""Read a directory of saved responses, pages or files as rows of a source table."""

from pyspark.sql import DataFrame, SparkSession

from bourselake.schemas import SOURCE_SCHEMAS

# An overwritten file is treated as a new document and gets a new id.
_FILE_ID_EXPR = "xxhash64(path, modificationTime)"
_SAVED_AT_EXPR = (
    "timestampadd(SECOND, unix_seconds(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
)
_FILE_STEM_EXPR = r"regexp_extract(path, r'([^/]*?)(?:\.[^./]*)?\z')"
_TEXT_EXPR = "make_valid_utf8(string(content))"

# Column expressions for each source table that stores one document per row.
FILE_TABLE_EXPRS = {
    "price_payloads": (_FILE_ID_EXPR, _SAVED_AT_EXPR, _TEXT_EXPR),
    "company_payloads": (_FILE_ID_EXPR, _SAVED_AT_EXPR, _TEXT_EXPR),
    "broker_pages": (_FILE_ID_EXPR, _FILE_STEM_EXPR, _SAVED_AT_EXPR, _TEXT_EXPR),
    "symbol_menus": (_FILE_ID_EXPR, _SAVED_AT_EXPR, _TEXT_EXPR),
    "broker_csv_files": (_FILE_ID_EXPR, "path", _TEXT_EXPR),
    "lake_metadata_files": (_FILE_ID_EXPR, "path", _TEXT_EXPR),
    "lake_manifest_files": (_FILE_ID_EXPR, "path", "content"),
}


def read_saved_files(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read `source_dir` recursively on the executors, returning one row of `table_name` per file.

    The fetch time is the file's modification time in UTC, truncated to seconds, so a company list must
    be saved as a single file. Broker pages must be named after their symbol, e.g. AAA.html.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(source_dir)
    )
    return files_df.selectExpr(*FILE_TABLE_EXPRS[table_name]).toDF(
        *SOURCE_SCHEMAS[table_name]
    )
