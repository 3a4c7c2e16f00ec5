"""Read source tables, each stored at `<source_dir>/<table_name>.parquet` as a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from bourselake import files
from bourselake.schemas import SOURCE_SCHEMAS, to_ddl
from bourselake.sinks.tables import AppendOnlyTable, get_current_folder


def get_table_path(source_dir: str, table_name: str) -> str:
    """Return the path of a source table under `source_dir`."""
    return f"{str(source_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table with its declared schema.

    If the ingestion jobs write to `source_dir`, only committed writes are read.
    """
    path = get_table_path(source_dir, table_name)
    schema = SOURCE_SCHEMAS[table_name]
    table = AppendOnlyTable(spark, path, schema)
    if table.was_begun():
        return table.read()
    return spark.read.schema(to_ddl(schema)).parquet(get_current_folder(spark, path))


def read_documents(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a source table with one response, page or file per row, partitioned so that decoding uses all cores."""
    return spread(read_table(spark, source_dir, table_name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan ahead of expensive processing if it has fewer partitions than cores.

    Text compresses so well that a single file split can take minutes to decode. A large table already has
    more splits than cores and is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def stream_table(
    spark: SparkSession,
    source_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source table as a file stream with its declared schema, oldest files first.

    Files must appear atomically and be immutable. Set `files_per_batch` only if no load spans multiple
    files. For append-only tables written by this library, the stream covers only the batches committed
    so far; restart it with the same checkpoint to pick up later ones.
    """
    reader = spark.readStream.schema(to_ddl(SOURCE_SCHEMAS[table_name])).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table = AppendOnlyTable(spark, get_table_path(source_dir, table_name))
    if not table.was_begun():
        return reader.parquet(table.path)
    return reader.parquet(
        f"{files.escape_glob(table.path)}/batch={build_glob_below(table.newest_batch() + 1)}"
    )


def build_glob_below(limit: int) -> str:
    """Build a compact glob pattern that matches a non-negative integer only if it is less than `limit`."""
    digits = str(limit)
    shorter_patterns = ["?" * length for length in range(1, len(digits))]
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}]{'?' * (len(digits) - index - 1)}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return "{" + ",".join(shorter_patterns + same_length_patterns or ["none"]) + "}"
