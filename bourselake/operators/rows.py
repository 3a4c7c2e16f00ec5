"""Row-level helpers: max-value filters, load timestamps, literal DataFrames and single-evaluation columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.schemas import to_ddl


def max_subquery(df: DataFrame, value: Column | str) -> Column:
    """Return the maximum `value` as a scalar subquery, which Spark runs once and pushes down into file scans."""
    return df.select(F.max(value)).scalar()


def filter_to_max_value(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where `column` equals its maximum non-null value."""
    return df.filter(F.col(column) == max_subquery(df, column))


def add_loaded_at(df: DataFrame) -> DataFrame:
    """Add a `loaded_at` column with the current timestamp."""
    return df.withColumn("loaded_at", F.current_timestamp())


def with_column_evaluated_once(
    df: DataFrame, column: str, value: Column | str
) -> DataFrame:
    """Add a column like `withColumn`, but evaluate it once per row however often it is referenced.

    The optimizer inlines a column's expression into each filter on it, which would parse a document
    several times. Using a generator prevents this, as filters on its output are not pushed below it.
    """
    return df.withColumn(column, F.explode(F.array(value)))


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame from literals in the JVM, without starting Python workers."""
    values = F.array(*[F.struct(*map(F.lit, row)) for row in rows]).cast(
        f"array<struct<{to_ddl(schema)}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(values))
