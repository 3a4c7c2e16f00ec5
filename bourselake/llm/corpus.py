"""Corpus table helpers and the document key used to join results back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourselake.operators.joins import lookup_join
from bourselake.scratch import materialize
from bourselake.sources.tables import get_table_path


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read all columns of a corpus table: `documents`, `labels`, `benchmark`, `embeddings` or `pages`."""
    return spark.read.parquet(get_table_path(source_dir, table_name))


def document_key() -> Column:
    """Build a non-null, sortable composite key from a document's id and text hash."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the document key (as `doc`) and `text`."""
    return docs_df.select(document_key().alias("doc"), "text")


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct(df["*"]).alias("row")


def unpack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the `row` struct into columns and append `extra_cols`, which replace any columns of the same name."""
    retained_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.withColumns(extra_cols).select(
        *[F.col("row")[name].alias(name) for name in retained_cols], *extra_cols
    )


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the documents whose key appears in the `doc` column of `excluded_df`.

    The keys are materialized first so Spark knows their size and can broadcast a small set instead of shuffling text.
    """
    keyed_df = docs_df.select(document_key().alias("doc"), pack_row(docs_df))
    return unpack_row(
        keyed_df.join(
            materialize(excluded_df.select("doc").distinct()), "doc", "left_anti"
        )
    )


def keep_first_per_component(docs_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Keep one full row per component. `members_df` holds the key (`doc`) and component (`root`) of every input row.

    The row with the smallest key is kept, with null ids last and ties broken by the other columns. Rows are
    dropped by key alone, so text with a unique key is shuffled at most once, and not at all if few rows are dropped.
    """
    key_counts_df = members_df.groupBy("root", "doc").agg(F.count("*").alias("rows"))
    min_keys_df = key_counts_df.groupBy("root").agg(
        F.min_by("doc", F.struct(F.isnull("doc.doc_id"), "doc")).alias("first")
    )
    flagged_df = lookup_join(key_counts_df, min_keys_df, ["root"]).withColumn(
        "stays", F.col("doc") == F.col("first")
    )
    duplicate_keys_df = materialize(
        flagged_df.filter("rows > 1 OR NOT stays").select("doc", "stays")
    )

    keyed_df = docs_df.select(document_key().alias("doc"), pack_row(docs_df))
    unique_df = keyed_df.join(duplicate_keys_df, "doc", "left_anti")
    tied_df = keyed_df.join(
        materialize(duplicate_keys_df.filter("stays").select("doc")), "doc", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc").orderBy(
            F.col("row").dropFields("text").cast("string")
        )
    )
    return unpack_row(
        unique_df.unionByName(
            tied_df.withColumn("copy", row_number).filter("copy = 1").drop("copy")
        )
    )
