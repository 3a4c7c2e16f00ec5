"""Company list models: deduplication, entity resolution and SCD Type 2 history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourselake.functions.keys import match_key
from bourselake.operators.components import connected_components
from bourselake.operators.joins import lookup_join, null_aware_anti_join
from bourselake.operators.marks import with_following_min
from bourselake.operators.ranking import keep_first, number_rows
from bourselake.schemas import COMPANY_SCHEMA

ATTRIBUTES = ("company_name", "stock_symbol", "sector_id", "sector_name")


def deduplicate_by_id(companies: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the first row per source id and `extra_keys` by descending name, nulls first. Null ids form one group."""
    order = [F.desc_nulls_first("company_name"), *map(F.asc_nulls_last, ATTRIBUTES[1:])]
    return keep_first(companies, ["company_id", *extra_keys], order)


def conformed(companies: DataFrame) -> DataFrame:
    """Deduplicate companies and replace each source id with a gapless surrogate key in the same order."""
    return number_rows(
        deduplicate_by_id(companies), [F.asc_nulls_last("company_id")], "company_id"
    ).select(*COMPANY_SCHEMA)


def not_traded(companies: DataFrame, live_bars: DataFrame) -> DataFrame:
    """Return companies whose symbol is known to be absent from the bars, treating null symbols as unknown."""
    return null_aware_anti_join(
        companies.select(*COMPANY_SCHEMA), live_bars, "stock_symbol"
    )


def find_duplicates(companies: DataFrame) -> DataFrame:
    """Report duplicated ids, symbols and names with their counts of rows, distinct rows and distinct ids."""
    distinct_rows = companies.groupBy(*COMPANY_SCHEMA).agg(F.count("*").alias("copies"))
    checked_columns = [
        F.col("company_id").cast("string").alias("company_id"),
        "stock_symbol",
        "company_name",
    ]
    unpivoted = distinct_rows.withColumn("holder", F.col("company_id")).unpivot(
        ["holder", "copies"], checked_columns, "column_name", "repeated_value"
    )
    return (
        unpivoted.filter("repeated_value IS NOT NULL")
        .groupBy("column_name", "repeated_value")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("holder").alias("distinct_ids"),
        )
        .filter("row_count > 1")
    )


def resolve_identities(companies: DataFrame) -> DataFrame:
    """Group source ids linked by shared symbols or names, returning each with its group's minimum id and size.

    Ids that share a symbol or name are linked to their minimum id rather than pairwise, so the edge count
    stays linear instead of quadratic, even for a skewed value shared by a third of all rows.
    """
    valid_rows = companies.filter("company_id IS NOT NULL")
    match_columns = [
        match_key(name).alias(name) for name in ("stock_symbol", "company_name")
    ]
    match_keys = valid_rows.unpivot(
        "company_id", match_columns, "kind", "label"
    ).filter("label IS NOT NULL")
    min_ids = match_keys.groupBy("kind", "label").agg(
        F.min("company_id").alias("least_holder")
    )
    edges = lookup_join(match_keys, min_ids, ["kind", "label"]).select(
        "company_id", "least_holder"
    )

    components = connected_components(edges).toDF("company_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    company_groups = (
        valid_rows.select("company_id")
        .distinct()
        .join(components, "company_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "company_id"))
    )
    return lookup_join(company_groups, group_sizes, ["group_id"]).fillna(
        {"group_size": 1}
    )


def build_scd2_versions(company_rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each company from the given complete fetches of the company list.

    A version spans consecutive fetches that contain the id with the same attributes. `valid_from` is its
    first fetch, and `valid_to` is the fetch after its last, or null for the current version.
    """
    timeline = with_following_min(fetches, "fetched_at", "fetched_at", "next_fetch")
    snapshots = deduplicate_by_id(
        company_rows.filter("company_id IS NOT NULL"), "fetched_at"
    )
    snapshots = lookup_join(snapshots, timeline, ["fetched_at"], "inner")

    window = Window.partitionBy("company_id", *ATTRIBUTES).orderBy("fetched_at")
    is_version_start = ~F.equal_null(F.lag("next_fetch").over(window), "fetched_at")
    is_version_end = F.isnull("next_fetch") | ~F.equal_null(
        F.lead("fetched_at").over(window), "next_fetch"
    )
    return (
        snapshots.withColumns(
            {
                "opened_at": F.when(is_version_start, F.col("fetched_at")),
                "closes": is_version_end,
            }
        )
        .withColumn("valid_from", F.max("opened_at").over(window))
        .filter("closes")
        .select(*COMPANY_SCHEMA, "valid_from", F.col("next_fetch").alias("valid_to"))
    )
