"""Raw tables written by the ingestion jobs and read by the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake import files
from bourselake.operators.rows import create_literal_df
from bourselake.schemas import SOURCE_SCHEMAS
from bourselake.sinks.tables import (
    AppendOnlyTable,
    replace_table,
    has_committed_version,
)
from bourselake.sources.tables import read_table, spread, get_table_path

# Columns that identify the source response, CSV file or scrape of each appended row.
_LINEAGE_COLUMNS = {
    "stock_market_data": ("payload_id",),
    "broker_holding": ("file_id", "scrape_id"),
}


class RawZone:
    """A folder with the raw company, price and broker tables, usable as any job's source folder.

    A missing table is seeded from its counterpart in `seed_dir`, if there is one. Appended rows carry
    lineage columns, which make loads idempotent across restarts.
    """

    def __init__(self, spark: SparkSession, folder: str, seed_dir: str | None = None):
        self.spark = spark
        self.folder = folder
        self.seed_dir = seed_dir
        self._page_notes = AppendOnlyTable(
            spark, f"{folder}/page_notes", {"page_id": "bigint", "scrape_id": "bigint"}
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a raw table with its declared schema, falling back to its seed data if it does not exist yet."""
        table_exists = files.exists(self.spark, get_table_path(self.folder, table_name))
        return (
            read_table(self.spark, self.folder, table_name)
            if table_exists
            else self.seed(table_name)
        )

    def table(self, table_name: str) -> AppendOnlyTable:
        """Return the price or broker table, including its lineage columns."""
        schema = SOURCE_SCHEMAS[table_name] | dict.fromkeys(
            _LINEAGE_COLUMNS[table_name], "bigint"
        )
        return AppendOnlyTable(
            self.spark, get_table_path(self.folder, table_name), schema
        )

    def replace_companies(self, companies: DataFrame | None) -> None:
        """Overwrite the company table. If `companies` is None, keep the existing table or seed a missing one."""
        path = get_table_path(self.folder, "company")
        if companies is not None:
            replace_table(companies, path)
        elif not (
            has_committed_version(self.spark, path)
            or files.matching(self.spark, path, "*.parquet")
        ):
            replace_table(self.seed("company"), path)

    def append_prices(self, df: DataFrame) -> None:
        """Append price rows in one batch. The caller must exclude the payloads listed by `landed_payloads`."""
        self.start("stock_market_data").append(df)

    def landed_payloads(self) -> DataFrame:
        """Return each `payload_id` in the price table with its row count as `entries`."""
        payload_rows = (
            self.table("stock_market_data").read().filter("payload_id IS NOT NULL")
        )
        return payload_rows.groupBy("payload_id").agg(F.count("*").alias("entries"))

    def append_csv_rows(self, df: DataFrame) -> None:
        """Append broker rows in one batch. The caller must first filter the files with `without_loaded_files`."""
        self.start("broker_holding").append(
            df.withColumn("landed_at", F.localtimestamp())
        )

    def without_loaded_files(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `file_id` is not yet in the broker table."""
        table = self.table("broker_holding")
        return (
            df.join(table.read().select("file_id").distinct(), "file_id", "left_anti")
            if table.exists()
            else df
        )

    def append_scraped_rows(self, df: DataFrame, pages: DataFrame) -> None:
        """Append the broker rows from `pages` (page_id, has_rows) in one batch and checkpoint the pages as loaded.

        The checkpoint is written first but takes effect only once rows with its `scrape_id` are stored, so a
        failure between the two writes neither loses nor duplicates a page.
        """
        scrape_id = F.lit(self._page_notes.newest_batch() + 1).cast("bigint")
        self._page_notes.append(
            pages.select(
                "page_id", F.when(F.col("has_rows"), scrape_id).alias("scrape_id")
            )
        )
        batch = df.withColumns(
            {"scrape_id": scrape_id, "landed_at": F.localtimestamp()}
        )
        self.start("broker_holding").append(batch)

    def loaded_pages(self) -> DataFrame | None:
        """Return the `page_id` of each page that was loaded or had no rows, or None before the first scrape."""
        if not self._page_notes.exists():
            return None
        checkpoints = self._page_notes.read()
        scrape_ids = self.table("broker_holding").read().select("scrape_id").distinct()
        committed = checkpoints.join(scrape_ids, "scrape_id", "left_semi").unionByName(
            checkpoints.filter("scrape_id IS NULL")
        )
        return committed.select("page_id")

    def has_seed(self, table_name: str) -> bool:
        """Return whether seed data exists for the table."""
        return self.seed_dir is not None and files.exists(
            self.spark, get_table_path(self.seed_dir, table_name)
        )

    def seed(self, table_name: str) -> DataFrame:
        """Return the table's seed data, or an empty DataFrame if it has none."""
        if self.has_seed(table_name):
            return read_table(self.spark, self.seed_dir, table_name)
        return create_literal_df(self.spark, SOURCE_SCHEMAS[table_name])

    def start(self, table_name: str) -> AppendOnlyTable:
        """Return the price or broker table, seeding it first if it does not exist and has seed data."""
        table = self.table(table_name)
        if not table.exists() and self.has_seed(table_name):
            table.append(spread(self.seed(table_name)))
        return table
