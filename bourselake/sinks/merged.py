"""Plain Parquet tables with upsert support. Each table assumes a single writer at a time."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake import files
from bourselake.operators.joins import lookup_join
from bourselake.operators.rows import create_literal_df
from bourselake.schemas import to_ddl
from bourselake.session import cached


class CopyOnWriteTable:
    """A table whose merges rewrite only the affected partitions and can be retried after a failure.

    If `day` is given, the table is partitioned by that column, which must be non-null; otherwise it is fully
    rewritten. A merge stages the new partition data in `<path>.merge` and writes a pending marker before
    overwriting any partition, so the next merge can always complete an interrupted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        day: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.day = day
        self._staged = f"{path}.merge/rows"
        self._pending = f"{path}.merge/_PENDING"

    def exists(self) -> bool:
        """Return whether the table's initial write has completed."""
        return files.exists(self.spark, self._pending)

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return (
            self._scan(self.path)
            if self.exists()
            else create_literal_df(self.spark, self.columns)
        )

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates present in `df`. All other partitions are pruned."""
        if self.day is None:
            return self.read()
        partition_dates = df.select(F.collect_set(self.day)).first()[0]
        return self.read().filter(F.col(self.day).isin(partition_dates))

    def upsert(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `changes_df`, replacing existing rows with matching keys. Expects one row per key."""
        self.merge(
            changes_df,
            lambda target, source: lookup_join(
                target, source.select(*keys), keys, "left_anti"
            ).unionByName(source),
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing_df, changes_df)`.

        If the table does not exist yet, `changes_df` is written as is.
        """
        self.finish_pending_merge()
        if not self.exists():
            self._write(changes_df, "static")
            return
        with cached(changes_df):
            if changes_df.isEmpty():
                return
            merge_fn(self.read_days_of(changes_df), changes_df).write.mode(
                "overwrite"
            ).parquet(self._staged)
        files.write_marker(
            self.spark, self._pending, "staged rows are waiting to be written"
        )
        self.finish_pending_merge()

    def finish_pending_merge(self) -> None:
        """Write the staged partitions to the table if a merge is pending."""
        if files.is_non_empty_file(self.spark, self._pending):
            self._write(self._scan(self._staged), "dynamic")

    def _scan(self, path: str) -> DataFrame:
        return (
            self.spark.read.schema(to_ddl(self.columns))
            .parquet(path)
            .select(*self.columns)
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        df = df.select(*self.columns)
        writer = (
            df.hint("rebalance", self.day).write.partitionBy(self.day)
            if self.day
            else df.write
        )
        writer.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        ).parquet(self.path)
        files.write_marker(self.spark, self._pending)
