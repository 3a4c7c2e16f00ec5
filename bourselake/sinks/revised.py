"""A merge-on-read table for sparse upserts across a long history."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.scratch import materialize
from bourselake.sinks.tables import AppendOnlyTable


class MergeOnReadTable:
    """A table with one row per non-null `key`, whose merges write only new and changed rows.

    Nightly corrections affect almost every stored date, so overwriting those dates would rewrite the table.
    Instead, each merge is a single atomic append, and `read` filters out rows superseded by a later
    merge. `compact` combines the small files that merges accumulate.

    `time` names a column that is functionally dependent on the key. A merge uses it to skip files whose rows
    all predate the incoming batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str],
        key: str,
        time: str,
    ):
        self.columns = columns
        self.key = key
        self.time = time
        self._versions = AppendOnlyTable(
            spark, path, {**columns, "outcome": "string", "merge_no": "int"}
        )

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self._versions.exists()

    def read(self) -> DataFrame:
        """Return the latest row per key. `outcome` is 'inserted', 'updated', or 'unchanged' since the initial load."""
        batches = self._versions.batches()
        versions_df = self._versions.read(batches)
        if len(batches) > 1:
            updates_df = self._versions.read(batches[1:]).filter("outcome = 'updated'")
            # Materialize so that Spark has accurate size statistics when deciding whether to broadcast.
            updated_keys_df = materialize(
                updates_df.select(self.key, "merge_no").toDF(
                    "replaced_key", "replaced_in"
                )
            )
            is_superseded = (F.col(self.key) == F.col("replaced_key")) & F.expr(
                "merge_no < replaced_in"
            )
            versions_df = versions_df.join(updated_keys_df, is_superseded, "left_anti")
        return versions_df.drop("merge_no")

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert the new and changed rows of `batch_df`. This operation is idempotent."""
        merge_no = self._versions.newest_batch() + 1
        batch_df = batch_df.select(*self.columns)
        changes_df = (
            self._changes(materialize(batch_df))
            if merge_no
            else batch_df.withColumn("outcome", F.lit("unchanged"))
        )
        self._versions.append(changes_df.withColumn("merge_no", F.lit(merge_no)))

    def compact(self) -> list[str]:
        """Compact the merges since the last compaction and return the superseded folders."""
        return self._versions.compact()

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        row_struct = F.struct(*self.columns)
        candidates_df = self.read().filter(
            F.col(self.time) >= batch_df.select(F.min(self.time)).scalar()
        )
        # An outer join would shuffle all candidates; a semi join can avoid that when the batch is small.
        matched_df = candidates_df.join(batch_df, self.key, "left_semi").select(
            self.key, row_struct.alias("stored")
        )
        changes_df = batch_df.join(matched_df, self.key, "left").filter(
            ~F.equal_null(row_struct, "stored")
        )
        return changes_df.withColumn(
            "outcome", F.expr("if(stored IS NULL, 'inserted', 'updated')")
        ).drop("stored")
