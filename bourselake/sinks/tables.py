"""Full-refresh and append-only Parquet tables. Each table assumes a single writer at a time.

Each write goes to its own folder and is committed by a marker file. An interrupted write leaves no
marker, so readers ignore it and the next write overwrites it. Commits do not rely on renames, so they are
safe on object stores.
"""

import math
import re
from collections.abc import Iterable, Mapping
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake import files
from bourselake.operators.rows import max_subquery, create_literal_df
from bourselake.schemas import to_ddl
from bourselake.session import open_writers

_COMMIT_MARKER = "_COMMITTED"
_VERSION_MARKER = "_VERSION_"
_LATEST_POINTER = "_NEWEST"
_OPEN_FILES_PER_TASK = 4


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Atomically replace the table at `path` with `df` and read it back.

    Versions alternate between two folders, so the previous version stays intact if the write fails and remains
    readable until the next refresh starts. If `partition_by` has low cardinality, rows are streamed to their
    partition folders without tasks buffering their input in memory.
    """
    version = _get_latest_version(df.sparkSession, path) + 1
    folder = f"{path}/slot-{version % 2}"
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with (
        open_writers(df.sparkSession, _OPEN_FILES_PER_TASK)
        if partition_by
        else nullcontext()
    ):
        writer.parquet(folder, partitionBy=partition_by)
    files.write_marker(df.sparkSession, f"{folder}/{_VERSION_MARKER}{version}")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def has_committed_version(spark: SparkSession, path: str) -> bool:
    """Return whether `replace_table` has committed a version at `path`."""
    return _get_latest_version(spark, path) >= 0


def get_current_folder(spark: SparkSession, path: str) -> str:
    """Return the Parquet folder of a full-refresh table's latest version, or `path` for any other table."""
    version = _get_latest_version(spark, path)
    return path if version < 0 else f"{path}/slot-{version % 2}"


def read_current_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a full-refresh table."""
    return spark.read.parquet(get_current_folder(spark, path))


def _get_latest_version(spark: SparkSession, path: str) -> int:
    markers = files.matching(spark, path, f"slot-[01]/{_VERSION_MARKER}*")
    return max((int(marker.rpartition("_")[2]) for marker in markers), default=-1)


class AppendOnlyTable:
    """A table of numbered batches, each appended atomically.

    Batch N is stored in `batch=N`. Once committed, a `merged/compacted=M-N` folder supersedes batches M to N.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, str] | None = None,
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.compression = compression
        self._own_batches: set[int] = set()

    def batches(self, start: int | None = None) -> list[int]:
        """Return committed batch numbers in ascending order. Batch folders before `start` are not listed."""
        compacted = {
            batch for batch_range in self._compactions() for batch in batch_range
        }
        if start is not None:
            return [
                n
                for n in range(start, self.newest_batch() + 1)
                if n in compacted or self._has_marker(n)
            ]
        markers = files.matching(self.spark, self.path, f"batch=*/{_COMMIT_MARKER}")
        return sorted(
            compacted
            | {int(re.search(r"batch=(\d+)/[^/]+$", marker)[1]) for marker in markers}
        )

    def newest_batch(self) -> int:
        """Return the latest committed batch number, or -1 if there is none.

        A pointer file avoids listing the table: just before committing, each append records its own batch
        number and the latest committed one there.
        """
        pointer_match = re.fullmatch(
            r"(\d+) after (-?\d+)\n",
            files.read_marker(self.spark, f"{self.path}/{_LATEST_POINTER}"),
        )
        if not pointer_match:
            return max(self.batches(), default=-1)
        attempted_batch, previous_batch = map(int, pointer_match.groups())
        return (
            max(attempted_batch, previous_batch)
            if self._holds(attempted_batch)
            else previous_batch
        )

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return self.newest_batch() >= 0

    def was_begun(self) -> bool:
        """Return whether any append has been started, even if it was never committed."""
        has_pointer = files.exists(self.spark, f"{self.path}/{_LATEST_POINTER}")
        return has_pointer or bool(files.matching(self.spark, self.path, "batch=*"))

    def folders(self, batches: Iterable[int] | None = None) -> list[str]:
        """Return the folders containing `batches` (default: all). Compacted folders may include other batches."""
        compacted_folders = {
            batch: self._compacted_folder(batch_range)
            for batch_range in self._compactions()
            for batch in batch_range
        }
        selected_batches = self.batches() if batches is None else batches
        return list(
            dict.fromkeys(
                compacted_folders.get(batch) or self._folder(batch)
                for batch in selected_batches
            )
        )

    def read(self, batches: Iterable[int] | None = None) -> DataFrame:
        """Read all rows in `folders(batches)`."""
        folders = self.folders(batches)
        if self.columns is None:
            if not folders:
                raise FileNotFoundError(f"No table at {self.path}")
            return self.spark.read.parquet(*folders)
        if not folders:
            return create_literal_df(self.spark, self.columns)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(*folders)

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append `df`, aligned to the table schema by column name, and read the batch back.

        Appends are idempotent when the caller supplies the batch number, as a stream does: an already
        committed batch is left unchanged. An empty batch is committed only if it creates the table.
        """
        self.columns = self.columns or dict(df.dtypes)
        unexpected_columns = set(df.dtypes) - set(self.columns.items())
        if unexpected_columns:
            raise ValueError(
                f"The table at {self.path} has no such columns: {sorted(unexpected_columns)}"
            )
        if batch is None:
            batch = self.newest_batch() + 1
        if batch == 0 and files.matching(
            self.spark, self.path, "{*.parquet,slot-[01]}"
        ):
            raise ValueError(
                f"{self.path} holds a plain table, whose rows a first batch would hide"
            )
        if not self._holds(batch):
            missing_columns = {
                name: F.lit(None).cast(dtype)
                for name, dtype in self.columns.items()
                if name not in df.columns
            }
            aligned_df = df.withColumns(missing_columns).select(*self.columns)
            aligned_df.write.mode("overwrite").parquet(
                self._folder(batch), compression=self.compression
            )
            if batch == 0 or not self.read([batch]).isEmpty() or not self.exists():
                self._commit(batch)
        return self.read([batch])

    def compact(
        self, target_file_bytes: int = 128 << 20, remove_own: bool = False
    ) -> list[str]:
        """Atomically compact the batches since the last compaction into files of about `target_file_bytes`.

        Returns the superseded folders that still exist. Readers ignore them, so a retention job may delete them
        once all streams have consumed them. With `remove_own`, those written by this instance are deleted immediately.
        """
        start = max(
            (batch_range.stop for batch_range in self._compactions()), default=0
        )
        batches = self.batches(start)
        if not batches:
            return []
        folders = self.folders(batches)
        target_folder = self._compacted_folder(range(start, batches[-1] + 1))
        num_files = math.ceil(
            sum(files.size(self.spark, folder) for folder in folders)
            / target_file_bytes
        )
        compacted_df = self._rows_to_compact(folders).coalesce(max(num_files, 1))
        compacted_df.write.mode("overwrite").parquet(
            target_folder, compression=self.compression
        )
        files.write_marker(self.spark, f"{target_folder}/{_COMMIT_MARKER}")

        batches_to_remove = (
            self._own_batches.intersection(batches) if remove_own else set()
        )
        for batch in batches_to_remove:
            files.remove_temp_folder(self.spark, self._folder(batch))
        return [
            self._folder(batch) for batch in batches if batch not in batches_to_remove
        ]

    def _rows_to_compact(self, folders: list[str]) -> DataFrame:
        """Read with schema merging to preserve stored columns that are not in `self.columns`."""
        return self.spark.read.parquet(*folders, mergeSchema=True)

    def _commit(self, batch: int) -> None:
        files.write_marker(
            self.spark,
            f"{self.path}/{_LATEST_POINTER}",
            f"{batch} after {self.newest_batch()}\n",
        )
        files.write_marker(self.spark, f"{self._folder(batch)}/{_COMMIT_MARKER}")
        self._own_batches.add(batch)

    def _compactions(self) -> list[range]:
        markers = files.matching(
            self.spark, self.path, f"merged/compacted=*/{_COMMIT_MARKER}"
        )
        bounds = (
            re.search(r"=(\d+)-(\d+)/[^/]+$", marker).groups() for marker in markers
        )
        return [range(int(first), int(last) + 1) for first, last in bounds]

    def _holds(self, batch: int) -> bool:
        return self._has_marker(batch) or any(
            batch in batch_range for batch_range in self._compactions()
        )

    def _has_marker(self, batch: int) -> bool:
        return files.exists(self.spark, f"{self._folder(batch)}/{_COMMIT_MARKER}")

    def _folder(self, batch: int) -> str:
        return f"{self.path}/batch={batch}"

    def _compacted_folder(self, batch_range: range) -> str:
        return f"{self.path}/merged/compacted={batch_range[0]}-{batch_range[-1]}"


class HistoryTable(AppendOnlyTable):
    """An append-only table that accepts only rows above its high-water mark, the maximum of `mark_column`.

    The first append stores every row. A table created empty has a null high-water mark, so under SQL null
    semantics no row exceeds it and the table stays empty, unless `fills_when_empty` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        mark_column: str,
        columns: Mapping[str, str] | None = None,
        compression: str | None = None,
        fills_when_empty: bool = False,
    ):
        super().__init__(spark, path, columns, compression)
        self.mark_column = mark_column
        self.fills_when_empty = fills_when_empty

    def mark(self) -> Column | None:
        """Return the high-water mark as a scalar subquery, or None if the table still accepts all rows.

        Every value in a batch exceeds those in earlier batches, so only the latest batch needs to be read.
        """
        latest_batch = self.newest_batch()
        if (
            latest_batch < 0
            or self.fills_when_empty
            and self.read([latest_batch]).isEmpty()
        ):
            return None
        return max_subquery(self.read([latest_batch]), self.mark_column)

    def append(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Append the rows strictly above the high-water mark. This operation is idempotent."""
        self.columns = self.columns or dict(df.dtypes)
        high_water_mark = self.mark()
        return super().append(
            (
                df
                if high_water_mark is None
                else df.filter(F.col(self.mark_column) > high_water_mark)
            ),
            batch,
        )
