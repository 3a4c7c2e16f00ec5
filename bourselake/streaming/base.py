"""Base class for streaming jobs, and storage for state carried between micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bourselake.operators.rows import create_literal_df
from bourselake.schemas import to_ddl
from bourselake.scratch import resolve_output_folder
from bourselake.sources.tables import stream_table


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under `<output_dir>/<name>`.

    On restart, Spark replays the uncommitted micro-batch through `store` with the same batch number. Every
    `store` implementation must be idempotent, so that a replay neither loses nor duplicates rows.
    """

    name: str
    source_table: str

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{self.name}"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch to the output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the query on any stream with the source table's schema. The trigger defaults to `availableNow`."""
        return (
            self.transform(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def catch_up(self, source_dir: str, files_per_batch: int | None = None) -> None:
        """Process the source files that have arrived since the last run, blocking until done."""
        self.start(
            stream_table(self.spark, source_dir, self.source_table, files_per_batch)
        ).awaitTermination()

    def drain(self, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all new source files and return the main output table."""
        self.catch_up(source_dir, files_per_batch)
        return self.result()


class MicroBatchState:
    """State carried between micro-batches, stored as a table so that it can be joined in bulk.

    Batches alternate between two directories, so a replayed batch can still read the previous batch's
    state. Rows that are not carried forward are deleted when their directory is reused two batches later.
    """

    def __init__(self, spark: SparkSession, path: str, columns: Mapping[str, str]):
        self.spark = spark
        self.path = path
        self.columns = columns

    def before(self, batch_no: int) -> DataFrame:
        """Return the state written by the previous batch, or an empty DataFrame for the first batch."""
        if batch_no == 0:
            return create_literal_df(self.spark, self.columns)
        return self.spark.read.schema(to_ddl(self.columns)).parquet(
            self._slot(batch_no - 1)
        )

    def hand_on(self, state_df: DataFrame, batch_no: int) -> DataFrame:
        """Write the state for the next batch and return it, read back from storage."""
        state_df.select(*self.columns).write.mode("overwrite").parquet(
            self._slot(batch_no)
        )
        return self.before(batch_no + 1)

    def _slot(self, batch_no: int) -> str:
        return f"{self.path}/slot={batch_no % 2}"
