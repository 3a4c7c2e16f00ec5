"""Scratch storage that is accessible to all executors and survives executor loss.

Each process creates its own subfolder under the shared `spark.checkpoint.dir`, and the subfolder is
deleted when the application ends. If no checkpoint directory is set, a local session falls back to the
system temp directory, and a cluster to the warehouse directory, provided it is on shared storage.
"""

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bourselake import files

_PROCESS_FOLDER = f"bourselake-{uuid.uuid4().hex}"


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        return f"file://{Path(tempfile.gettempdir()).as_posix()}"
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return warehouse_dir


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path in scratch storage."""
    process_folder = f"{_get_scratch_root(spark)}/{_PROCESS_FOLDER}"
    files.create_temp_folder(spark, process_folder)
    return f"{process_folder}/{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch folder."""
    return str(output_dir).rstrip("/") if output_dir else new_scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, to truncate its lineage and survive executor loss."""
    path = new_scratch_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
