"""Audit log of per-append metrics for a table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourselake.operators.rows import create_literal_df
from bourselake.sinks.tables import AppendOnlyTable, HistoryTable

_METRICS = ("records", "files", "bytes")
_ADDED_METRICS_SCHEMA = {f"added_{metric}": "bigint" for metric in _METRICS}
_APPEND_LOG_SCHEMA = {
    "append_no": "int",
    **_ADDED_METRICS_SCHEMA,
    **{f"total_{metric}": "bigint" for metric in _METRICS},
}


def update_append_log(table: AppendOnlyTable, path: str) -> DataFrame:
    """Log the record, file and byte counts of each append not yet logged, and return the log.

    Each table row has an `append_no` equal to its batch number plus one. Metrics are computed from the
    stored files, so if a run fails before logging, the next run backfills the missing entries.
    An empty append is logged as adding zero records, files and bytes.
    """
    append_log = HistoryTable(
        table.spark, path, "append_no", _APPEND_LOG_SCHEMA, fills_when_empty=True
    )
    log_df = append_log.read()
    last_append_no = log_df.select(F.max("append_no")).first()[0] or 0
    unlogged_batches = table.batches(start=last_append_no)
    if not unlogged_batches:
        return log_df
    metrics_df = (
        table.read(unlogged_batches)
        .groupBy("append_no", "_metadata.file_path", "_metadata.file_size")
        .agg(F.count("*").alias("records"))
        .groupBy("append_no")
        .agg(F.sum("records"), F.count("*"), F.sum("file_size"))
        .toDF("append_no", *_ADDED_METRICS_SCHEMA)
    )
    appends_df = create_literal_df(
        table.spark, {"append_no": "int"}, [(batch + 1,) for batch in unlogged_batches]
    )
    new_entries_df = appends_df.join(metrics_df, "append_no", "left").fillna(0)
    # An unpartitioned window is safe here: there is only one row per append.
    cumulative_window = Window.orderBy("append_no")
    totals = {
        f"total_{metric}": F.sum(f"added_{metric}").over(cumulative_window)
        for metric in _METRICS
    }
    append_log.append(
        log_df.select("append_no", *_ADDED_METRICS_SCHEMA)
        .unionByName(new_entries_df)
        .withColumns(totals)
    )
    return append_log.read()
