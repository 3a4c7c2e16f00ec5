"""Job discovery and the registry of streaming jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bourselake.plans import (
    analyses,
    audits,
    broker_ingest,
    exports,
    feed_ingest,
    histories,
    indicators,
    lake,
    learning,
    nightly,
    reports,
    staging,
    warehouse_runs,
)
from bourselake.streaming import boards, landing, snapshots

_JOB_MODULES = (
    nightly,
    feed_ingest,
    broker_ingest,
    warehouse_runs,
    staging,
    histories,
    reports,
    indicators,
    analyses,
    audits,
    exports,
    lake,
    learning,
    landing,
    snapshots,
    boards,
)

STREAMS = {
    job.name: job
    for job in (
        landing.PriceLanding,
        landing.HistoryAppend,
        snapshots.SnapshotDedup,
        snapshots.DailySummary,
        boards.LatestQuotes,
        boards.BrokerPressure,
    )
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose first parameters are `spark` and `source_dir`, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
    }
