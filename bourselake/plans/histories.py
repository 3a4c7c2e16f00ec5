"""Jobs that maintain history tables by high-water mark, new-date append, upsert and SCD Type 2.

The three single-batch jobs treat the last landing day as the incremental batch. If their table does not exist,
it is first backfilled from all earlier data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.models import companies, histories, prices
from bourselake.operators.rows import add_loaded_at
from bourselake.plans.common import open_warehouse, read_raw_prices, store
from bourselake.schemas import BAR_SCHEMA
from bourselake.scratch import materialize, resolve_output_folder
from bourselake.sinks.revised import MergeOnReadTable
from bourselake.sinks.tables import AppendOnlyTable, HistoryTable
from bourselake.sources import feeds
from bourselake.sources.tables import read_documents, read_table

_LOADED_BAR_SCHEMA = {**BAR_SCHEMA, "load_no": "int", "loaded_at": "timestamp"}


def share_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the append-only price history by replaying one incremental load per landing day.

    Each load appends the latest day's bars above the high-water mark, so it misses late-arriving rows,
    corrections and the older of two days that land together. `history_missed_bars` lists them.
    """
    warehouse = open_warehouse(spark, output_dir)
    bars = histories.replay_daily_bar_loads(
        read_raw_prices(spark, source_dir), warehouse.history("share_history").mark()
    )
    return warehouse.store("share_history", bars).drop("loaded_at")


def broker_pressure_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the append-only broker pressure history by replaying one incremental load per landing day."""
    warehouse = open_warehouse(spark, output_dir)
    table_name = "broker_pressure_history"
    raw = read_table(spark, source_dir, "broker_holding")
    weekly_pressure = histories.replay_daily_pressure_loads(
        raw, warehouse.history(table_name).mark()
    )
    return warehouse.store(table_name, weekly_pressure).drop("loaded_at")


def history_missed_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the bars that are missing or stale in `share_history`: 'corrected', 'late' or 'skipped_day'."""
    return histories.find_missed_bars(read_raw_prices(spark, source_dir))


def stock_history_fact(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the latest day's bars above the high-water mark to the price fact table and return the table.

    `load_no` identifies the load that wrote each bar; the backfill is load 1.
    """
    raw = read_raw_prices(spark, source_dir)
    fact = HistoryTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/stock_history_fact",
        "as_of_date",
        _LOADED_BAR_SCHEMA,
    )
    _backfill_if_absent(fact, raw)
    _append_load(fact, prices.live_bars(raw))
    return fact.read().drop("loaded_at")


def history_append_unseen_days(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append bars for every trade date missing from the history, regardless of age, and return the history."""
    raw = read_raw_prices(spark, source_dir)
    history = AppendOnlyTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/history_by_day",
        _LOADED_BAR_SCHEMA,
    )
    _backfill_if_absent(history, raw)
    _append_load(history, histories.get_bars_for_new_dates(raw, history.read()))
    return history.read().drop("loaded_at")


def history_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the new batch by key, including late-arriving rows and corrections, and return the history.

    `outcome` records whether a bar was 'inserted' or 'updated' by a merge, or is 'unchanged' since the
    backfill. Only inserted and updated bars are written.
    """
    raw = read_raw_prices(spark, source_dir)
    is_backfill = histories.before_last_landing_day(raw)
    path = f"{resolve_output_folder(spark, output_dir)}/history_by_key"
    history = MergeOnReadTable(
        spark, path, BAR_SCHEMA, key="stock_date_key", time="as_of_date"
    )
    if not history.exists():
        history.merge(prices.bars(raw.filter(is_backfill)))
    history.merge(prices.bars(raw.filter(~is_backfill)))
    return history.read()


def company_change_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write SCD Type 2 versions of each company's name, symbol and sector, since a reload overwrites them."""
    pages = materialize(
        feeds.decode_companies(
            read_documents(spark, source_dir, "company_payloads")
        ).drop("body")
    )
    versions = companies.build_scd2_versions(
        feeds.explode_company_rows(pages), feeds.get_complete_fetches(pages)
    )
    return store("company_versions", versions, output_dir)


def _backfill_if_absent(history: AppendOnlyTable, raw: DataFrame) -> None:
    if not history.exists():
        _append_load(
            history, prices.bars(raw.filter(histories.before_last_landing_day(raw)))
        )


def _append_load(history: AppendOnlyTable, bars: DataFrame) -> None:
    history.append(
        add_loaded_at(bars.withColumn("load_no", F.lit(history.newest_batch() + 2)))
    )
