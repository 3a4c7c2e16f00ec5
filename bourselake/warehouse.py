"""Table definitions, dependencies and refresh orchestration for the layered warehouse."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake import files
from bourselake.models import (
    brokers,
    companies,
    daily,
    dimensions,
    historical,
    histories,
    indicators,
    prices,
)
from bourselake.operators.quality import NOT_NULL, UNIQUE, run_tests
from bourselake.operators.rows import (
    create_literal_df,
    filter_to_max_value,
    add_loaded_at,
)
from bourselake.schemas import BAR_SCHEMA, COMPANY_SCHEMA
from bourselake.session import run_concurrently
from bourselake.sinks.tables import (
    HistoryTable,
    get_current_folder,
    read_current_version,
    replace_table,
)

RAW_TABLES = ("company", "stock_market_data", "broker_holding")
# Prevents threads from racing to create the same namespace.
_CATALOG_LOCK = Lock()


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. `build` receives the stored `inputs`, or the SparkSession if there are none.

    If `mark` names a watermark column, the table is an incremental history: only rows above that column's
    maximum are appended. Otherwise it is overwritten. Setting `stamp` adds a `loaded_at` column.
    """

    build: Callable[..., DataFrame]
    inputs: Sequence[str] = ()
    stamp: bool = False
    mark: str | None = None


# Each layer is a directory. Tables must be listed in dependency order.
_NIGHTLY_LAYERS = {
    "staging": {
        "stg_company": TableSpec(
            lambda raw_df: raw_df.select(*COMPANY_SCHEMA), ["company"]
        ),
        "stg_latest_prices": TableSpec(
            prices.latest_day_rows, ["stock_market_data"], stamp=True
        ),
        "stg_broker_holding": TableSpec(brokers.staged, ["broker_holding"]),
    },
    "intermediate": {
        "company_conformed": TableSpec(
            companies.conformed, ["stg_company"], stamp=True
        ),
        "live_bars": TableSpec(prices.bars, ["stg_latest_prices"], stamp=True),
        "share_history": TableSpec(
            histories.with_week_and_day, ["live_bars"], stamp=True, mark="as_of_date"
        ),
        "broker_weekly_summary": TableSpec(
            brokers.latest_summary, ["stg_broker_holding"]
        ),
    },
    "gold_dim": {
        "dim_company": TableSpec(dimensions.companies, ["live_bars"]),
        "dim_date": TableSpec(dimensions.calendar),
        "dim_market": TableSpec(dimensions.market_sessions, ["live_bars"]),
        "dim_price_band": TableSpec(dimensions.price_bands),
    },
    "gold_fct": {
        "stock_history_fact": TableSpec(
            lambda bars_df: bars_df.select(*BAR_SCHEMA),
            ["live_bars"],
            stamp=True,
            mark="as_of_date",
        ),
        "broker_pressure": TableSpec(brokers.pressure, ["broker_weekly_summary"]),
        "broker_pressure_history": TableSpec(
            lambda df: df, ["broker_pressure"], stamp=True, mark="scraped_date"
        ),
    },
    "daily_fct": {
        "companies_not_traded": TableSpec(
            companies.not_traded, ["company_conformed", "live_bars"]
        ),
        "daily_market_summary": TableSpec(daily.market_summary, ["live_bars"]),
        "daily_top_amount": TableSpec(daily.top_amount, ["live_bars"]),
        "daily_top_volume": TableSpec(daily.top_volume, ["live_bars"]),
        "daily_most_volatile": TableSpec(daily.most_volatile, ["live_bars"]),
        "daily_gainers_losers": TableSpec(daily.gainers_and_losers, ["live_bars"]),
    },
    "historical_fct": {
        "history_top_amount": TableSpec(historical.top_amount, ["share_history"]),
        "history_top_volume": TableSpec(historical.top_volume, ["share_history"]),
        "history_market_summary": TableSpec(
            historical.market_summary, ["share_history"]
        ),
        "history_most_volatile": TableSpec(historical.most_volatile, ["share_history"]),
        "history_gainers_losers": TableSpec(
            historical.gainers_and_losers, ["stock_history_fact"]
        ),
    },
}
# These layers depend on the full raw history, not just the latest day, and are built only on request.
_ADDITIONAL_LAYERS = {
    "backfill": {
        "broker_summary_all_dates": TableSpec(brokers.summary, ["stg_broker_holding"]),
        "bar_history": TableSpec(prices.bars, ["stock_market_data"], stamp=True),
        "closing_bars": TableSpec(
            lambda bars_df: prices.closing_bars(
                bars_df.select(*BAR_SCHEMA), stored=True
            ),
            ["bar_history"],
        ),
        "latest_closing_bars": TableSpec(
            lambda closing_df: filter_to_max_value(closing_df, "trade_date"),
            ["closing_bars"],
        ),
    },
    "kpi": {
        "kpi_market_daily": TableSpec(indicators.market_daily, ["closing_bars"]),
        "kpi_momentum": TableSpec(indicators.momentum, ["closing_bars"]),
        "kpi_volatility": TableSpec(indicators.volatility, ["closing_bars"]),
        "kpi_liquidity": TableSpec(indicators.liquidity, ["closing_bars"]),
        "kpi_latest_movers": TableSpec(
            indicators.latest_movers, ["latest_closing_bars"]
        ),
        "kpi_latest_turnover": TableSpec(
            indicators.latest_turnover, ["latest_closing_bars"]
        ),
        "kpi_weekly_movers": TableSpec(indicators.weekly_movers, ["closing_bars"]),
        "kpi_monthly_movers": TableSpec(indicators.monthly_movers, ["closing_bars"]),
    },
}
LAYERS = _NIGHTLY_LAYERS | _ADDITIONAL_LAYERS
TABLES = {name: spec for tables in LAYERS.values() for name, spec in tables.items()}
LAYER_BY_TABLE = {name: layer for layer, tables in LAYERS.items() for name in tables}
NIGHTLY_TABLES = tuple(name for tables in _NIGHTLY_LAYERS.values() for name in tables)

_BAR_TESTS = dict.fromkeys(
    ["stock_symbol", "company_name", "as_of_date", "trade_date", "loaded_at"],
    (NOT_NULL,),
)
QUALITY_TESTS = {
    "company_conformed": {
        "company_id": (NOT_NULL, UNIQUE),
        "company_name": (NOT_NULL,),
    },
    "live_bars": _BAR_TESTS,
    "share_history": {"stock_date_key": (NOT_NULL, UNIQUE), **_BAR_TESTS},
}


def resolve_build_order(table_names: Sequence[str]) -> list[str]:
    """Return the given tables and all their upstream warehouse tables in topological order."""
    unknown_tables = set(table_names) - TABLES.keys()
    if unknown_tables:
        raise ValueError(f"No such warehouse tables: {sorted(unknown_tables)}")
    required_tables = set(table_names)
    for name in reversed(TABLES):
        if name in required_tables:
            required_tables.update(TABLES[name].inputs)
    return [name for name in TABLES if name in required_tables]


def get_raw_inputs(table_names: Sequence[str]) -> set[str]:
    """Return the raw tables that the given tables depend on, directly or transitively."""
    return {
        source
        for name in resolve_build_order(table_names)
        for source in TABLES[name].inputs
        if source in RAW_TABLES
    }


class Warehouse:
    """Manages the warehouse tables stored at `<folder>/<layer>/<table>`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._published = f"{folder}/_PUBLISHED"

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder}/{LAYER_BY_TABLE[name]}/{name}"

    def history(self, name: str) -> HistoryTable:
        """Return the `HistoryTable` for an append-only table."""
        return HistoryTable(self.spark, self.path(name), TABLES[name].mark)

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table."""
        return (
            self.history(name).read()
            if TABLES[name].mark
            else read_current_version(self.spark, self.path(name))
        )

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df`, or append if it is a history table, and return it read back from storage."""
        spec = TABLES[name]
        df = add_loaded_at(df) if spec.stamp else df
        if spec.mark:
            history = self.history(name)
            history.append(df)
            stored_df = history.read()
        else:
            stored_df = replace_table(df, self.path(name))
        if files.exists(self.spark, self._published):
            self._publish(name)
        return stored_df

    def run(
        self, raw_dfs: Mapping[str, DataFrame], up_to: Sequence[str] = NIGHTLY_TABLES
    ) -> dict[str, DataFrame]:
        """Refresh the tables in `up_to` and their upstream tables, and return them all read back from storage.

        The same call handles initial loads, incremental runs and restarts: overwrites are idempotent, and
        each history table appends only rows above its own stored watermark. A table is written as soon as
        its inputs are stored, so independent tables are built concurrently.
        """
        futures: dict[str, Future[DataFrame]] = {}

        def refresh_table(name: str) -> DataFrame:
            spec = TABLES[name]
            input_dfs = [
                futures[source].result() if source in TABLES else raw_dfs[source]
                for source in spec.inputs
            ]
            return self.store(
                name, spec.build(*input_dfs) if input_dfs else spec.build(self.spark)
            )

        with ThreadPoolExecutor(len(TABLES)) as pool:
            for name in resolve_build_order(up_to):
                futures[name] = pool.submit(
                    inheritable_thread_target(self.spark)(refresh_table), name
                )
        return {name: future.result() for name, future in futures.items()}

    def test(self) -> DataFrame:
        """Run the declared data quality tests on the stored tables and return the results."""
        return run_tests(
            {name: self.read(name) for name in QUALITY_TESTS}, QUALITY_TESTS
        )

    def stored_tables(self) -> list[str]:
        """Return the names of the tables with at least one committed write."""
        return [name for name in TABLES if self._files(name)]

    def create_views(self) -> None:
        """Register the current version of each stored table as a temporary view with the same name."""
        for name in self.stored_tables():
            self.read(name).createOrReplaceTempView(name)

    def publish(self) -> None:
        """Register each stored table in the catalog as `layer.table` for all sessions. Later runs keep it up to date.

        Each table is published as a permanent view over its committed directories, so it switches to a new
        version atomically and no session keeps a stale file listing.
        """
        files.write_marker(self.spark, self._published)
        with ThreadPoolExecutor(len(LAYERS)) as pool:
            list(pool.map(self._publish, self.stored_tables()))

    def _publish(self, name: str) -> None:
        layer = LAYER_BY_TABLE[name]
        location = self._files(name).replace("`", "``")
        with _CATALOG_LOCK:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{name} AS SELECT * FROM parquet.`{location}`"
        )

    def _files(self, name: str) -> str | None:
        """Return a glob pattern for a table's current data directories, or None if it has not been written."""
        path = self.path(name)
        if not TABLES[name].mark:
            current_dir = get_current_folder(self.spark, path)
            return None if current_dir == path else files.escape_glob(current_dir)
        relative_dirs = ",".join(
            data_dir.removeprefix(f"{path}/")
            for data_dir in self.history(name).folders()
        )
        return (
            f"{files.escape_glob(path)}/{{{relative_dirs}}}" if relative_dirs else None
        )


def count_table_rows(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    count_column: str = "row_count",
) -> DataFrame:
    """Return the layer and row count of each table, including empty and raw tables, using a single aggregation."""
    schema = {"layer": "string", "table_name": "string", count_column: "bigint"}
    layers = {name: LAYER_BY_TABLE.get(name, "raw") for name in tables}
    zero_counts_df = create_literal_df(
        spark, schema, [(layers[name], name, 0) for name in tables]
    )
    tagged_dfs = (
        df.select(F.lit(layers[name]), F.lit(name), F.lit(1))
        for name, df in tables.items()
    )
    return (
        reduce(DataFrame.union, tagged_dfs, zero_counts_df)
        .groupBy("layer", "table_name")
        .agg(F.sum(count_column).alias(count_column))
    )


def describe_published(spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
    """Profile published tables through the catalog, returning each column's data type, row count and null count."""

    def profile_table(name: str) -> DataFrame:
        table_df = spark.table(f"{LAYER_BY_TABLE[name]}.{name}").drop("loaded_at")
        column_stats_sql = ", ".join(
            f"struct('{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,"
            f" count(*) - count(`{column}`) AS null_count)"
            for column, data_type in table_df.dtypes
        )
        stats_df = table_df.selectExpr(f"array({column_stats_sql}) AS columns")
        return stats_df.selectExpr(
            f"'{LAYER_BY_TABLE[name]}' AS layer",
            f"'{name}' AS table_name",
            "inline(columns)",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *[partial(profile_table, name) for name in table_names]
        ),
    )
