"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bourselake.models import (
    brokers,
    daily,
    historical,
    histories,
    indicators,
    market,
    prices,
)
from bourselake.operators.joins import lookup_join, null_aware_anti_join
from bourselake.operators.text_days import get_date_prefixes_from
from bourselake.plans import common
from bourselake.sources import feeds, pages
from bourselake.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    make_broker_row,
    make_price_row,
    settings,
    write_tables,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_AQE_SETTINGS = {"spark.sql.adaptive.enabled": "false"}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_plan_metric(df, node_name, metric_name):
    """Execute `df` and return a metric from the deepest matching plan node, following first children only."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    value = None
    while True:
        if node.nodeName().startswith(node_name):
            value = node.metrics().apply(metric_name).value()
        if node.children().isEmpty():
            return value
        node = node.children().head()


def test_snapshots_are_deduplicated_before_shuffle(spark, tmp_path):
    duplicates = [
        make_price_row("HOT", "2026-01-05", "2026-01-05", volume=str(number))
        for number in range(5000)
    ]
    source = write_tables(
        tmp_path,
        stock_market_data=[
            *duplicates,
            make_price_row("AAA", "2026-01-05", "2026-01-05"),
        ],
    )
    with settings(spark, NO_AQE_SETTINGS):
        assert (
            get_plan_metric(
                common.read_bars(spark, source), "Exchange", "shuffleRecordsWritten"
            )
            == 2
        )


def test_date_filters_prune_row_groups(spark, tmp_path):
    rows = [
        make_price_row(str(n), f"2026-01-{day}T15:00:00", "2026-02-01")
        for day in range(10, 20)
        for n in range(50)
    ]
    pq.write_table(
        make_arrow_table("stock_market_data", rows),
        tmp_path / "stock_market_data.parquet",
        row_group_size=50,
    )
    raw_df = common.read_raw_prices(spark, tmp_path)
    date_filter = F.col("trade_date").isin("2026-01-11", "2026-01-17")
    with settings(spark, NO_AQE_SETTINGS):
        assert (
            get_plan_metric(prices.latest_day_rows(raw_df), "Scan", "numOutputRows")
            == 50
        )
        assert (
            get_plan_metric(
                prices.get_bars_for_trade_dates(raw_df, date_filter),
                "Scan",
                "numOutputRows",
            )
            == 100
        )


def test_incremental_loads_and_latest_scrape_prune_old_row_groups(spark, tmp_path):
    days = [f"2026-01-{day}" for day in range(10, 20)]
    times = [
        (time, day)
        for day in days
        for time in [f"{day} 15:00:00"] * 47 + ["pending", "", None]
    ]
    times.append((" 2026-01-19 16:00:00", days[-1]))
    tables = {
        "stock_market_data": [
            make_price_row(str(n), time, day) for n, (time, day) in enumerate(times)
        ],
        "broker_holding": [
            make_broker_row("1", 5, "Buy", str(n), scraped=t, landed=day)
            for n, (t, day) in enumerate(times)
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(name, rows),
            tmp_path / f"{name}.parquet",
            row_group_size=50,
        )
    raw_prices_df, raw_brokers_df = (
        read_table(spark, tmp_path, name) for name in tables
    )
    with settings(spark, NO_AQE_SETTINGS):
        for rows in (
            histories.replay_daily_bar_loads(
                raw_prices_df, F.expr("TIMESTAMP_NTZ '2026-01-18 15:00:00'")
            ),
            histories.replay_daily_pressure_loads(
                raw_brokers_df, F.lit(date(2026, 1, 18))
            ),
        ):
            assert (get_plan_metric(rows, "Scan", "numOutputRows"), rows.count()) == (
                101,
                48,
            )
        summary_df = common.read_latest_broker_summary(spark, tmp_path)
        for rows in (summary_df, brokers.pressure(summary_df)):
            assert (get_plan_metric(rows, "Scan", "numOutputRows"), rows.count()) == (
                51,
                48,
            )


@pytest.mark.parametrize(
    "first", [date(2026, 1, 18), date(1999, 12, 31), date(999, 1, 1)]
)
def test_pushdown_prefixes_match_exactly_dates_on_or_after_start(first):
    prefixes = tuple(get_date_prefixes_from(first))
    for day in (
        first + timedelta(offset)
        for offset in [*range(-400, 400), *range(-300_000, 2_000_000, 97)]
    ):
        assert day.isoformat().startswith(prefixes) == (day >= first)


def test_lookup_join_to_own_aggregate_uses_skew_join(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS x"
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, {**NO_BROADCAST_SETTINGS, **low_skew_thresholds}):
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"]).select(
            F.max("x"), F.sum("count")
        )
        joined_df.collect()
    assert "skew=true" in get_executed_plan(joined_df)


def test_null_aware_anti_join_does_not_require_broadcast(spark, tiny_dir):
    with settings(spark, NO_BROADCAST_SETTINGS):
        unmatched_df = null_aware_anti_join(
            read_table(spark, tiny_dir, "company"),
            common.read_raw_prices(spark, tiny_dir),
            "stock_symbol",
        )
        assert "Broadcast" not in get_executed_plan(unmatched_df)


@pytest.mark.parametrize(
    "model",
    [
        daily.top_amount,
        daily.most_volatile,
        daily.gainers_and_losers,
        historical.top_volume,
        historical.gainers_and_losers,
        market.leaderboards,
    ],
    ids=lambda model: f"{model.__module__.rpartition('.')[2]}.{model.__name__}",
)
def test_rankings_apply_limit_before_shuffle(spark, tiny_dir, model):
    plan = get_executed_plan(
        model(prices.parse_price_rows(common.read_raw_prices(spark, tiny_dir)))
    )
    assert re.search(r"TakeOrderedAndProject|WindowGroupLimit .* Partial", plan)


def test_as_of_and_range_joins_avoid_cartesian_and_nested_loop_plans(spark, tiny_dir):
    closing_bars_df = common.read_closing_bars(spark, tiny_dir)
    staged_brokers_df = common.read_staged_brokers(spark, tiny_dir)
    for df in (
        market.aggregate_by_price_band(closing_bars_df),
        brokers.compute_flow_value(brokers.summary(staged_brokers_df), closing_bars_df),
    ):
        assert not re.search("Cartesian|NestedLoop", get_executed_plan(df))


def test_rolling_indicators_share_one_shuffle(spark, tiny_dir):
    closing_bars_df = common.read_closing_bars(spark, tiny_dir)
    for model in (
        indicators.momentum,
        indicators.liquidity,
        indicators.smoothed_prices,
    ):
        assert (
            get_executed_plan(model(closing_bars_df)).count("Exchange")
            == get_executed_plan(closing_bars_df).count("Exchange") + 1
        )


def test_documents_are_decoded_once_without_shuffle(spark, tiny_dir):
    decode_plan = get_executed_plan(
        feeds.explode_price_rows(
            feeds.decode_prices(read_table(spark, tiny_dir, "price_payloads"))
        )
    )
    scrape_plan = get_executed_plan(
        pages.broker_rows(
            pages.parse_broker_pages(read_table(spark, tiny_dir, "broker_pages"))
        )
    )
    assert (decode_plan.count("from_json"), scrape_plan.count("ArrowEvalPython")) == (
        1,
        1,
    )
    assert "Exchange" not in decode_plan + scrape_plan
