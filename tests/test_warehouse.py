"""End-to-end warehouse tests: check each table against its reference SQL, including after an interrupted run."""

from collections import Counter
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from bourselake.models.dimensions import PRICE_BANDS
from bourselake.operators.quality import DataQualityError
from bourselake.plans import audits, nightly
from bourselake.schemas import (
    BAR_SCHEMA,
    BROKER_ROW_SCHEMA,
    COMPANY_SCHEMA,
    PRICE_SCHEMA,
)
from bourselake.sinks.tables import read_current_version
from bourselake.sources.tables import read_table
from bourselake.warehouse import (
    LAYER_BY_TABLE,
    NIGHTLY_TABLES,
    RAW_TABLES,
    TABLES,
    Warehouse,
    resolve_build_order,
)
from tests.support import (
    assert_same_rows,
    make_broker_row,
    make_price_row,
    read_rows,
    run_sql,
    run_reference_sql,
    stopping_before_marker,
    tuples,
    write_tables,
)
from tests.test_feeds import get_expected_complete_fetches, build_appended_price_table
from tests.test_pages import read_scraped_rows

HISTORY_SOURCES = {
    "share_history": "live_bars",
    "stock_history_fact": "live_bars",
    "broker_pressure_history": "broker_pressure",
}


def build_expected_calendar():
    days = (date(2020, 1, 1) + timedelta(offset) for offset in range(4018))
    return [
        (int(f"{d:%Y%m%d}"), d, d.year, (d.month + 2) // 3, d.month, f"{d:%B}".ljust(9))
        + (d.isoweekday(), f"{d:%A}".ljust(9), d.isoweekday() > 5)
        for d in days
    ]


def build_expected_warehouse(*sources):
    """Return the expected tables after running the warehouse on each source directory in order."""
    tables = {"dim_date": build_expected_calendar(), "dim_price_band": PRICE_BANDS}
    for name, upstream in HISTORY_SOURCES.items():
        stored = run_reference_sql(upstream, sources[0])
        watermark_col = TABLES[name].mark
        for source in sources[1:]:
            query = f"FROM offered WHERE {watermark_col} > (SELECT max({watermark_col}) FROM stored)"
            stored = pa.concat_tables(
                [
                    stored,
                    run_sql(
                        source,
                        query,
                        offered=run_reference_sql(upstream, source),
                        stored=stored,
                    ),
                ]
            )
        tables[name] = stored
    for name in set(NIGHTLY_TABLES) - tables.keys():
        input_tables = (
            {"bar_history": tables["share_history"]}
            if LAYER_BY_TABLE[name] == "historical_fct"
            else {}
        )
        tables[name] = run_reference_sql(name, sources[-1], **input_tables)
    return tables


def assert_warehouse_matches(warehouse, expected):
    compared_columns = {"share_history": BAR_SCHEMA, "stg_latest_prices": PRICE_SCHEMA}
    for name in NIGHTLY_TABLES:
        actual_df = warehouse.read(name)
        assert ("loaded_at" in actual_df.columns) == TABLES[name].stamp
        assert_same_rows(
            actual_df.drop("loaded_at").select(*compared_columns.get(name, "*")),
            expected[name],
        )


def write_source_before_last_day(source, output_dir):
    raw_tables = {name: read_rows(source, name) for name in RAW_TABLES}
    last_day = max(
        (row["landed_at"].date() for row in raw_tables["stock_market_data"]),
        default=date.min,
    )
    for name in ("stock_market_data", "broker_holding"):
        raw_tables[name] = [
            row for row in raw_tables[name] if row["landed_at"].date() < last_day
        ]
    return write_tables(output_dir, **raw_tables)


def test_rerun_completes_interrupted_history_append(spark, tmp_path):
    daily_prices = [
        make_price_row("AAA", day, day) for day in ("2026-01-04", "2026-01-05")
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    history_tables = ["share_history", "stock_history_fact"]

    def run_warehouse(rows):
        source = write_tables(tmp_path / str(len(rows)), stock_market_data=rows)
        warehouse.run(
            {"stock_market_data": read_table(spark, source, "stock_market_data")},
            up_to=history_tables,
        )

    run_warehouse(daily_prices[:1])
    with stopping_before_marker("stock_history_fact"):
        run_warehouse(daily_prices)
    assert [warehouse.read(name).count() for name in history_tables] == [2, 1]
    run_warehouse(daily_prices)
    assert [warehouse.read(name).count() for name in history_tables] == [2, 2]


def test_build_order_lists_only_dependencies_before_target():
    expected_order = [
        "stg_latest_prices",
        "live_bars",
        "stock_history_fact",
        "history_gainers_losers",
    ]
    assert resolve_build_order(["history_gainers_losers"]) == expected_order
    with pytest.raises(ValueError, match="nothing"):
        resolve_build_order(["nothing"])


def test_price_validation_routes_each_row_to_exactly_one_output(spark, tmp_path):
    rows = [
        make_price_row("GOOD", "2026-01-05", "2026-01-05", volume=" 7 ", amount=" ")
    ] * 2
    rows += [make_price_row("BAD", "2026-02-30", "2026-01-05", volume="7.5")]
    source = write_tables(tmp_path / "source", stock_market_data=rows)
    output = tmp_path / "output"
    with pytest.raises(DataQualityError):
        audits.price_strict_validation(spark, source, str(output), strict=True)
    assert not output.exists()

    assert audits.price_strict_validation(spark, source, str(output)).count() == 3
    expected_clean = [
        row
        for row in tuples(run_reference_sql("price_rows_typed", source))
        if "GOOD" in row
    ]
    validated_df = read_current_version(spark, f"{output}/validated_prices")
    clean_df, quarantined_df = (
        validated_df.filter(f"verdict = '{verdict}'")
        for verdict in ("clean", "quarantined")
    )
    assert_same_rows(clean_df.drop("raw_row", "verdict"), expected_clean)
    assert_same_rows(
        quarantined_df.select("raw_row.*"), read_rows(source, "stock_market_data")[2:]
    )


def test_broker_validation_routes_each_row_to_exactly_one_output(spark, tmp_path):
    scrape_times = [" 2026-01-08 17:00:00", None, "  ", "nan", "nan", "2026-02-30"]
    rows = [
        make_broker_row("1", -2.5, "Hold", scraped=scraped_at)
        for scraped_at in scrape_times
    ]
    source = write_tables(tmp_path / "source", broker_holding=rows)
    output = tmp_path / "output"
    with pytest.raises(DataQualityError):
        audits.broker_strict_validation(spark, source, str(output), strict=True)
    assert not output.exists()

    expected = [
        (*row.values(), reason)
        for row, reason in zip(rows[2:], ["blank", *["unreadable"] * 3])
    ]
    assert_same_rows(
        audits.broker_strict_validation(spark, source, str(output)), expected
    )
    clean_df = read_current_version(spark, f"{output}/validated_brokers").filter(
        "verdict = 'clean'"
    )
    assert_same_rows(
        clean_df.select("quantity", "scraped_date"), [(3, date(2026, 1, 8)), (3, None)]
    )


def test_restarted_nightly_run_matches_uninterrupted_run(spark, tiny_dir, tmp_path):
    scraped_rows = [
        dict(zip(BROKER_ROW_SCHEMA, row), landed_at=datetime(2026, 4, 1))
        for row in read_scraped_rows(tiny_dir)
    ]
    raw_tables = {
        "company": [
            dict(zip(COMPANY_SCHEMA, row))
            for row in [*get_expected_complete_fetches(tiny_dir).values()][-1]
        ],
        "stock_market_data": build_appended_price_table(tiny_dir).to_pylist(),
        "broker_holding": read_rows(tiny_dir, "broker_holding") + scraped_rows,
    }
    tables = build_expected_warehouse(
        tiny_dir, write_tables(tmp_path / "landed", **raw_tables)
    )
    trade_dates = tables["live_bars"]["trade_date"].to_pylist()
    expected = [("raw", name, len(rows)) for name, rows in raw_tables.items()]
    expected += [("warehouse", name, len(rows)) for name, rows in tables.items()]
    expected += [
        ("export", f"{day:year=%Y/month=%m/day=%d}", count)
        for day, count in Counter(trade_dates).items()
        if day
    ]

    with stopping_before_marker("stg_"):
        nightly.nightly_feeds_to_export(spark, tiny_dir, str(tmp_path / "house"))
    report = tuples(
        nightly.nightly_feeds_to_export(spark, tiny_dir, str(tmp_path / "house"))
    )
    assert_same_rows([row for row in report if row[0] != "test"], expected)
    assert (
        len(report) == len(expected) + 15
        and ("test", "live_bars.trade_date.not_null", trade_dates.count(None)) in report
    )
