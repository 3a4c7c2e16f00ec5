"""Job tests on small market datasets with hand-calculated expected results."""

import math
from datetime import date

import pytest

from bourselake import cli
from bourselake.jobs import discover_jobs
from tests.support import (
    assert_same_rows,
    make_broker_row,
    make_price_row,
    write_tables,
)

THURSDAY = date(2026, 1, 29)
FRIDAY = date(2026, 1, 30)
SATURDAY = date(2026, 1, 31)
MONDAY = date(2026, 2, 2)
MAX_INT64 = 2**63 - 1


def make_bar(symbol, day, **metrics):
    return make_price_row(
        symbol,
        str(day),
        str(day),
        **{name: str(value) for name, value in metrics.items()},
    )


def make_month_of_bars(symbol, beta, unpriced_day=None):
    """Build January bars with closes from 100 to 130, alternating +/- `beta` returns and a last-day volume spike."""
    return [
        make_bar(
            symbol,
            date(2026, 1, day),
            closing_price="" if day == unpriced_day else 99 + day,
            percent_change=beta * (-1) ** day,
            volume=40 if day == 31 else 10,
        )
        for day in range(1, 32)
    ]


MARKET_SCENARIOS = {
    # Twelve stocks with ties at rank 10, including a new listing without a previous close.
    "one day": {
        "stock_market_data": [
            make_bar(
                symbol,
                MONDAY,
                amount=100 if n >= 10 else 1000 - 10 * n,
                volume=5 if n <= 3 else 10 * n,
                percent_change=n - 6,
                max_price=100 + n,
                min_price=100,
                previous_closing=0 if n == 12 else 100,
            )
            for n, symbol in enumerate("ABCDEFGHIJKL", start=1)
        ]
    },
    # A has a close between two price bands and a day with missing metrics; B stops trading; C skips a day.
    "three days": {
        "stock_market_data": [
            make_bar(
                "A",
                THURSDAY,
                opening_price=9,
                closing_price=10.005,
                percent_change=1,
                volume=10,
                amount=100,
            ),
            make_bar(
                "A",
                FRIDAY,
                opening_price=11,
                max_price=12,
                min_price=8,
                percent_change=3,
            ),
            make_bar(
                "A",
                MONDAY,
                closing_price=20,
                percent_change=5,
                difference_rs=1,
                volume=20,
                amount=50,
            ),
            make_bar(
                "B",
                THURSDAY,
                closing_price=10,
                percent_change=-1,
                volume=100,
                amount=300,
            ),
            make_bar("C", THURSDAY, closing_price=50.01, volume=1, amount=100),
            make_bar(
                "C", MONDAY, closing_price=60, percent_change=-2, volume=3, amount=150
            ),
        ],
        "company": [
            {"company_id": n, "stock_symbol": symbol, "sector_name": "Bank"}
            for n, symbol in enumerate("AB")
        ],
        "broker_holding": [
            make_broker_row(*row, scraped=str(SATURDAY))
            for row in [
                ("1", 10, "Buy", "A"),
                ("1", -5, "Sell", "UNLISTED"),
                ("2", -20, "Sell", "B"),
            ]
        ],
    },
    "one month": {
        "stock_market_data": make_month_of_bars("A", 1)
        + make_month_of_bars("B", 3, unpriced_day=24),
        "broker_holding": [
            make_broker_row(
                "1",
                35,
                "Buy",
                "A",
                " January 25th 2026 - February 1st 2026",
                "2026-01-01",
            ),
            make_broker_row(
                "1",
                -5,
                "Sell",
                "B",
                "February 30th 2026 - March 1st 2026",
                "2026-01-31",
            ),
        ],
    },
    "constant market": {
        "stock_market_data": make_month_of_bars("A", 1) + make_month_of_bars("B", -1)
    },
    "twelve years": {
        "stock_market_data": [
            make_bar("A", day) for day in ("2019-12-30", "2020-01-01", "2031-01-02")
        ]
    },
    "huge volumes": {
        "stock_market_data": [
            make_bar(symbol, day, volume=volume)
            for symbol, volumes in {
                "A": [MAX_INT64, 1, -5],
                "B": [-5, 1, MAX_INT64],
                "C": [1],
                "D": [MAX_INT64, 1],
            }.items()
            for day, volume in zip([THURSDAY, FRIDAY, MONDAY], volumes)
        ]
    },
    "six scrapes": {
        "broker_holding": [
            make_broker_row(
                broker,
                net_qty,
                "Buy" if net_qty > 0 else "Sell",
                scraped=f"2026-0{month}-01",
            )
            for broker, net_quantities in {
                "1": [5, 6, 0, -1, -2, -3],
                "2": [1, None, 1, 1, -1, None],
            }.items()
            for month, net_qty in enumerate(net_quantities, start=1)
            if net_qty is not None
        ]
    },
}

LAST_DAY_FILTER = "trade_date = '2026-01-31'"


def test_materialized_closing_bars_give_same_results_as_raw_prices(spark, tmp_path):
    source = write_tables(tmp_path / "source", **MARKET_SCENARIOS["three days"])
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        cli.main(
            ["refresh_warehouse", source, warehouse_dir, "--up-to", "closing_bars"]
        )
        == 0
    )
    source_without_prices = write_tables(
        tmp_path / "rest", **{**MARKET_SCENARIOS["three days"], "stock_market_data": []}
    )
    for job in map(
        discover_jobs().get,
        ["kpi_momentum", "sector_daily_performance", "trading_gaps"],
    ):
        assert_same_rows(
            job(spark, source_without_prices, warehouse_dir=warehouse_dir),
            job(spark, source),
        )
