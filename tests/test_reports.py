"""Report tests on small datasets whose expected results can be verified by inspection."""

from datetime import date

from bourselake.plans import audits, indicators, reports
from tests.support import (
    assert_same_rows,
    make_broker_row,
    make_price_row,
    write_tables,
)


def test_broker_pressure_reports_percentages_top_brokers_and_sentiment(spark, tmp_path):
    rows = [
        make_broker_row("1", 999, "Buy", scraped="2026-01-08 09:00:00"),
        make_broker_row("1", 40, "Buy"),
        make_broker_row("1", 19.5, " BUY "),
        make_broker_row("2", -40, "Sell"),
        make_broker_row("3", 7, "Hold"),
        make_broker_row("9", 0, "Buy", symbol="IDLE"),
        make_broker_row("4", 59_999, "Buy", symbol="NEAR"),
        make_broker_row("4", -40_001, "Sell", symbol="NEAR"),
        make_broker_row("5", 5, "Sell", symbol="OLD", scraped="2026-01-01"),
    ]
    pressure_df = reports.broker_pressure(
        spark, write_tables(tmp_path, broker_holding=rows)
    )
    expected = [
        (
            "AAA",
            60,
            40,
            60.0,
            40.0,
            "1 (60)",
            "3 (0)",
            "2 (-40)",
            "2 (40)",
            "3 (0)",
            "1 (60)",
            "BULLISH",
        ),
        ("IDLE", 0, 0, None, None, "9 (0)", None, None, "9 (0)", None, None, "NEUTRAL"),
        (
            "NEAR",
            59_999,
            40_001,
            60.0,
            40.0,
            "4 (19998)",
            None,
            None,
            "4 (19998)",
            None,
            None,
            "NEUTRAL",
        ),
    ]
    assert_same_rows(pressure_df.drop("scraped_date", "period_range"), expected)


def test_latest_movers_ignores_superseded_trade_date(spark, tmp_path):
    rows = [
        make_price_row("AAA", "2026-01-04", "2026-01-04"),
        make_price_row("BBB", "2026-01-05", "2026-01-05", trade_date="2062-01-05"),
        make_price_row("BBB", "2026-01-05", "2026-01-06", trade_date="2026-01-03"),
    ]
    movers_df = indicators.kpi_latest_movers(
        spark, write_tables(tmp_path, stock_market_data=rows)
    )
    assert_same_rows(
        movers_df.select("stock_symbol", "trade_date"), [("AAA", date(2026, 1, 4))]
    )


def test_percent_change_check_is_exact_at_tolerance_boundary(spark, tmp_path):
    cases_by_prices = {
        ("3", "4"): {
            "33.323333": True,
            "33.323334": False,
            "33.343333": False,
            "33.343334": True,
        },
        ("3", "2"): {
            "-33.323333": True,
            "-33.323334": False,
            "-33.343333": False,
            "-33.343334": True,
        },
        ("4", "5"): {
            "24.989999": True,
            "24.99": False,
            "25.01": False,
            "25.010001": True,
        },
        ("0.000001", "99999999999999"): {"99999999999999": True},
        ("0", "5"): {"7": False},
    }
    rows = [
        make_price_row(
            pct,
            "2026-01-04",
            "2026-01-04",
            previous_closing=prev_close,
            closing_price=close,
            percent_change=pct,
        )
        for (prev_close, close), cases in cases_by_prices.items()
        for pct in cases
    ]
    expected = [
        (pct, "percent")
        for cases in cases_by_prices.values()
        for pct, is_violation in cases.items()
        if is_violation
    ]
    violations_df = audits.price_consistency_audit(
        spark, write_tables(tmp_path, stock_market_data=rows)
    )
    assert_same_rows(violations_df.drop("trade_date"), expected)


def test_companies_not_traded_excludes_null_symbols(spark, tmp_path):
    companies = [
        {"company_id": 10 * n, "stock_symbol": symbol}
        for n, symbol in enumerate(["AAA", "aaa", None, "OLD"])
    ]
    prices = [
        make_price_row("AAA", "2026-01-05", "2026-01-05"),
        make_price_row("OLD", "2026-01-04", "2026-01-05"),
    ]
    source = write_tables(tmp_path, company=companies, stock_market_data=prices)
    not_traded_df = reports.companies_not_traded(spark, source)
    assert_same_rows(
        not_traded_df.select("company_id", "stock_symbol"), [(2, "aaa"), (4, "OLD")]
    )
