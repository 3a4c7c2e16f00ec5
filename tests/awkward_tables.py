"""Small raw tables with frequent ties, duplicates, late-arriving rows, nulls and malformed strings.

All values, including the corrupted ones, are synthetic test data.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from bourselake.schemas import MONEY, PRICE_SCHEMA

REGULAR_SYMBOLS = ["AAA", "BBB", "CCC", "DDD", "EEE", "FLAT"]
# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_SYMBOLS = ["aaa", " AAA", "", "ÄÖ", "Ａ", "\U0001d400"]
COMPANY_NAMES = ["Alpha Ltd", "ALPHA LTD ", "Beta", "Élan", "élan", "", None]
MONEY_TEXTS = [
    *[
        "0",
        "-0.0",
        "1",
        "-1",
        "10.00",
        "10.005",
        "10.01",
        "50",
        "200.01",
        "1000",
        "9999999.99",
        "10000000",
    ],
    *[
        ".5",
        "5.",
        "1e3",
        "+2.5E-1",
        " 7.25  ",
        "0.0000005",
        "-0.0000015",
        "3.14159265358979",
    ],
    *[
        None,
        "",
        " ",
        "NaN",
        "1,234",
        "1e",
        "--1",
        "1 2",
        "\t5",
        "5\n",
        "١٢",
        "100000000000000",
        "1d",
        "0x10",
    ],
]
INTEGER_TEXTS = [
    "0",
    "7",
    "+7",
    "-3",
    " 12 ",
    "007",
    "900000000000",
    None,
    "",
    "1.0",
    "1e2",
    "n/a",
    "9" * 20,
    "５",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2026-02-30",
    "2026-1-5",
    "2026-01-05T24:00:00",
    "2026-01-05T15:00",
    "0000-00-00",
]
INVALID_TIMESTAMPS += [
    "2027-01-05T15:00:00Z",
    "2027-01-05T15:00:00.1234567",
    "2027-01-05\n",
    "2027-01-05  15:00:00",
    "2027",
]
FIRST_DAY, DAYS = datetime(2025, 12, 28), 72


def build(seed=0):
    """Generate the raw price, broker holding and company tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "stock_market_data": _generate_prices(rng),
        "broker_holding": _generate_holdings(rng),
        "company": _generate_companies(rng),
    }


def _generate_timestamp_text(rng, day):
    if rng.random() < 0.05:
        return rng.choice(INVALID_TIMESTAMPS)
    time_suffix = rng.choice(
        ["T15:00:00"] * 6 + [" 15:00:00", "T15:00:00.0", "T02:30:00.000001", ""]
    )
    return rng.choice([""] * 9 + [" "]) + f"{day:%Y-%m-%d}{time_suffix}"


def _generate_landed_at(rng, day):
    """Return an ingestion time: usually same-day, next-day for every fifth day, and sometimes two or more days late."""
    batch_delay = timedelta(days=day.toordinal() % 5 == 0)
    return min(
        day + batch_delay + timedelta(hours=rng.choice([16] * 6 + [20, 63, 64, 200])),
        FIRST_DAY + timedelta(DAYS),
    )


def _generate_price_row(rng, symbol, day):
    row = {
        "stock_symbol": symbol,
        "company_name": rng.choice([f"{symbol} Ltd"] * 30 + COMPANY_NAMES),
    }
    for name, dtype in PRICE_SCHEMA.items():
        use_edge_case = rng.random() < 0.25
        if dtype == MONEY:
            row[name] = (
                rng.choice(MONEY_TEXTS)
                if use_edge_case
                else f"{rng.randint(-8, 20) * 1.25:.2f}"
            )
        elif dtype == "bigint":
            row[name] = (
                rng.choice(INTEGER_TEXTS)
                if use_edge_case
                else str(rng.randint(1, 9) * 100)
            )
    if symbol == "FLAT":
        row["percent_change"] = "0.1"
    trade_date = day - timedelta(rng.choice([0] * 12 + [1, 3000]))
    return {
        **row,
        "as_of_date": _generate_timestamp_text(rng, day),
        "as_of_date_string": rng.choice(
            ["At the close", "at the close ", "UNKNOWN", "", None]
        ),
        "trade_date": _generate_timestamp_text(rng, trade_date),
        "data_type": rng.choice(["live", "close", None]),
        "landed_at": _generate_landed_at(rng, day),
    }


def _generate_prices(rng):
    rows = []
    for day in (FIRST_DAY + timedelta(offset) for offset in range(DAYS)):
        for symbol in REGULAR_SYMBOLS + rng.choices(
            REGULAR_SYMBOLS + EDGE_CASE_SYMBOLS + [None], k=9
        ):
            row = _generate_price_row(rng, symbol, day)
            rows.append(row)
            while rng.random() < 0.3:
                variant_row = _generate_price_row(rng, symbol, day)
                changed_columns = rng.sample(
                    sorted(variant_row.keys() - {"as_of_date"}),
                    rng.choice([0, 1, 1, 9]),
                )
                rows.append(
                    {**row, **{name: variant_row[name] for name in changed_columns}}
                )
    rng.shuffle(rows)
    return rows


def _generate_holdings(rng):
    days = [FIRST_DAY + timedelta(offset) for offset in (-3, 6, 13, 14, 27, 41, 69, 71)]
    quantities = [
        None,
        *map(
            Decimal,
            ["0", "0.49", "12.5", "-12.5", "20", "30", "40", "-60", "9999999999999.99"],
        ),
    ]
    return [
        {
            "broker": rng.choice(["1", "2", "10", "012", "", None]),
            "quantity": rng.choice(quantities),
            "type": rng.choice(
                ["Buy", "Sell"] * 3 + [" BUY ", "sell", "Hold", "\tbuy", None]
            ),
            "symbol": rng.choice(REGULAR_SYMBOLS + EDGE_CASE_SYMBOLS + ["NEVER", None]),
            "period_range": rng.choice(["this week"] * 5 + ["last week", "", None]),
            "scraped_at": _generate_timestamp_text(rng, day),
            "landed_at": _generate_landed_at(rng, day),
        }
        for day in rng.choices(days, k=1200)
    ]


def _generate_companies(rng):
    symbols = (
        REGULAR_SYMBOLS
        + EDGE_CASE_SYMBOLS
        + [None, " "]
        + [f"S{i}" for i in range(150)]
    )
    rows = [
        {
            "company_id": rng.choice([None, -(2**63), 2**63 - 1, *range(-5, 70)]),
            "company_name": rng.choice(
                COMPANY_NAMES * 4 + [f"S{i}" for i in range(300)]
            ),
            "stock_symbol": rng.choice(symbols + REGULAR_SYMBOLS * 4),
            "sector_id": rng.choice([1, 2, None]),
            "sector_name": rng.choice(["Banks", "banks", "UNKNOWN", None]),
        }
        for _ in range(110)
    ]
    return rows + rows[:10]
