"""Test company and price feed ingestion against Python's JSON parser. The malformed payloads are synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from bourselake.plans import feed_ingest
from bourselake.plans.histories import company_change_history
from bourselake.schemas import COMPANY_SCHEMA, RAW_PRICE_SCHEMA
from bourselake.sources import feeds
from bourselake.sources.tables import read_table
from bourselake.streaming.landing import PriceLanding
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    make_price_row,
    read_rows,
    run_reference_sql,
    stopping_before_marker,
    tuples,
    write_tables,
)

PRICE_KEYS, COMPANY_KEYS = (
    [feeds.to_feed_key(name) for name in columns]
    for columns in (RAW_PRICE_SCHEMA, COMPANY_SCHEMA)
)


class JsonNumber(str):
    """A JSON number that preserves its source text."""


class JsonInteger(JsonNumber):
    """A JSON number without a fraction or exponent."""


def json_text(value):
    if isinstance(value, list):
        return "[" + ",".join(map(json_text, value)) + "]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json_text(key)}:{json_text(item)}" for key, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def parse_entries(body, path, keys):
    """Extract `keys` as strings from each entry in a JSON body. Return None if the body is invalid."""
    try:
        entries = json.loads(
            body, parse_int=JsonInteger, parse_float=JsonNumber, parse_constant=int
        )
        for segment in path:
            entries = entries[segment]
        values = [[entry[key] for key in keys] for entry in entries]
    except (ValueError, TypeError, KeyError):
        return None
    string_values = [
        [v if v is None or isinstance(v, str) else json_text(v) for v in entry]
        for entry in values
    ]
    return string_values if isinstance(entries, list) else None


def prices_of(payload):
    return parse_entries(payload["body"], ["result", "stocks"], PRICE_KEYS)


def companies_of(payload):
    entries = parse_entries(payload["body"], ["result"], COMPANY_KEYS)
    ids = [
        value
        for entry in entries or []
        for value in (entry[0], entry[3])
        if value is not None
    ]
    if entries is None or not all(
        isinstance(value, JsonInteger) and -(2**63) <= int(value) < 2**63
        for value in ids
    ):
        return None
    return [
        (
            company_id and int(company_id),
            name,
            symbol,
            sector_id and int(sector_id),
            sector,
        )
        for company_id, name, symbol, sector_id, sector in entries
    ]


def get_expected_price_rows(source_dir):
    return [
        (payload["payload_id"], position, *entry, payload["fetched_at"])
        for payload in read_rows(source_dir, "price_payloads")
        for position, entry in enumerate(prices_of(payload) or [], start=1)
    ]


def build_appended_price_table(source_dir):
    new_rows = [
        dict(zip([*RAW_PRICE_SCHEMA, "landed_at"], row[2:]))
        for row in get_expected_price_rows(source_dir)
    ]
    return make_arrow_table(
        "stock_market_data", read_rows(source_dir, "stock_market_data") + new_rows
    )


def get_expected_complete_fetches(source_dir):
    pages = sorted(
        read_rows(source_dir, "company_payloads"), key=lambda page: page["fetched_at"]
    )
    fetches = {
        fetched_at: list(map(companies_of, group))
        for fetched_at, group in groupby(pages, lambda page: page["fetched_at"])
    }
    return {
        fetched_at: sum(parsed_pages, [])
        for fetched_at, parsed_pages in fetches.items()
        if None not in parsed_pages
    }


def make_entry_json(keys, **values):
    return "{" + ", ".join(f'"{key}" : {values.get(key, "null")}' for key in keys) + "}"


def make_price_body(*entries):
    return '{"result":{"stocks":[' + ",".join(entries) + "]}}"


def make_company_body(*entries):
    return '{"result":[' + ",".join(entries) + "]}"


def make_payloads(bodies, hour_offsets):
    timestamps = (
        datetime(2026, 3, 8, 2, 30) + timedelta(hours=offset) for offset in hour_offsets
    )
    return [
        {"payload_id": n, "fetched_at": fetched_at, "body": body}
        for n, (body, fetched_at) in enumerate(zip(bodies, timestamps))
    ]


VALID_ENTRY = make_entry_json(
    PRICE_KEYS[::-1],
    stockSymbol=r'"A \"amount\": 1.50, é"',
    amount="15270540.0",
    maxPrice="1.50",
    minPrice="-0",
    ltv="1E+3",
    volume="1" * 30,
    percentChange='"2.5"',
    asOfDate='"2026-03-08T15:00:00"',
    tradeDate='"2026-03-08"',
    dataType="true",
    companyName='"[{"',
)
VALID_BODY = make_price_body(VALID_ENTRY)
NESTED_BODY = VALID_BODY.replace("1E+3", '[1.50, {"volume": 15270540.0}]')
PRICE_BODIES = [
    *[NESTED_BODY, VALID_BODY.replace("1E+3", "[]")],
    *[
        VALID_BODY,
        VALID_BODY,
        f"\n {VALID_BODY} \n",
        make_price_body(),
        make_price_body(VALID_ENTRY, VALID_ENTRY[:-1] + ',"extra":{"amount":1}}'),
    ],
    *[
        None,
        "",
        "null",
        "[]",
        "{}",
        f"[{VALID_BODY}]",
        VALID_BODY[:-1],
        VALID_BODY + "}",
        VALID_BODY + " x",
        f"{VALID_BODY},{VALID_BODY}",
        "<html>",
    ],
    *[
        VALID_BODY + "]}",
        VALID_BODY.replace('"', "'"),
        VALID_BODY.replace("1.50", "01.50"),
        VALID_BODY.replace("1.50", "NaN"),
    ],
    *[
        VALID_BODY.replace("1.50", "1."),
        VALID_BODY.replace("ltv", "LTV"),
        VALID_BODY.replace("result", "Result"),
    ],
    *[
        make_price_body(VALID_ENTRY, invalid_entry)
        for invalid_entry in (
            "null",
            "7",
            '""',
            "[]",
            "{}",
            make_entry_json(PRICE_KEYS[1:]),
        )
    ],
    *[
        '{"result":null}',
        '{"result":[]}',
        '{"result":{"stocks":null}}',
        '{"result":{"stocks":""}}',
    ],
    '{"result":{"stocks":' + VALID_ENTRY + "}}",
]
ID_TEXTS = [
    "1",
    "null",
    str(-(2**63)),
    str(2**63),
    '"1"',
    '""',
    "1.0",
    "1e2",
    "true",
    "[1]",
]


def make_changing_company_pages():
    rng, bodies = random.Random(3), []
    for _ in range(40):
        ids = rng.choices(["1", "2", "3", "null"], k=3)
        names = rng.choices(['"Alpha"'] * 9 + ["null", "1.50"], k=3)
        entries = [
            make_entry_json(COMPANY_KEYS, companyId=i, companyName=name)
            for i, name in zip(ids, names)
        ]
        bodies.append(
            rng.choice([make_company_body(*entries)] * 9 + [make_company_body(), None])
        )
    return make_payloads([*bodies, None], [page // 2 * 9 for page in range(41)])


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("feeds"),
        price_payloads=make_payloads(PRICE_BODIES, range(len(PRICE_BODIES))),
        company_payloads=make_changing_company_pages(),
        stock_market_data=[make_price_row("OLD", "2026-01-05", "2026-01-05")],
        company=[{"company_id": 99}],
    )


def test_price_append_adds_every_entry_verbatim(spark, source_dir):
    assert_same_table(
        feed_ingest.price_append(spark, source_dir),
        build_appended_price_table(source_dir),
    )


def test_decode_prices_preserves_raw_values_and_rejects_trailing_content(
    spark, tmp_path
):
    def make_body(amount):
        return make_price_body(make_entry_json(PRICE_KEYS, amount=amount))

    cases = {
        make_body("[1.50,15270540.0]"): ["[1.50,15270540.0]"],
        make_body('{"volume":5}'): ['{"volume":5}'],
        make_body("1.50").replace("amount", r"\u0061mount"): ["1.50"],
        make_body('1, "amount": 2.0'): ["2.0"],
        make_body("1") + '],"x":[1': None,
        make_body("1") + '],"closed":true} <html>': None,
    }
    input_dir = write_tables(
        tmp_path, price_payloads=make_payloads(cases, range(len(cases)))
    )
    decoded_df = feeds.decode_prices(read_table(spark, input_dir, "price_payloads"))
    assert dict(tuples(decoded_df.select("body", "entries.amount"))) == cases


def test_price_stream_ingests_entries_and_quarantines_invalid_payloads(
    spark, source_dir
):
    job = PriceLanding(spark)
    assert_same_rows(job.drain(source_dir), get_expected_price_rows(source_dir))
    invalid_payloads = [
        payload
        for payload in read_rows(source_dir, "price_payloads")
        if prices_of(payload) is None
    ]
    assert_same_rows(job.rejected.read(), invalid_payloads)


def test_daily_movers_use_existing_and_appended_rows(spark, source_dir):
    expected = run_reference_sql(
        "daily_gainers_losers",
        source_dir,
        stock_market_data=build_appended_price_table(source_dir),
    )
    assert_same_table(feed_ingest.payloads_to_daily_movers(spark, source_dir), expected)


def test_company_ids_must_be_valid_bigints(spark, tmp_path):
    bodies = [
        make_company_body(make_entry_json(COMPANY_KEYS, **{key: raw_id}))
        for key in COMPANY_KEYS[::3]
        for raw_id in ID_TEXTS
    ]
    pages = make_payloads(bodies, range(len(bodies)))
    input_dir = write_tables(tmp_path, company_payloads=pages)
    decoded_df = feeds.decode_companies(
        read_table(spark, input_dir, "company_payloads")
    )
    validity_df = decoded_df.selectExpr("payload_id", "entries IS NOT NULL")
    assert_same_rows(
        validity_df,
        [(page["payload_id"], companies_of(page) is not None) for page in pages],
    )


def test_reload_uses_latest_complete_fetch(spark, source_dir):
    snapshots = [
        read_rows(source_dir, "company"),
        *get_expected_complete_fetches(source_dir).values(),
    ]
    assert_same_rows(feed_ingest.company_reload(spark, source_dir), snapshots[-1])


def test_reload_preserves_table_on_failed_fetch_and_truncates_on_empty_fetch(
    spark, tmp_path
):
    def reload(step, *bodies):
        input_dir = write_tables(
            tmp_path / step,
            company=[{"company_id": 9}],
            company_payloads=make_payloads(bodies, [0, 0]),
        )
        return [
            row.company_id
            for row in feed_ingest.company_reload(
                spark, input_dir, str(tmp_path / "out")
            ).collect()
        ]

    first_body, second_body = (
        make_company_body(make_entry_json(COMPANY_KEYS, companyId=company_id))
        for company_id in (1, 2)
    )
    assert reload("nothing valid yet", first_body, None) == [9]
    assert reload("valid", first_body, first_body) == [1, 1]
    assert reload("failed", second_body, second_body[:-1]) == [1, 1]
    assert reload("unbalanced", '{"result":[]}],"x":[1') == [1, 1]
    assert reload("empty", make_company_body()) == []


def test_load_log_records_status_of_every_payload(spark, source_dir):
    fetches = get_expected_complete_fetches(source_dir)
    expected = []
    for source, decode in (("company", companies_of), ("price", prices_of)):
        for payload in read_rows(source_dir, f"{source}_payloads"):
            entries = decode(payload)
            fetched_at = payload["fetched_at"]
            status = "loaded"
            if entries is None:
                status = "invalid"
            elif source == "company" and fetched_at != max(fetches, default=None):
                status = "replaced" if fetched_at in fetches else "rolled_back"
            expected.append(
                (
                    source,
                    payload["payload_id"],
                    fetched_at,
                    status,
                    None if entries is None else len(entries),
                )
            )
    assert_same_rows(feed_ingest.market_ingest_run(spark, source_dir), expected)


def test_ingests_each_payload_exactly_once_after_crash_or_rerun(
    spark, awkward_dir, tmp_path
):
    with stopping_before_marker("stock_market_data.parquet/batch=1"):
        feed_ingest.market_ingest_run(spark, awkward_dir, str(tmp_path))
    stored_df = read_table(spark, tmp_path / "raw", "stock_market_data")
    assert_same_rows(stored_df, read_rows(awkward_dir, "stock_market_data"))
    for _ in range(2):
        feed_ingest.market_ingest_run(spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            read_table(spark, tmp_path / "raw", "stock_market_data"),
            build_appended_price_table(awkward_dir),
        )


def test_company_change_history_matches_sequential_replay_of_fetches(spark, source_dir):
    expected, open_versions = [], {}
    for fetched_at, entries in [
        *get_expected_complete_fetches(source_dir).items(),
        (None, []),
    ]:
        entries.sort(
            key=lambda entry: [(value is None, value) for value in entry[2:]],
            reverse=True,
        )
        entries.sort(key=lambda entry: (entry[1] is None, entry[1]))
        snapshot = set(
            {entry[0]: entry for entry in entries if entry[0] is not None}.values()
        )
        expected += [
            (*entry, valid_from, fetched_at)
            for entry, valid_from in open_versions.items()
            if entry not in snapshot
        ]
        open_versions = {
            entry: open_versions.get(entry, fetched_at) for entry in snapshot
        }
    assert_same_rows(company_change_history(spark, source_dir), expected)
