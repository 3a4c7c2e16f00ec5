"""Tests comparing the scraping of stored pages with Python's HTML parser. The malformed pages are synthetic."""

import csv
from collections import defaultdict
from datetime import datetime
from html.parser import HTMLParser
from unittest import mock
from xml.etree.ElementTree import Element, SubElement

import pytest
from pyspark.sql import functions as F

from bourselake.functions import markup
from bourselake.plans import broker_ingest
from bourselake.plans.audits import scrape_coverage
from bourselake.schemas import BROKER_ROW_SCHEMA
from bourselake.sinks.dated_csv import HEADER
from bourselake.sources.pages import (
    MENU_CLASS,
    OPTION_CLASS,
    SIDE_IDS,
    extract_menu_symbols,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_data_file_mtimes,
    make_broker_row,
    parse_quantity,
    read_rows,
    run_reference_sql,
    stopping_before_marker,
    tuples,
    write_tables,
)


class HtmlTree(HTMLParser):
    """Parse an HTML page into an element tree. Assumes all tags are closed."""

    def __init__(self, page):
        super().__init__()
        self.root = Element("page")
        self.path = [self.root]
        self.feed(page or "")

    def handle_starttag(self, tag, attributes):
        self.path.append(
            SubElement(
                self.path[-1], tag, {name: value or "" for name, value in attributes}
            )
        )

    def handle_endtag(self, tag):
        self.path.pop()

    def handle_data(self, data):
        SubElement(self.path[-1], "text").text = data


def filter_by_class(elements, css_class):
    return [
        element for element in elements if css_class in element.get("class", "").split()
    ]


def text_of(element):
    return "".join(element.itertext()).strip()


def parse_page_rows(page):
    """Return the broker rows parsed from a page, or None if the page should be skipped."""
    root, rows = HtmlTree(page["html"]).root, []
    titles = [
        title
        for div in filter_by_class(root.iter("div"), "card-header")
        for title in filter_by_class(div.iter(), "card-title")
    ]
    periods = [text_of(bold) for title in titles for bold in title.iter("b")]
    for side, element_id in SIDE_IDS.items():
        table = root.find(f".//*[@id='{element_id}']//table")
        if table is None or not periods:
            return None
        columns = {
            text_of(table_row.find("th")): table_row.findall("td")
            for table_row in table.findall(".//tr[th]")
        }
        if len(set(map(len, columns.values()))) > 1:
            return None
        for cells in zip(*columns.values()):
            record = {name: text_of(cell) or None for name, cell in zip(columns, cells)}
            page_metadata = (
                page["symbol"],
                periods[0] or None,
                f"{page['scraped_at']:%Y-%m-%d %H:%M:%S.%f}",
            )
            rows.append(
                (
                    record.get("Broker"),
                    parse_quantity(record.get("Quantity")),
                    side,
                    *page_metadata,
                )
            )
    return rows


def read_scraped_rows(source_dir):
    return [
        row
        for page in read_rows(source_dir, "broker_pages")
        for row in parse_page_rows(page) or []
    ]


def parse_menu_symbols(menu):
    menu_lists = filter_by_class(HtmlTree(menu["html"]).root.iter("ul"), MENU_CLASS)
    options = dict.fromkeys(
        option
        for menu_list in menu_lists
        for option in filter_by_class(menu_list.iter("li"), OPTION_CLASS)
    )
    return [
        text for text in map(text_of, options) if text and "Select Symbol" not in text
    ]


def table(*columns):
    table_rows = (
        f"<tr><th>{name}</th>{''.join(f'<td>{cell}</td>' for cell in cells)}</tr>"
        for name, *cells in columns
    )
    return f"<table>{''.join(table_rows)}</table>"


SIMPLE_TABLE = table(["Broker", "1", "2"], ["Quantity", "10", "-2.345"])


def make_page_html(
    buyers=SIMPLE_TABLE, sellers=SIMPLE_TABLE, period="<b>this week</b>", before=""
):
    return (
        f"{before}<div class='x card-header'><h3 class=card-title>{period}</h3></div>"
        f'<div title="a > b" id="{SIDE_IDS["Buy"]}"><div></div>{buyers}</div>'
        f'<div id="{SIDE_IDS["Sell"]}">{sellers}</div>{table(["Broker", "unrelated"])}'
    )


PAGES = [
    *[
        make_page_html(),
        make_page_html(),
        make_page_html()
        .replace("td>", "TD>")
        .replace("div", "DIV")
        .replace("_DIV", "_div"),
    ],
    *[
        None,
        "",
        "<p>Come back later</p>",
        make_page_html(period="none"),
        make_page_html(buyers=""),
        make_page_html(sellers=""),
    ],
    make_page_html(period='<b> a, "b"\r\nc\rd\\ </b><b>second</b>'),
    make_page_html(period="<b>&nbsp;</b>"),
    make_page_html(
        before=f"<!-- {make_page_html(buyers='')} --><script>'{make_page_html(sellers='')}'</script>"
    ),
    make_page_html(
        before="<div class='card-headers'><i class='card-title'><b>no</b></i></div><p data-id='x'></p>"
    ),
    make_page_html(table(["Broker", "1", "2"], ["Quantity", "10"])),
    make_page_html(
        table(
            ["Broker", "1", "2"],
            ["Quantity", "1,234"],
            [" Broker ", "<a><i>&#51;</i>&amp;4</a> "],
        )
    ),
    make_page_html(
        table(["Rank", "1", "2"]) + SIMPLE_TABLE,
        table(["Quantity", "-", "", "&#45;7"], ["Broker", "", "012", "&lt;"]),
    ),
    make_page_html(
        SIMPLE_TABLE.replace("</table>", "<tr><td>a note</td></tr></table>"), table()
    ),
]
EMPTY_PAGE = make_page_html(table(), table(["Broker"], ["Quantity"]))
OPTIONS = [
    "-- Select Symbol --",
    "AAA",
    " <b>B</b>&#47;B&nbsp;",
    "",
    "AAA",
    "select symbol",
]
MENUS = [
    None,
    f'<li class="{OPTION_CLASS}">outside</li><ul class="{MENU_CLASS}x"><li class="{OPTION_CLASS}">no</li></ul>',
    f"<UL role=x CLASS='a\n{MENU_CLASS}'><li class='{OPTION_CLASS}--on'>no</li>"
    + "".join(f'<Li class="{OPTION_CLASS} b">{option}</lI>' for option in OPTIONS)
    + f'<li class="{OPTION_CLASS}">group <ul class="{MENU_CLASS}"><li class="{OPTION_CLASS}">CCC</li></ul></li></UL>',
]


def make_stored_pages(scrapes):
    return [
        {
            "page_id": page_id,
            "symbol": symbol,
            "scraped_at": datetime(2026, 3, day, 2, 30, 0, page_id),
            "html": html,
        }
        for page_id, (symbol, day, html) in enumerate(scrapes)
    ]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    scrapes = [(f"S{number}", 8, html) for number, html in enumerate(PAGES)]
    scrapes += [
        ("", 9, PAGES[0]),
        (" AAA ", 9, PAGES[0]),
        ("AAA", 8, None),
        ("AAA", 8, EMPTY_PAGE),
        ("A", 10, None),
    ]
    menus = [
        {"menu_id": n, "scraped_at": datetime(2026, 3, 8), "html": html}
        for n, html in enumerate(MENUS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("pages"),
        broker_pages=make_stored_pages(scrapes),
        symbol_menus=menus,
        broker_holding=[make_broker_row("1", 5, "Buy")],
    )


def test_markup_handles_unclosed_tags():
    page = markup.parse(
        "<table><tr><th>A<td>1<br>2</i><td><table><tr><td>3</table><tr><td>4 < 5</table><p>6<b"
    )
    cells = [
        [cell.text() for cell in table_row.find_all("th", "td")]
        for table_row in page.find_all("tr")
    ]
    assert cells == [["A", "12", "3"], ["4 < 5"]]


def test_markup_parses_deeply_nested_html():
    assert [
        bold.text() for bold in markup.parse("<div>" * 50_000 + "<b>deep").find_all("b")
    ] == ["deep"]


def test_undecodable_text_does_not_fail_job(spark):
    huge_entity = f"&#{'9' * 5000};"
    menu = f'<ul class="{MENU_CLASS}"><li class="{OPTION_CLASS}">\xff<li class="{OPTION_CLASS}">{huge_entity}'
    html = F.lit(menu.encode("latin-1")).cast("string")
    menus_df = (
        spark.range(1)
        .select("id", F.localtimestamp(), html)
        .toDF("menu_id", "scraped_at", "html")
    )
    assert_same_rows(
        extract_menu_symbols(menus_df).select("symbol"), [("\ufffd",), (huge_entity,)]
    )


def test_scrape_load_returns_rows_from_all_valid_pages(spark, source_dir):
    assert_same_rows(
        broker_ingest.broker_scrape_load(spark, source_dir),
        read_scraped_rows(source_dir),
    )


def test_scrape_load_is_idempotent_and_keeps_daily_csv_complete(spark, tmp_path):
    stored_pages = make_stored_pages([("AAA", 8, make_page_html(table()))] * 2)
    output = tmp_path / "out"
    initial_source, full_source = (
        write_tables(tmp_path / str(count), broker_pages=stored_pages[:count])
        for count in (1, 2)
    )
    broker_ingest.broker_scrape_load(spark, initial_source, str(output))
    with stopping_before_marker("broker_holding.parquet"):
        broker_ingest.broker_scrape_load(spark, full_source, str(output))
    assert_same_rows(
        broker_ingest.broker_scrape_load(spark, full_source, str(output)),
        read_scraped_rows(full_source),
    )
    assert (
        sum(
            len(path.read_text().splitlines()) - 1
            for path in get_data_file_mtimes(output / "csv")
        )
        == 4
    )

    mtimes_before_rerun = get_data_file_mtimes(output)
    with mock.patch.object(broker_ingest.pages, "parse_broker_pages") as mock_parse:
        assert (
            broker_ingest.broker_scrape_load(spark, full_source, str(output)).count()
            == 4
        )
    assert not mock_parse.called and get_data_file_mtimes(output) == mtimes_before_rerun


def test_empty_scrape_writes_no_output(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        broker_pages=make_stored_pages([("AAA", 8, EMPTY_PAGE), ("BBB", 8, None)]),
    )
    assert broker_ingest.broker_scrape_load(
        spark, source, str(tmp_path / "out")
    ).isEmpty()
    assert not (tmp_path / "out").exists()


def test_csv_report_counts_pages_and_written_rows(spark, source_dir):
    results_by_day, expected = defaultdict(list), []
    for page in read_rows(source_dir, "broker_pages"):
        results_by_day[page["scraped_at"].date()].append(parse_page_rows(page))
    for day, parse_results in results_by_day.items():
        rows = [row for page_rows in parse_results for row in page_rows or []]
        totals = [
            sum(row[1] or 0 for row in rows if row[2] == side) for side in SIDE_IDS
        ]
        output_name = f"broker_holding_{day}" if rows else None
        expected.append(
            (
                day,
                output_name,
                len(parse_results),
                parse_results.count(None),
                len(rows),
                *totals,
            )
        )
    assert_same_rows(broker_ingest.broker_pages_to_csv(spark, source_dir), expected)


def test_rescrape_overwrites_only_matching_csv_partition(spark, awkward_dir, tmp_path):
    march_8_dir, march_9_dir = (
        tmp_path / "csv" / f"output_name=broker_holding_2026-03-0{day}"
        for day in (8, 9)
    )
    broker_ingest.broker_pages_to_csv(spark, awkward_dir, str(tmp_path))
    initial_mtimes = get_data_file_mtimes(march_8_dir)
    sellers_only = make_page_html(table(), period="<b></b>")
    rescrape_source = write_tables(
        tmp_path / "again", broker_pages=make_stored_pages([("Z", 9, sellers_only)])
    )
    broker_ingest.broker_pages_to_csv(spark, rescrape_source, str(tmp_path))
    (csv_path,) = get_data_file_mtimes(march_9_dir)
    common_fields = ["Sell", "Z", "", "2026-03-09 02:30:00.000000"]
    records = list(csv.reader(csv_path.read_text().splitlines()))
    assert records == [
        list(HEADER),
        ["1", "10.00", *common_fields],
        ["2", "-2.35", *common_fields],
    ]
    assert initial_mtimes and get_data_file_mtimes(march_8_dir) == initial_mtimes


def test_extracts_menu_symbols_in_order(spark, source_dir):
    expected = [
        (menu["menu_id"], menu["scraped_at"], position, symbol)
        for menu in read_rows(source_dir, "symbol_menus")
        for position, symbol in enumerate(parse_menu_symbols(menu), start=1)
    ]
    assert_same_rows(broker_ingest.symbol_menu_extract(spark, source_dir), expected)


def test_coverage_reconciles_menus_and_pages(spark, source_dir):
    menus = read_rows(source_dir, "symbol_menus")
    results_by_key = defaultdict(list)
    expected = []
    menu_keys = {
        (menu["scraped_at"].date(), symbol)
        for menu in menus
        for symbol in parse_menu_symbols(menu)
    }
    for page in read_rows(source_dir, "broker_pages"):
        results_by_key[page["scraped_at"].date(), page["symbol"]].append(
            parse_page_rows(page)
        )
    for key in menu_keys | results_by_key.keys():
        row_counts = [len(rows) for rows in results_by_key[key] if rows is not None]
        status = (
            "ok"
            if sum(row_counts)
            else (
                "empty"
                if row_counts
                else "failed" if results_by_key[key] else "no_page"
            )
        )
        expected.append(
            (*key, key in menu_keys, len(results_by_key[key]), sum(row_counts), status)
        )
    assert_same_rows(scrape_coverage(spark, source_dir), expected)


def test_pressure_history_append_from_pages_is_idempotent(spark, source_dir, tmp_path):
    new_rows = [
        {**dict(zip(BROKER_ROW_SCHEMA, row)), "landed_at": datetime(2026, 4, 1)}
        for row in read_scraped_rows(source_dir)
    ]
    combined_table = make_arrow_table(
        "broker_holding", read_rows(source_dir, "broker_holding") + new_rows
    )
    before = run_reference_sql("broker_pressure", source_dir)
    after = run_reference_sql(
        "broker_pressure", source_dir, broker_holding=combined_table
    )
    for _ in range(2):
        history_df = broker_ingest.pages_to_broker_pressure(
            spark, source_dir, str(tmp_path)
        )
        assert_same_rows(history_df, tuples(before) + tuples(after))
