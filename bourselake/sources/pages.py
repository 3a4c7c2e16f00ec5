"""Extract broker rows and symbol lists from stored HTML pages.

Python UDFs only locate elements and extract their text, because SQL regular expressions cannot handle
HTML entities and nesting. Spark validates, transposes and casts the tables.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from bourselake.functions.dates import format_timestamp_micros
from bourselake.functions.markup import Element, parse
from bourselake.functions.parsing import to_quantity
from bourselake.operators.rows import with_column_evaluated_once

# Element ids, CSS classes and menu placeholder text used by the source site.
SIDE_IDS = {"Buy": "broker_holder_buyer_div", "Sell": "broker_holder_seller_div"}
HEADER_CLASS = "card-header"
TITLE_CLASS = "card-title"
MENU_CLASS = "select2-results__options"
OPTION_CLASS = "select2-results__option"
MENU_PLACEHOLDER = "Select Symbol"

_STRING_LIST_TYPE = pa.list_(pa.string())
_TABLE_TYPE = pa.struct(
    {"type": pa.string(), "columns": pa.map_(pa.string(), _STRING_LIST_TYPE)}
)
_PARSED_PAGE_TYPE = pa.struct({"period": pa.string(), "tables": pa.list_(_TABLE_TYPE)})


def parse_broker_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with its `scrape_date`, `period_range` and `holdings`.

    `holdings` is null for invalid pages, which must be skipped: the HTML is null, the period or a table
    is missing, or a table's columns differ in length.
    """
    parsed_page = F.arrow_udf(_parse_page_batch, from_arrow_type(_PARSED_PAGE_TYPE))(
        F.make_valid_utf8("html")
    )
    is_valid = F.isnotnull("parts.period") & F.forall(
        "parts.tables", lambda table: F.array_size(_get_column_lengths(table)) <= 1
    )
    return with_column_evaluated_once(pages, "parts", parsed_page).select(
        "page_id",
        "symbol",
        "scraped_at",
        F.to_date("scraped_at").alias("scrape_date"),
        F.nullif("parts.period", F.lit("")).alias("period_range"),
        F.when(
            is_valid, F.flatten(F.transform("parts.tables", _extract_holdings))
        ).alias("holdings"),
    )


def broker_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed pages into raw broker rows, each with its `scrape_date`."""
    return parsed_df.select("*", F.inline("holdings")).select(
        F.nullif("broker", F.lit("")).alias("broker"),
        to_quantity("quantity").alias("quantity"),
        "type",
        "symbol",
        "period_range",
        format_timestamp_micros(F.col("scraped_at")).alias("scraped_at"),
        "scrape_date",
    )


def extract_menu_symbols(menus: DataFrame) -> DataFrame:
    """Return one row per symbol in each menu, numbered from 1, excluding blank options and the placeholder."""
    options = F.arrow_udf(_parse_menu_options, from_arrow_type(_STRING_LIST_TYPE))(
        F.make_valid_utf8("html")
    )
    symbols = F.filter(
        "options", lambda text: (text != "") & ~text.contains(MENU_PLACEHOLDER)
    )
    exploded_df = menus.withColumn("options", options).select(
        "*", F.posexplode(symbols).alias("position", "symbol")
    )
    return exploded_df.selectExpr(
        "menu_id", "scraped_at", "position + 1 AS option_no", "symbol"
    )


def _get_column_lengths(table: Column) -> Column:
    """Return the distinct lengths of a table's columns, or null if the table is missing from the page."""
    return F.array_distinct(
        F.transform(F.map_values(table["columns"]), lambda cells: F.size(cells))
    )


def _extract_holdings(table: Column) -> Column:
    """Transpose a table into an array of (type, broker, quantity) structs. Missing columns yield nulls."""
    columns = table["columns"]
    first_column = F.flatten(F.slice(F.map_values(columns), 1, 1))
    return F.transform(
        first_column,
        lambda _, index: F.struct(
            table["type"].alias("type"),
            F.get(columns["Broker"], index).alias("broker"),
            F.get(columns["Quantity"], index).alias("quantity"),
        ),
    )


def _parse_page_batch(pages: pa.Array) -> pa.Array:
    documents = (parse(page or "") for page in pages.to_pylist())
    parsed_pages = [
        (
            _extract_period(document),
            [
                (side, _extract_table_columns(document, element_id))
                for side, element_id in SIDE_IDS.items()
            ],
        )
        for document in documents
    ]
    return pa.array(parsed_pages, _PARSED_PAGE_TYPE)


def _extract_period(document: Element) -> str | None:
    for header in document.find_all("div", css_class=HEADER_CLASS):
        for title in header.find_all(css_class=TITLE_CLASS):
            for bold in title.find_all("b"):
                return bold.text()
    return None


def _extract_table_columns(
    document: Element, element_id: str
) -> list[tuple[str, list[str]]] | None:
    """Extract the columns of an element's first table, which is transposed: each `tr` is a column named by its `th`."""
    tables = (
        table
        for container in document.find_all(element_id=element_id)
        for table in container.find_all("table")
    )
    table = next(tables, None)
    if table is None:
        return None
    columns = {}
    for row in table.find_all("tr"):
        cells = list(row.find_all("th", "td"))
        headers = [cell for cell in cells if cell.tag == "th"]
        if headers:
            columns[headers[0].text()] = [
                cell.text() for cell in cells if cell.tag == "td"
            ]
    return list(columns.items())


def _parse_menu_options(menus: pa.Array) -> pa.Array:
    lists_per_menu = (
        parse(html or "").find_all("ul", css_class=MENU_CLASS)
        for html in menus.to_pylist()
    )
    return pa.array(
        [
            [text for ul in lists for text in _extract_option_texts(ul)]
            for lists in lists_per_menu
        ],
        _STRING_LIST_TYPE,
    )


def _extract_option_texts(menu: Element) -> list[str]:
    """Return the text of every option in document order, including options nested in groups."""
    texts, stack = [], [menu]
    while stack:
        element = stack.pop()
        if element is not menu:
            texts.append(element.text())
        stack += list(element.find_all("li", css_class=OPTION_CLASS))[::-1]
    return texts
