"""Explicit schemas, as ordered mappings from column name to Spark type. Schema inference is never used."""

from collections.abc import Mapping

MONEY = "decimal(20,6)"
MONEY_TOTAL = "decimal(38,6)"
QUANTITY = "decimal(18,2)"
TIMESTAMP = "timestamp_ntz"

COMPANY_SCHEMA = {
    "company_id": "bigint",
    "company_name": "string",
    "stock_symbol": "string",
    "sector_id": "bigint",
    "sector_name": "string",
}

# Price snapshot fields in feed order, with their target types.
PRICE_SCHEMA = {
    "stock_symbol": "string",
    "company_name": "string",
    "no_of_transactions": "bigint",
    "max_price": MONEY,
    "min_price": MONEY,
    "opening_price": MONEY,
    "closing_price": MONEY,
    "amount": MONEY,
    "previous_closing": MONEY,
    "difference_rs": MONEY,
    "percent_change": MONEY,
    "volume": "bigint",
    "ltv": MONEY,
    "as_of_date": TIMESTAMP,
    "as_of_date_string": "string",
    "trade_date": "date",
}
RAW_PRICE_SCHEMA = dict.fromkeys([*PRICE_SCHEMA, "data_type"], "string")
BAR_SCHEMA = {"stock_date_key": "string", **PRICE_SCHEMA}

BROKER_ROW_SCHEMA = {
    "broker": "string",
    "quantity": QUANTITY,
    "type": "string",
    "symbol": "string",
    "period_range": "string",
    "scraped_at": "string",
}

LANDED_AT_SCHEMA = {"landed_at": TIMESTAMP}
PAYLOAD_SCHEMA = {"payload_id": "bigint", "fetched_at": TIMESTAMP, "body": "string"}
_STORED_FILE_SCHEMA = {"file_id": "bigint", "file_path": "string"}

SOURCE_SCHEMAS = {
    "stock_market_data": {**RAW_PRICE_SCHEMA, **LANDED_AT_SCHEMA},
    "broker_holding": {**BROKER_ROW_SCHEMA, **LANDED_AT_SCHEMA},
    "company": COMPANY_SCHEMA,
    "price_payloads": PAYLOAD_SCHEMA,
    "company_payloads": PAYLOAD_SCHEMA,
    "broker_pages": {
        "page_id": "bigint",
        "symbol": "string",
        "scraped_at": TIMESTAMP,
        "html": "string",
    },
    "symbol_menus": {"menu_id": "bigint", "scraped_at": TIMESTAMP, "html": "string"},
    "broker_csv_files": {**_STORED_FILE_SCHEMA, "content": "string"},
    "lake_metadata_files": {**_STORED_FILE_SCHEMA, "content": "string"},
    "lake_manifest_files": {**_STORED_FILE_SCHEMA, "content": "binary"},
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
