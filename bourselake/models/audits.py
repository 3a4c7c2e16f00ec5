"""Data quality checks for unparseable values, inconsistent bars, missing trading days and missing pages."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourselake.functions.keys import surrogate_key
from bourselake.functions.parsing import build_parse_sql
from bourselake.models import brokers, prices
from bourselake.models.indicators import stock_window
from bourselake.operators.rows import with_column_evaluated_once
from bourselake.schemas import BAR_SCHEMA, PRICE_SCHEMA
from bourselake.scratch import materialize

_PARSE_EXPRESSIONS = {
    name: build_parse_sql(name, data_type)
    for name, data_type in PRICE_SCHEMA.items()
    if data_type != "string"
}

# Maps each rule to its violation condition. The feed rounds to 0.01, so that is the tolerance.
_CONSISTENCY_RULES = {
    "range": "min_price > least(max_price, opening_price, closing_price)"
    " OR max_price < greatest(opening_price, closing_price)",
    "negative": "volume < 0 OR amount < 0 OR no_of_transactions < 0",
    "difference": "abs(difference_rs - (closing_price - previous_closing)) > 0.01",
    "percent": "previous_closing > 0"
    " AND (percent_change + 0.01 < implied_change_ceiling OR percent_change - 0.01 > implied_change_floor)",
    "previous_close": "abs(previous_closing - preceding_close) > 0.01",
}


def validate_price_rows(raw: DataFrame) -> DataFrame:
    """Parse each row and add a `verdict`: 'clean', or 'quarantined' with the original row in `raw_row`.

    A row is quarantined if any non-null, non-blank value cannot be parsed as its column's type.
    """
    parsed = F.struct(
        *[
            F.expr(f"{parse_sql} AS {name}")
            for name, parse_sql in _PARSE_EXPRESSIONS.items()
        ]
    )
    is_invalid = F.expr(
        " OR ".join(
            f"(typed.{name} IS NULL AND trim({name}) != '')"
            for name in _PARSE_EXPRESSIONS
        )
    )
    typed_columns = {name: F.expr(f"typed.{name}") for name in _PARSE_EXPRESSIONS}
    return (
        with_column_evaluated_once(raw, "typed", parsed)
        .withColumn("raw_row", F.when(is_invalid, F.struct(*raw.columns)))
        .withColumns(
            {"stock_date_key": surrogate_key(*prices.SNAPSHOT_KEYS), **typed_columns}
        )
        .selectExpr(
            *BAR_SCHEMA,
            "landed_at",
            "raw_row",
            "if(raw_row IS NULL, 'clean', 'quarantined') AS verdict",
        )
    )


def validate_broker_rows(raw: DataFrame) -> DataFrame:
    """Stage each broker row and add a `verdict`: 'clean', or 'quarantined' with a `reason` and its `raw_row`.

    A row is quarantined if its scrape timestamp is 'blank' or 'unreadable'. A null timestamp is missing, not invalid.
    """
    is_invalid = F.expr("scraped_at IS NULL AND raw_row.scraped_at IS NOT NULL")
    return brokers.staged(
        raw.withColumn("raw_row", F.struct(*raw.columns)), "raw_row"
    ).withColumns(
        {
            "raw_row": F.when(is_invalid, F.col("raw_row")),
            "reason": F.when(
                is_invalid,
                F.expr("if(trim(raw_row.scraped_at) = '', 'blank', 'unreadable')"),
            ),
            "verdict": F.when(is_invalid, "quarantined").otherwise("clean"),
        }
    )


def find_invalid_values(raw: DataFrame) -> DataFrame:
    """Return one row per unparseable value, with its column name, raw text, and the row's symbol and timestamps."""
    checks = [
        F.expr(
            f"struct('{name}' AS column_name, {name} AS bad_text, {parse_sql} IS NULL AS unread)"
        )
        for name, parse_sql in _PARSE_EXPRESSIONS.items()
    ]
    unpivoted = raw.select(
        *prices.SNAPSHOT_KEYS, "landed_at", F.inline(F.array(*checks))
    )
    return unpivoted.filter("unread AND trim(bad_text) != ''").drop("unread")


def find_consistency_violations(closing_bars: DataFrame) -> DataFrame:
    """Return one row per closing bar and violated rule. A condition that evaluates to null is not a violation."""
    # Take the floor and ceiling of the implied change at six decimal places, so that comparisons with
    # six-decimal values are exact even when the quotient is non-terminating.
    numerator = F.expr("100 * (closing_price - previous_closing)")
    denominator = F.expr("nullif(previous_closing, 0)")
    remainder = F.pmod(numerator, denominator * F.expr("0.000001"))
    floor = (numerator - remainder) / denominator
    change_bounds = {
        "implied_change_floor": floor,
        "implied_change_ceiling": floor
        + F.when(remainder > 0, F.expr("0.000001")).otherwise(0),
    }
    violations = F.array(
        *[
            F.expr(f"if({condition}, '{rule}', NULL)")
            for rule, condition in _CONSISTENCY_RULES.items()
        ]
    )
    return (
        closing_bars.withColumn(
            "preceding_close", F.lag("closing_price").over(stock_window())
        )
        .withColumns(change_bounds)
        .select("stock_symbol", "trade_date", F.explode(violations).alias("rule"))
        .filter("rule IS NOT NULL")
    )


def trading_gaps(closing_bars: DataFrame) -> DataFrame:
    """Return each run of consecutive market days on which a stock has no bar, after its first bar.

    Gaps are derived from consecutive bars, which avoids a cross join of stocks and days.
    """
    stock_dates = materialize(closing_bars.select("stock_symbol", "trade_date"))
    lead_columns = {
        "next_day_no": F.lead("day_no").over(stock_window()),
        "eve_of_next": F.lead("day_before").over(stock_window()),
    }
    return (
        stock_dates.join(F.broadcast(_get_market_days(stock_dates)), "trade_date")
        .withColumns(lead_columns)
        .selectExpr(
            "stock_symbol",
            "day_after AS gap_start",
            "coalesce(eve_of_next, last_day) AS gap_end",
            "coalesce(next_day_no - 1, market_days) - day_no AS missed_days",
            "next_day_no IS NULL AS ongoing",
        )
        .filter("missed_days > 0")
    )


def compute_scrape_coverage(
    menu_symbols: DataFrame, parsed_pages: DataFrame
) -> DataFrame:
    """Report menu presence, page count, parsed row count and status per scrape date and symbol."""
    menu_entries = menu_symbols.selectExpr(
        "to_date(scraped_at) AS scrape_date", "symbol", "menu_id"
    )
    page_results = parsed_pages.selectExpr(
        "scrape_date", "symbol", "page_id", "array_size(holdings) AS found"
    )
    status = (
        F.when(F.count("page_id") == 0, "no_page")
        .when(F.count("found") == 0, "failed")
        .when(F.sum("found") == 0, "empty")
        .otherwise("ok")
    )
    return (
        menu_entries.unionByName(page_results, allowMissingColumns=True)
        .groupBy("scrape_date", "symbol")
        .agg(
            (F.count("menu_id") > 0).alias("in_menu"),
            F.count("page_id").alias("pages"),
            F.coalesce(F.sum("found"), F.lit(0)).alias("parsed_rows"),
            status.alias("status"),
        )
    )


def _get_market_days(stock_dates: DataFrame) -> DataFrame:
    """Return each date on which any stock traded, with its adjacent market days. The calendar bounds the row count."""
    date_window = Window.orderBy("trade_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        stock_dates.select("trade_date")
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(date_window),
                "day_before": F.lag("trade_date").over(date_window),
                "day_after": F.lead("trade_date").over(date_window),
                "last_day": F.max("trade_date").over(unbounded_window),
                "market_days": F.count("*").over(unbounded_window),
            }
        )
    )
