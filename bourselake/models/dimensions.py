"""Warehouse dimension tables: companies, market sessions, calendar and price bands."""

import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.functions.dates import format_padded_name
from bourselake.operators.rows import create_literal_df

CALENDAR_START = datetime.date(2020, 1, 1)
CALENDAR_END = datetime.date(2030, 12, 31)

# Each entry is (key, name, min price, max price). Both bounds are inclusive.
PRICE_BANDS = (
    (1, "Penny Stock", Decimal("0.00"), Decimal("10.00")),
    (2, "Low Tier", Decimal("10.01"), Decimal("50.00")),
    (3, "Mid Tier", Decimal("50.01"), Decimal("200.00")),
    (4, "High Tier", Decimal("200.01"), Decimal("1000.00")),
    (5, "Ultra High Tier", Decimal("1000.01"), Decimal("9999999.99")),
)


def companies(live_bars: DataFrame) -> DataFrame:
    """Return distinct symbol and company name pairs, excluding null symbols."""
    return (
        live_bars.filter("stock_symbol IS NOT NULL")
        .select("stock_symbol", "company_name")
        .distinct()
    )


def market_sessions(live_bars: DataFrame) -> DataFrame:
    """Return distinct snapshot labels with their hash keys. A null label is hashed as 'UNKNOWN'."""
    labels = live_bars.selectExpr(
        "as_of_date_string AS market_session_label"
    ).distinct()
    return labels.select(
        F.md5(F.coalesce("market_session_label", F.lit("UNKNOWN"))).alias("market_key"),
        "*",
    )


def calendar(spark: SparkSession) -> DataFrame:
    """Build the calendar dimension for 2020 through 2030."""
    return build_calendar(
        create_literal_df(
            spark, {"first": "date", "last": "date"}, [(CALENDAR_START, CALENDAR_END)]
        )
    )


def build_calendar(date_range: DataFrame) -> DataFrame:
    """Generate one row per day from `first` to `last` of a single-row DataFrame. Null bounds produce no rows.

    Weekdays are numbered from Monday (1), and the weekend is Saturday and Sunday.
    """
    day = F.col("day")
    day_of_week = F.weekday(day) + 1
    return date_range.select(
        F.explode(F.sequence("first", "last")).alias("day")
    ).select(
        F.date_format(day, "yyyyMMdd").cast("int").alias("date_key"),
        day.alias("trade_date"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        format_padded_name(day, "MMMM").alias("month_name"),
        day_of_week.alias("day_of_week"),
        format_padded_name(day, "EEEE").alias("day_name"),
        (day_of_week >= 6).alias("is_weekend"),
    )


def price_bands(spark: SparkSession) -> DataFrame:
    """Build the price band dimension."""
    columns = {
        "price_band_key": "int",
        "band_name": "string",
        "min_price": "decimal(9,2)",
        "max_price": "decimal(9,2)",
    }
    return create_literal_df(spark, columns, PRICE_BANDS)
