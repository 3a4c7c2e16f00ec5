"""Sums, means and ratios that are independent of row order and avoid double rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bourselake.schemas import MONEY_TOTAL

# Money has six decimal places, so in micro-units it is an integer that a double can represent exactly.
MILLION = 1_000_000


def sum_as_decimal(col_name: str) -> Column:
    """Sum a bigint column as a decimal to avoid order-dependent overflow, treating nulls as 0."""
    return F.sum(F.coalesce(col_name, F.lit(0)).cast("decimal(28,0)"))


def sum_as_bigint(col_name: str) -> Column:
    """Return the exact sum as a bigint, or null on overflow instead of failing the job."""
    return sum_as_decimal(col_name).try_cast("bigint")


def sum_money(col_name: str) -> Column:
    """Sum a money column, treating nulls as 0."""
    return F.try_sum(F.coalesce(col_name, F.lit(0))).cast(MONEY_TOTAL)


def to_micro_units(amount: Column) -> Column:
    """Convert a money value to an integer number of micro-units (millionths), stored as a double."""
    return (amount * MILLION).cast("double")


def mean(col_name: str) -> Column:
    """Return the unrounded mean of a money column, ignoring nulls. Equal means produce identical doubles."""
    return F.try_divide(
        to_micro_units(F.sum(col_name)), F.count(col_name) * float(MILLION)
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the exact quotient of two decimals rounded half away from zero, or null if the denominator is 0.

    Spark's decimal division rounds implicitly, which can turn a near tie into a tie. Subtracting the
    remainder first makes the division exact at `scale + 1` decimal places.
    """
    remainder = F.try_mod(numerator, denominator * F.lit(Decimal(1).scaleb(-scale - 1)))
    return F.round(F.try_divide(numerator - remainder, denominator), scale).cast(
        "double"
    )


def rounded_mean(values: Column | str, scale: int) -> Column:
    """Return the exact mean of the non-null decimals rounded half away from zero, or null if there are none."""
    return rounded_ratio(F.sum(values), F.count(values), scale)


def percent_of(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return F.try_divide(part.cast("double") * 100, total.cast("double"))


def percent_change(current: Column, base: Column) -> Column:
    """Return the unrounded percentage change from `base` to `current`, or null if `base` is 0."""
    return percent_of(current - base, base)


def as_decimal(value: Column) -> Column:
    """Cast a bigint to a decimal to avoid overflow in sums and products."""
    return value.cast("decimal(20,0)")


def round_to_bigint(value: Column) -> Column:
    """Round a decimal half away from zero to a bigint. A plain cast would truncate it."""
    return F.round(value).cast("bigint")
