"""Deterministic numeric expressions whose results do not depend on summation order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"
_MEASUREMENT_TYPE = "decimal(38,16)"


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.when(F.abs(column) < math.inf, F.col(column))


def sum_money(column: str) -> Column:
    """Return the exact sum of finite amounts, each rounded to cents, or 0 if there are none."""
    raw_cents = F.col(column) * 100
    rounded_cents = F.rint(raw_cents)
    # Whole cents sum exactly as doubles. Only amounts near a half cent need the slow decimal cast.
    decimal_cents = (finite_or_null(column).cast(MONEY_TYPE) * 100).cast("double")
    cents = F.when(F.abs(raw_cents - rounded_cents) < 0.49, rounded_cents).otherwise(
        decimal_cents
    )
    return F.coalesce(F.sum(cents) / 100, F.lit(0.0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def rounded_ratio(numerator: Column, count: Column) -> Column:
    """Divide an integer or decimal by a count, rounding half to even at two decimal places.

    Returns null if the count is 0. Rounding uses the remainder, so a ratio such as 1.015, which has
    no exact double representation, is still treated as a tie.
    """
    divisor = F.nullif(count, F.lit(0))
    hundredths = F.abs(numerator) * 100
    quotient = F.call_function("div", hundredths, divisor)
    twice_remainder = hundredths % divisor * 2
    round_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & (quotient % 2 == 1)
    )
    return F.signum(numerator) * (quotient + round_up.cast("long")) / 100


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded by :func:`rounded_ratio`."""
    return rounded_ratio(count * 100, total)


def rounded_mean(column: str) -> Column:
    """Return the mean of the non-null values in a group, rounded by :func:`rounded_ratio`."""
    return rounded_ratio(F.sum(F.col(column).cast(_MEASUREMENT_TYPE)), F.count(column))
