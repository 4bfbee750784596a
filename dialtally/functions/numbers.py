"""Numeric parsing, and arithmetic that is safe with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialtally.functions.text import match_with_trim_fallback, trim

# A bare cast would also accept '7d', 'NaN', 'Infinity' and hexadecimal strings.
DECIMAL_TEXT = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Integers below this magnitude are exact as doubles. Larger values are treated as corrupt.
NUMBER_LIMIT = 1e15

SCORE_TYPE = "decimal(10,2)"


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double. Return null if invalid or out of range."""
    number = match_with_trim_fallback(text, DECIMAL_TEXT).cast("double")
    # Using two comparisons instead of one on abs() lets Spark parse once and reuse the result.
    return F.when((number > -NUMBER_LIMIT) & (number < NUMBER_LIMIT), number)


def parse_integer(text: Column) -> Column:
    """Parse a number and truncate it toward zero. Return 0 if invalid."""
    return null_to_zero(parse_number(text).cast("bigint"))


def parse_local_number(text: Column) -> Column:
    """Parse a plain decimal, falling back to dot grouping with a decimal comma ('40.844,79')."""
    return F.coalesce(parse_number(text), parse_number(F.translate(text, ",.", ".")))


def parse_score(text: Column) -> Column:
    """Parse an exact two-place decimal, rounding half away from zero. Return null if invalid."""
    abs_value = F.abs(parse_number(text))
    # The decimal cast would expand a tiny value like '1e-999999999' digit by digit.
    return (
        F.when(abs_value >= 0.001, trim(text))
        .when(abs_value < 0.001, "0")
        .try_cast(SCORE_TYPE)
    )


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def is_finite(value: Column) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(is_finite(value), value).otherwise(0.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise null."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round a double to ``decimals`` places by scaling, rounding half to even and scaling back."""
    if decimals == 0:
        return F.rint(value)
    return F.rint(value * 10**decimals) / 10**decimals


def round_to_long(value: Column) -> Column:
    """Round to the nearest bigint, with ties to even."""
    return F.rint(value).cast("bigint")


def percent(part: Column, total: Column) -> Column:
    """Return a percentage rounded to one decimal place if ``total`` is positive, otherwise 0."""
    return null_to_zero(round_half_even(ratio(part, total) * 100, 1))
