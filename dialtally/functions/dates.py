"""Date and month expressions. Months are always represented as a ``period``, a yyyyMM integer."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from dialtally.functions.text import match_with_trim_fallback, trim

# Month abbreviations displayed in the report.
MONTH_NAMES = (
    "ENE",
    "FEB",
    "MAR",
    "ABR",
    "MAY",
    "JUN",
    "JUL",
    "AGO",
    "SEP",
    "OCT",
    "NOV",
    "DIC",
)

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a leading yyyy-MM-dd date, ignoring any trailing text. Return null if invalid.

    ``formats`` lists fallback Spark date patterns, such as 'dd/MM/yyyy'. Each is applied to as
    many leading words as the pattern contains, so a trailing time is ignored here too.
    """
    iso = F.substring(
        match_with_trim_fallback(text, ISO_DATE), 1, len("yyyy-MM-dd")
    ).try_cast("date")
    fallbacks = (
        F.try_to_date(F.substring_index(trim(text), " ", len(pattern.split())), pattern)
        for pattern in formats
    )
    return F.coalesce(iso, *fallbacks)


def to_period(day: Column) -> Column:
    """Convert a date to its yyyyMM period."""
    return F.year(day) * 100 + F.month(day)


def is_period(value: Column) -> Column:
    """Check whether an integer is a valid six-digit yyyyMM period."""
    return value.between(100001, 999912) & (value % 100).between(1, 12)


def service_period(year: Column, month_text: Column) -> Column:
    """Build a period from a year and a number-prefixed month ('3. Marzo'), or null if invalid."""
    digits = F.regexp_extract(trim(month_text), r"\A0*+(1[0-2]|[1-9])(?![0-9])", 1)
    return F.when(year.between(1, 9999), year * 100 + digits.try_cast("int"))


def month_index(period: Column) -> Column:
    """Convert a period to months since year 0, so that December and January are consecutive."""
    return (period / 100).cast("int") * 12 + period % 100 - 1


def add_periods(period: Column, months: Column | int) -> Column:
    """Add ``months`` calendar months to a period."""
    index = month_index(period) + months
    return (index / 12).cast("int") * 100 + index % 12 + 1


def format_period(period: Column) -> Column:
    """Format 202601 as '2026-01'. Return an empty string for an invalid period."""
    text = F.format_string("%d-%02d", (period / 100).cast("int"), period % 100)
    return F.when(is_period(period), text).otherwise("")


def format_period_label(period: Column) -> Column:
    """Format 202601 as 'ENE-26'."""
    month_name = F.get(F.lit(list(MONTH_NAMES)), period % 100 - 1)
    return F.concat(
        month_name, F.format_string("-%02d", (period / 100).cast("int") % 100)
    )


def month_window(*keys: Column | str) -> WindowSpec:
    """Return a window ordered by calendar month. Expects one row per key and ``period``.

    Range frames count calendar months, so ``rangeBetween(-1, -1)`` is empty when the previous
    month is missing, whereas ``lag`` would return an earlier month.
    """
    return Window.partitionBy(*keys).orderBy(month_index(F.col("period")))


def day_bitmask(day: Column) -> Column:
    """Aggregate the days of a single calendar month into a bigint bitmask, with bit 0 for day 1."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.dayofmonth(day) - 1)
    return F.coalesce(F.bit_or(bit), F.lit(0))


def count_distinct_days(day: Column) -> Column:
    """Count distinct days within a single calendar month, avoiding a count-distinct shuffle."""
    return F.bit_count(day_bitmask(day)).cast("bigint")


def is_weekday(day: Column) -> Column:
    """Check whether a date falls on Monday to Friday."""
    return F.weekday(day) < 5


def weekdays_before(day: Column) -> Column:
    """Count the weekdays from Monday 1969-12-29 up to, but excluding, ``day``."""
    days = F.unix_date(day) + 3
    return F.floor(days / 7) * 5 + F.least(F.weekday(day), F.lit(5))


def weekday_at(position: Column) -> Column:
    """Return the date of the weekday at ``position``. Inverse of ``weekdays_before``."""
    days = F.floor(position / 5) * 7 + F.pmod(position, F.lit(5))
    return F.date_from_unix_date((days - 3).cast("int"))
