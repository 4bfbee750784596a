"""Trimming and normalisation of free-text key columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_AGENT = "UNKNOWN"

# All characters with the Unicode White_Space property. Spark's built-in trim only strips spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that source exports use for a missing label.
BLANK_LABELS = ("", "NAN", "NAT", "NONE")


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # Fast path: trimming a character set is slow, and most values don't need it.
    clean = _starts_with_visible_ascii(text) & _starts_with_visible_ascii(
        F.substring(text, -1, 1)
    )
    return F.when(clean, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def match_with_trim_fallback(text: Column, pattern: str) -> Column:
    """Return the text if it matches ``pattern``, else the trimmed text if it matches, else null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(text.rlike(pattern), text).when(trimmed.rlike(pattern), trimmed)


def normalize_key(text: Column) -> Column:
    """Trim and convert to upper case."""
    return F.upper(trim(text))


def agent_key(login: Column) -> Column:
    """Normalise a login into an agent key. Null and blank logins map to ``UNKNOWN_AGENT``."""
    return F.coalesce(F.nullif(normalize_key(login), F.lit("")), F.lit(UNKNOWN_AGENT))


def normalize_label(text: Column) -> Column:
    """Trim, convert to upper case and collapse internal whitespace to single spaces."""
    return F.regexp_replace(normalize_key(text), f"[{WHITE_SPACE}]+", " ")


def clean_header(header: Column) -> Column:
    """Replace non-breaking spaces with regular spaces and trim, preserving case."""
    return trim(F.replace(header, F.lit("\xa0"), F.lit(" ")))


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case."""
    return F.upper(text).contains(substring.upper())


def order_label(portfolio: Column, product: Column, work_order: Column) -> Column:
    """Build a ledger line's display name: portfolio (or product if blank) and work order."""
    name = F.coalesce(F.nullif(trim(portfolio), F.lit("")), product)
    return F.concat(name, F.lit(" | OT "), work_order.cast("string"))


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")
