"""DuckDB SQL fragments shared across query definitions.

The definitions hard-code the default settings instead of importing them, so that they validate the
settings as well as the code.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

FAMILY_EXPR = "CASE WHEN campaign LIKE 'TDC%' THEN 'TDC' ELSE campaign END"
FUNNEL_COLUMNS = ("attempts", "contacts", "commitments", "amount")


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def agent(login: str) -> str:
    """Trim and uppercase an agent login, defaulting to UNKNOWN if null or blank."""
    return f"coalesce(nullif(upper({trim(login)}), ''), 'UNKNOWN')"


def number(text: str) -> str:
    """Parse a string as a double, returning null if malformed or out of range."""
    value = f"try_cast({trim(text)} AS DOUBLE)"
    is_valid = (
        f"regexp_full_match({trim(text)}, '{NUMBER_PATTERN}') AND abs({value}) < 1e15"
    )
    return f"(CASE WHEN {is_valid} THEN {value} END)"


def truncate(value: str) -> str:
    """Truncate a double toward zero and cast to BIGINT, treating null as 0."""
    return f"trunc(coalesce({value}, 0))::BIGINT"


def day(text: str) -> str:
    """Parse the ISO date prefix of a string, returning null if missing or invalid."""
    value = f"try_cast(regexp_extract({trim(text)}, '{ISO_DATE_PATTERN}') AS DATE)"
    return f"(CASE WHEN year({value}) > 0 THEN {value} END)"


def finite_or_zero(value: str) -> str:
    """Replace null, NaN and infinite values with 0."""
    return f"(CASE WHEN isfinite({value}) THEN {value} ELSE 0 END)"


def to_period(date: str) -> str:
    """Convert a date to a yyyyMM integer."""
    return f"(year({date}) * 100 + month({date}))::INT"


def month_index(period: str) -> str:
    """Convert a yyyyMM period to a sequential month index."""
    return f"({period} // 100 * 12 + {period} % 100)"


def ratio(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning null unless the denominator is positive."""
    return f"(CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator}) END)"


def round_half_even(value: str, scale: int = 1) -> str:
    """Round to the nearest multiple of 1 / scale, with ties to even."""
    return f"(round_even(({value}) * {scale}, 0) / {scale})"


def percent(part: str, total: str) -> str:
    """Compute a percentage rounded to one decimal place, or 0 if the ratio is null."""
    return f"coalesce({round_half_even(f'{ratio(part, total)} * 100', 10)}, 0)"


def sum_columns(*columns: str) -> str:
    """Build a select list that sums each column as a BIGINT."""
    return ", ".join(f"sum({name})::BIGINT AS {name}" for name in columns)


def with_family_rollup(query: str) -> str:
    """Emit each row twice: once for its campaign family and once for the ALL rollup."""
    return f"SELECT *, unnest([{FAMILY_EXPR}, 'ALL']) AS family FROM ({query})"


def with_period_rollup(query: str) -> str:
    """Emit each row twice: once for its period and once for the all-periods rollup (period 0)."""
    return f"SELECT * EXCLUDE (period), unnest([period, 0]) AS period FROM ({query})"


def normalize_campaign_label(text: str) -> str:
    """Map a free-text label to its canonical campaign name."""
    label = f"upper(regexp_replace({trim(text)}, '{WHITESPACE_PATTERN}+', ' ', 'g'))"
    return f"""CASE {label}
        WHEN 'AVANCE EXTERNO' THEN 'AVANCE'
        WHEN 'PAGO FLEXIBLE' THEN 'REFINANCIAMIENTO'
        WHEN 'TC TITULAR' THEN 'TDC TITULAR'
        WHEN 'TC ADICIONAL' THEN 'TDC ADICIONAL'
        WHEN 'PLAN ZERO' THEN 'PLAN ZERO OPERA'
        WHEN 'SEGUROS DESGRAVAMEN AVANCE' THEN 'SEG. DESGRAVAMEN'
        ELSE {label} END"""
