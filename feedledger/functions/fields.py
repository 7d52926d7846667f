"""Parsing and validation of date, currency code and rate fields.

Malformed text is *invalid* and parses to null. Blank text also parses to null but is not invalid.
Values are checked against a regex before casting because Spark's casts accept more than publishers
are allowed to send: tabs, ``NaN``, ``1f`` or a bare year.
"""

from feedledger.schemas import LABEL_WIDTH, RATE_TYPE

DAY_FIRST_DATE_PATTERN = r"(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})"
INTEGER_PATTERN = r"[+-]?\d++"
EXPONENT_PATTERN = rf"(?:[eE]{INTEGER_PATTERN})?"
RATE_PATTERN = r"[+-]?(?:\d++[.,]?\d*+|[.,]\d++)" + EXPONENT_PATTERN
DOT_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)" + EXPONENT_PATTERN


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether the entire text matches the pattern."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def matches_trimmed(text: str, pattern: str) -> str:
    """Check whether the text matches the pattern, ignoring leading and trailing spaces."""
    return matches_pattern(text, f" *+{pattern} *+")


def is_blank(text: str) -> str:
    """Check whether the text is null, empty or only spaces."""
    return f"({text} IS NULL OR trim({text}) = '')"


def is_unparseable(text: str, parsed: str) -> str:
    """Check whether non-blank text failed to parse."""
    return f"({parsed} IS NULL AND NOT {is_blank(text)})"


def is_too_long(text: str) -> str:
    """Check whether a type or symbol exceeds the target column width. The result is never null."""
    return f"coalesce(length({text}) > {LABEL_WIDTH}, false)"


def parse_date(text: str) -> str:
    """Parse day/month/year text as a date."""
    iso_date = f"regexp_replace({text}, r'{DAY_FIRST_DATE_PATTERN}', '$3-$2-$1')"
    return f"try_cast(if({matches_trimmed(text, DAY_FIRST_DATE_PATTERN)}, {iso_date}, NULL) AS date)"


def parse_code(text: str) -> str:
    """Parse optionally signed digits as a 32-bit integer."""
    return (
        f"try_cast(if({matches_trimmed(text, INTEGER_PATTERN)}, {text}, NULL) AS int)"
    )


def parse_rate(text: str, kind: str = RATE_TYPE) -> str:
    """Parse a number with a decimal comma or point as ``float``, ``double`` or a decimal type.

    Decimals are cast directly from the text, rounded half away from zero, and are null on overflow.
    """
    number = f"replace({text}, ',', '.')"
    if kind.startswith("decimal"):
        # Screen extreme exponents as doubles first, since rescaling 1e-99999999 as a decimal takes minutes.
        magnitude = f"abs(try_cast({number} AS double))"
        number = f"""CASE WHEN NOT contains(lower({text}), 'e') THEN {number}
                          WHEN {magnitude} = 0 THEN '0' WHEN {magnitude} < 1e39 THEN {number} END"""
    return (
        f"try_cast(if({matches_trimmed(text, RATE_PATTERN)}, {number}, NULL) AS {kind})"
    )
