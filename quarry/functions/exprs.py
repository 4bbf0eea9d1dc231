"""Column helpers that fix the null, rounding, division and date rules once.

Every helper returns a ``Column`` built from Spark's own expressions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text values that mean "missing" in delivered CSV files and text tables.
MISSING_TOKENS = ["", "NA", "null", "N/A", "nan", "NaN", "None", "#N/A", "<NA>", "n/a", "NULL", "-nan"]

#: Tokens treated as missing in the daily price text.
PRICE_MISSING_TOKENS = ["", "null", "NA", "NaN", "N/A", "None"]

#: Whole decimal numbers: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

#: Optionally signed digit strings (their 64-bit fit is checked separately).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

#: Calendar dates written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round half to even on the decimal value (2.675 -> 2.68, 0.125 -> 0.12)."""
    return F.bround(col(c).cast("double"), digits)


def ratio(a: str | Column, b: str | Column, percent: bool = False) -> Column:
    """``a / b``, or ``100 * a / b`` (in that order) with ``percent``; NULL when ``b`` is 0 or NULL."""
    num = col(a).cast("double")
    if percent:
        num = F.lit(100.0) * num
    return F.try_divide(num, col(b).cast("double"))


def is_missing(c: str | Column) -> Column:
    """True where a value is SQL NULL or a floating NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def null_if_token(c: str | Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """Turn a missing-value token into NULL; other text is kept exactly."""
    c = col(c)
    return F.when(~c.isin(*tokens), c)


def strict_iso_date(c: str | Column) -> Column:
    """Parse text that is exactly a valid ``YYYY-MM-DD`` calendar date, else NULL.

    Blanks, unpadded fields, other layouts and impossible dates (month 13,
    February 30) all give NULL: the parsed date must print back to the same text.
    """
    c = col(c)
    parsed = F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
    ok = c.rlike(ISO_DATE_PATTERN) & (F.date_format(parsed, "yyyy-MM-dd") == c)
    return F.when(ok, parsed)


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Floor of the elapsed time from ``start`` to ``end`` in days (negative floors down)."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def date_days(start: str | Column, end: str | Column) -> Column:
    """Whole days between two dates, negative when ``end`` comes first."""
    return F.datediff(col(end), col(start)).cast("bigint")


def parse_bigint(c: str | Column) -> Column:
    """Text that is a plain signed integer fitting 64 bits, as bigint; else NULL."""
    c = col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_double(c: str | Column) -> Column:
    """Text that is a plain decimal number, as double; else NULL."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_timestamp(c: str | Column, fmt: str | None = None) -> Column:
    """Text as a zone-less timestamp; an unparseable value raises (ANSI casting).

    ``fmt`` is a Spark datetime pattern; without it ISO text is cast directly.
    Use ``strict_iso_date`` to turn bad dates into NULL instead of failing.
    """
    c = col(c)
    return F.to_timestamp_ntz(c, F.lit(fmt)) if fmt else c.cast("timestamp_ntz")
