"""Column expressions that turn feed text into typed values.

All parsing goes through ``try_cast`` so dirty text gives null instead of an
ANSI cast error, and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal wide enough for won amounts with a fractional part.
_DECIMAL = "decimal(38,6)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _numeric_text(c: str | Column, strip_spaces: bool = False) -> Column:
    text = F.replace(F.trim(col_(c)), F.lit(","))
    if strip_spaces:
        text = F.regexp_replace(text, r"\s", "")
    return text


def is_blank_or_dash(c: str | Column) -> Column:
    """True for null, blank or '-' text."""
    t = F.trim(col_(c))
    return t.isNull() | (t == "") | (t == "-")


def _rounded(c: str | Column, strip_spaces: bool = False) -> Column:
    """Text number → long, rounded half away from zero.

    Most feed numbers are plain integers, which are read as such; only the
    others take the much slower way over decimals.
    """
    plain = _numeric_text(c)
    dec = _numeric_text(c, strip_spaces).try_cast(_DECIMAL)
    return F.coalesce(F.when(~plain.contains("."), plain.try_cast("bigint")), F.round(dec, 0).try_cast("bigint"))


def parse_whole(c: str | Column) -> Column:
    """Text number → long: commas removed, rounded half away from zero.

    Null, blank, '-' and unparseable text give null.
    """
    return F.when(is_blank_or_dash(c), F.lit(None).cast("bigint")).otherwise(_rounded(c))


def parse_double(c: str | Column) -> Column:
    """Text number → double; null, blank, '-' and unparseable give null."""
    text = _numeric_text(c)
    # The decimal check keeps out words such as NaN that a double would take.
    return F.when(~is_blank_or_dash(c) & text.try_cast(_DECIMAL).isNotNull(), text.try_cast("double"))


def parse_amount(c: str | Column) -> Column:
    """Statement amount → long.

    Null, blank or '-' mean zero; otherwise commas and spaces are removed and
    the number is rounded half away from zero; text that does not parse is null.
    """
    return F.when(is_blank_or_dash(c), F.lit(0).cast("bigint")).otherwise(_rounded(c, strip_spaces=True))


def parse_yyyymmdd(c: str | Column) -> Column:
    """yyyyMMdd text → date, null when it is not a valid date."""
    return F.try_to_date(F.trim(col_(c)), "yyyyMMdd")


def filing_date(rcept_no: str | Column) -> Column:
    """Knowledge date of a filing: the first eight characters of its id."""
    return parse_yyyymmdd(F.substring(col_(rcept_no), 1, 8))

