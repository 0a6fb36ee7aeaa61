"""Typing rules that turn all-text source columns into typed values.

Every rule is a pure Column expression, so it stays inside whole-stage
codegen and can be applied to any text column of any table. Malformed text
never raises: it becomes NULL, and the cast audit counts what was lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A time text is 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DD'; anything else is NULL.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
# A plain decimal number: optional '-', digits, optional '.' and digits.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove the space character (only U+0020) at both ends."""
    return F.trim(_col(c))


def parse_time(c: Column | str) -> Column:
    """Text to timestamp_ntz; impossible calendar instants become NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(TIME_PATTERN), t.try_cast("timestamp_ntz"))


def _number(c: Column | str, precision: int, scale: int) -> Column:
    """Plain number text as a decimal, rounded once, half away from zero."""
    t = strip_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(DecimalType(precision, scale)))


def parse_int(c: Column | str, type_name: str = "int") -> Column:
    """Integer text, or decimal text rounded half away from zero ('3.7' -> 4)."""
    return _number(c, 38, 0).try_cast(type_name)


def parse_money(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Plain decimal text to exact money, rounded half away from zero to cents."""
    return _number(c, precision, scale)


def parse_double(c: Column | str) -> Column:
    """Plain decimal text to double ('-23,5' and other text give NULL)."""
    t = strip_spaces(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def zip_prefix(c: Column | str, width: int = 5) -> Column:
    """Left-pad a postal prefix with zeros; longer text keeps its first characters."""
    return F.lpad(_col(c), width, "0")


def clean_lower(c: Column | str) -> Column:
    return F.lower(strip_spaces(c))


def clean_upper(c: Column | str) -> Column:
    return F.upper(strip_spaces(c))


def is_blank(c: Column | str) -> Column:
    """NULL or only space characters; never NULL itself."""
    c = _col(c)
    return c.isNull() | (strip_spaces(c) == "")


def has_text(c: Column | str) -> Column:
    """Not NULL and something left after cutting edge spaces; never NULL itself."""
    return ~is_blank(c)
