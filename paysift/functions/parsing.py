"""Typing raw text: strict number parsing and space trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F


# Digits with an optional fraction and exponent, or NaN; spaces around it do not count.
# The cast alone would also take literals of programming languages such as '1d' or '0x1p3'.
DECIMAL_NUMBER = r"(?i)^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf(inity)?)\s*$"


def parse_int(c: Column) -> Column:
    """Text to int; text that is not a whole number (``'n/a'``, ``'1.5'``, ``''``) becomes NULL."""
    return c.try_cast("int")


def parse_double(c: Column) -> Column:
    """Text to double; exponent notation parses, ``'NaN'`` becomes NaN, junk becomes NULL."""
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only; tabs and case are kept."""
    return F.trim(c)
