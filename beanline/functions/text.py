"""Column expressions for cleaning free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, LF, CR, VT and FF.
ASCII_WHITESPACE = " \t\n\r\x0b\x0c"


def strip_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII white space; inner text and non-ASCII stay."""
    return F.btrim(col, F.lit(ASCII_WHITESPACE))


def digits_as_bigint(col: Column) -> Column:
    """Concatenate the ASCII digits 0-9 of a string and read them as a bigint.

    ``'1,850 m'`` gives 1850 and ``'1800-2000'`` gives 18002000. Text without
    digits, or digits beyond the bigint range, give NULL instead of failing.
    """
    return F.regexp_replace(col, "[^0-9]", "").try_cast("bigint")


def fill_null(col: Column, value: float) -> Column:
    """Substitute ``value`` for NULL only; NaN is a value and stays."""
    return F.coalesce(col, F.lit(value))
