"""Column expressions shared by the native text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` made once for a row.

    An expression inside a function over an array is evaluated for each element, and bytes read from
    a column are copied at each use. As the variable of a function over one element they are kept.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
