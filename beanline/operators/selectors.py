"""Column selectors resolved against a DataFrame's schema."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def matching(df: DataFrame, pattern: str) -> list[str]:
    """Names of the columns in which ``pattern`` matches anywhere (not anchored), in order."""
    regex = re.compile(pattern)
    return [c for c in df.columns if regex.search(c)]


def not_matching(df: DataFrame, pattern: str) -> list[str]:
    regex = re.compile(pattern)
    return [c for c in df.columns if not regex.search(c)]


def numeric(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]


def select_matching(df: DataFrame, pattern: str, invert: bool = False) -> DataFrame:
    return df.select(*(not_matching(df, pattern) if invert else matching(df, pattern)))


def select_with_numeric(df: DataFrame, *names: str) -> DataFrame:
    """``names`` followed by every numeric column not already named."""
    rest = [c for c in numeric(df) if c not in names]
    return df.select(*names, *rest)
