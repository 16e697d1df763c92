"""Builders of a star schema from a flat table: dimensions, vocabularies, facts and bridges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beanline.operators.numbering import with_gapless_id


def build_dimension(flat: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Distinct ``keys`` combinations numbered 1..n in key order, NULLs last.

    NULL counts as a value of its own. The distinct is aggregated map-side, so a
    key shared by a large share of rows costs one row per task before the shuffle.
    """
    distinct = flat.select(*keys).distinct()
    return with_gapless_id(distinct, [F.col(k).asc_nulls_last() for k in keys], id_col, unique=True)


def build_vocabulary(flat: DataFrame, tokens: Column, id_col: str, value_col: str) -> DataFrame:
    """Distinct elements of the array ``tokens`` numbered 1..n in ascending code-point order."""
    words = flat.select(F.explode(tokens).alias(value_col)).distinct()
    return with_gapless_id(words, [F.col(value_col).asc()], id_col, unique=True)


def attach_key(df: DataFrame, dim: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Add the dimension id of each row's ``keys`` (NULL matches NULL), keeping every row.

    The dimension is small next to the fact; the join strategy is left to the
    planner, which broadcasts it at run time when its measured size allows.
    """
    renamed = dim.select(F.col(id_col), *[F.col(k).alias(f"__dim_{k}") for k in keys])
    cond = None
    for k in keys:
        eq = F.col(k).eqNullSafe(F.col(f"__dim_{k}"))
        cond = eq if cond is None else cond & eq
    joined = df.join(renamed, cond, "inner")
    return joined.drop(*[f"__dim_{k}" for k in keys])


def build_bridge(
    numbered: DataFrame, id_col: str, tokens: Column, vocab: DataFrame, value_col: str, vocab_id: str
) -> DataFrame:
    """One row per (row id, distinct token) pair, with the token swapped for its vocabulary id."""
    pairs = numbered.select(F.col(id_col), F.explode(F.array_distinct(tokens)).alias(value_col))
    return pairs.join(vocab, value_col, "inner").select(id_col, vocab_id)
