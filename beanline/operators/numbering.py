"""Gap-free surrogate keys and positions over a total order, without a single-partition window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id()`` leaves gaps. Instead the rows are range
partitioned on the order, sorted within each partition and tagged with their
partition and local position; that tagged table is written once to the shared
folder so that every later read sees the same partitioning. The per-partition
row counts (one row per partition) are turned into offsets and broadcast back,
and each id is ``offset + local position + 1``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beanline.session import scratch_path

# monotonically_increasing_id() keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_LOCAL_MASK = (1 << _PARTITION_SHIFT) - 1
_TAG = "__beanline_tag"
_PART = "__beanline_part"
_COUNT = "__beanline_count"
_OFFSET = "__beanline_offset"
_SPREAD = "__beanline_spread"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    Cuts the lineage so that later stages do not recompute (or re-sample) it,
    and survives the loss of any executor.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def with_gapless_id(
    df: DataFrame,
    order_by: Sequence[Column | str],
    id_col: str,
    derived: Mapping[str, Column] | None = None,
    unique: bool = False,
) -> DataFrame:
    """Add ``id_col``: 1..n without gaps following ``order_by`` (sort-order columns allowed).

    Ties in ``order_by`` are numbered in an unspecified order, so include a
    unique column when the ids must be repeatable. The result is the same for
    any input order or partitioning.

    ``derived`` columns are computed after the range shuffle and stored with
    the numbered rows: range partitioning samples its input in a separate
    pass, so costly expressions placed before it would run twice.

    ``unique`` says that no two rows have the same ``order_by``, which saves a sort column.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if unique:
        ranged = df.repartitionByRange(*order)
    else:
        # Rows with equal sort keys are told apart by their place in the input, so they spread too.
        placed = df.withColumn(_SPREAD, F.monotonically_increasing_id())
        ranged = placed.repartitionByRange(*order, _SPREAD).drop(_SPREAD)
    if derived:
        ranged = ranged.withColumns(dict(derived))
    tagged = ranged.sortWithinPartitions(*order).withColumn(_TAG, F.monotonically_increasing_id())
    tagged = materialize(tagged, "numbered")
    part = F.shiftrightunsigned(F.col(_TAG), _PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias(_PART)).agg(F.count(F.lit(1)).alias(_COUNT))
    # One row per range partition: bounded by the partition count, not the data.
    preceding = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum(_COUNT).over(preceding), F.lit(0)).alias(_OFFSET))
    numbered = tagged.join(F.broadcast(offsets), part == F.col(_PART))
    ident = (F.col(_OFFSET) + F.col(_TAG).bitwiseAND(F.lit(_LOCAL_MASK)) + F.lit(1)).cast("bigint")
    return numbered.select(ident.alias(id_col), *[F.col(c) for c in df.columns], *(derived or {}))
