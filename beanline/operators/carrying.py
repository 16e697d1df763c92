"""The last known value of each group in an order, without gathering a group in one task.

A window over a group would put a group that holds a third of all rows into one task. Here the rows
are range partitioned on group and order, so a large group spreads over many partitions. Within a
partition an ordinary window carries values along. What flows from one partition into the next is
found on a summary with at most two rows per partition: only the group at its start can have begun earlier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beanline.operators.numbering import materialize

_TAG, _PART, _VALUE, _HERE = "__beanline_tag", "__beanline_part", "__beanline_value", "__beanline_here"


def with_last_known(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` of the same ``keys`` up to and including each row.

    NULL keys match NULL. ``order_by`` must tell the rows of a group apart for the result to be repeatable.
    """
    order = [*[F.col(k).asc_nulls_last() for k in keys], *order_by]
    ranged = df.withColumn(_VALUE, value).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(ranged.withColumn(_TAG, F.monotonically_increasing_id()), "carried")
    # monotonically_increasing_id() keeps the partition index above bit 33.
    rows = rows.withColumn(_PART, F.shiftrightunsigned(_TAG, 33))
    within = Window.partitionBy(_PART, *keys).orderBy(_TAG).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn(_HERE, F.last(_VALUE, ignorenulls=True).over(within))

    groups = rows.groupBy(_PART, *keys).agg(
        F.min(_TAG).alias("first"), F.max(_TAG).alias("last"), F.max_by(_VALUE, F.when(F.col(_VALUE).isNotNull(), F.col(_TAG))).alias(_VALUE)
    )
    parts = rows.groupBy(F.col(_PART).alias("p")).agg(F.min(_TAG).alias("begin"), F.max(_TAG).alias("end"))
    edges = groups.join(F.broadcast(parts), F.col(_PART) == F.col("p")).where("first = begin or last = end")
    earlier = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.withColumn("carried", F.last(_VALUE, ignorenulls=True).over(earlier)).where("first = begin and carried is not null")
    # One row per partition at most.
    carried = F.broadcast(carried.select(F.col(_PART).alias("p"), *[F.col(k).alias(f"c_{k}") for k in keys], "carried"))
    same = [F.col(_PART) == F.col("p"), *[F.col(k).eqNullSafe(F.col(f"c_{k}")) for k in keys]]
    return near.join(carried, same, "left").select(*df.columns, F.coalesce(_HERE, "carried").alias(name))
