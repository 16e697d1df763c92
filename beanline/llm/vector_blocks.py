"""Meeting vectors and the queries that visit them, node by node, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task holds of a node and of the queries that visit it.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``x`` (array of doubles) of the vectors without null or non-finite components."""
    x = F.col(vector_col).cast("array<double>")
    whole = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return table.select(F.col(id_col).cast("bigint").alias("id"), x.alias("x")).where("size(x) > 0").where(whole)


def bounded_sample(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` vectors, chosen by a hash of their ids, as a matrix on the driver."""
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(rows).select("x").toPandas()["x"]
    return np.array([np.asarray(x) for x in chosen]) if len(chosen) else np.empty((0, 1))


def unpack(column: pd.Series) -> np.ndarray:
    """Matrix from a column of packed doubles."""
    rows = column.tolist()
    return np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), -1) if rows else np.empty((0, 0))


def pack(matrix: np.ndarray) -> list[bytes]:
    return [row.tobytes() for row in np.ascontiguousarray(matrix, "<f8")]


def visit(
    members: DataFrame, visits: DataFrame, worker: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Run ``worker(queries, members)`` for every node on all members and all visiting queries.

    Both tables have ``node`` and ``id``. A node with more rows than a block holds is dealt out by
    a hash of the ids, and each block of members meets each block of queries exactly once, so hot
    nodes need more tasks and no more memory.
    """
    held = members.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("m"))
    asked = visits.groupBy("node").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("q"))
    # One row per node; the index has a fixed number of nodes.
    blocks = F.broadcast(held.join(asked, "node"))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    m = members.join(blocks, "node").withColumn("mb", deal("m")).withColumn("qb", each("q")).drop("m", "q")
    q = visits.join(blocks, "node").withColumn("qb", deal("q")).withColumn("mb", each("m")).drop("m", "q")
    keys = ["node", "mb", "qb"]
    return q.groupBy(*keys).cogroup(m.groupBy(*keys)).applyInPandas(worker, schema)


def best(found: DataFrame, k: int, score: Column | str = "score") -> DataFrame:
    """The ``k`` best rows of each query with their ``rank``; ties go to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.desc(score), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]
