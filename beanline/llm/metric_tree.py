"""Exact search for the largest inner products with an M-tree.

Inner products become distances by one more coordinate: with M the largest squared length, x is
extended by sqrt(M - |x|^2) and a query by 0, and then |q - x|^2 = |q|^2 + M - 2 q x. The tree's
root entry holds routing vectors from a bounded sample. Every vector is stored under its nearest
one together with its distance to it, and each routing vector keeps the covering radius of its
node; a node is paged into blocks of bounded size.

A query first visits the node that promises the smallest distance. The k-th distance found there
rules out every node whose covering ball lies further away, and inside the visited nodes every
vector whose stored distance already proves it too far, without computing its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm.vector_blocks import best, bounded_sample, pack, top_rows, unpack, usable_vectors, visit
from beanline.operators.numbering import materialize
from beanline.sources.tables import table_path

NODE_VECTORS = 2_048
MOST_NODES = 1_024
RESULTS = 5
SCALE = 256
# Share by which computed distances may be off; bounds are widened by it, results are exact.
_SLACK = 1e-6


def _routing(sample: np.ndarray, nodes: int) -> np.ndarray:
    """Sample vectors spread over the data: each next one is the furthest from those chosen."""
    chosen = [0]
    away = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < nodes and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def _search(k: int):
    """Search one page: bounds from stored distances first, integer products for what is left."""

    def search(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(members):
            vectors, ids = unpack(members["x"]), members["id"].to_numpy()
            stored = members["parent"].to_numpy()
            for query, x, parent, bound in zip(queries["id"], unpack(queries["x"]), queries["parent"], queries["bound"]):
                near = np.flatnonzero((np.abs(stored - parent) <= bound) & (ids != query))
                # Sums of whole numbers below 2^53 are exact in any order.
                scores = vectors[near] @ x
                rows += [(query, int(ids[near[i]]), int(scores[i])) for i in top_rows(scores, ids[near], k)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` largest inner products.

    Both tables have ``id`` and ``x``, arrays of whole numbers of one width. The result is exact;
    ties go to the smaller id. A query's own id is no candidate. Repeated ids are separate
    candidates. With fewer than ``k`` candidates, all are returned; an empty table gives an empty
    result.
    """
    square = F.aggregate("x", F.lit(0.0), lambda s, v: s + v * v)
    most, rows = vectors.agg(F.coalesce(F.max(square), F.lit(0.0)), F.count(F.lit(1))).first()
    sample = bounded_sample(vectors, 4 * MOST_NODES)
    if not len(sample):
        queries = queries.limit(0)
    extend = lambda m: np.column_stack([m, np.sqrt(np.maximum(most - (m * m).sum(axis=1), 0))])
    routing = _routing(extend(sample), min(MOST_NODES, max(1, math.ceil(rows / NODE_VECTORS)))) if len(sample) else np.zeros((1, 2))

    def distances(x: np.ndarray) -> np.ndarray:
        squares = (x * x).sum(axis=1)[:, None] + (routing * routing).sum(axis=1)[None] - 2 * x @ routing.T
        return np.sqrt(np.maximum(squares, 0))

    slack = _SLACK * (math.sqrt(most) + 1)

    def store(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"].to_list())
                away = distances(extend(x))
                node = away.argmin(axis=1)
                parent = away[np.arange(len(x)), node]
                yield pd.DataFrame({"id": frame["id"], "node": node, "x": pack(x), "parent": parent})

    members = materialize(vectors.mapInPandas(store, "id bigint, node bigint, x binary, parent double"), "metric-nodes")
    balls = members.groupBy("node").agg(F.max("parent").alias("radius"), F.count(F.lit(1)).alias("n")).toPandas()
    radii = np.full(len(routing), -np.inf)
    radii[balls["node"]] = balls["radius"]
    counts = np.zeros(len(routing))
    counts[balls["node"]] = balls["n"]

    def visits(first: bool):
        def choose(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                if len(frame):
                    x = np.stack(frame["x"].to_list())
                    away = distances(np.column_stack([x, np.zeros(len(x))]))
                    least = away - radii[None]
                    # The node to begin with has enough vectors for k results, if any has.
                    begin = np.where(counts[None] > min(k, counts.max() - 1), away, np.inf).argmin(axis=1)
                    if first:
                        row, node = np.arange(len(x)), begin
                    else:
                        reach = least <= frame["bound"].to_numpy()[:, None] + slack
                        reach[np.arange(len(x)), begin] = False
                        row, node = np.nonzero(reach)
                    yield pd.DataFrame({
                        "id": frame["id"].to_numpy()[row], "node": node, "x": pack(x[row]),
                        "parent": away[row, node], "bound": frame["bound"].to_numpy()[row] + slack,
                    })

        return choose

    visit_schema = "id bigint, node bigint, x binary, parent double, bound double"
    found = "query_id bigint, vec_id bigint, score bigint"
    unbounded = queries.select("id", "x", F.lit(float("inf")).alias("bound"))
    begun = materialize(unbounded.mapInPandas(visits(True), visit_schema), "first-visits")
    nearest = materialize(best(visit(members, begun, _search(k), found), k), "first-products")

    kth = nearest.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    bounded = queries.join(kth, queries["id"] == kth["query_id"], "left")
    distance = F.sqrt(F.greatest(square + F.lit(most) - 2 * F.col("least"), F.lit(0.0)))
    bounded = bounded.select("id", "x", F.when(F.col("n") >= k, distance).otherwise(float("inf")).alias("bound"))
    further = materialize(bounded.mapInPandas(visits(False), visit_schema), "further-visits")
    rest = visit(members, further, _search(k), found)
    return best(nearest.drop("rank").unionByName(rest), k)


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest integer inner product for every fiftieth one."""
    vectors = usable_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id", "embedding")
    whole = vectors.select("id", F.transform("x", lambda v: F.floor(v * SCALE).cast("double")).alias("x"))
    found = largest_products(whole, whole.where("id % 50 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")
