"""Approximate nearest neighbours through low-dimensional stable projections.

A Gaussian projection onto ``DIMENSIONS`` axes keeps distances in distribution: the squared
projected distance of two vectors is their squared distance times a chi-square variable. The
projected vectors are indexed by a kd-tree whose splits come from a bounded sample; every vector is
indexed. A query looks at projected neighbours in the order of their projected distance and
verifies each on the full vectors. It stops when the chi-square test says that a vector nearer than
the k-th found would have shown up by now, with probability ``CONFIDENCE``.

The first visit, to the query's own leaf, gives a k-th distance. With it the test tells which other
leaves can still hold neighbours, so only those are visited. Vectors are compared by direction:
for unit vectors the nearest is the one with the largest cosine.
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

DIMENSIONS = 8
CONFIDENCE = 0.99
SAMPLE = 8_192
LEAF_VECTORS = 4_096
MOST_LEAVES = 1_024
NEIGHBOURS = 5
# Projected neighbours verified between two tests.
_STEP = 256


def chi_square_quantile(p: float, dimensions: int) -> float:
    """The value below which a chi-square variable with an even number of dimensions lies with chance p."""
    half = dimensions // 2
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(half))
    low, high = 0.0, 100.0 * dimensions
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < p else (low, middle)
    return high


def projection(width: int, dimensions: int = DIMENSIONS) -> np.ndarray:
    return np.random.default_rng(20_240_501).standard_normal((width, dimensions))


def kd_leaves(points: np.ndarray, leaves: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of ``leaves`` boxes that tile the space, split at sample medians."""
    width = points.shape[1]
    boxes = [(np.full(width, -np.inf), np.full(width, np.inf), points)]
    while len(boxes) < leaves:
        split = []
        for low, high, inside in boxes:
            spread = np.ptp(inside, axis=0) if len(inside) else np.zeros(width)
            axis = int(np.argmax(spread))
            if spread[axis] == 0:
                split.append((low, high, inside))
                continue
            cut = float(np.median(inside[:, axis]))
            if cut == inside[:, axis].min():
                cut = float(inside[:, axis][inside[:, axis] > cut].min())
            left, right = high.copy(), low.copy()
            left[axis] = right[axis] = cut
            below = inside[:, axis] < cut
            split += [(low, left, inside[below]), (right, high, inside[~below])]
        if len(split) == len(boxes):
            break
        boxes = split
    return np.array([b[0] for b in boxes]), np.array([b[1] for b in boxes])


def _box_distances(points: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each box."""
    out = np.zeros((len(points), len(lows)))
    for axis in range(points.shape[1]):
        p = points[:, axis, None]
        out += np.maximum(np.maximum(lows[None, :, axis] - p, p - highs[None, :, axis]), 0) ** 2
    return out


def _verify(k: int, quantile: float):
    """Search one block: projected order, exact cosines, chi-square stop."""

    def verify(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(queries) and len(members):
            vectors, places, ids = unpack(members["x"]), unpack(members["p"]), members["id"].to_numpy()
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            for query, x, p, bound in zip(queries["id"], unpack(queries["x"]), unpack(queries["p"]), queries["bound"]):
                away = ((places - p) ** 2).sum(axis=1)
                order = np.flatnonzero(away <= quantile * bound)
                order = order[np.argsort(away[order])]
                norm = np.sqrt((x * x).sum())
                seen, scores = np.empty(0, np.int64), np.empty(0)
                for at in range(0, len(order), _STEP):
                    if away[order[at]] > quantile * bound:
                        break
                    batch = order[at : at + _STEP]
                    batch = batch[ids[batch] != query]
                    cosine = (vectors[batch] * x).sum(axis=1) / (lengths[batch] * norm)
                    seen, scores = np.concatenate([seen, batch]), np.concatenate([scores, cosine])
                    keep = top_rows(scores, ids[seen], k)
                    seen, scores = seen[keep], scores[keep]
                    if len(seen) == k:
                        # Squared distance of unit vectors; a little more, so that ties are looked at.
                        bound = min(bound, 2 - 2 * scores[-1] + 1e-9)
                rows += [(query, int(ids[i]), float(s)) for i, s in zip(seen, scores)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    return verify


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, confidence: float = CONFIDENCE
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (cosine) of each query's ``k`` nearest vectors.

    Both tables have ``id`` and ``x`` (array of doubles) as from ``usable_vectors``, and one width.
    A query's own id is no candidate. Zero vectors take no part. Repeated ids are separate
    candidates. With fewer than ``k`` candidates, all are returned; an empty table gives an empty
    result.
    """
    longer = F.exists("x", lambda v: v != 0)
    vectors, queries = vectors.where(longer), queries.where(longer)
    sample = bounded_sample(vectors, SAMPLE)
    if not len(sample):
        queries = queries.limit(0)
    axes = projection(sample.shape[1])
    unit = lambda m: m / np.sqrt((m * m).sum(axis=1, keepdims=True))
    leaves = min(MOST_LEAVES, max(1, math.ceil(vectors.count() / LEAF_VECTORS)))
    lows, highs = kd_leaves(unit(sample) @ axes if len(sample) else np.empty((0, DIMENSIONS)), leaves)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = np.stack(frame["x"].to_list())
                p = unit(x) @ axes
                # Boxes are closed below and open above, so each point lies in one.
                node = np.zeros(len(p), np.int64)
                for at in range(0, len(p), 1024):
                    some = p[at : at + 1024, None, :]
                    node[at : at + 1024] = ((some >= lows) & (some < highs)).all(axis=2).argmax(axis=1)
                yield pd.DataFrame({"id": frame["id"], "node": node, "x": pack(x), "p": pack(p)})

    placed = "id bigint, node bigint, x binary, p binary"
    members = materialize(vectors.mapInPandas(place, placed), "kd-leaves")
    asked = materialize(queries.mapInPandas(place, placed), "kd-queries")
    quantile = chi_square_quantile(confidence, DIMENSIONS)
    found = "query_id bigint, vec_id bigint, score double"
    # Squared distances of unit vectors are 4 at most.
    home = asked.withColumn("bound", F.lit(4.0))
    first = materialize(best(visit(members, home, _verify(k, quantile), found), k), "home-neighbours")

    kth = first.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least"))
    bounded = asked.join(kth, asked["id"] == kth["query_id"], "left")
    bounded = bounded.select(
        "id", "node", "x", "p", F.when(F.col("n") >= k, 2 - 2 * F.col("least") + 1e-9).otherwise(4.0).alias("bound")
    )

    def others(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                reach = _box_distances(unpack(frame["p"]), lows, highs) <= quantile * frame["bound"].to_numpy()[:, None]
                reach[np.arange(len(frame)), frame["node"]] = False
                row, node = np.nonzero(reach)
                yield frame.iloc[row].assign(node=node)

    further = bounded.mapInPandas(others, placed + ", bound double")
    rest = visit(members, materialize(further, "kd-visits"), _verify(k, quantile), found)
    return best(first.drop("rank").unionByName(rest), k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest cosine for every fiftieth one."""
    vectors = usable_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), "vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.where("id % 50 = 0"))
    return found.select("query_id", "rank", "vec_id", "score")
