"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Of every hash function over the set, both the smallest
and the largest value are kept, so half as many hash evaluations give a signature of the same
length. Runs of signature values are bands; documents that agree on a band become candidates.

Texts with one and the same set are first reduced to one representative. Candidates are then
gathered into clusters, and within a cluster links are confirmed on the full sets. Jaccard distance
is a metric, so one comparison of a pivot with all others settles most pairs of a dense cluster; no
table of pairs is ever made. A cluster too large for one task is dealt out in blocks, and every two
blocks meet once.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm.components import connected_components
from beanline.llm.word_hashes import mix, shingle_sets
from beanline.operators.numbering import materialize
from beanline.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY = Fraction(4, 5)
# Values per signature: two for each hash function.
SIGNATURE = 256
# Chance of missing a pair of exactly the least similarity.
MISS = 1e-4
# Shingles in one block of a cluster; two blocks are held in memory by a task.
BLOCK_SHINGLES = 1_000_000


def band_rows(similarity: float, signature: int = SIGNATURE, miss: float = MISS) -> int:
    """Most values per band with which a pair at the threshold is missed with at most that chance."""
    fitting = [r for r in range(1, signature + 1) if (1 - similarity**r) ** (signature // r) <= miss]
    return max(fitting, default=1)


def min_max_bands(hashes: np.ndarray, counts: np.ndarray, rows: int, signature: int = SIGNATURE) -> np.ndarray:
    """Band keys of each non-empty set (a row per set)."""
    first = np.cumsum(counts) - counts
    full = counts > 0
    half = signature // 2
    seeds = mix(np.arange(1, half + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    values = np.empty((int(full.sum()), 2 * half), np.uint64)
    for i, seed in enumerate(seeds):
        x = hashes * seed
        x ^= x >> np.uint64(32)
        x *= seed
        values[:, i] = np.minimum.reduceat(x, first[full])
        values[:, half + i] = np.maximum.reduceat(x, first[full])
    bands = signature // rows
    keys = np.zeros((len(values), bands), np.uint64)
    for r in range(rows):
        keys = mix(keys + values[:, r : bands * rows : rows] + np.uint64(r + 1))
    return keys


def _signatures(width: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                hashes, counts = shingle_sets(batch.column("text"), width)
                full = np.flatnonzero(counts)
                first = np.cumsum(counts) - counts
                ids = np.zeros(len(counts), np.int64)
                bands = [None] * len(counts)
                if len(full):
                    # Two sums over mixed hashes name a set; equal names mean equal sets.
                    ids[full] = np.add.reduceat(mix(hashes + np.uint64(7)), first[full]).view(np.int64)
                    for i, keys in zip(full, min_max_bands(hashes, counts, rows).view(np.int64)):
                        bands[i] = keys
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids), pa.array(bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_id", "bands"],
                )

    return sign


def _linked_in_cluster(sets: np.ndarray, counts: np.ndarray, similarity: Fraction) -> np.ndarray:
    """For each set, the index of a set in the same component of links (its root).

    A pivot is compared with every set. Sets linked to it need no comparison of their own: anything
    they are linked to lies within twice the allowed distance of the pivot, and what lies there
    without joining the pivot's component gets its own turn as a pivot.
    """
    n = len(counts)
    vocabulary, words = np.unique(sets, return_inverse=True)
    first = np.cumsum(counts) - counts
    common = np.add.reduceat(np.bincount(words)[words], first) / counts
    top, bottom = similarity.numerator, similarity.denominator
    parent = np.arange(n)
    covered = np.zeros(n, bool)
    done = np.zeros(n, bool)
    due: dict[int, list[int]] = {}
    waiting = list(np.argsort(common, kind="stable"))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    while waiting or due:
        if waiting:
            pivot = int(waiting.pop())
            if done[pivot] or covered[pivot]:
                continue
        else:
            pivot, wanted = due.popitem()
            if done[pivot] or all(root(pivot) == root(w) for w in wanted):
                continue
        done[pivot] = True
        marked = np.zeros(len(vocabulary), np.int64)
        marked[words[first[pivot] : first[pivot] + counts[pivot]]] = 1
        shared = np.add.reduceat(marked[words], first)
        union = counts + counts[pivot] - shared
        near = shared * bottom >= union * top
        for i in np.flatnonzero(near):
            parent[root(int(i))] = root(pivot)
        covered |= near
        # Distance 1 - s allowed, so twice that is s' = 2s - 1 or more in similarity.
        for i in np.flatnonzero(~near & ~done & (shared * bottom >= union * (2 * top - bottom))):
            due.setdefault(int(i), []).append(pivot)
    return np.array([root(i) for i in range(n)])


def _confirm(width: int, similarity: Fraction):
    def links(ids: list[int], texts: list[pa.Array]) -> pa.RecordBatch:
        sets, counts = shingle_sets(pa.concat_arrays(texts), width)
        roots = _linked_in_cluster(sets, counts, similarity)
        nodes = np.array(ids, np.int64)
        linked = roots != np.arange(len(roots))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[roots[linked]])], ["a", "b"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, texts = None, [], []
        for batch in batches:
            keys = batch.column("task").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
            for low, high in zip(cuts[:-1], cuts[1:]):
                if high == low:
                    continue
                if keys[low] != task and ids:
                    yield links(ids, texts)
                    ids, texts = [], []
                task = keys[low]
                ids += batch.column("doc_id")[low:high].to_pylist()
                texts.append(batch.column("text")[low:high])
        if ids:
            yield links(ids, texts)

    return confirm


def near_duplicate_components(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: Fraction = SIMILARITY
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest id reachable over links) per row.

    ``docs`` has ``doc_id`` (unique, not null) and ``text``. Two documents are linked when the
    Jaccard similarity of their shingle sets is at least ``similarity``. Texts that are null or
    have no words are linked with nothing. Rows that repeat an id share its component. An empty
    table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    rows = band_rows(float(similarity))
    signed = docs.mapInArrow(
        _signatures(shingle_words, rows), "doc_id bigint, n_shingles bigint, set_id bigint, bands array<bigint>"
    )
    signed = materialize(signed, "signatures")
    same_set = signed.where("n_shingles > 0").groupBy("set_id", "n_shingles")
    classes = materialize(same_set.agg(F.min("doc_id").alias("first_id")), "classes")
    firsts = signed.select(F.col("doc_id").alias("first_id"), "n_shingles", "set_id", "bands")
    firsts = firsts.join(classes.hint("shuffle_hash"), ["first_id", "n_shingles", "set_id"], "left_semi")
    keys = firsts.select("first_id", F.posexplode("bands").alias("band", "key"))
    # The smallest id of a band's key stands for the others; keys with one document drop out.
    buckets = keys.groupBy("band", "key").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high"))
    buckets = buckets.where("low < high").select("band", "key", "low")
    candidates = keys.join(buckets, ["band", "key"]).select(F.col("first_id").alias("a"), F.col("low").alias("b")).distinct()
    clusters = connected_components(candidates)

    confirmed = _confirmed_links(docs, signed, clusters, shingle_words, similarity)
    merged = connected_components(confirmed)
    named = classes.join(merged, classes["first_id"] == merged["node"], "left").select(
        "set_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )
    joined = signed.drop("bands").join(named, ["set_id", "n_shingles"], "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _confirmed_links(
    docs: DataFrame, signed: DataFrame, clusters: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Links that hold on the full sets, enough of them to connect each component."""
    sized = clusters.join(signed.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    totals = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = sized.join(totals, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # Blocks i <= j meet in one task; with a single block that is the cluster itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = dealt.select("node", "component", "block", "blocks", other).where("blocks = 1 or block <> other")
    task = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    dealt = dealt.select(F.col("node").alias("doc_id"), task.alias("task"))
    members = docs.join(dealt.hint("shuffle_hash"), "doc_id")
    grouped = members.select("task", "doc_id", "text").repartition("task").sortWithinPartitions("task")
    links = grouped.mapInArrow(_confirm(shingle_words, similarity), "a bigint, b bigint")
    return materialize(links, "confirmed-links")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without those that repeat another one; the smallest id of each group stays.

    Null and wordless texts stay. All columns are kept.
    """
    found = near_duplicate_components(docs)
    repeats = found.where("doc_id <> component_id").select("doc_id").hint("shuffle_hash")
    return docs.join(repeats, "doc_id", "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = near_duplicate_components(docs, shingle_words=3, similarity=Fraction(85, 100))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
