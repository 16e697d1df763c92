"""Alignment of two tokenizers over the same texts.

Both cut a text into tokens that cover the same bytes. Tokens whose bytes overlap are linked, and a
place where tokens of both end is a cut; the tokens between two cuts are a group.

All documents of a batch are merged in step: one vector holds the current token of the first
tokenizer for every document, another that of the second. Each step links the current tokens, then
moves on the one that ends first, or both at a cut, and drops the documents that are done. A long
document enters at several places at once, where tokens of both are seen to end.

Over all documents, the number of documents that link two ids tells which id of the second tokenizer
fits an id of the first best. There are no more such pairs than the sizes of the vocabularies multiply
to, whatever the number of documents; they are handed to the tasks in blocks of bounded size.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.llm.word_hashes import in_slices
from beanline.operators.numbering import materialize
from beanline.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
# Bytes of text that are aligned together.
SLICE_BYTES = 2_000_000
# Tokens between the places at which a long document may enter.
ENTRY_TOKENS = 256
# Pairs of ids that one task holds at a time.
BLOCK_PAIRS = 4_000_000
# How byte-level vocabularies split a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NUMBER = np.dtype("<u4")


def _letter_bytes() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(spare)}


class _ByteTokens:
    """Ids of a byte-level vocabulary file. Its ids must rank its merges, as is usual."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters = _letter_bytes()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
        merges = [m if isinstance(m, str) else " ".join(m) for m in model["merges"]]
        ids = [model["vocab"][m.replace(" ", "")] for m in merges]
        if ids != sorted(ids):
            raise ValueError(f"{path}: ids do not rank the merges")
        self._encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size = max(ranks.values()) + 1
        self.bytes = [b""] * self.size
        for token, i in ranks.items():
            self.bytes[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class _PieceTokens:
    """Ids of a SentencePiece model, which puts a space before a text itself."""

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = self._model.get_piece_size()
        pieces = [self._model.id_to_piece(i) for i in range(self.size)]
        self.bytes = [
            bytes([int(p[3:5], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


class _Side:
    """Tokens of all texts of a batch by one tokenizer."""

    def __init__(self, ids: list[list[int]], table: pa.Array, texts: pa.Array):
        self.counts = np.array([len(i) for i in ids], np.int64)
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, int(self.counts.sum()))
        self._keep_equal(table, texts)

    def _keep_equal(self, table: pa.Array, texts: pa.Array) -> None:
        """Sets ``equal``: whether the tokens of each text join to its bytes; and the end of each token."""
        joined = table.take(pa.array(self.ids))
        self.ends = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)[1:]
        stops = np.concatenate([[0], self.ends])[np.concatenate([[0], np.cumsum(self.counts)])].tolist()
        data = joined.buffers()[2]
        data = data.to_pybytes() if data else b""
        wanted = texts.to_pylist()
        self.equal = np.array([data[a:b] == w for a, b, w in zip(stops[:-1], stops[1:], wanted)], bool)

    def keep(self, texts: np.ndarray) -> None:
        """Leave the tokens of the other texts out; ends are counted over the texts that stay."""
        lengths = np.diff(self.ends, prepend=0)
        kept = np.repeat(texts, self.counts)
        self.ids, self.ends = self.ids[kept], np.cumsum(lengths[kept])
        self.counts = np.where(texts, self.counts, 0)


@lru_cache(maxsize=2)
def _tokenizers(first: str, second: str):
    a, b = _ByteTokens(first), _PieceTokens(second)
    written = pa.array([f"{i}{mark}" for i in range(max(a.size, b.size)) for mark in ",|;"], pa.large_string())
    return a, b, pa.array(a.bytes, pa.large_binary()), pa.array(b.bytes, pa.large_binary()), written


def merge_in_step(a_ends: np.ndarray, b_ends: np.ndarray, a_begins: np.ndarray, b_begins: np.ndarray):
    """Links (token of a, token of b) and cuts (last token of a, last token of b before it).

    The ends are byte offsets in all texts together. Texts begin at ``a_begins`` and ``b_begins``; none is empty.
    """
    probes = np.arange(ENTRY_TOKENS - 1, len(a_ends) - 1, ENTRY_TOKENS)
    near = np.searchsorted(b_ends, a_ends[probes])
    both = b_ends[near] == a_ends[probes]
    a = np.unique(np.concatenate([a_begins, probes[both] + 1]))
    b = np.unique(np.concatenate([b_begins, near[both] + 1]))
    stop = np.append(a[1:], len(a_ends))
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        cut = a_end == b_end
        cuts.append((a[cut], b[cut]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    if not links:
        return (np.empty(0, np.int64),) * 2, (np.empty(0, np.int64),) * 2
    return tuple(map(np.concatenate, zip(*links))), tuple(map(np.concatenate, zip(*cuts)))


def _written_groups(a: _Side, b: _Side, cuts: tuple[np.ndarray, np.ndarray], written: pa.Array) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``."""
    a_last, b_last = (np.zeros(len(side.ids), np.int64) for side in (a, b))
    a_last[cuts[0]], b_last[cuts[1]] = 1, 1
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    order = np.empty(len(a.ids) + len(b.ids), np.int64)
    # A group's tokens of a come after all earlier groups, its tokens of b after its tokens of a.
    order[np.arange(len(a.ids)) + np.append(0, np.flatnonzero(b_last) + 1)[a_group]] = 3 * a.ids + a_last
    order[np.arange(len(b.ids)) + (np.flatnonzero(a_last) + 1)[b_group]] = 3 * b.ids + 2 * b_last
    joined = written.take(pa.array(order))
    ends = np.frombuffer(joined.buffers()[1], np.int64, len(order) + 1)
    stops = ends[np.concatenate([[0], np.cumsum(a.counts + b.counts)])].tolist()
    data = joined.buffers()[2]
    data = data.to_pybytes().decode() if data else ""
    return [data[i : max(i, j - 1)] for i, j in zip(stops[:-1], stops[1:])]


def _align(first: str, second: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_a, tokens_b, bytes_a, bytes_b, written = _tokenizers(first, second)
        for batch in in_slices(batches, "text", SLICE_BYTES):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            wanted = pa.array([b" " + t.encode() if t else b"" for t in texts], pa.binary())
            full = np.array([t != "" for t in texts], bool)
            a = _Side([i if t else [] for i, t in zip(tokens_a.encode(texts), texts)], bytes_a, wanted)
            b = _Side([i if t else [] for i, t in zip(tokens_b.encode(texts), texts)], bytes_b, wanted)
            kept = full & a.equal & b.equal
            a.keep(kept)
            b.keep(kept)
            begins = [(np.cumsum(s.counts) - s.counts)[kept] for s in (a, b)]
            (link_a, link_b), cuts = merge_in_step(a.ends, b.ends, *begins)
            owner = np.repeat(np.arange(len(texts)), a.counts)
            count = lambda places: pa.array(np.bincount(owner[places], minlength=len(texts)))
            # The pairs of each text with their number: text and pair in one number, sorted.
            span = tokens_a.size * tokens_b.size
            pairs = np.sort(owner[link_a] * span + a.ids[link_a] * tokens_b.size + b.ids[link_b])
            firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
            times = np.diff(np.append(firsts, len(pairs))).astype(_NUMBER)
            bounds = np.searchsorted(pairs[firsts], np.arange(len(texts) + 1) * span).tolist()
            packed = (pairs[firsts] % span).astype(_NUMBER)
            cut = lambda values: pa.array([values[i:j].tobytes() for i, j in zip(bounds[:-1], bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "n_a": pa.array(a.counts),
                "n_b": pa.array(b.counts),
                "n_groups": count(cuts[0]),
                "n_links": count(link_a),
                "groups": pa.array(_written_groups(a, b, cuts, written), pa.string()),
                "pairs": cut(packed),
                "times": cut(times),
            })

    return align


def align_documents(docs: DataFrame, first: str, second: str) -> DataFrame:
    """The aligned tokens of every row of ``docs``.

    ``first`` is the path of a byte-level vocabulary (JSON), ``second`` of a SentencePiece model; every
    executor can read both. The texts are encoded with a space before them and without special tokens.

    Columns: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, the ids of each group in
    order as ``a1,a2|b1;a3|b2,b3``; ``pairs``, the distinct linked ids as ascending 32-bit numbers
    (id of a times the size of b's vocabulary, plus id of b), and ``times``, how often each is linked.
    Null and empty texts, and those whose tokens do not join to the text's own bytes, have no tokens.
    Repeated rows are all returned, and an empty table gives an empty result.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs binary, times binary"
    return docs.select("doc_id", "text").mapInArrow(_align(first, second), schema)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per pair, summed up before they leave the task whenever many have gathered."""
    pairs, counts, waiting, held = np.empty(0, _NUMBER), np.empty(0, np.int64), [], 0

    def gather() -> tuple[np.ndarray, np.ndarray]:
        every = np.concatenate([pairs, *waiting])
        order = np.argsort(every, kind="stable")
        firsts = np.flatnonzero(np.diff(every[order].astype(np.int64), prepend=-1))
        weights = np.concatenate([counts, np.ones(len(every) - len(pairs), np.int64)])[order]
        return every[order][firsts], np.add.reduceat(weights, firsts) if len(firsts) else weights

    def out() -> Iterator[pa.RecordBatch]:
        for at in range(0, len(pairs), 100_000):
            part = slice(at, at + 100_000)
            yield pa.RecordBatch.from_pydict({"pair": pa.array(pairs[part].astype(np.int64)), "n_docs": pa.array(counts[part])})

    for batch in batches:
        for packed in batch.column("pairs").to_pylist():
            waiting.append(np.frombuffer(packed, _NUMBER))
            held += len(waiting[-1])
            if held > BLOCK_PAIRS:
                pairs, counts = gather()
                waiting, held = [], 0
                if len(pairs) > BLOCK_PAIRS:
                    yield from out()
                    pairs, counts = pairs[:0], counts[:0]
    pairs, counts = gather()
    yield from out()


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n_docs`` (documents that link its two ids) over all aligned documents."""
    return aligned.select("pairs").mapInArrow(_count_pairs, "pair bigint, n_docs bigint").groupBy("pair").agg(F.sum("n_docs").alias("n_docs"))


def _look_up(pairs: np.ndarray, n_docs: np.ndarray, best: np.ndarray):
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "pairs"):
            packed = batch.column("pairs").to_pylist()
            owner = np.repeat(np.arange(len(packed)), [len(p) // _NUMBER.itemsize for p in packed])
            wanted = np.frombuffer(b"".join(packed), _NUMBER)
            times = np.frombuffer(b"".join(batch.column("times").to_pylist()), _NUMBER).astype(np.int64)
            at = np.minimum(np.searchsorted(pairs, wanted), max(len(pairs) - 1, 0))
            times = times * (pairs[at] == wanted) if len(pairs) else times * 0
            sums = []
            for value in (best, n_docs):
                # Whole numbers are summed as such: floats would round large sums.
                total = np.zeros(len(packed), np.int64)
                np.add.at(total, owner, times * value[at] if len(pairs) else times)
                sums.append(pa.array(total))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums], ["row", "n_best", "count_sum"])

    return look_up


def score_links(aligned: DataFrame, second_size: int, block_pairs: int = BLOCK_PAIRS) -> DataFrame:
    """``n_best`` and ``count_sum`` for each ``row`` of ``aligned``.

    The count of a link is the number of documents that link the same two ids. ``count_sum`` adds up the
    counts of a document's links; ``n_best`` is how many of them have the highest count of their id of the
    first tokenizer, ties included. ``second_size`` is the size of the second vocabulary.
    """
    highest = F.max("n_docs").over(Window.partitionBy(F.floor(F.col("pair") / second_size)))
    counts = materialize(link_counts(aligned).withColumn("best", F.col("n_docs") == highest), "link-counts")
    blocks = max(1, math.ceil(counts.count() / block_pairs))
    found = []
    for i in range(blocks):
        part = counts.where(F.col("pair") % blocks == i).toPandas().sort_values("pair")
        block = part["pair"].to_numpy(_NUMBER), part["n_docs"].to_numpy(np.int64), part["best"].to_numpy(np.int64)
        found.append(aligned.select("row", "pairs", "times").mapInArrow(_look_up(*block), "row bigint, n_best bigint, count_sum bigint"))
    sums = reduce(DataFrame.unionByName, found).groupBy("row")
    return sums.agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the size and digest of its alignment and how usual its links are."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER))
    aligned = align_documents(spark.read.parquet(table_path(data_dir, "documents")), first, second)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned.withColumn("groups_sha256", digest).drop("groups").withColumn("row", F.monotonically_increasing_id())
    aligned = materialize(aligned, "aligned")
    scores = score_links(aligned, _PieceTokens(second).size)
    return aligned.join(scores, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
