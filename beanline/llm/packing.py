"""Packing documents into training sequences of a fixed window with little padding.

Documents are tokenized and every full window of tokens becomes a sequence of its own. The rests
are packed by a plan made on their length histogram alone: all combinations of up to three lengths
that fill a window are enumerated, a non-negative least squares fit finds how often to use each,
the counts are rounded down, and what is left over is packed greedily, cutting documents where a
gap would remain. The plan says which ranks of each length go where, so it is applied to all
documents by one join.

Lengths are planned in steps of ``window / STEPS`` tokens, rounded up. Only the histogram (one
count per step) reaches the driver.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.operators.numbering import materialize, with_gapless_id
from beanline.sources.tables import table_path

WINDOW = 2048
STEPS = 256
END_OF_DOCUMENT = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Words kept with their ids by a task; beyond that the memory is emptied and filled anew.
_REMEMBERED = 200_000
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Python takes these for white space, the vocabulary does not.
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")
_ID = np.dtype("<u2")


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, or else a spare one."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(spare)}


def _holds_new_characters(text: str) -> bool:
    """Whether a character is newer than Python's Unicode tables; libraries disagree on what those are."""
    return not text.isascii() and any(unicodedata.category(c) == "Cn" for c in set(text))


class WordTokenizer:
    """Ids of whole texts, word by word.

    The vocabulary's tokenizer lower-cases a text, splits it into words and encodes each by itself,
    so the ids of a word are looked up once. Texts that may hold one of its special tokens or
    characters of a newer Unicode version are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._split = self._tokenizer.model.tokenize
        self._letters = _byte_letters()
        self._pieces: dict[str, bytes] = {}
        self._known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        """Ids of a run of letters or signs, or of a single digit."""
        ids = self._pieces.get(piece)
        if ids is None:
            if len(self._pieces) > _REMEMBERED:
                self._pieces.clear()
            letters = piece.encode("utf-8", "replace").decode("latin-1").translate(self._letters)
            ids = self._pieces[piece] = np.array([t.id for t in self._split(letters)], _ID).tobytes()
        return ids

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, _ID).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 16-bit numbers, without special tokens added."""
        if any(s in text for s in self._special):
            return self._whole(text)
        given = text
        # Letters are lowered one by one, so a capital sigma never becomes a final one.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if _SEPARATORS.search(text):
            return self._whole(given) if _holds_new_characters(text) else b"".join([self._piece(p) for p in _PIECE.findall(text)])
        words = text.split()
        known = self._known
        new = {w for w in words if w not in known}
        if new:
            # Such words are never remembered, so they are always among the new ones.
            if _holds_new_characters(" ".join(new)):
                return self._whole(given)
            if len(known) > _REMEMBERED:
                known.clear()
                new = set(words)
            for word in new:
                known[word] = b"".join([self._piece(p) for p in _PIECE.findall(word)])
        return b"".join([known[w] for w in words])


def _tokenize(path: str, end: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(path)
        last = np.array([end], _ID).tobytes()
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                ids = [tokenizer.encode(t or "") + last for t in batch.column("text").to_pylist()]
                lengths = pa.array([len(i) // _ID.itemsize for i in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lengths, pa.array(ids, pa.binary())], ["doc_id", "doc_tokens", "ids"])

    return tokenize


def fit_non_negative(a: np.ndarray, b: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Non-negative x of least squares for a x = b, with no more positive entries than rows."""
    x, used = np.zeros(a.shape[1]), []
    enough = 1e-9 * max(1.0, float(np.abs(a.T @ b).max()))
    for _ in range(rounds):
        slope = a.T @ (b - a[:, used] @ x[used])
        slope[used] = -np.inf
        best = int(np.argmax(slope))
        if slope[best] <= enough:
            break
        used.append(best)
        while True:
            part = a[:, used]
            solved = np.linalg.lstsq(part.T @ part, part.T @ b, rcond=None)[0]
            if solved.min() > 0:
                break
            old = x[used]
            down = solved <= 0
            step = (old[down] / np.maximum(old[down] - solved[down], 1e-300)).min()
            moved = old + step * (solved - old)
            x[used] = moved
            kept = moved > 1e-9
            x[np.array(used)[~kept]] = 0
            used = [u for u, k in zip(used, kept) if k]
            if not used:
                break
        if used:
            x[used] = solved
    return x


def filling_combinations(steps: int) -> list[tuple[int, ...]]:
    """All ascending combinations of one to three lengths (in steps) that add up to a window."""
    two = [(a, steps - a) for a in range(1, steps // 2 + 1)]
    three = [(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)]
    return [(steps,), *two, *three]


def packing_plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int, int, int]]:
    """Where the documents of each length go.

    ``histogram[k]`` counts the rests of k + 1 steps. Each entry says: of the rests of ``length``
    steps, those ranked ``low`` to ``high`` - 1 give their part from step ``start``, ``take``
    steps long, to the sequences ``first``, ``first`` + 1, ... as their ``slot``-th piece.
    """
    steps = len(histogram)
    plan: list[tuple[int, int, int, int, int, int, int]] = []
    ranks = np.zeros(steps, np.int64)
    left = histogram.astype(np.int64).copy()
    sequences = 0
    if left.sum():
        combinations = filling_combinations(steps)
        matrix = np.zeros((steps, len(combinations)))
        for j, lengths in enumerate(combinations):
            for length in lengths:
                matrix[length - 1, j] += 1
        for j in np.flatnonzero(times := np.floor(fit_non_negative(matrix, left.astype(float)) + 1e-6).astype(np.int64)):
            lengths = combinations[j]
            n = min(int(times[j]), *(int(left[k - 1]) // lengths.count(k) for k in lengths))
            for slot, k in enumerate(lengths if n else ()):
                plan.append((k, int(ranks[k - 1]), int(ranks[k - 1]) + n, 0, k, sequences, slot))
                ranks[k - 1] += n
                left[k - 1] -= n
            sequences += n
    # Groups of rests still to pack: (-steps left, original length, low, high, start).
    groups = [(-(k + 1), k + 1, int(ranks[k]), int(ranks[k] + left[k]), 0) for k in range(steps) if left[k]]
    heapq.heapify(groups)

    def take(wanted: int, fitting: int) -> tuple[tuple[int, int, int, int, int], int]:
        """Up to ``wanted`` rests of the longest group that fits; of the shortest one, if none does."""
        fits = [g for g in groups if -g[0] <= fitting]
        group = min(fits) if fits else max(groups)
        groups.remove(group)
        size, length, low, high, start = group
        n = min(wanted, high - low)
        if low + n < high:
            groups.append((size, length, low + n, high, start))
        return (size, length, low, low + n, start), n

    while groups:
        total = sum(-g[0] * (g[3] - g[2]) for g in groups)
        (size, length, low, high, start), n = take(-(-total // steps), steps)
        plan.append((length, low, high, start, -size, sequences, 0))
        # Sequences begun together and still open: (first sequence, how many, gap, next slot).
        opened = [(sequences, n, steps + size, 1)]
        sequences += n
        while opened and groups:
            first, many, gap, slot = opened.pop()
            if gap == 0:
                continue
            (size, length, low, high, start), n = take(many, gap)
            used = min(gap, -size)
            plan.append((length, low, high, start, used, first, slot))
            if used < -size:
                groups.append((size + used, length, low, high, start + used))
            if n < many:
                opened.append((first + n, many - n, gap, slot))
            opened.append((first, n, gap - used, slot + 1))
    return plan


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, end_of_document: int = END_OF_DOCUMENT
) -> DataFrame:
    """Pieces of documents with their place: one row per piece.

    Columns: ``doc_id``, ``start`` and ``length`` (the piece, in tokens of its document),
    ``doc_tokens``, ``sequence_id``, ``offset`` (tokens before it in the sequence) and ``ids``
    (little-endian unsigned 32-bit ids). ``tokenizer`` is the path of a vocabulary file that every
    executor can read. Each document ends with ``end_of_document``; null and empty texts consist of
    it alone. Rows that repeat an id or a text are packed like any others. An empty table gives an
    empty result. ``window`` is a multiple of ``STEPS``.
    """
    spark = docs.sparkSession
    ids = "doc_id bigint, doc_tokens bigint, ids binary"
    tokens = docs.select("doc_id", "text").mapInArrow(_tokenize(tokenizer, end_of_document), ids)
    tokens = materialize(tokens.withColumn("row", F.monotonically_increasing_id()), "tokens")
    step = window // STEPS
    rest = F.ceil(F.col("doc_tokens") % window / step).cast("int")
    ranked = with_gapless_id(tokens.select("row", "doc_tokens", rest.alias("steps")), ["steps", "row"], "number")
    ranked = materialize(ranked, "ranked")
    counts = {r["steps"]: r["n"] for r in ranked.groupBy("steps").agg(F.count(F.lit(1)).alias("n")).collect()}
    histogram = np.array([counts.get(k, 0) for k in range(1, STEPS + 1)], np.int64)
    firsts = counts.get(0, 0) + np.concatenate([[0], np.cumsum(histogram)])
    plan = [
        (k, int(firsts[k - 1]) + low, int(firsts[k - 1]) + high, start * step, take * step, first, slot)
        for k, low, high, start, take, first, slot in packing_plan(histogram)
    ]
    schema = "steps int, low bigint, high bigint, begin bigint, take bigint, first bigint, slot int"
    # Rows of the plan: a few for each step of the histogram.
    placed = ranked.join(F.broadcast(spark.createDataFrame(plan, schema)), "steps")
    placed = placed.where("number - 1 >= low and number - 1 < high")
    full = F.floor(F.col("doc_tokens") / window)
    packed = placed.select(
        "row",
        (full * window + F.col("begin")).alias("start"),
        F.least("take", F.col("doc_tokens") % window - F.col("begin")).alias("length"),
        (F.col("first") + F.col("number") - 1 - F.col("low")).alias("sequence_id"),
        "slot",
    )
    packed = packed.where("length > 0")
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    packed = packed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("slot")
    # Full windows are numbered from -1 downwards, by document and window.
    most = ranked.agg(F.coalesce(F.max(full), F.lit(0))).first()[0]
    windows = ranked.where(full > 0).select("row", "number", F.explode(F.sequence(F.lit(0), full - 1)).alias("w"))
    windows = windows.select(
        "row",
        (F.col("w") * window).alias("start"),
        F.lit(window).cast("bigint").alias("length"),
        (-(F.col("number") * F.lit(most) + F.col("w")) - 1).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    pieces = packed.unionByName(windows)
    joined = tokens.join(pieces.hint("shuffle_hash"), "row")
    part = F.substring("ids", (F.col("start") * _ID.itemsize + 1).cast("int"), (F.col("length") * _ID.itemsize).cast("int"))
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
    out = joined.select(*columns, part.alias("ids"))
    return out.mapInArrow(_widen, ", ".join(f"{c} bigint" for c in columns) + ", ids binary")


def _widen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [np.frombuffer(i, _ID).astype("<u4").tobytes() for i in batch.column("ids").to_pylist()]
        yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(ids, pa.binary()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its sequence and the checksum of its ids."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = pack_documents(docs, default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
