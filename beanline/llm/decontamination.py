"""Documents that hold passages of a benchmark, found through suffix arrays of the training texts.

Each shard of documents gets a suffix array: the places of its words, sorted by the words that follow.
Every suffix of every benchmark item is searched there by bisection. All places that begin with the
same window of words as the suffix stand side by side; and next to where the whole suffix would
stand, the longest verbatim match lies.

Only places that can begin a window are sorted, that is, those followed by enough words that occur
in the benchmark at all. A shard is a few megabytes of texts, so memory does not grow with the table.
A benchmark too large for one task is searched in blocks, one after the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.llm.word_hashes import alphabet, in_slices, word_hashes
from beanline.operators.numbering import materialize
from beanline.operators.topk import top_k_per_group
from beanline.sources.tables import table_path

# Consecutive words that count as a leak; a shorter item counts as a whole.
WINDOW = 10
# Bytes of benchmark text that one task holds at a time.
BLOCK_BYTES = 32_000_000
# Words consist of ASCII letters and digits and of all other characters beyond ASCII.
_LETTERS = alphabet(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class _Block:
    """Benchmark items as one sequence of word numbers; 0 ends each item and is no word."""

    names: np.ndarray
    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray
    suffixes: np.ndarray
    left: np.ndarray
    window: np.ndarray


def _ends(words: np.ndarray) -> np.ndarray:
    """For each place, how many words follow before the next 0 (itself included)."""
    stops = np.flatnonzero(words == 0)
    places = np.arange(len(words))
    return stops[np.searchsorted(stops, places)] - places


def _separated(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values with a 0 after each text, the text of each place, and where the texts begin."""
    owner = np.repeat(np.arange(len(counts)), counts + 1)
    begins = np.cumsum(counts + 1) - counts - 1
    out = np.zeros(len(owner), values.dtype)
    solid = np.ones(len(owner), bool)
    solid[begins + counts] = False
    out[solid] = values
    return out, owner, begins


def _block(names: np.ndarray, texts: pa.Array, window: int) -> _Block:
    hashes, counts = word_hashes(texts, _LETTERS)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    words, item, begins = _separated(numbers + 1, counts)
    left = _ends(words)
    # A suffix begins a window if enough words are left; a short item is one window.
    need = np.minimum(counts, window)[item]
    suffixes = np.flatnonzero((left >= need) & (words > 0))
    return _Block(names, vocabulary, words, item, suffixes, left[suffixes], need[suffixes])


class _SuffixArray:
    """Places of a sequence in the order of the words that follow them."""

    def __init__(self, words: np.ndarray, places: np.ndarray, depth: int):
        """``places`` are sorted by up to ``depth`` words each."""
        self.words = np.concatenate([words, np.zeros(depth, words.dtype)])
        bits = max(1, int(words.max(initial=0)).bit_length())
        packed = max(1, 63 // bits)
        order = places
        tied = np.arange(len(places))
        group = np.zeros(len(places), np.int64)
        for at in range(0, depth, packed):
            key = np.zeros(len(tied), np.int64)
            live = np.ones(len(tied), bool)
            for k in range(packed):
                word = np.where(live, self.words[np.minimum(order[tied] + at + k, len(self.words) - 1)], 0)
                live &= word > 0
                key = key << bits | word
            moved = np.lexsort((key, group[tied]))
            key = key[moved]
            order[tied] = order[tied][moved]
            # Places stay tied while their group and all words so far are the same; past an end they are equal.
            fresh = np.ones(len(tied), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (group[tied][1:] != group[tied][:-1])
            group[tied] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
            alone = fresh & np.append(fresh[1:], True)
            tied = tied[~alone & (key & ((1 << bits) - 1) > 0)]
            if not len(tied):
                break
        self.places = order

    def _compare(self, rank: np.ndarray, wanted: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words that the place of each rank shares with ``wanted`` from ``at``, and whether it sorts before it."""
        place = self.places[rank]
        shared = np.zeros(len(rank), np.int64)
        before = np.zeros(len(rank), bool)
        open_ = np.arange(len(rank))
        while len(open_):
            open_ = open_[shared[open_] < length[open_]]
            k = shared[open_]
            here, there = self.words[place[open_] + k], wanted[at[open_] + k]
            before[open_] = here < there
            open_ = open_[here == there]
            shared[open_] += 1
        return shared, before

    def bisect(self, wanted: np.ndarray, at: np.ndarray, length: np.ndarray, past: bool = False) -> np.ndarray:
        """First rank whose place does not sort before the next ``length`` words; with ``past``, beyond equal ones."""
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self.places))
        while True:
            going = np.flatnonzero(low < high)
            if not len(going):
                return low
            middle = (low[going] + high[going]) // 2
            shared, before = self._compare(middle, wanted, at[going], length[going])
            if past:
                before |= shared == length[going]
            low[going] = np.where(before, middle + 1, low[going])
            high[going] = np.where(before, high[going], middle)

    def longest(self, wanted: np.ndarray, at: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The longest match of each suffix of ``wanted``: its number of words and its place."""
        rank = self.bisect(wanted, at, length)
        best, place = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for near in (rank, rank - 1):
            inside = np.flatnonzero((near >= 0) & (near < len(self.places)))
            shared, _ = self._compare(near[inside], wanted, at[inside], length[inside])
            better = shared > best[inside]
            best[inside[better]] = shared[better]
            place[inside[better]] = self.places[near[inside[better]]]
        return best, place


class _Shard:
    """The suffix array of some documents, as far as it can match a benchmark block."""

    def __init__(self, texts: pa.Array, block: _Block):
        hashes, self.counts = word_hashes(texts, _LETTERS)
        known = np.minimum(np.searchsorted(block.vocabulary, hashes), max(len(block.vocabulary) - 1, 0))
        numbers = np.where(block.vocabulary[known] == hashes, known + 1, 0) if len(block.vocabulary) else np.zeros(len(hashes), np.int64)
        words, self.owner, self.begins = _separated(numbers, self.counts)
        enough = block.window.min() if len(block.window) else 1
        places = np.flatnonzero((words > 0) & (_ends(words) >= enough))
        self.suffixes = _SuffixArray(words, places, int(block.left.max(initial=1)))

    def windows(self, block: _Block) -> tuple[np.ndarray, np.ndarray]:
        """For each benchmark suffix, the ranks of the places that begin with its window (from, to)."""
        low = self.suffixes.bisect(block.words, block.suffixes, block.window)
        return low, self.suffixes.bisect(block.words, block.suffixes, block.window, past=True)


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, and the range that each belongs to."""
    sizes = high - low
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - (np.cumsum(sizes) - sizes - low)[owner], owner


def _hits(block: _Block, last: bool):
    """Adds what ``block`` finds to the spans found before, and lists its items; the last block needs no text after it."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            shard = _Shard(batch.column("text"), block)
            low, high = shard.windows(block)
            some = high > low
            # Equal windows share a range of ranks, whose places are gone through once.
            ranges, kind = np.unique(np.stack([low, high, block.window], 1)[some], axis=0, return_inverse=True)
            ranks, window = _spread(ranges[:, 0], ranges[:, 1])
            places = shard.suffixes.places[ranks]
            earlier = batch.column("spans")
            shift = np.repeat(shard.begins, np.diff(earlier.offsets.to_numpy()))
            opened, closed = (f.to_numpy() + shift for f in earlier.flatten().flatten())
            size = len(shard.owner) + 1
            depth = np.bincount(np.concatenate([places, opened]), minlength=size)
            depth = np.cumsum(depth - np.bincount(np.concatenate([places + ranges[window, 2], closed]), minlength=size))
            edges = np.flatnonzero(np.diff(depth > 0, prepend=False))
            starts, stops = edges[::2], edges[1::2]
            text = shard.owner[starts]
            fields = [pa.field("start", pa.int64()), pa.field("end", pa.int64())]
            spans = [pa.array(starts - shard.begins[text]), pa.array(stops - shard.begins[text])]
            spans = pa.ListArray.from_arrays(_bounds(text, shard), pa.StructArray.from_arrays(spans, fields=fields))
            # From the windows that a text holds to the items that have them.
            held = np.unique(np.stack([window, shard.owner[places]], 1), axis=0)
            by_window = np.argsort(kind.ravel(), kind="stable")
            first = np.searchsorted(kind.ravel()[by_window], np.arange(len(ranges) + 1))
            at, pair = _spread(first[held[:, 0]], first[held[:, 0] + 1])
            items = block.item[block.suffixes[some]][by_window][at]
            found = np.unique(np.stack([held[pair, 1], items], 1), axis=0)
            names = pa.ListArray.from_arrays(_bounds(found[:, 0], shard), pa.array(block.names[found[:, 1]], pa.string()))
            out = {"doc_id": batch.column("doc_id"), "items": batch.column("items"), "spans": spans, "found": names}
            out |= {"n_words": pa.array(shard.counts, pa.int64())} if last else {"text": batch.column("text")}
            yield pa.RecordBatch.from_pydict(out)

    return search


def _bounds(texts: np.ndarray, shard: _Shard) -> pa.Array:
    """Where the entries of each text begin, for entries sorted by text."""
    return pa.array(np.searchsorted(texts, np.arange(len(shard.counts) + 1)), pa.int32())


def _clean(block: _Block):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            shard = _Shard(batch.column("text"), block)
            low, high = shard.windows(block)
            ranks, _ = _spread(*np.unique(np.stack([low, high])[:, high > low], axis=1))
            clean = np.ones(batch.num_rows, bool)
            clean[shard.owner[shard.suffixes.places[ranks]]] = False
            yield batch.filter(pa.array(clean))

    return search


def _longest(block: _Block):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            shard = _Shard(batch.column("text"), block)
            low, high = shard.windows(block)
            some = np.flatnonzero(high > low)
            words, place = shard.suffixes.longest(block.words, block.suffixes[some], block.left[some])
            item = block.item[block.suffixes[some]]
            order = np.lexsort((block.suffixes[some], -words, item))
            best = order[np.flatnonzero(np.diff(item[order], prepend=-1))]
            starts = np.searchsorted(block.item, np.arange(len(block.names)))
            document = shard.owner[place[best]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(block.names[item[best]], pa.string()),
                    pa.array(words[best]),
                    pa.array(block.suffixes[some][best] - starts[item[best]]),
                    batch.column("doc_id").take(pa.array(document)),
                    pa.array(place[best] - shard.begins[document]),
                ],
                ["item_id", "length", "item_start", "doc_id", "doc_start"],
            )

    return search


def _blocks(benchmark: DataFrame, window: int, block_bytes: int) -> Iterator[tuple[_Block, bool]]:
    """The benchmark in blocks of about ``block_bytes`` of text, and whether each is the last."""
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    for i in range(n):
        part = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(n)) == i).toPandas()
        yield _block(part["name"].to_numpy(object), pa.array(part["text"], pa.string()), window), i == n - 1


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_words``, ``spans`` and ``items`` of every row of ``docs``.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``spans`` are the stretches of words (end
    exclusive) covered by windows of ``window`` consecutive item words that the document holds;
    an item of fewer words is one window. ``items`` are the ids, as sorted strings, of the items
    with such a window. A-Z and a-z are alike. Null texts and texts of signs alone have no words and
    match nothing. Rows that repeat an id or a text are all returned, other columns play no part,
    items without an id are not listed, and an empty table gives an empty result.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start:bigint,end:bigint>>"
    found = docs.select("doc_id", "text", F.array().cast(spans).alias("spans"), F.array().cast("array<string>").alias("items"))
    for block, last in _blocks(benchmark, window, block_bytes):
        rest = "n_words bigint" if last else "text string"
        found = found.mapInArrow(
            _hits(block, last), f"doc_id {key}, items array<string>, spans {spans}, found array<string>, {rest}"
        )
        found = found.withColumn("items", F.concat("items", "found")).drop("found")
        if not last:
            found = materialize(found, "benchmark-hits")
    items = F.array_sort(F.array_distinct(F.array_compact("items")))
    return found.select("doc_id", "n_words", "spans", items.alias("items"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` that hold no window of a benchmark item, with all their columns."""
    for block, _ in _blocks(benchmark, window, block_bytes):
        docs = docs.mapInArrow(_clean(block), docs.schema)
    return docs


def longest_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each benchmark item found in ``docs``, its longest verbatim match and one place where it stands.

    Columns: ``item_id`` (string), ``length``, ``item_start``, ``doc_id``, ``doc_start``; places and
    lengths are in words. Items of which no window is found have no row.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"item_id string, length bigint, item_start bigint, doc_id {key}, doc_start bigint"
    found = [docs.select("doc_id", "text").mapInArrow(_longest(block), schema) for block, _ in _blocks(benchmark, window, block_bytes)]
    order = [F.col("length").desc(), *[F.col(c).asc_nulls_last() for c in ("doc_id", "doc_start", "item_start")]]
    return top_k_per_group(reduce(DataFrame.unionByName, found), ["item_id"], order, 1).drop("rank")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words stand in passages of the benchmark, and of which items."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    hits = benchmark_hits(docs, benchmark)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return hits.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
