"""Stretches of words that repeat with a period, and texts without the repeats.

A run is a stretch whose words equal those a fixed number of words later (its period, the smallest
such number), at least twice as long as the period, and not extensible on either side. All runs of
a text are found, whatever their period:

* Short periods: the text is compared with itself at each lag.
* Longer periods are searched at scales that double. A window of words shorter than the period
  occurs again one period later, and so does the place of its smallest hash, its minimizer. So equal
  minimizers at a distance within the scale are the seeds, and each is extended as far as the words
  agree.
* A stretch that repeats with a much shorter period has equal hashes everywhere and tells nothing
  there. It is left out of the windows. Only where two such stretches of one period meet can a longer
  run hold nothing else; the lags at which they fit together are seeds as well.

Words are compared by 64-bit hashes. Hashes of longer stretches are built from those of their
halves, so the length of an agreement is found in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beanline.llm.word_hashes import BLANKS, alphabet, in_slices, mix, word_hashes

# A run has at least this many words.
LEAST_WORDS = 12
# Periods below this are found by direct comparison.
FIRST_SCALE = 32
_EXACT_CASE = alphabet(BLANKS, any_case=False)
_NOTHING = np.uint64(2**64 - 1)
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class _Stretches:
    """Equality of stretches of a word sequence, by hashes of all stretches of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, ends: list[int]):
        """``ends[k]`` is where the texts of at least 2^k words end; longer ones stand first."""
        self.levels = [words]
        for k, end in enumerate(ends[1:]):
            half, below = 1 << k, self.levels[-1][:end]
            self.levels.append(mix(below[:-half] * np.uint64(0x9E3779B97F4A7C15) + below[half:]))

    def agree_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words from a and from b on (a < b)."""
        n = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            hashes = self.levels[k]
            inside = b + n < len(hashes)
            at = np.where(inside, n, 0)
            last = len(hashes) - 1
            n += ((hashes[np.minimum(a + at, last)] == hashes[np.minimum(b + at, last)]) & inside).astype(np.int64) << k
        return n

    def agree_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Number of equal words that end before a and before b (a < b)."""
        n = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            hashes = self.levels[k]
            left, right = a - n - (1 << k), b - n - (1 << k)
            inside = (left >= 0) & (right < len(hashes))
            last = len(hashes) - 1
            same = hashes[np.clip(left, 0, last)] == hashes[np.clip(right, 0, last)]
            n += (same & inside).astype(np.int64) << k
        return n


def _direct(words: np.ndarray, lag: int) -> np.ndarray:
    """Runs (start, end, lag) by comparing the sequence with itself."""
    same = np.zeros(len(words) - lag + 2, np.int8)
    same[1:-1] = words[:-lag] == words[lag:]
    edges = np.flatnonzero(same[1:] != same[:-1])
    starts, stops = edges[::2], edges[1::2] + lag
    long = stops - starts >= max(LEAST_WORDS, 2 * lag)
    return np.stack([starts[long], stops[long], np.full(long.sum(), lag)], axis=1)


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    return np.minimum(keys[:-rest], keys[rest:]) if rest else keys


def _minimizer_seeds(hashes: np.ndarray, length: int, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags of equal minimizers at distances from ``scale`` to below twice that."""
    short = runs[(runs[:, 2] <= length // 2) & (runs[:, 1] - runs[:, 0] >= length) & (runs[:, 0] < len(hashes))]
    bits = np.uint64(len(hashes).bit_length())
    keys = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    if len(short):
        size = len(hashes) + 1
        covered = np.bincount(short[:, 0], minlength=size)[:size]
        covered = covered - np.bincount(np.minimum(short[:, 1] - length + 1, size - 1), minlength=size)
        keys[np.cumsum(covered)[:-1] > 0] = _NOTHING
    minima = _window_minima(keys, scale - length + 1)
    minima = minima[np.flatnonzero(np.diff(minima, prepend=_NOTHING))]
    places = (minima[minima != _NOTHING] & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
    values = hashes[places]
    order = np.argsort(values, kind="stable")
    values, places = values[order], places[order]
    found = []
    for step in range(1, len(places)):
        lags = places[step:] - places[:-step]
        equal = (values[step:] == values[:-step]) & (lags < 2 * scale)
        if not equal.any():
            break
        equal &= lags >= scale
        found.append((places[:-step][equal], lags[equal]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... counted anew for each of the ``counts``."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _meeting_seeds(stretches: _Stretches, length: int, scale: int, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and lags at which two touching runs of one short period continue each other."""
    short = runs[runs[:, 2] <= length // 2]
    short = short[np.lexsort((short[:, 0], short[:, 2]))]
    (s1, e1, p), (s2, e2, q) = short[:-1].T, short[1:].T
    longest = np.minimum(s2 - 1 - s1 + p, e2 - s2)
    meet = (p == q) & (s2 <= e1) & (longest >= scale)
    s2, e1, p, longest = s2[meet], e1[meet], p[meet], longest[meet]
    # Of p neighbouring lags one at most brings the periods into step.
    pair = np.repeat(np.arange(len(p)), p)
    at = e1[pair] - p[pair]
    lag = s2[pair] - at + _ranges(p)
    lag += (lag == 0) * p[pair]
    fits = stretches.agree_after(at, at + lag) >= p[pair]
    pair, lag = pair[fits], lag[fits]
    first = lag + np.maximum(0, -(-(scale - lag) // p[pair])) * p[pair]
    many = np.maximum(0, (np.minimum(longest[pair], 2 * scale - 1) - first) // p[pair] + 1)
    each = np.repeat(np.arange(len(pair)), many)
    return s2[pair[each]] - 1, first[each] + _ranges(many) * p[pair[each]]


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """One row for each stretch: multiples of a period cover exactly the stretch of the period itself."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[fresh]


def find_runs(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All runs of many texts: rows of text, start, length and period, by text, start and period.

    ``words`` holds a hash for each word of all texts in order, ``counts`` the words of each text.
    """
    # Longer texts stand first, so that each scale works on a prefix. A unique value ends each text.
    order = np.argsort(-counts, kind="stable")
    sizes = counts[order]
    begins = np.cumsum(sizes + 1) - sizes - 1
    firsts = (np.cumsum(counts) - counts)[order]
    sequence = mix(np.arange(len(words) + len(counts), dtype=np.uint64) + np.uint64(0x5851F42D4C957F2D))
    sequence[np.repeat(begins, sizes) + _ranges(sizes)] = words[np.repeat(firsts, sizes) + _ranges(sizes)]

    def end(least: int) -> int:
        """Where the texts of at least so many words end."""
        n = int(np.searchsorted(-sizes, -least, side="right"))
        return int(begins[n - 1] + sizes[n - 1] + 1) if n else 0

    runs = np.empty((0, 3), np.int64)
    enough = sequence[: end(LEAST_WORDS)]
    if len(enough):
        scans = [_direct(sequence[: end(max(LEAST_WORDS, 2 * lag))], lag) for lag in range(1, FIRST_SCALE) if end(2 * lag)]
        runs = _smallest_periods(np.concatenate(scans))
        longest = int(sizes[0])
        stretches = _Stretches(sequence, [end(1 << k) for k in range(longest.bit_length())])
    scale = FIRST_SCALE
    while len(enough) and 2 * scale <= longest:
        length = scale // 2
        hashes = stretches.levels[length.bit_length() - 1][: end(2 * scale)]
        seeds = [_minimizer_seeds(hashes, length, scale, runs), _meeting_seeds(stretches, length, scale, runs)]
        at, lag = (np.concatenate(s) for s in zip(*seeds))
        after, before = stretches.agree_after(at, at + lag), stretches.agree_before(at, at + lag)
        whole = after + before >= lag
        found = np.stack([at - before, at + lag + after, lag], axis=1)[whole]
        runs = _smallest_periods(np.concatenate([runs, found]))
        scale *= 2
    place = np.searchsorted(begins, runs[:, 0], side="right") - 1 if len(runs) else np.empty(0, np.int64)
    out = np.stack([order[place], runs[:, 0] - begins[place], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    for batch in in_slices(batches, "text"):
        texts = batch.column("text")
        words, counts = word_hashes(texts, _EXACT_CASE)
        runs = find_runs(words, counts)
        firsts = np.cumsum(counts) - counts
        # Words of a run beyond its first period are dropped.
        changes = np.zeros(len(words) + 1, np.int64)
        np.add.at(changes, firsts[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
        np.add.at(changes, firsts[runs[:, 0]] + runs[:, 1] + runs[:, 2], -1)
        kept = np.cumsum(changes)[:-1] == 0
        shortened = np.bincount(runs[:, 0], minlength=len(counts))
        collapsed = []
        for i, text in enumerate(texts.cast(pa.binary()).to_pylist()):
            parts = (text or b"").split()
            if shortened[i]:
                parts = compress(parts, kept[firsts[i] : firsts[i] + counts[i]].tolist())
            collapsed.append(b" ".join(parts))
        bounds = np.concatenate([[0], np.cumsum(shortened)]).astype(np.int32)
        fields = [pa.array(runs[:, c], pa.int64()) for c in (1, 2, 3)]
        listed = pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(fields, fields=list(kind)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), listed, pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words are parted by ASCII white space and compared exactly. ``runs`` lists all runs of at least
    ``LEAST_WORDS`` words by start and period, with ``start`` and ``length`` in words. ``collapsed``
    keeps the words that no run repeats, joined by one space. Null and blank texts have no words.
    Repeated rows are all returned, other columns play no part, and an empty table gives an empty result.
    Memory grows with the longest text: about 200 bytes a word.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_collapse, f"doc_id {key}, n_words bigint, runs {RUNS}, collapsed string")
