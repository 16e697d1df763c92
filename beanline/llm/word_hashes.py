"""Hashes of the words of many texts at once, on the byte buffer of an Arrow column.

By default words are runs of bytes other than ASCII white space, A-Z lower-cased. A word's hash is a
polynomial over its bytes modulo 2^64, taken as a difference of prefix sums, so a batch needs a few
passes of array arithmetic and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


def alphabet(separators: bytes, any_case: bool = True) -> np.ndarray:
    """For each byte its value inside words, 0 for ``separators``; A-Z count as a-z, if ``any_case``."""
    letters = bytes(range(256))
    values = np.frombuffer(letters.lower() if any_case else letters, np.uint8) + np.uint8(1)
    values[list(separators)] = 0
    return values


# Bytes that part words: ASCII white space.
BLANKS = b" \t\n\v\f\r"
_ANY_CASE = alphabet(BLANKS)


def word_hashes(texts: pa.Array, letters: np.ndarray = _ANY_CASE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text (0 for null).

    ``letters`` gives each byte its value, 0 for bytes that part words.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    n = len(texts)
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    first, last = int(ends[0]), int(ends[-1])
    if last == first:
        return np.empty(0, np.uint64), np.zeros(n, np.int64)
    values = letters[np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]]
    ends = ends - first
    solid = values != 0
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    cuts = ends[:-1][ends[:-1] < len(values)]
    begins[cuts] = solid[cuts]
    starts = np.flatnonzero(begins)
    stops = solid.copy()
    stops[:-1] &= ~solid[1:]
    inner = ends[1:-1]
    inner = inner[inner > 0] - 1
    stops[inner] = solid[inner]
    stops = np.flatnonzero(stops)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    words = (sums[stops + 1] - sums[starts]) * _powers(_INVERSE, len(values))[starts]
    counts = np.diff(np.searchsorted(starts, ends))
    return mix(words), counts


def in_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``size`` bytes in each; a longer value stands alone."""
    for whole in batches:
        sizes = pc.fill_null(pc.binary_length(whole.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        at = 0
        while at < whole.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield whole.slice(at, stop - at)
            at = stop


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``width``-word shingles of each text, sorted, and their number per text.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    words, counts = word_hashes(texts)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    per_text = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    first = np.cumsum(per_text) - per_text
    at = np.arange(len(owner)) - first[owner] + bounds[owner]
    left = bounds[owner + 1] - at
    hashes = np.zeros(len(owner), np.uint64)
    for k in range(width):
        inside = left > k
        word = words[np.minimum(at + k, max(len(words) - 1, 0))] if len(words) else words
        hashes = np.where(inside, mix(hashes + word + np.uint64(k + 1)), hashes)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], np.bincount(owner[fresh], minlength=len(counts))
