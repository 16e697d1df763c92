"""Toxicity of documents after undoing leetspeak, spacing and repetition.

Writers hide insults from filters: ``1d10t``, ``i d i o t``, ``idiooot``. Such strings are taken as
the output of a noisy channel. Each observed character opens a column of a lattice with the letters
it may stand for, or nothing, and a Viterbi search finds the likeliest reading under a character
language model counted over the whole corpus. Plain words have a single path and are left as they
are.

The restored words are described by the runs of letters at all their positions, so that an insult is
also seen at the end of a compound. A logistic regression, fitted on a bounded sample of
labelled documents, turns the runs that tell toxic documents apart into a score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.operators.numbering import materialize
from beanline.sources.tables import table_path

# Labelled documents that the classifier is fitted on, at most.
TRAINING_DOCUMENTS = 40_000
# Lengths of the runs of letters that describe a word, and the number of buckets they are hashed into.
GRAMS = (4, 5, 6)
BUCKETS = 1 << 20
# An odd number near 2**64 over the golden ratio; the upper bits of the products are the bucket.
_MULTIPLIER, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(64 - 20)
# A run is weighed if it makes the labels of the sample likelier by this many nats.
TELLING = 5.0

# Scores that stand beside columns of any name.
_OWN_SCORE = "__beanline_toxicity"

# Characters and the letters they replace.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
SEPARATORS = " .-_*'~"
# Costs in nats of what the channel may do: replace a letter, put a separator into a word or between
# two, repeat a letter, add a character that stands for nothing.
_REPLACED, _SPLIT, _BETWEEN, _REPEATED, _ADDED = 0.5, 0.2, 4.0, 0.5, 12.0
_BOUNDARY, _OTHER, _CLASSES = 0, 27, 28
_EDGES = " \t\n\r.,;:!?\"'()[]{}<>*%&#$|-_/\\=~"
# Letters set apart by any white space, and within such a run those set apart by one blank.
_LOOSE_RUN = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
_SPACED_RUN = re.compile(r"(?<![^\s])[^\s](?:[ ][^\s]){2,}(?![^\s])")
_INNER = re.compile(r"[a-z][0-9@$!|+(€£.\-_*'~]+[a-z]|[0-9@$!|+(€£][a-z]|[a-z][0-9@$€£]|([^\W\d_])\1")


def _letter_classes() -> np.ndarray:
    """Class of each code point below 0x10000: a-z 1 to 26, other letters 27, the rest 0."""
    table = np.zeros(0x10000, np.uint8)
    for code in range(0x10000):
        c = chr(code).lower()[0]
        table[code] = ord(c) - 96 if "a" <= c <= "z" else (_OTHER if c.isalpha() else _BOUNDARY)
    return table


def _count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of three letters in a row over all texts of a partition."""
    table = _letter_classes()
    counts = np.zeros(_CLASSES**3, np.int64)
    for whole in batches:
        for at in range(0, whole.num_rows, 200):
            text = "\n".join(t or "" for t in whole.column("text")[at : at + 200].to_pylist())
            codes = np.frombuffer(f"\n{text}\n".encode("utf-32-le", "replace"), "<u4")
            classes = table[np.minimum(codes, 0xFFFF)]
            classes = classes[(classes != _BOUNDARY) | (np.roll(classes, 1) != _BOUNDARY)].astype(np.int64)
            counts += np.bincount(
                (classes[:-2] * _CLASSES + classes[1:-1]) * _CLASSES + classes[2:], minlength=_CLASSES**3
            )
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["letters", "n"])


def letter_model(docs: DataFrame) -> np.ndarray:
    """Cost in nats of each letter after two others, counted over all documents."""
    counted = docs.select("text").mapInArrow(_count_letters, "letters bigint, n bigint")
    counts = np.full(_CLASSES**3, 0.1)
    # One row for each combination of three letter classes.
    for letters, n in counted.groupBy("letters").agg(F.sum("n")).collect():
        counts[letters] += n
    counts = counts.reshape(_CLASSES, _CLASSES, _CLASSES)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


class Decoder:
    """Viterbi search through the readings of disguised words."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs.tolist()
        self._known: dict[str, str] = {}

    def read(self, observed: str) -> str:
        """The likeliest reading of a lower-case string."""
        found = self._known.get(observed)
        if found is None:
            if len(self._known) > 100_000:
                self._known.clear()
            found = self._known[observed] = self._search(observed)
        return found

    def _search(self, observed: str) -> str:
        costs = self._costs
        # State: last two classes of the reading; value: cost and reading.
        # Readings are chains of (chain before, letter), so that long strings take linear time.
        states: dict[tuple[int, int], tuple[float, tuple | None]] = {(_BOUNDARY, _BOUNDARY): (0.0, None)}
        before = ""
        for c in observed:
            options: list[tuple[str, float]]
            if c.isalpha():
                options = [(c, 1.0), ("", _REPEATED)] if c == before else [(c, 0.0)]
            elif c in LEET:
                options = [(x, _REPLACED) for x in LEET[c]] + [("", _ADDED)]
            elif c in SEPARATORS:
                options = [("", _SPLIT), (" ", _BETWEEN)]
            else:
                options = [(c, 0.0)]
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (cost, reading) in states.items():
                for letter, price in options:
                    if letter:
                        k = ord(letter) - 96 if "a" <= letter <= "z" else (_OTHER if letter.isalpha() else _BOUNDARY)
                        state, total = (b, k), cost + price + costs[a][b][k]
                    else:
                        state, total = (a, b), cost + price
                    if state not in reached or total < reached[state][0]:
                        reached[state] = (total, (reading, letter) if letter else reading)
            states, before = reached, c
        _, (_, reading) = min(states.items(), key=lambda s: s[1][0] + costs[s[0][0]][s[0][1]][_BOUNDARY])
        letters = []
        while reading:
            reading, letter = reading
            letters.append(letter)
        return "".join(reversed(letters))

    def words(self, text: str) -> set[str]:
        """The different words of a text in lower case, disguised ones restored."""
        text = text.lower()
        found: set[str] = set()
        for loose in _LOOSE_RUN.findall(text):
            for spaced in {" ".join(loose.split()), *_SPACED_RUN.findall(loose)}:
                found.update(self.read(spaced).split())
        for token in set(text.split()):
            if _INNER.search(token):
                found.update(self.read(token.strip(".,;:?\"'()[]{}<>*%&#-_/\\=~")).split())
            found.add(token.strip(_EDGES))
        return found


def grams(words: Iterable[str], telling: np.ndarray | None = None) -> np.ndarray:
    """Buckets of the runs of letters from all positions of the words; blanks mark the ends of a word.

    With ``telling``, a flag for each bucket, only those whose flag is set.
    """
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    letter = codes != ord(" ")
    hashed, within, found = codes * _MULTIPLIER, np.ones(len(codes), bool), [np.zeros(0, np.int64)]
    # Runs of n letters are those of n - 1 letters with one more; all but the outer two are no blanks.
    for n in range(2, min(GRAMS[-1], len(codes)) + 1):
        hashed = (hashed[:-1] + codes[n - 1 :]) * _MULTIPLIER
        within = within[:-1] & letter[n - 2 : -1] if n > 2 else within[:-1]
        if n in GRAMS:
            buckets = (hashed[within] >> _SHIFT).astype(np.int64)
            found.append(buckets if telling is None else buckets[telling[buckets]])
    return np.unique(np.concatenate(found))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, as texts may be long."""
    for whole in batches:
        for at in range(0, whole.num_rows, 200):
            yield whole.slice(at, 200)


def _restore(costs: np.ndarray):
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(costs)
        for batch in _slices(batches):
            found = [sorted(decoder.words(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.string()))], ["toxic", "words"])

    return restore


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic documents of a partition hold each bucket."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in _slices(batches):
        for toxic, words in zip(batch.column("toxic").to_pylist(), batch.column("words").to_pylist()):
            counts[toxic, grams(words)] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])], ["gram", "c", "t"])


def _describe(kept: list[int]):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = np.zeros(BUCKETS, bool)
        telling[kept] = True
        for batch in _slices(batches):
            found = [grams(words, telling) for words in batch.column("words").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.int32()))], ["toxic", "grams"])

    return describe


def fit_logistic(rows: list[np.ndarray], features: int, y: np.ndarray, times: np.ndarray, penalty: float) -> np.ndarray:
    """Weights of a logistic regression; the last one is the constant, which has no penalty.

    Row i occurs ``times[i]`` times and names the features that it has. Newton's steps are solved by
    conjugate gradients, so that memory grows with the features named and not with their square.
    """
    column = np.concatenate([np.append(row, features) for row in rows]).astype(np.int64)
    at = np.repeat(np.arange(len(rows)), [len(row) + 1 for row in rows])
    ridge = np.append(np.full(features, penalty), 1e-6)

    def margins(w: np.ndarray) -> np.ndarray:
        return np.bincount(at, w[column], len(rows))

    def gathered(of_rows: np.ndarray) -> np.ndarray:
        return np.bincount(column, of_rows[at], features + 1)

    def loss(w: np.ndarray) -> float:
        m = margins(w)
        return float(times @ (np.logaddexp(0, m) - y * m) + ridge @ (w * w) / 2)

    w = np.zeros(features + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(margins(w), -30, 30)))
        rest = gathered(times * (y - p)) - ridge * w
        curve = times * p * (1 - p)
        scale = gathered(curve) + ridge
        step, enough = np.zeros_like(w), 1e-12 * (rest @ (rest / scale))
        ahead = rest / scale
        left = rest @ ahead
        for _ in range(200):
            if left <= enough:
                break
            bent = gathered(curve * margins(ahead)) + ridge * ahead
            length = left / (ahead @ bent)
            step, rest = step + length * ahead, rest - length * bent
            before, left = left, rest @ (rest / scale)
            ahead = rest / scale + left / before * ahead
        now = loss(w)
        while loss(w + step) > now and np.abs(step).max() > 1e-6:
            step = step / 2
        w = w + step
        if np.abs(step).max() < 1e-4:
            break
    return w


def fit_toxicity(labelled: DataFrame, costs: np.ndarray, penalty: float = 1.0) -> tuple[float, dict[int, float]]:
    """The constant and the weights of telling buckets, from ``text`` and ``toxic`` (0 or 1).

    ``labelled`` is a bounded sample. Every bucket that tells is weighed; their number is bounded by
    ``BUCKETS``. Without both labels in the sample, every document gets its one label.
    """
    restored = materialize(labelled.mapInArrow(_restore(costs), "toxic int, words array<string>"), "restored-labels")
    toxic, total = restored.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count(F.lit(1))).first()
    clean = total - toxic
    if not toxic or not clean:
        return (30.0 if toxic else -30.0), {}
    counts = restored.mapInArrow(_count_grams, "gram bigint, c bigint, t bigint").groupBy("gram").agg(F.sum("c").alias("c"), F.sum("t").alias("t"))
    # How much better toxic and clean rates explain the counts than one rate does.
    rate = (F.col("t") + F.col("c")) / F.lit(float(total))
    gain = F.col("t") * F.log(F.col("t") / F.lit(float(toxic)) / rate) + F.when(
        F.col("c") > 0, F.col("c") * F.log(F.col("c") / F.lit(float(clean)) / rate)
    ).otherwise(0.0)
    telling = counts.where((F.col("t") >= 3) & (F.col("t") / toxic > 3 * F.col("c") / clean)).where(gain > TELLING)
    kept = sorted(r["gram"] for r in telling.select("gram").collect())
    if not kept:
        return math.log(toxic / clean), {}
    # Most documents have few telling runs, so there are far fewer different rows than documents.
    described = restored.mapInArrow(_describe(kept), "toxic int, grams array<int>")
    kinds = described.groupBy("toxic", "grams").agg(F.count(F.lit(1)).alias("times")).orderBy("toxic", "grams").toPandas()
    rows = [np.searchsorted(kept, found) for found in kinds["grams"]]
    weights = fit_logistic(rows, len(kept), kinds["toxic"].to_numpy(float), kinds["times"].to_numpy(float), penalty)
    return float(weights[-1]), dict(zip(kept, weights[:-1].tolist()))


def _score(costs: np.ndarray, constant: float, weights: dict[int, float], name: str):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder, weight = Decoder(costs), np.zeros(BUCKETS)
        weight[np.array(list(weights), np.int64)] = list(weights.values())
        telling = weight != 0
        for batch in _slices(batches):
            sums = [constant + weight[grams(decoder.words(t or ""), telling)].sum() for t in batch.column("text").to_pylist()]
            scores = [1 / (1 + math.exp(-min(max(s, -30.0), 30.0))) for s in sums]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["text"]).columns, batch.column("text"), pa.array(scores, pa.float64())],
                [*[c for c in batch.schema.names if c != "text"], "text", name],
            )

    return score


def held_out(doc_id: Column) -> Column:
    """Documents kept out of training, to measure on."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0


def training_sample(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """``text`` and ``toxic`` of at most ``rows`` labelled documents that are not held out."""
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    usable = usable.where(~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").select("toxic", "text")


def _scored(docs: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """``docs``, its text last, with the score in the column ``name``."""
    costs = letter_model(docs)
    constant, weights = fit_toxicity(training_sample(docs, labels), costs)
    rows = docs.select(*[c for c in docs.columns if c != "text"], "text")
    return rows.mapInArrow(_score(costs, constant, weights, name), T.StructType([*rows.schema.fields, T.StructField(name, T.DoubleType())]))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from its whole text alone.

    Null and empty texts get the score of a text without any telling word. Repeated rows are scored
    alike. An empty table gives an empty result, and without labels every score is near 0.
    """
    return _scored(docs.select("doc_id", "text"), labels, "score").select("doc_id", "score")


def drop_toxic(docs: DataFrame, labels: DataFrame, most: float = 0.5) -> DataFrame:
    """The documents that score below ``most``, with all their columns, whatever these are named."""
    return _scored(docs, labels, _OWN_SCORE).where(F.col(_OWN_SCORE) < most).select(docs.columns)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and prediction for every document, and whether its label was held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    scored = score_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
