"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Within a source every document has the same expected
number of copies, target / source size. The documents are laid in a row ordered by length, their
expected copies are summed from the left, one random offset is added, and a document is emitted
once for each whole number its interval crosses. The row ordered by length makes every stretch of
lengths represented, so the words taken stay close to the target.

Positions within a source come from a range shuffle, so a source with a third of all documents is
spread over many tasks. What is gathered in one place has one row per source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beanline.operators.numbering import materialize, with_gapless_id
from beanline.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
# Offsets drawn per source; the one whose words come nearest to the target is used.
DRAWS = 32


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Targets from one row per source (``source``, ``source_size``).

    Sources ordered by code point, null last, weigh ``weights`` in turn. Together they get
    ``share`` times all words; no source gets more than ``max_repeats`` times its own, and what
    one leaves is shared among the others by weight.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1))
    weighed = weighed.withColumn("most", (F.col("source_size") * max_repeats).cast("double"))
    everything = Window.partitionBy()
    # Sources fill up in the order of most / weight. The level (words per unit of weight) left for
    # the rest rises with each source that fills up, and is highest once no further one does.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    words = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (words - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    target = F.least("most", F.col("level") * F.col("weight"))
    return levelled.select("source", "source_size", target.alias("target"))


def _copies(draw: int) -> F.Column:
    """Whole numbers crossed by a document's interval of expected copies, for one offset."""
    # A multiple of 2^-20 keeps position + offset exact.
    offset = F.pmod(F.xxhash64("source", F.lit(draw)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    up_to = lambda place: F.floor(F.col("expected") * place + offset)
    return F.least(up_to(F.col("place")) - up_to(F.col("place") - 1), F.ceil("expected"))


def mix_sources(
    rows: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Number of copies of each row: adds ``source_size``, ``target`` and ``copies``.

    ``rows`` is a narrow table with ``doc_id``, ``source`` (null is a source of its own) and
    ``size`` in words. Rows without words are taken like any other document of length 0. Equal
    rows are sampled one by one. Reruns give the same copies. An empty table gives an empty result.
    """
    rows = materialize(rows.select("doc_id", "source", "size"), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    targets = source_targets(sizes.drop("n"), weights, share, max_repeats)
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("source", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    sources = materialize(
        targets.alias("t").join(firsts.alias("f"), F.col("t.source").eqNullSafe(F.col("f.source"))).select("t.*", "earlier"),
        "mix-targets",
    )
    numbered = with_gapless_id(rows, [F.col("source").asc_nulls_last(), "size", F.xxhash64("doc_id"), "doc_id"], "number")
    placed = (
        numbered.alias("r")
        .join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("r.*", "source_size", "target", (F.col("number") - F.col("earlier")).alias("place"))
        .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0)))
    )
    off_target = [
        F.struct(F.abs(F.sum(F.col("size") * _copies(k)) - F.first("target")).alias("off"), F.lit(k).alias("draw"))
        for k in range(DRAWS)
    ]
    draws = placed.groupBy("source").agg(F.least(*off_target).alias("best")).select("source", F.col("best.draw").alias("draw"))
    drawn = placed.alias("p").join(draws.alias("d"), F.col("p.source").eqNullSafe(F.col("d.source"))).select("p.*", "draw")
    offset_copies = F.element_at(F.array(*[_copies(k) for k in range(DRAWS)]), F.col("draw") + 1)
    return drawn.select("doc_id", "source", "size", "source_size", "target", offset_copies.cast("bigint").alias("copies"))


def words_in(text: str) -> F.Column:
    """Words of a text column as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, repeated where a source is over-sampled.

    Rows that share ``doc_id``, source and length are drawn alike.
    """
    sized = docs.withColumn("__words", words_in("text"))
    copies = mix_sources(sized.select("doc_id", "source", F.col("__words").alias("size")))
    copies = copies.groupBy("doc_id", "source", "size").agg(F.max("copies").alias("__copies")).where("__copies > 0")
    same = (
        F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
        & F.col("d.source").eqNullSafe(F.col("c.source"))
        & (F.col("d.__words") == F.col("c.size"))
    )
    drawn = sized.alias("d").join(copies.hint("shuffle_hash").alias("c"), same)
    repeated = drawn.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
    return repeated.select(*[F.col(f"d.`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words of it that the mix takes, beside its source's target."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    mixed = mix_sources(docs.select("doc_id", "source", words_in("text").alias("size")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
