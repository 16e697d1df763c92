"""Offer history: the current catalog (latest export of each offer wins) and price changes.

An offer is identified by its cleaned ``(roaster_name, roaster_country, title)``;
NULL matches NULL, while case and inner spacing matter.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from beanline.operators.numbering import materialize, with_gapless_id
from beanline.plans.cleaning import CLEANED_COLUMNS, clean_lines, cleaned_catalog
from beanline.session import scratch_path
from beanline.sources.tables import EXPORT_SCHEMA, read_table

OFFER_KEYS = ("roaster_name", "roaster_country", "title")
OFFER_VALUES = (
    "line_id", "exported_at", "origin_country", "origin_region", "process", "altitude",
    "sca_points", "price_eur", "description", "tasting_notes",
)
_MERGED_LINES = StructType([StructField("line_id", LongType()), StructField("line_hash", LongType())])
CURRENT_COLUMNS = [*OFFER_KEYS, *OFFER_VALUES, "first_exported_at", "n_lines"]


def offers_of(cleaned: DataFrame) -> DataFrame:
    """One row per offer among ``cleaned`` lines, from its latest line (ties: larger ``line_id``).

    ``max_by`` over a struct is aggregated map-side, so an offer repeated across
    many lines costs one row per task before the shuffle.
    """
    latest = F.max_by(F.struct(*OFFER_VALUES), F.struct("exported_at", "line_id"))
    return (
        cleaned.groupBy(*OFFER_KEYS)
        .agg(
            latest.alias("latest"),
            F.min("exported_at").alias("first_exported_at"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .select(*OFFER_KEYS, "latest.*", "first_exported_at", "n_lines")
    )


def merge_offers(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two offer tables of the same shape: latest line wins, first export and counts combine.

    Of two lines with the same time and ``line_id``, a line and its correction, that of ``incoming`` wins.
    """
    both = current.withColumn("__new", F.lit(0)).unionByName(incoming.withColumn("__new", F.lit(1)))
    latest = F.max_by(F.struct(*OFFER_VALUES), F.struct("exported_at", "line_id", "__new"))
    return (
        both.groupBy(*OFFER_KEYS)
        .agg(
            latest.alias("latest"),
            F.min("first_exported_at").alias("first_exported_at"),
            F.sum("n_lines").cast("bigint").alias("n_lines"),
        )
        .select(*OFFER_KEYS, "latest.*", "first_exported_at", "n_lines")
    )


class CurrentCatalogTable:
    """The current catalog, stored in parts below ``table_dir`` so that a merge rewrites only those it touches.

    Offers are dealt over ``parts`` by their keys. A part holds its offers and the keys of the lines
    merged into them: the ``line_id`` and a hash of the whole line. A line that comes again is skipped,
    while a changed line under an old id is merged. A merge writes the parts that receive lines into
    a folder of its own and then a manifest, which says for every part the folder that holds it. Readers
    of an older manifest are never disturbed, and a merge that fails leaves nothing but unused files.

    ``parts`` is fixed when the table is made; a part should stay within some hundred megabytes.
    """

    def __init__(self, spark: SparkSession, table_dir: str, parts: int = 64):
        self.spark = spark
        self.table_dir = table_dir.rstrip("/")
        self.parts = parts

    def _manifests(self) -> list[str]:
        """Folders of the complete merges, oldest first."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.table_dir)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            return []
        found = [status.getPath() for status in fs.listStatus(path)]
        return sorted(p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "manifest/_SUCCESS")))

    def folders(self) -> dict[int, str]:
        """For every part that has offers, the name of the folder that holds it."""
        done = self._manifests()
        if not done:
            return {}
        return dict(self.spark.read.parquet(f"{self.table_dir}/{done[-1]}/manifest").select("part", "folder").collect())

    def _read(self, kind: str, schema: StructType, folders: Mapping[int, str]) -> DataFrame:
        paths = [f"{self.table_dir}/{folder}/{kind}/part={part}" for part, folder in folders.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, order: str, path: str) -> None:
        # Ranges keep the files few and spread a large part over several tasks.
        rows.repartitionByRange("part", order).write.partitionBy("part").parquet(path)

    def offers(self) -> DataFrame:
        """All current offers."""
        return self._read("offers", self._offer_schema(), self.folders()).select(*CURRENT_COLUMNS)

    def _offer_schema(self) -> StructType:
        return offers_of(clean_lines(self.spark.createDataFrame([], EXPORT_SCHEMA))).schema

    def merge(self, export_lines: DataFrame) -> DataFrame:
        """Merge ``export_lines`` (whole export files or parts of them) and return all current offers."""
        part = F.pmod(F.xxhash64(*OFFER_KEYS), F.lit(self.parts)).cast("int")
        lines = clean_lines(export_lines).withColumn("line_hash", F.xxhash64(*CLEANED_COLUMNS)).withColumn("part", part)
        lines = materialize(lines.dropDuplicates(["line_id", "line_hash"]), "merged-lines")
        folders = self.folders()
        # At most one row for each part.
        touched = {r["part"] for r in lines.select("part").distinct().collect()}
        merged = self._read("lines", _MERGED_LINES, {p: f for p, f in folders.items() if p in touched})
        fresh = materialize(lines.join(merged, ["line_id", "line_hash"], "left_anti"), "fresh-lines")
        touched = {r["part"] for r in fresh.select("part").distinct().collect()}
        if touched:
            folder = f"m{len(self._manifests()) + 1:06d}-{uuid.uuid4().hex[:12]}"
            old = {p: f for p, f in folders.items() if p in touched}
            incoming = offers_of(fresh)
            offers = merge_offers(self._read("offers", incoming.schema, old), incoming).withColumn("part", part)
            self._write(offers, "title", f"{self.table_dir}/{folder}/offers")
            merged = [self._read("lines", _MERGED_LINES, {p: f}).withColumn("part", F.lit(p)) for p, f in old.items()]
            keys = reduce(DataFrame.unionByName, merged, fresh.select("line_id", "line_hash", "part"))
            self._write(keys, "line_id", f"{self.table_dir}/{folder}/lines")
            rows = [(p, folder if p in touched else folders[p]) for p in sorted({*folders, *touched})]
            self.spark.createDataFrame(rows, "part int, folder string").coalesce(1).write.parquet(f"{self.table_dir}/{folder}/manifest")
        return self.offers()


def listing_price_changes(cleaned: DataFrame) -> DataFrame:
    """Every line at which an offer's price differs from the offer's previous line.

    Lines of an offer are ordered by ``exported_at`` then ``line_id``. Instead
    of a window per offer (one task for an offer holding a large share of all
    lines), all lines get one gap-free position in (offer, time, line) order;
    range partitioning splits even the largest offer across tasks, and each
    line meets its predecessor through an equi-join on position. Spark's
    equality treats NaN as equal to NaN and different from every number.
    """
    order = [
        *[F.col(k).asc_nulls_last() for k in OFFER_KEYS],
        F.col("exported_at").asc(),
        F.col("line_id").asc(),
    ]
    lines = cleaned.select(*OFFER_KEYS, "line_id", "exported_at", "price_eur")
    positioned = with_gapless_id(lines, order, "pos")
    previous = positioned.select(
        (F.col("pos") + 1).alias("pos"),
        *[F.col(k).alias(f"prev_{k}") for k in OFFER_KEYS],
        F.col("price_eur").alias("old_price"),
    )
    paired = positioned.join(previous, "pos")
    same_offer = F.lit(True)
    for k in OFFER_KEYS:
        same_offer = same_offer & F.col(k).eqNullSafe(F.col(f"prev_{k}"))
    changed = paired.filter(same_offer & (F.col("old_price") != F.col("price_eur")))
    return changed.select(*OFFER_KEYS, "line_id", "exported_at", "old_price", F.col("price_eur").alias("new_price"))


def upsert_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every export of ``coffee_export`` into a new current-catalog table."""
    return CurrentCatalogTable(spark, scratch_path(spark, "current_catalog")).merge(read_table(spark, data_dir, "coffee_export"))


def listing_price_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_price_changes(cleaned_catalog(spark, data_dir))


# Reference SQL (DuckDB).
def _history_sql() -> dict[str, str]:
    from beanline.plans.cleaning import CLEANED_CATALOG_SQL

    offer = "roaster_name, roaster_country, title"
    values = ", ".join(OFFER_VALUES)
    return {
        "current": f"""
SELECT {offer}, {values}, first_exported_at, n_lines FROM (
  SELECT *,
         row_number() OVER (PARTITION BY {offer} ORDER BY exported_at DESC, line_id DESC) AS pick,
         min(exported_at) OVER (PARTITION BY {offer}) AS first_exported_at,
         CAST(count(*) OVER (PARTITION BY {offer}) AS BIGINT) AS n_lines
  FROM ({CLEANED_CATALOG_SQL})
) WHERE pick = 1""",
        "changes": f"""
SELECT {offer}, line_id, exported_at, old_price, price_eur AS new_price FROM (
  SELECT *, lag(price_eur) OVER (PARTITION BY {offer} ORDER BY exported_at, line_id) AS old_price
  FROM ({CLEANED_CATALOG_SQL})
) WHERE old_price IS NOT NULL AND old_price <> price_eur""",
    }


_SQL = _history_sql()
CURRENT_CATALOG_SQL = _SQL["current"]
PRICE_CHANGES_SQL = _SQL["changes"]
