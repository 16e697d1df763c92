"""Cleaning of raw catalog export lines.

One narrow stage: trim the text columns a shopper sees, parse altitude, add the
filled score and price, and drop lines missing a field the catalog needs. No
line is merged with another, so the job never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.text import digits_as_bigint, fill_null, strip_ascii
from beanline.session import stable_path
from beanline.sources.published import publish_tables
from beanline.sources.tables import read_exports, read_table, table_path

# Defaults for missing cupping scores and prices.
DEFAULT_SCA_POINTS = 82.0
DEFAULT_PRICE_EUR = 18.0
# Columns trimmed of leading and trailing ASCII white space.
TRIMMED_COLUMNS = ("title", "roaster_name", "roaster_country", "description")
# A line is kept only when all of these are present (NaN counts as present).
REQUIRED_COLUMNS = ("roaster_country", "origin_country", "price_eur")

CLEANED_COLUMNS = [
    "line_id", "export_file", "exported_at", "listed_at", "title", "roaster_name",
    "roaster_country", "origin_country", "origin_region", "process", "altitude",
    "sca_points", "price_eur", "description", "tasting_notes", "sca_points_filled",
    "price_eur_filled",
]
CLEANED_SCHEMA = (
    "line_id bigint, export_file string, exported_at timestamp, listed_at timestamp, title string, "
    "roaster_name string, roaster_country string, origin_country string, origin_region string, process string, "
    "altitude bigint, sca_points double, price_eur double, description string, tasting_notes string, "
    "sca_points_filled double, price_eur_filled double"
)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Cleaned export lines; repeated offers are kept."""
    cleaned = lines.withColumns(
        {
            **{c: strip_ascii(F.col(c)) for c in TRIMMED_COLUMNS},
            "altitude": digits_as_bigint(F.col("altitude")),
            "sca_points_filled": fill_null(F.col("sca_points"), DEFAULT_SCA_POINTS),
            "price_eur_filled": fill_null(F.col("price_eur"), DEFAULT_PRICE_EUR),
        }
    )
    keep = F.lit(True)
    for c in REQUIRED_COLUMNS:
        keep = keep & F.col(c).isNotNull()
    return cleaned.filter(keep).select(*CLEANED_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Export lines that cleaning drops, with which required field is missing."""
    missing = {
        "missing_roaster_country": F.col("roaster_country").isNull(),
        "missing_origin_country": F.col("origin_country").isNull(),
        "missing_price": F.col("price_eur").isNull(),
    }
    any_missing = missing["missing_roaster_country"] | missing["missing_origin_country"] | missing["missing_price"]
    return lines.filter(any_missing).select(
        "line_id", "export_file", *[m.alias(name) for name, m in missing.items()]
    )


def cleaned_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lines of the ``coffee_export`` table in ``data_dir`` (lazy, not written)."""
    return clean_lines(read_table(spark, data_dir, "coffee_export"))


def write_cleaned(lines: DataFrame, output_path: str) -> DataFrame:
    """Clean ``lines`` and write them as Parquet at ``output_path``, replacing earlier output.

    Returns the written table. Lines are written in ``line_id`` order within
    each file so that lookups by key can skip row groups.
    """
    clean_lines(lines).sortWithinPartitions("line_id").write.mode("overwrite").parquet(output_path)
    return lines.sparkSession.read.parquet(output_path)


def clean_exports(spark: SparkSession, source_path: str, output_path: str) -> DataFrame:
    """Read export lines (Parquet, declared schema) from ``source_path``, clean, write to ``output_path``."""
    return write_cleaned(read_exports(spark, source_path), output_path)


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job over ``coffee_export`` in ``data_dir``; its output replaces the previous one."""
    cleaned = clean_lines(read_exports(spark, table_path(data_dir, "coffee_export"))).select(*CLEANED_COLUMNS)
    folder = stable_path(spark, "cleaned_catalog")
    version = publish_tables(spark, {"cleaned": cleaned}, ["cleaned"], folder)
    return spark.read.parquet(f"{folder}/{version}/cleaned")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_lines(read_table(spark, data_dir, "coffee_export"))


# Reference SQL (DuckDB) for the cleaning rules, over a view named coffee_export.
_ASCII_WS_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

CLEANED_CATALOG_SQL = f"""
SELECT line_id, export_file, exported_at, listed_at,
       trim(title, {_ASCII_WS_SQL}) AS title,
       trim(roaster_name, {_ASCII_WS_SQL}) AS roaster_name,
       trim(roaster_country, {_ASCII_WS_SQL}) AS roaster_country,
       origin_country, origin_region, process,
       TRY_CAST(NULLIF(regexp_replace(altitude, '[^0-9]', '', 'g'), '') AS BIGINT) AS altitude,
       sca_points, price_eur,
       trim(description, {_ASCII_WS_SQL}) AS description,
       tasting_notes,
       coalesce(sca_points, 82.0::DOUBLE) AS sca_points_filled,
       coalesce(price_eur, 18.0::DOUBLE) AS price_eur_filled
FROM coffee_export
WHERE roaster_country IS NOT NULL AND origin_country IS NOT NULL AND price_eur IS NOT NULL
"""

REJECTED_LINES_SQL = """
SELECT line_id, export_file,
       roaster_country IS NULL AS missing_roaster_country,
       origin_country IS NULL AS missing_origin_country,
       price_eur IS NULL AS missing_price
FROM coffee_export
WHERE roaster_country IS NULL OR origin_country IS NULL OR price_eur IS NULL
"""
