"""Data-quality views of the raw exports, to review before and after normalizing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.plans.cleaning import REQUIRED_COLUMNS, clean_lines, cleaned_catalog
from beanline.plans.history import OFFER_KEYS
from beanline.sources.tables import read_table


def roaster_country_conflicts(cleaned: DataFrame) -> DataFrame:
    """Roaster names seen with more than one country among cleaned lines.

    The star schema keys a roaster by name and country, so such names become
    several roasters; spelling variants of one country show up here. Pairs
    are counted first (aggregated map-side), so a roaster with most of the
    lines costs one row per country.
    """
    pairs = cleaned.groupBy("roaster_name", "roaster_country").agg(F.count(F.lit(1)).alias("n"))
    per_name = pairs.groupBy("roaster_name").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.sort_array(F.collect_list("roaster_country")).alias("countries"),
        F.sum("n").cast("bigint").alias("n_lines"),
    )
    return per_name.filter(F.col("n_countries") > 1).select(
        "roaster_name", F.col("n_countries").cast("bigint"), "countries", "n_lines"
    )


def export_file_summary(lines: DataFrame) -> DataFrame:
    """Per export file: its export time, lines, lines kept and dropped by cleaning, and distinct offers kept."""
    kept = F.lit(True)
    for c in REQUIRED_COLUMNS:
        kept = kept & F.col(c).isNotNull()
    per_file = lines.groupBy("export_file").agg(
        F.min("exported_at").alias("exported_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kept).alias("n_kept"),
    )
    offers = (
        clean_lines(lines)
        .groupBy("export_file", *OFFER_KEYS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("export_file")
        .agg(F.count(F.lit(1)).alias("n_offers"))
    )
    return per_file.join(offers, "export_file", "left").select(
        "export_file",
        "exported_at",
        F.col("n_lines").cast("bigint"),
        F.col("n_kept").cast("bigint"),
        (F.col("n_lines") - F.col("n_kept")).cast("bigint").alias("n_rejected"),
        F.coalesce("n_offers", F.lit(0)).cast("bigint").alias("n_offers"),
    )


def roaster_country_conflicts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return roaster_country_conflicts(cleaned_catalog(spark, data_dir))


def export_file_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_file_summary(read_table(spark, data_dir, "coffee_export"))


# Reference SQL (DuckDB).
def _quality_sql() -> dict[str, str]:
    from beanline.plans.cleaning import CLEANED_CATALOG_SQL

    return {
        "conflicts": f"""
SELECT roaster_name, CAST(count(*) AS BIGINT) AS n_countries, list_sort(list(roaster_country)) AS countries,
       CAST(sum(n) AS BIGINT) AS n_lines
FROM (SELECT roaster_name, roaster_country, count(*) AS n FROM ({CLEANED_CATALOG_SQL}) GROUP BY ALL)
GROUP BY roaster_name HAVING count(*) > 1""",
        "files": f"""
SELECT f.export_file, f.exported_at, f.n_lines, f.n_kept, f.n_lines - f.n_kept AS n_rejected,
       CAST(coalesce(o.n_offers, 0) AS BIGINT) AS n_offers
FROM (
  SELECT export_file, min(exported_at) AS exported_at, CAST(count(*) AS BIGINT) AS n_lines,
         CAST(count(*) FILTER (WHERE roaster_country IS NOT NULL AND origin_country IS NOT NULL
                               AND price_eur IS NOT NULL) AS BIGINT) AS n_kept
  FROM coffee_export GROUP BY export_file
) f LEFT JOIN (
  SELECT export_file, count(*) AS n_offers
  FROM (SELECT DISTINCT export_file, roaster_name, roaster_country, title FROM ({CLEANED_CATALOG_SQL}))
  GROUP BY export_file
) o USING (export_file)""",
    }


_SQL = _quality_sql()
ROASTER_COUNTRY_CONFLICTS_SQL = _SQL["conflicts"]
EXPORT_FILE_SUMMARY_SQL = _SQL["files"]
