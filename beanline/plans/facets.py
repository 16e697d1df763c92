"""Data behind the dashboard's region filter and its score-versus-price scatter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.plans.cleaning import cleaned_catalog
from beanline.sources.tables import read_table


def facet_values(cleaned: DataFrame) -> DataFrame:
    """Distinct growing regions as they stand; NULL is one value when any line lacks a region."""
    return cleaned.select("origin_region").distinct()


def facet_points(cleaned: DataFrame, regions: Sequence[str] | None = None) -> DataFrame:
    """Scatter points of the lines in the chosen regions.

    With no choice every region is selected (every non-NULL value). An empty
    choice shows nothing, and a NULL region never passes the filter.
    """
    if regions is None:
        chosen = cleaned.filter(F.col("origin_region").isNotNull())
    else:
        chosen = cleaned.filter(F.col("origin_region").isin(list(dict.fromkeys(regions))))
    return chosen.select("line_id", "sca_points", "price_eur", "origin_region")


def facet_counts_for_queries(taste_queries: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Number of scatter points each logged region selection would show.

    Lines are counted per region first (one row per region), so each query only
    sums the counts of its distinct selected regions.
    """
    per_region = cleaned.groupBy("origin_region").agg(F.count(F.lit(1)).alias("n_lines"))
    queries = taste_queries.filter(F.col("regions").isNotNull()).dropDuplicates(["query_id"])
    picked = queries.select("query_id", F.explode(F.array_distinct("regions")).alias("origin_region"))
    matched = picked.join(per_region, "origin_region").groupBy("query_id").agg(F.sum("n_lines").alias("n_points"))
    return (
        queries.select("query_id")
        .join(matched, "query_id", "left")
        .select("query_id", F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"))
    )


def facet_values_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return facet_values(cleaned_catalog(spark, data_dir))


def facet_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return facet_points(cleaned_catalog(spark, data_dir))


def facet_counts_for_queries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return facet_counts_for_queries(read_table(spark, data_dir, "taste_queries"), cleaned_catalog(spark, data_dir))


# Reference SQL (DuckDB).
def _facet_sql() -> dict[str, str]:
    from beanline.plans.cleaning import CLEANED_CATALOG_SQL

    cleaned = f"({CLEANED_CATALOG_SQL})"
    return {
        "values": f"SELECT DISTINCT origin_region FROM {cleaned}",
        "points": f"SELECT line_id, sca_points, price_eur, origin_region FROM {cleaned} WHERE origin_region IS NOT NULL",
        "counts": f"""
WITH q AS (SELECT DISTINCT query_id, regions FROM taste_queries WHERE regions IS NOT NULL),
picked AS (SELECT DISTINCT query_id, unnest(regions) AS origin_region FROM q),
per_region AS (SELECT origin_region, count(*) AS n FROM {cleaned} GROUP BY origin_region)
SELECT q.query_id, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS n_points
FROM q LEFT JOIN picked x ON x.query_id = q.query_id
LEFT JOIN per_region p ON p.origin_region = x.origin_region
GROUP BY q.query_id""",
        "region_counts": f"SELECT origin_region, CAST(count(*) AS BIGINT) AS n_lines FROM {cleaned} GROUP BY origin_region",
    }


_SQL = _facet_sql()
FACET_VALUES_SQL = _SQL["values"]
FACET_POINTS_SQL = _SQL["points"]
FACET_COUNTS_FOR_QUERIES_SQL = _SQL["counts"]
REGION_LINE_COUNTS_SQL = _SQL["region_counts"]
