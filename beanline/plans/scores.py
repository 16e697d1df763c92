"""Cupping scores with gaps filled from the offer's own history.

A flat default makes a good coffee sink in rankings whenever one export lacks its score. So a missing
score is first taken from the offer's nearest earlier line that has one. Later lines are never used:
what an export showed does not change afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.operators.carrying import with_last_known
from beanline.plans.cleaning import CLEANED_CATALOG_SQL, DEFAULT_SCA_POINTS, cleaned_catalog
from beanline.plans.history import OFFER_KEYS


def fill_scores(cleaned: DataFrame) -> DataFrame:
    """``line_id, sca_points_filled, score_line_id`` of every cleaned line.

    A score that is present stays, NaN and 0 included. NaN is no known score for later lines, 0 is.
    ``score_line_id`` is the line that the score comes from, NULL for the default.
    """
    points = F.col("sca_points")
    known = F.when(points.isNotNull() & ~F.isnan(points), F.struct("sca_points", "line_id"))
    lines = cleaned.select(*OFFER_KEYS, "exported_at", "line_id", "sca_points")
    filled = with_last_known(lines, OFFER_KEYS, ["exported_at", "line_id"], known, "known")
    own = points.isNotNull()
    return filled.select(
        "line_id",
        F.coalesce(points, F.col("known.sca_points"), F.lit(DEFAULT_SCA_POINTS)).alias("sca_points_filled"),
        F.when(own, F.col("line_id")).otherwise(F.col("known.line_id")).alias("score_line_id"),
    )


def fill_scores_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_scores(cleaned_catalog(spark, data_dir))


# Reference SQL (DuckDB).
FILLED_SCORES_SQL = f"""
SELECT line_id, coalesce(sca_points, known.points, {DEFAULT_SCA_POINTS}::DOUBLE) AS sca_points_filled,
       CASE WHEN sca_points IS NOT NULL THEN line_id ELSE known.line END AS score_line_id
FROM (
  SELECT line_id, sca_points,
         last_value(CASE WHEN sca_points IS NOT NULL AND NOT isnan(sca_points)
                         THEN struct_pack(points := sca_points, line := line_id) END IGNORE NULLS)
           OVER (PARTITION BY roaster_name, roaster_country, title ORDER BY exported_at, line_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS known
  FROM ({CLEANED_CATALOG_SQL})
)"""
