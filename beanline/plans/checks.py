"""Checks that the normalization loses nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.tags import distinct_tokens
from beanline.operators.numbering import with_gapless_id
from beanline.plans.catalog import coffee_notes
from beanline.plans.star import Star, star_from_dir

COMPARED = (
    "title", "roaster_name", "roaster_country", "origin_country", "origin_region", "process",
    "altitude", "sca_points", "price_eur", "description",
)


def rejoin_check(star: Star) -> DataFrame:
    """One row: cleaned lines, lines restored exactly by rejoining the star, and the difference.

    The cleaned lines are numbered independently of the star build, so a fact
    numbered out of ``line_id`` order shows up as mismatches. Comparisons are
    NULL-safe, and Spark's equality treats NaN as equal to NaN.
    """
    expected = with_gapless_id(
        star.cleaned.select(*COMPARED, "line_id", "tasting_notes"),
        [F.col("line_id").asc()],
        "coffee_id",
        derived={"notes": F.array_sort(distinct_tokens(F.col("tasting_notes")))},
    )
    restored = (
        star.coffee.join(star.roaster, "roaster_id")
        .join(star.origin, "origin_id")
        .join(coffee_notes(star), "coffee_id", "left")
        .select(
            "coffee_id",
            *[F.col(c).alias(f"r_{c}") for c in COMPARED],
            F.coalesce("notes", F.array().cast("array<string>")).alias("r_notes"),
        )
    )
    same = F.lit(True)
    for c in (*COMPARED, "notes"):
        same = same & F.col(c).eqNullSafe(F.col(f"r_{c}"))
    # A line is restored by exactly one coffee row; a repeated row would double it on rejoining.
    compared = expected.join(restored, "coffee_id", "left").groupBy("coffee_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(same, F.lit(False))).alias("equal")
    )
    return compared.agg(
        F.count(F.lit(1)).alias("n_cleaned"),
        F.count_if((F.col("rows") == 1) & (F.col("equal") == 1)).alias("n_restored"),
    ).select(
        F.col("n_cleaned").cast("bigint"),
        F.col("n_restored").cast("bigint"),
        (F.col("n_cleaned") - F.col("n_restored")).cast("bigint").alias("n_mismatched"),
    )


def star_rejoin_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejoin_check(star_from_dir(spark, data_dir))


# Reference SQL (DuckDB): the same comparison over the star tables of beanline.plans.star.
def _rejoin_sql() -> str:
    from beanline.plans.star import STAR_CTES

    same = " AND ".join(f"e.{c} IS NOT DISTINCT FROM r.{c}" for c in COMPARED)
    return f"""WITH {STAR_CTES},
expected AS (SELECT coffee_id, {', '.join(COMPARED)}, list_sort(notes) AS notes FROM numbered),
restored AS (
  SELECT c.coffee_id, c.title, r.roaster_name, r.roaster_country, o.origin_country, o.origin_region,
         c.process, c.altitude, c.sca_points, c.price_eur, c.description,
         coalesce((SELECT list_sort(list(t.note)) FROM coffee_tasting_note b JOIN tasting_note t USING (note_id)
                   WHERE b.coffee_id = c.coffee_id), []) AS notes
  FROM coffee c JOIN roaster r USING (roaster_id) JOIN origin o USING (origin_id)
)
SELECT CAST(count(*) AS BIGINT) AS n_cleaned,
       CAST(count(*) FILTER (WHERE {same} AND e.notes = r.notes) AS BIGINT) AS n_restored,
       CAST(count(*) - count(*) FILTER (WHERE {same} AND e.notes = r.notes) AS BIGINT) AS n_mismatched
FROM expected e LEFT JOIN restored r USING (coffee_id)"""


REJOIN_CHECK_SQL = _rejoin_sql()
