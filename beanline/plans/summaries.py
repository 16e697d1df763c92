"""Catalog summaries for dashboards: note popularity, per-roaster and per-origin figures,
approximate breadth and price bands, and the price-versus-score trend line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.tags import tokens
from beanline.plans.cleaning import cleaned_catalog
from beanline.plans.star import Star, star_from_dir

# Relative standard deviation of the distinct-note estimate: 1%, so that a 10%
# error is ten standard deviations away.
DISTINCT_NOTES_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
PRICE_QUARTILES = (0.25, 0.5, 0.75)


def nan_poisoned_min(col: str) -> Column:
    """Minimum that is NaN as soon as one value is NaN (Spark orders NaN above every number)."""
    return F.when(F.count_if(F.isnan(col)) > 0, F.lit(float("nan"))).otherwise(F.min(col))


def note_popularity(star: Star) -> DataFrame:
    """Number of coffees carrying each vocabulary note."""
    counts = star.coffee_tasting_note.groupBy("note_id").agg(F.count(F.lit(1)).alias("n_coffees"))
    return star.tasting_note.join(counts, "note_id").select("note_id", "note", "n_coffees")


def roaster_summary(star: Star) -> DataFrame:
    """Per roaster: coffees, mean and best cupping score, cheapest and dearest price."""
    per_roaster = star.coffee.groupBy("roaster_id").agg(
        F.count(F.lit(1)).alias("n_coffees"),
        F.avg("sca_points").alias("mean_sca_points"),
        F.max("sca_points").alias("max_sca_points"),
        nan_poisoned_min("price_eur").alias("min_price_eur"),
        F.max("price_eur").alias("max_price_eur"),
    )
    return star.roaster.join(per_roaster, "roaster_id").select(
        "roaster_id", "roaster_name", "roaster_country", "n_coffees", "mean_sca_points",
        "max_sca_points", "min_price_eur", "max_price_eur",
    )


def origin_summary(star: Star) -> DataFrame:
    """Per origin: coffees, mean cupping score and price range."""
    per_origin = star.coffee.groupBy("origin_id").agg(
        F.count(F.lit(1)).alias("n_coffees"),
        F.avg("sca_points").alias("mean_sca_points"),
        nan_poisoned_min("price_eur").alias("min_price_eur"),
        F.max("price_eur").alias("max_price_eur"),
    )
    return star.origin.join(per_origin, "origin_id").select(
        "origin_id", "origin_country", "origin_region", "n_coffees", "mean_sca_points",
        "min_price_eur", "max_price_eur",
    )


def approx_distinct_notes_by_origin(cleaned: DataFrame) -> DataFrame:
    """Per origin country: exact line count and a HyperLogLog++ estimate of distinct notes.

    One pass: ``posexplode_outer`` keeps lines without tokens (as one NULL row),
    so the first position of each line counts the lines.
    """
    exploded = cleaned.select("origin_country", F.posexplode_outer(tokens(F.col("tasting_notes"))).alias("pos", "token"))
    return exploded.groupBy("origin_country").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_lines"),
        F.approx_count_distinct("token", DISTINCT_NOTES_RSD).alias("n_notes_approx"),
    )


def approx_price_quantiles_by_region(cleaned: DataFrame) -> DataFrame:
    """Per growing region (NULL as one): number of prices and approximate quartiles (NaN prices left out)."""
    priced = cleaned.filter(~F.isnan("price_eur"))
    quartiles = F.percentile_approx("price_eur", list(PRICE_QUARTILES), QUANTILE_ACCURACY)
    return (
        priced.groupBy("origin_region")
        .agg(F.count(F.lit(1)).alias("n_prices"), quartiles.alias("q"))
        .select(
            "origin_region",
            "n_prices",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def price_points_fit(cleaned: DataFrame) -> DataFrame:
    """Per origin country: least-squares line ``price_eur = intercept + slope * sca_points``.

    Points need both values present and not NaN. Fewer than two points, or all
    scores equal, leave slope and intercept NULL.
    """
    valid = (
        F.col("sca_points").isNotNull() & F.col("price_eur").isNotNull()
        & ~F.isnan("sca_points") & ~F.isnan("price_eur")
    )
    x = F.when(valid, F.col("sca_points"))
    y = F.when(valid, F.col("price_eur"))
    stats = cleaned.groupBy("origin_country").agg(
        F.count_if(valid).alias("n_points"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.covar_pop(x, y).alias("cxy"),
        F.var_pop(x).alias("vx"),
        # Merging partial variances leaves rounding errors, so equal scores are told by their range.
        (F.min(x) < F.max(x)).alias("spread"),
    )
    defined = F.coalesce(F.col("spread"), F.lit(False))
    slope = F.when(defined, F.col("cxy") / F.col("vx"))
    return stats.select(
        "origin_country",
        F.col("n_points").cast("bigint").alias("n_points"),
        slope.alias("slope"),
        F.when(defined, F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def note_popularity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return note_popularity(star_from_dir(spark, data_dir))


def roaster_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return roaster_summary(star_from_dir(spark, data_dir))


def origin_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return origin_summary(star_from_dir(spark, data_dir))


def approx_distinct_notes_by_origin_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_notes_by_origin(cleaned_catalog(spark, data_dir))


def approx_price_quantiles_by_region_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_price_quantiles_by_region(cleaned_catalog(spark, data_dir))


def price_points_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_points_fit(cleaned_catalog(spark, data_dir))


# Reference SQL (DuckDB). The approximate summaries have no exact reference.
def _summary_sql() -> dict[str, str]:
    from beanline.plans.cleaning import CLEANED_CATALOG_SQL
    from beanline.plans.star import STAR_CTES

    # NaN is tested through its text form: DuckDB's isnan() can be folded away by scan statistics.
    def nan(col: str) -> str:
        return f"(CAST({col} AS VARCHAR) = 'nan')"

    nan_min = f"CASE WHEN count(*) FILTER (WHERE {nan('price_eur')}) > 0 THEN 'NaN'::DOUBLE ELSE min(price_eur) END"
    return {
        "notes": f"""WITH {STAR_CTES}
SELECT note_id, note, CAST(count(DISTINCT coffee_id) AS BIGINT) AS n_coffees
FROM tasting_note JOIN coffee_tasting_note USING (note_id) GROUP BY note_id, note""",
        "roasters": f"""WITH {STAR_CTES}
SELECT roaster_id, roaster_name, roaster_country, CAST(count(*) AS BIGINT) AS n_coffees,
       avg(sca_points) AS mean_sca_points, max(sca_points) AS max_sca_points,
       {nan_min} AS min_price_eur, max(price_eur) AS max_price_eur
FROM coffee JOIN roaster USING (roaster_id) GROUP BY roaster_id, roaster_name, roaster_country""",
        "origins": f"""WITH {STAR_CTES}
SELECT origin_id, origin_country, origin_region, CAST(count(*) AS BIGINT) AS n_coffees,
       avg(sca_points) AS mean_sca_points, {nan_min} AS min_price_eur, max(price_eur) AS max_price_eur
FROM coffee JOIN origin USING (origin_id) GROUP BY origin_id, origin_country, origin_region""",
        "fit": f"""
SELECT origin_country, CAST(count(x) AS BIGINT) AS n_points,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 THEN covar_pop(y, x) / var_pop(x) END AS slope,
       CASE WHEN count(x) >= 2 AND var_pop(x) > 0 THEN avg(y) - covar_pop(y, x) / var_pop(x) * avg(x) END AS intercept
FROM (
  SELECT origin_country,
         CASE WHEN NOT {nan('sca_points')} AND NOT {nan('price_eur')} THEN sca_points END AS x,
         CASE WHEN NOT {nan('sca_points')} AND NOT {nan('price_eur')} THEN price_eur END AS y
  FROM ({CLEANED_CATALOG_SQL})
) GROUP BY origin_country""",
    }


_SQL = _summary_sql()
NOTE_POPULARITY_SQL = _SQL["notes"]
ROASTER_SUMMARY_SQL = _SQL["roasters"]
ORIGIN_SUMMARY_SQL = _SQL["origins"]
PRICE_POINTS_FIT_SQL = _SQL["fit"]
