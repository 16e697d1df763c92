"""A tour of single-table operators over the penguin field survey.

Filters, projections, derived columns, schema-driven selectors, sorts with
positions, whole-table and grouped aggregates, and distinct keys. Every
function takes the survey table and returns a DataFrame; repeated survey rows
are kept unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.operators.numbering import with_gapless_id
from beanline.operators.selectors import select_matching, select_with_numeric
from beanline.sources.tables import read_table

PREVIEW_ROWS = 5


def head(obs: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    return obs.limit(n)


def adelie(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col("species") == "Adelie")


def adelie_on_torgersen(obs: DataFrame) -> DataFrame:
    return obs.filter((F.col("island") == "Torgersen") & (F.col("species") == "Adelie"))


def species_island_year(obs: DataFrame) -> DataFrame:
    return obs.select("species", "island", "year")


def with_bill_cm_and_continent(obs: DataFrame) -> DataFrame:
    return obs.withColumns(
        {"bill_length_cm": F.col("bill_length_mm") / 10, "continent": F.lit("Antarctica")}
    )


def bill_in_cm(obs: DataFrame) -> DataFrame:
    """Bill length in centimetres in place of millimetres, other columns kept in order."""
    return obs.withColumn("bill_length_cm", F.col("bill_length_mm") / 10).select(
        "species", "island", "bill_depth_mm", "flipper_length_mm", "body_mass_g", "sex", "year", "bill_length_cm"
    )


def drop_matching(obs: DataFrame, pattern: str = "bill_length_mm") -> DataFrame:
    """Derived survey columns, minus every column whose name contains a match of ``pattern``."""
    return select_matching(with_bill_cm_and_continent(obs), pattern, invert=True)


def island_and_numeric(obs: DataFrame) -> DataFrame:
    return select_with_numeric(obs, "island")


def by_flipper(obs: DataFrame, descending: bool = False) -> DataFrame:
    """Rows ordered by flipper length (NULLs last) with their 1-based ``position``."""
    flipper = F.col("flipper_length_mm")
    order = flipper.desc_nulls_last() if descending else flipper.asc_nulls_last()
    picked = obs.select("species", "island", "flipper_length_mm")
    return with_gapless_id(picked, [order], "position").select(
        "position", "species", "island", "flipper_length_mm"
    )


def mean_flipper(obs: DataFrame) -> DataFrame:
    return obs.agg(F.avg("flipper_length_mm").alias("mean_flipper_length_mm"))


def flipper_mean_and_bill_depth_max(obs: DataFrame) -> DataFrame:
    return obs.agg(
        F.avg("flipper_length_mm").alias("mean_flipper_length_mm"),
        F.max("bill_depth_mm").alias("max_bill_depth_mm"),
    )


def species(obs: DataFrame) -> DataFrame:
    return obs.select("species").distinct()


def species_and_island(obs: DataFrame) -> DataFrame:
    return obs.select("species", "island").distinct()


def mean_bill_by_group(obs: DataFrame) -> DataFrame:
    return obs.groupBy("species", "island").agg(F.avg("bill_length_mm").alias("mean_bill_length_mm"))


def bill_and_flipper_by_group(obs: DataFrame) -> DataFrame:
    return obs.groupBy("species", "island").agg(
        F.avg("bill_length_mm").alias("mean_bill_length_mm"),
        F.max("flipper_length_mm").alias("max_flipper_length_mm"),
    )


def max_female_mass_2008(obs: DataFrame) -> DataFrame:
    """Largest body mass of female penguins on each island in 2008."""
    females = obs.filter((F.col("sex") == "female") & (F.col("year") == 2008))
    return females.groupBy("island").agg(F.max("body_mass_g").alias("max_body_mass_g"))


def max_male_mass_by_year(obs: DataFrame) -> DataFrame:
    """Largest body mass of male penguins per island and year, positioned by year, then mass, then island."""
    males = obs.filter(F.col("sex") == "male")
    per_group = males.groupBy("island", "year").agg(F.max("body_mass_g").alias("max_body_mass"))
    order = [F.col("year").asc(), F.col("max_body_mass").asc_nulls_last(), F.col("island").asc()]
    return with_gapless_id(per_group, order, "position").select("position", "island", "year", "max_body_mass")


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "penguin_obs")


def penguins_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return head(_survey(spark, data_dir))


def penguins_filter_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return adelie(_survey(spark, data_dir))


def penguins_filter_island_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return adelie_on_torgersen(_survey(spark, data_dir))


def penguins_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_island_year(_survey(spark, data_dir))


def penguins_derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_bill_cm_and_continent(_survey(spark, data_dir))


def penguins_derive_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_in_cm(_survey(spark, data_dir))


def penguins_drop_by_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_matching(_survey(spark, data_dir))


def penguins_island_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return island_and_numeric(_survey(spark, data_dir))


def penguins_sort_flipper_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_flipper(_survey(spark, data_dir))


def penguins_sort_flipper_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    return by_flipper(_survey(spark, data_dir), descending=True)


def penguins_mean_flipper(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_flipper(_survey(spark, data_dir))


def penguins_global_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return flipper_mean_and_bill_depth_max(_survey(spark, data_dir))


def penguins_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return species(_survey(spark, data_dir))


def penguins_species_island(spark: SparkSession, data_dir: str) -> DataFrame:
    return species_and_island(_survey(spark, data_dir))


def penguins_mean_bill_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_bill_by_group(_survey(spark, data_dir))


def penguins_bill_flipper_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return bill_and_flipper_by_group(_survey(spark, data_dir))


def penguins_max_female_mass_2008(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_female_mass_2008(_survey(spark, data_dir))


def penguins_max_male_mass_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_male_mass_by_year(_survey(spark, data_dir))


# Reference SQL (DuckDB) over a view named penguin_obs. Previews and sorts
# whose order among ties is open have no exact reference.
ADELIE_SQL = "SELECT * FROM penguin_obs WHERE species = 'Adelie'"
ADELIE_ON_TORGERSEN_SQL = "SELECT * FROM penguin_obs WHERE island = 'Torgersen' AND species = 'Adelie'"
SPECIES_ISLAND_YEAR_SQL = "SELECT species, island, year FROM penguin_obs"
BILL_CM_AND_CONTINENT_SQL = (
    "SELECT *, bill_length_mm / 10 AS bill_length_cm, 'Antarctica' AS continent FROM penguin_obs"
)
BILL_IN_CM_SQL = (
    "SELECT species, island, bill_depth_mm, flipper_length_mm, body_mass_g, sex, year, "
    "bill_length_mm / 10 AS bill_length_cm FROM penguin_obs"
)
WITHOUT_BILL_MM_SQL = (
    "SELECT species, island, bill_depth_mm, flipper_length_mm, body_mass_g, sex, year, "
    "bill_length_mm / 10 AS bill_length_cm, 'Antarctica' AS continent FROM penguin_obs"
)
ISLAND_AND_NUMERIC_SQL = (
    "SELECT island, bill_length_mm, bill_depth_mm, flipper_length_mm, body_mass_g, year FROM penguin_obs"
)
MEAN_FLIPPER_SQL = "SELECT avg(flipper_length_mm) AS mean_flipper_length_mm FROM penguin_obs"
FLIPPER_MEAN_BILL_DEPTH_MAX_SQL = (
    "SELECT avg(flipper_length_mm) AS mean_flipper_length_mm, max(bill_depth_mm) AS max_bill_depth_mm "
    "FROM penguin_obs"
)
SPECIES_SQL = "SELECT DISTINCT species FROM penguin_obs"
SPECIES_AND_ISLAND_SQL = "SELECT DISTINCT species, island FROM penguin_obs"
MEAN_BILL_BY_GROUP_SQL = (
    "SELECT species, island, avg(bill_length_mm) AS mean_bill_length_mm FROM penguin_obs GROUP BY species, island"
)
BILL_AND_FLIPPER_BY_GROUP_SQL = (
    "SELECT species, island, avg(bill_length_mm) AS mean_bill_length_mm, "
    "max(flipper_length_mm) AS max_flipper_length_mm FROM penguin_obs GROUP BY species, island"
)
MAX_FEMALE_MASS_2008_SQL = (
    "SELECT island, max(body_mass_g) AS max_body_mass_g FROM penguin_obs "
    "WHERE sex = 'female' AND year = 2008 GROUP BY island"
)
MAX_MALE_MASS_BY_YEAR_SQL = """
SELECT row_number() OVER (ORDER BY year, max_body_mass ASC NULLS LAST, island) AS position, island, year, max_body_mass
FROM (SELECT island, year, max(body_mass_g) AS max_body_mass FROM penguin_obs WHERE sex = 'male' GROUP BY island, year)
"""
