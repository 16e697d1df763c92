"""Roasters whose spellings differ only in case or spacing, joined under one main roaster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.tags import INFORMATION_SEPARATORS, UNICODE_WHITE_SPACE
from beanline.plans.star import COFFEE_COLUMNS, STAR_CTES, Star, star_from_dir
from beanline.session import stable_path
from beanline.sources.published import publish_tables, read_published

_WHITE_SPACE = sorted(UNICODE_WHITE_SPACE + INFORMATION_SEPARATORS)


def spelling_key(name: Column) -> Column:
    """The name in lower case, without outer white space and with inner white space as single blanks."""
    white = "".join(f"\\u{c:04x}" for c in _WHITE_SPACE)
    return F.btrim(F.regexp_replace(F.lower(name), f"[{white}]+", " "), F.lit(" "))


def main_roasters(roaster: DataFrame, coffee: DataFrame) -> DataFrame:
    """``roaster_id, main_roaster_id, n_coffees`` of every roaster.

    Roasters are the same if the keys of both name and country agree; NULL agrees only with NULL. The
    main one has the most coffees, then the smallest id. A roaster may be its own main roaster.
    """
    counts = coffee.groupBy("roaster_id").agg(F.count(F.lit(1)).alias("n_coffees"))
    counted = roaster.join(counts, "roaster_id", "left").select(
        "roaster_id",
        F.coalesce("n_coffees", F.lit(0)).alias("n_coffees"),
        F.struct(spelling_key(F.col("roaster_name")).alias("name"), spelling_key(F.col("roaster_country")).alias("country")).alias("key"),
    )
    main = counted.groupBy("key").agg(F.max_by("roaster_id", F.struct("n_coffees", -F.col("roaster_id"))).alias("main_roaster_id"))
    # The struct itself is never NULL, so NULL names meet as well.
    joined = counted.alias("r").join(main.alias("m"), F.col("r.key").eqNullSafe(F.col("m.key")))
    return joined.select("roaster_id", "main_roaster_id", "n_coffees")


def merge_roasters(star: Star, publish_dir: str) -> DataFrame:
    """Publish the coffee table with main roaster ids below ``publish_dir`` and return the mapping.

    The mapping is published beside it, so both can be read as of the same run.
    """
    spark = star.roaster.sparkSession
    version = publish_tables(spark, {"main_roaster": main_roasters(star.roaster, star.coffee)}, ["main_roaster"], f"{publish_dir}/mapping")
    mapping = spark.read.parquet(f"{publish_dir}/mapping/{version}/main_roaster")
    moved = star.coffee.join(mapping.select("roaster_id", "main_roaster_id"), "roaster_id")
    moved = moved.withColumn("roaster_id", F.col("main_roaster_id")).select(*COFFEE_COLUMNS)
    publish_tables(spark, {"coffee": moved}, ["coffee"], f"{publish_dir}/coffee")
    return mapping


def merged_coffee(spark: SparkSession, publish_dir: str) -> DataFrame:
    """The coffee table as last published by :func:`merge_roasters`."""
    return read_published(spark, f"{publish_dir}/coffee", ["coffee"])["coffee"]


def merge_roaster_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_roasters(star_from_dir(spark, data_dir), stable_path(spark, "merged_roasters"))


# Reference SQL (DuckDB).
def _key_sql(column: str) -> str:
    white = "".join(f"\\x{{{c:x}}}" for c in _WHITE_SPACE)
    return f"trim(regexp_replace(lower({column}), '[{white}]+', ' ', 'g'), ' ')"


MAIN_ROASTERS_SQL = f"""WITH {STAR_CTES}
SELECT roaster_id,
       first_value(roaster_id) OVER (PARTITION BY {_key_sql('roaster_name')}, {_key_sql('roaster_country')}
                                     ORDER BY n_coffees DESC, roaster_id) AS main_roaster_id, n_coffees
FROM (SELECT r.*, (SELECT count(*) FROM coffee c WHERE c.roaster_id = r.roaster_id) AS n_coffees FROM roaster r)"""
