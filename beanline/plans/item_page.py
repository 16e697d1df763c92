"""One coffee's page served from published star tables.

The tables are published once, each in the order of its ids, and read by name from then on. A page
reads only the files and row groups that can hold its coffee for the detail, and of the rest only the
columns that similarity needs. No export line is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.plans.catalog import DEFAULT_COFFEE_ID, DETAIL_OF_DEFAULT_SQL, item_detail
from beanline.plans.recommend import SIMILAR_TO_DEFAULT_SQL, TOP_K, recommend_similar
from beanline.plans.star import STAR_TABLES, Star, star_from_catalog
from beanline.sources.published import name_tables, publish_tables

# The column that each published table is ordered by.
ORDERED_BY = {
    "roaster": "roaster_id", "origin": "origin_id", "tasting_note": "note_id", "coffee": "coffee_id",
    "coffee_tasting_note": "coffee_id",
}


def publish_named_star(star: Star, publish_dir: str, prefix: str = "") -> None:
    """Publish the five star tables below ``publish_dir``, readable by name as ``<prefix><table>``."""
    spark = star.roaster.sparkSession
    tables = {name: df.repartitionByRange(ORDERED_BY[name]).sortWithinPartitions(ORDERED_BY[name]) for name, df in star.tables().items()}
    publish_tables(spark, tables, STAR_TABLES, publish_dir)
    name_tables(spark, publish_dir, STAR_TABLES, prefix)


def item_page(spark: SparkSession, coffee_id: int = DEFAULT_COFFEE_ID, prefix: str = "", k: int = TOP_K) -> DataFrame:
    """The coffee's detail beside each of its ``k`` most similar coffees, itself included.

    An unknown coffee, or one without notes, has no rows.
    """
    star = star_from_catalog(spark, prefix)
    detail = item_detail(star, coffee_id).select(F.struct("roaster_name", "title", "flavour_profile")).scalar()
    similar = recommend_similar(star, coffee_id, k).withColumn("page", detail)
    return similar.select(
        F.lit(coffee_id).cast("bigint").alias("coffee_id"),
        "page.roaster_name",
        "page.title",
        "page.flavour_profile",
        "rank",
        F.col("coffee_id").alias("similar_id"),
        F.col("title").alias("similar_title"),
        "score",
        "relevance",
    )


# Reference SQL (DuckDB), for the default coffee.
PAGE_OF_DEFAULT_SQL = f"""
SELECT CAST({DEFAULT_COFFEE_ID} AS BIGINT) AS coffee_id, d.roaster_name, d.title, d.flavour_profile,
       s.rank, s.coffee_id AS similar_id, s.title AS similar_title, s.score, s.relevance
FROM ({SIMILAR_TO_DEFAULT_SQL}) s, ({DETAIL_OF_DEFAULT_SQL}) d"""
