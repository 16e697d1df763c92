"""Price charts: the median offer price per origin country and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.operators.numbering import with_gapless_id
from beanline.plans.cleaning import CLEANED_CATALOG_SQL, cleaned_catalog
from beanline.plans.history import OFFER_KEYS


def exact_median(df: DataFrame, keys: Sequence[str], value: str, count: str, median: str) -> DataFrame:
    """``keys``, the number of rows and the exact median of ``value`` for each group.

    All rows are numbered once in the order of group and value, so the middle rows of a group are
    found by their numbers and no group is gathered in one task. Of an even number of rows the
    median is the mean of the two middle ones.
    """
    placed = with_gapless_id(df.select(*keys, value), [*keys, value], "place")
    groups = placed.groupBy(*keys).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias(count))
    wanted = F.array_distinct(F.array(F.floor((F.col(count) - 1) / 2), F.floor(F.col(count) / 2)))
    middles = groups.select(*keys, count, F.explode(wanted).alias("nth"), "first").withColumn("place", F.col("first") + F.col("nth"))
    found = middles.join(placed.select("place", value), "place")
    return found.groupBy(*keys, count).agg(F.avg(value).alias(median))


def median_price_by_month(cleaned: DataFrame) -> DataFrame:
    """Per origin country and export month, the number of offers and their median price.

    An offer counts once a month, with the price and country of its latest line in it, so exporting
    an unchanged offer again changes nothing. Lines whose price is NaN do not count.
    """
    month = F.trunc(F.to_date("exported_at"), "month").alias("export_month")
    lines = cleaned.where(~F.isnan("price_eur")).select(*OFFER_KEYS, month, "exported_at", "line_id", "origin_country", "price_eur")
    latest = F.max_by(F.struct("origin_country", "price_eur"), F.struct("exported_at", "line_id"))
    offers = lines.groupBy(*OFFER_KEYS, "export_month").agg(latest.alias("latest")).select("export_month", "latest.*")
    return exact_median(offers, ["origin_country", "export_month"], "price_eur", "n_offers", "median_price_eur")


def monthly_price_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return median_price_by_month(cleaned_catalog(spark, data_dir))


# Reference SQL (DuckDB).
MEDIAN_PRICES_SQL = f"""
SELECT origin_country, export_month, count(*) AS n_offers, median(price_eur) AS median_price_eur
FROM (
  SELECT origin_country, price_eur, CAST(date_trunc('month', exported_at) AS DATE) AS export_month,
         row_number() OVER (PARTITION BY roaster_name, roaster_country, title, date_trunc('month', exported_at)
                            ORDER BY exported_at DESC, line_id DESC) AS pick
  FROM ({CLEANED_CATALOG_SQL}) WHERE NOT isnan(price_eur)
) WHERE pick = 1 GROUP BY ALL"""
