"""Views of the current offers, each counted once however often it was exported."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.scoring import relevance
from beanline.functions.tags import distinct_tokens, tokens_sql
from beanline.plans.catalog import LISTING_COLUMNS, LISTING_SQL, list_items
from beanline.plans.cleaning import cleaned_catalog
from beanline.plans.history import CURRENT_CATALOG_SQL, offers_of
from beanline.plans.recommend import TOP_K, most_similar
from beanline.plans.star import STAR_CTES, Star, star_from_dir
from beanline.sources.tables import read_table


def list_current_offers(star: Star, regions: Sequence[str] = ()) -> DataFrame:
    """The listing row of every current offer with its ``line_id``; only the given growing regions when any are named.

    The ids are those of the star, so links to detail pages hold. An offer is judged by the region of
    its current line: one that has moved does not come back under its old region.
    """
    current = offers_of(star.cleaned).select("line_id")
    ids = star.numbered.select("coffee_id", "line_id").join(current, "line_id")
    columns = ["coffee_id", "line_id", *[c for c in LISTING_COLUMNS if c != "coffee_id"]]
    return list_items(star, regions).join(ids, "coffee_id").select(*columns)


def similar_current_offers(offers: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every current offer with a note, its ``k`` most similar ones, itself included.

    Offers are told apart by the ``line_id`` of their current line. No offer stands twice in a list.
    """
    noted = offers.select(
        F.col("line_id").alias("coffee_id"),
        distinct_tokens(F.col("tasting_notes")).alias("notes"),
        "origin_region",
        "origin_country",
        relevance(F.col("sca_points"), F.col("price_eur")).alias("relevance"),
    ).where(F.size("notes") > 0)
    found = most_similar(noted, k)
    return found.select(F.col("coffee_id").alias("line_id"), "rank", F.col("similar_id").alias("similar_line_id"), "score", "relevance")


def demand_and_supply(taste_queries: DataFrame, offers: DataFrame) -> DataFrame:
    """``note, n_queries, n_offers``: how many shopper requests ask for a note and how many current offers have it.

    A retried request counts once, as does a note repeated in one text.
    """
    def counted(texts: DataFrame, column: str, name: str) -> DataFrame:
        notes = texts.select(F.explode(distinct_tokens(F.col(column))).alias("note"))
        return notes.groupBy("note").agg(F.count(F.lit(1)).alias(name))

    asked = counted(taste_queries.dropDuplicates(["query_id"]), "notes", "n_queries")
    offered = counted(offers, "tasting_notes", "n_offers")
    both = asked.join(offered, "note", "full")
    return both.select("note", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_queries", "n_offers")])


def current_listing(spark: SparkSession, data_dir: str, regions: Sequence[str] = ()) -> DataFrame:
    return list_current_offers(star_from_dir(spark, data_dir), regions)


def similar_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_current_offers(offers_of(cleaned_catalog(spark, data_dir)))


def note_demand_and_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_and_supply(read_table(spark, data_dir, "taste_queries"), offers_of(cleaned_catalog(spark, data_dir)))


# Reference SQL (DuckDB).
CURRENT_LISTING_SQL = f"""
SELECT coffee_id, line_id, l.* EXCLUDE (coffee_id)
FROM ({LISTING_SQL}) l
JOIN (WITH {STAR_CTES} SELECT coffee_id, line_id FROM numbered) USING (coffee_id)
WHERE line_id IN (SELECT line_id FROM ({CURRENT_CATALOG_SQL}))"""

SIMILAR_OFFERS_SQL = f"""
WITH offer AS (
  SELECT line_id, origin_region AS region, origin_country AS country, coalesce(sca_points, 0) + 0.5 * price_eur AS relevance,
         list_distinct({tokens_sql('tasting_notes')}) AS notes
  FROM ({CURRENT_CATALOG_SQL})
),
pair AS (
  SELECT q.line_id, c.line_id AS similar_line_id, c.relevance,
         CAST(len(list_intersect(q.notes, c.notes)) + CAST(q.region IS NOT DISTINCT FROM c.region AS INT)
              + CAST(q.country IS NOT DISTINCT FROM c.country AS INT) AS BIGINT) AS score
  FROM offer q, offer c WHERE len(q.notes) > 0 AND len(c.notes) > 0
)
SELECT line_id, CAST(rank AS INT) AS rank, similar_line_id, score, relevance
FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY score DESC, relevance DESC, similar_line_id) AS rank FROM pair)
WHERE rank <= 5"""

DEMAND_AND_SUPPLY_SQL = f"""
SELECT note, coalesce(n_queries, 0) AS n_queries, coalesce(n_offers, 0) AS n_offers
FROM (SELECT note, count(DISTINCT query_id) AS n_queries
      FROM (SELECT query_id, unnest({tokens_sql('notes')}) AS note FROM taste_queries) GROUP BY note)
FULL JOIN (SELECT note, count(DISTINCT line_id) AS n_offers
           FROM (SELECT line_id, unnest({tokens_sql('tasting_notes')}) AS note FROM ({CURRENT_CATALOG_SQL})) GROUP BY note)
USING (note)"""
