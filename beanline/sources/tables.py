"""Readers for the input tables, with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Catalog export lines, as every export file carries them.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("export_file", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("title", T.StringType()),
        T.StructField("roaster_name", T.StringType()),
        T.StructField("roaster_country", T.StringType()),
        T.StructField("origin_country", T.StringType()),
        T.StructField("origin_region", T.StringType()),
        T.StructField("process", T.StringType()),
        T.StructField("altitude", T.StringType()),
        T.StructField("sca_points", T.DoubleType()),
        T.StructField("price_eur", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("tasting_notes", T.StringType()),
    ]
)

# Shopper taste queries logged by the catalog search and the region filter.
TASTE_QUERY_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("regions", T.ArrayType(T.StringType())),
    ]
)

# Penguin survey records, one row per recorded bird visit.
PENGUIN_SCHEMA = T.StructType(
    [
        T.StructField("species", T.StringType()),
        T.StructField("island", T.StringType()),
        T.StructField("bill_length_mm", T.DoubleType()),
        T.StructField("bill_depth_mm", T.DoubleType()),
        T.StructField("flipper_length_mm", T.LongType()),
        T.StructField("body_mass_g", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
)

ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("o_orderkey", T.LongType()),
        T.StructField("o_custkey", T.LongType()),
        T.StructField("o_orderstatus", T.StringType()),
        T.StructField("o_totalprice", T.DoubleType()),
        T.StructField("o_orderdate", T.TimestampType()),
        T.StructField("o_orderpriority", T.StringType()),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

DECLARED = {
    "coffee_export": EXPORT_SCHEMA,
    "taste_queries": TASTE_QUERY_SCHEMA,
    "penguin_obs": PENGUIN_SCHEMA,
    "orders": ORDERS_SCHEMA,
    "documents": DOCUMENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, with its declared schema when it has one.

    A declared schema saves the footer-driven inference and pins the column
    types (timestamps are read as session-zone timestamps).
    """
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(data_dir, name))


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog export lines stored as Parquet at ``path`` with the declared schema."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(path)
