"""The dimension and fact builders applied to a large order table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.operators.normalize import attach_key, build_dimension
from beanline.operators.numbering import with_gapless_id
from beanline.sources.tables import read_table

STATUS_KEYS = ("o_orderstatus", "o_orderpriority")


def status_dimension(orders: DataFrame) -> DataFrame:
    return build_dimension(orders, STATUS_KEYS, "status_id")


def order_fact_table(orders: DataFrame, statuses: DataFrame) -> DataFrame:
    numbered = with_gapless_id(orders, [F.col("o_orderkey").asc()], "order_id")
    keyed = attach_key(numbered, statuses, STATUS_KEYS, "status_id")
    return keyed.select("order_id", "o_orderkey", "status_id", "o_custkey", "o_totalprice", "o_orderdate")


def order_status_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_dimension(read_table(spark, data_dir, "orders"))


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = read_table(spark, data_dir, "orders")
    return order_fact_table(orders, status_dimension(orders))


# Reference SQL (DuckDB) over a view named orders.
STATUS_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY o_orderstatus ASC NULLS LAST, o_orderpriority ASC NULLS LAST) AS status_id,
       o_orderstatus, o_orderpriority
FROM (SELECT DISTINCT o_orderstatus, o_orderpriority FROM orders)
"""
ORDER_FACT_SQL = f"""
WITH status AS ({STATUS_DIMENSION_SQL})
SELECT row_number() OVER (ORDER BY o.o_orderkey) AS order_id, o.o_orderkey, s.status_id,
       o.o_custkey, o.o_totalprice, o.o_orderdate
FROM orders o JOIN status s
  ON o.o_orderstatus IS NOT DISTINCT FROM s.o_orderstatus
 AND o.o_orderpriority IS NOT DISTINCT FROM s.o_orderpriority
"""
