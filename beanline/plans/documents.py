"""The note tokenizer and vocabulary builder applied to large free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beanline.functions.tags import tokens
from beanline.operators.normalize import build_vocabulary
from beanline.sources.tables import read_table


def token_occurrences(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key, position, token``: one row per token occurrence, positions 1, 2, ... in text order."""
    exploded = df.select(key, F.posexplode(tokens(F.col(text))).alias("pos", "token"))
    return exploded.select(key, (F.col("pos") + 1).cast("int").alias("position"), "token")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_occurrences(read_table(spark, data_dir, "documents"), "doc_id", "text")


def document_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return build_vocabulary(docs, F.array_distinct(tokens(F.col("text"))), "token_id", "token")


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every export line's tasting notes, one row per occurrence."""
    return token_occurrences(read_table(spark, data_dir, "coffee_export"), "line_id", "tasting_notes")


# Reference SQL (DuckDB).
def _occurrences_sql(table: str, key: str, text: str) -> str:
    from beanline.functions.tags import tokens_sql

    return f"""
SELECT {key}, CAST(pos AS INTEGER) AS position, token
FROM (
  SELECT {key}, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS pos
  FROM (SELECT {key}, {tokens_sql(text)} AS toks FROM {table})
)
"""


EXPLODED_TAGS_SQL = _occurrences_sql("coffee_export", "line_id", "tasting_notes")
DOCUMENT_TOKENS_SQL = _occurrences_sql("documents", "doc_id", "text")


def _vocabulary_sql() -> str:
    from beanline.functions.tags import tokens_sql

    return f"""
SELECT row_number() OVER (ORDER BY token) AS token_id, token
FROM (SELECT DISTINCT unnest({tokens_sql('text')}) AS token FROM documents)
"""


DOCUMENT_VOCABULARY_SQL = _vocabulary_sql()
