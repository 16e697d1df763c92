"""Catalog export CSV files: reading them into typed lines, and writing lines back out.

Export files have a header row. Fields holding commas, quotes or line breaks
are quoted with inner quotes doubled; NULL is an empty unquoted field and an
empty string an empty quoted one; NaN is written ``NaN``. Text keeps its
leading and trailing white space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beanline.sources.tables import EXPORT_SCHEMA

# Timestamps with microseconds, so that a round trip is exact.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Stands in for a quoted empty field while reading: a lone NUL character.
EMPTY_MARKER = "\u0000"

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "timestampFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read export CSV files below ``path`` with the declared schema (never inferred).

    Quoted line breaks need ``multiLine``, which reads each file in one task;
    parallelism therefore comes from the number of export files.
    """
    reader = spark.read.schema(EXPORT_SCHEMA).options(**CSV_OPTIONS)
    reader = reader.options(emptyValue=EMPTY_MARKER, multiLine="true", mode="FAILFAST", recursiveFileLookup="true")
    lines = reader.csv(path)
    # Spark reads a quoted empty field as the empty value and an unquoted one as
    # the null value; both default to "", which would make them indistinguishable.
    text_columns = [f.name for f in EXPORT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    return lines.withColumns(
        {c: F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)) for c in text_columns}
    )


def write_export_csv(lines: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Write export lines as CSV, optionally one folder per value of ``partition_col``."""
    writer = lines.write.mode("overwrite").options(**CSV_OPTIONS).options(emptyValue='""', quoteAll="false")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.csv(path)


def ingest_export_csv(spark: SparkSession, csv_path: str, output_path: str) -> DataFrame:
    """Read export CSV files and write them as typed Parquet lines; returns the written table."""
    read_export_csv(spark, csv_path).write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)
