"""Cleaning export files as they arrive.

Export files land in a folder; each micro-batch takes the next file(s), cleans
them with the batch cleaning rules and appends the lines to the cleaned table.
Progress lives in the checkpoint, so a stopped stream resumes where it left
off. Lines already in the table (a file delivered again under another name)
are skipped by key, and a re-run batch replaces its own earlier output, so no
line is lost or written twice. Lateness is irrelevant: nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from beanline.plans.cleaning import CLEANED_COLUMNS, CLEANED_SCHEMA, clean_lines
from beanline.sources.tables import EXPORT_SCHEMA
from beanline.streaming.batches import check_resumable, ensure_dir, read_batches, unseen_rows, write_batch


def export_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Export lines read as a stream of Parquet files with the declared schema."""
    ensure_dir(spark, landing_dir)
    return (
        spark.readStream.schema(EXPORT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def start_cleaning(
    spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Start the stream that cleans landing export files into the table at ``table_path``."""
    check_resumable(spark, table_path, checkpoint_dir)

    def append(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_rows(clean_lines(batch), "line_id", "exported_at", f"{checkpoint_dir}-lines", batch_id)
        write_batch(fresh.select(*CLEANED_COLUMNS), table_path, batch_id)

    return (
        export_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def cleaned_table(spark: SparkSession, table_path: str) -> DataFrame:
    return read_batches(spark, table_path, CLEANED_SCHEMA).select(*CLEANED_COLUMNS)
