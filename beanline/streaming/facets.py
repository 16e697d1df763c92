"""Region filter counts kept current as export files arrive.

Each micro-batch counts, per region, the cleaned lines that no earlier batch
counted, and writes those counts as its own partition. Lines are told apart by
their key, so a file may arrive in parts, twice in one batch, or again later,
and a re-run batch replaces its own output. After each batch the current
counts are republished as a whole, so readers always see a complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from beanline.plans.cleaning import clean_lines
from beanline.sources.published import publish_tables, read_published
from beanline.streaming.batches import check_resumable, read_batches, unseen_rows, write_batch
from beanline.streaming.cleaning import export_stream

COUNTS = "region_counts"


def _sum_partials(spark: SparkSession, partials_path: str) -> DataFrame:
    return (
        read_batches(spark, partials_path, "origin_region string, n_lines bigint")
        .groupBy("origin_region")
        .agg(F.sum("n_lines").cast("bigint").alias("n_lines"))
    )


def start_facet_counts(
    spark: SparkSession, landing_dir: str, counts_dir: str, checkpoint_dir: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Start the stream that keeps the region counts below ``counts_dir`` current."""
    partials = f"{counts_dir.rstrip('/')}/partials"
    current = f"{counts_dir.rstrip('/')}/current"
    check_resumable(spark, partials, checkpoint_dir)
    # A batch is read anew by each step below, with every column that it has: so it gets only those that count.
    lines = clean_lines(export_stream(spark, landing_dir, files_per_batch)).select("line_id", "exported_at", "origin_region")

    def update(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_rows(batch, "line_id", "exported_at", f"{checkpoint_dir}-lines", batch_id)
        write_batch(fresh.groupBy("origin_region").agg(F.count(F.lit(1)).alias("n_lines")), partials, batch_id)
        publish_tables(spark, {COUNTS: _sum_partials(spark, partials)}, [COUNTS], current)

    return lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_dir).start()


def current_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """``origin_region, n_lines``: the counts published after the latest batch."""
    return read_published(spark, f"{counts_dir.rstrip('/')}/current", [COUNTS])[COUNTS]
