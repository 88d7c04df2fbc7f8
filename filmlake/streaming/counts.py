"""Streaming counts: per-batch word counts, windowed counts and sketches.

Windowed aggregations run in update mode with a watermark: each micro-batch
emits the windows it changed, and ``foreachBatch`` appends them, tagged with
the batch id, to a results table. A window's current value is its row from the
latest batch (see :func:`latest_per_key`). State older than the watermark is
dropped, so memory stays bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.text import tokens
from filmlake.operators.sketches import distinct_estimate
from filmlake.sources.catalog import Catalog


def batch_word_counts(lines: DataFrame, batch_id: int, separator: str = " ") -> DataFrame:
    """Word counts of one micro-batch; nothing carries over from earlier batches."""
    words = lines.select(F.explode(tokens("value", separator)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "word", "count")


def preview(counts: DataFrame, rows: int = 10) -> DataFrame:
    """Up to ``rows`` rows of a batch's word counts, the most frequent first (a top-k, not a sort)."""
    return counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(rows)


def start_batch_word_counts(lines_stream: DataFrame, sink: Catalog, checkpoint: str, trigger: dict | None = None, separator: str = " "):
    """Count words per micro-batch into ``word_counts`` and a ten-row preview into ``word_preview``.

    Both tables are partitioned by batch id and a retried batch overwrites its
    own partition, so a restart from the checkpoint never double counts.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch_word_counts(batch, batch_id, separator)
        sink.overwrite_partitions("word_counts", counts, "batch_id")
        written = sink.table("word_counts", batch.sparkSession).where(F.col("batch_id") == batch_id)
        sink.overwrite_partitions("word_preview", preview(written), "batch_id")

    writer = lines_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def start_update_sink(aggregated: DataFrame, sink: Catalog, table: str, checkpoint: str, trigger: dict | None = None):
    """Run an update-mode aggregation, appending each batch's changed rows with their batch id."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        sink.overwrite_partitions(table, tagged, "batch_id")

    writer = aggregated.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def latest_per_key(updates: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The value columns of each key from the latest batch that emitted it."""
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v").getField(v).alias(v) for v in values])


def windowed_word_counts(lines_stream: DataFrame, length: str = "10 minutes", late: str = "6 hours", separator: str = " ") -> DataFrame:
    """Streaming word counts per tumbling window of arrival time, accepting lines up to ``late`` late."""
    words = lines_stream.withWatermark("received_at", late).select(
        "received_at", F.explode(tokens("value", separator)).alias("word")
    )
    counts = words.groupBy(F.window("received_at", length).alias("w"), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def windowed_distinct(stream: DataFrame, time_col: str, value: str, length: str, late: str | None, out: str, text: bool = False) -> DataFrame:
    """Streaming estimate of distinct values per tumbling window (``late=None`` keeps the stream's own watermark).

    The state per window is one HyperLogLog sketch, whatever the window's row count.
    """
    watermarked = stream.withWatermark(time_col, late) if late else stream
    est = watermarked.groupBy(F.window(time_col, length).alias("w")).agg(distinct_estimate(value, text).alias(out))
    return est.select(F.col("w.start").alias("window_start"), out)
