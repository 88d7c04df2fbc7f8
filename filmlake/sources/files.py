"""Export files and text lines.

Export files are tab-separated movie lines, one record per line, with a header
line. They are read in splits like any text; a line's number in its file is its
place in the split behind the line counts of the splits before it, so only
those counts, not the lines, are gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every export file under ``path`` as (file_name, line_no, value), line numbers from 1."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_at"), "value",
    )
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file_name", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    splits = splits.select("file_name", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(splits, ["file_name", "_split"]).select(
        "file_name", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), "value"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one ``value`` row per line (no file names or line numbers)."""
    return spark.read.text(path)


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Newline-delimited text from a TCP socket, as a ``value`` column (for demos; it cannot replay)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
