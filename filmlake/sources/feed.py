"""Message-bus sources of movie lines.

A topic is read with Spark's Kafka source, which yields ``key, value, topic,
partition, offset, timestamp, timestampType``. Stored bus records with the
same columns (for backfills and tests) are read as a batch or as a file
stream. Everything downstream drops the key and reads ``value`` as UTF-8.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake import schemas as S

# What one micro-batch takes in at most, unless the caller says otherwise.
BATCH_RECORDS = 5_000_000
BATCH_BYTES = 8 << 30


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for one topic; offsets are tracked in the query checkpoint."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int = BATCH_RECORDS,
    min_partitions: int | None = None,
) -> DataFrame:
    """A topic as a stream of bus records.

    ``min_partitions`` splits large topic partitions into several Spark tasks
    without a shuffle, so parsing uses more cores than the topic has partitions.
    """
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic))
    reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_bus_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored bus records as a file stream; a single file is read through a one-file glob."""
    reader = spark.readStream.schema(S.BUS_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(stream_glob(path))


def stream_glob(path: str) -> str:
    """A file stream needs a directory or a glob; turn a single-file path into a glob matching only it."""
    path = path.rstrip("/")
    if path.endswith(".parquet") and "*" not in path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def dedupe_redeliveries(records: DataFrame) -> DataFrame:
    """Keep each (topic, partition, offset) once; redelivered copies are identical in every column."""
    return records.dropDuplicates(["topic", "partition", "offset"])


def bus_lines(records: DataFrame) -> DataFrame:
    """Bus records with the value decoded to a ``line`` column (the key is dropped)."""
    return records.select("topic", "partition", "offset", "timestamp", F.col("value").cast("string").alias("line"))
