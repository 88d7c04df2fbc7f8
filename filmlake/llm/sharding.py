"""Weighted rendezvous hashing of record keys over shards.

Every shard bids for a key with a score drawn from the hash of key and shard,
scaled by the shard's weight; the highest bid wins. A key's shard depends on
nothing but the key and the list of shards, so adding a shard moves only the
records that it wins, and removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.session import ensure_checkpoint_dir


def winning_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the key; equal bids go to the lower shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    shards = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])
    uniform = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, shard.id), 11) + 0.5) / float(1 << 53)
    bids = F.transform(shards, lambda s: F.struct((-s.weight / F.log(uniform(s))).alias("bid"), (-s.id).alias("id")))
    return (-F.array_max(bids).id).cast("int")


def assign_shards(documents: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per record: ``key``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``.

    ``size`` is the UTF-8 length of the text plus 16 bytes for the record.
    ``slot`` numbers the records of a shard from 0 without gaps.
    ``grown_shard`` is the record's shard once a further shard of average
    weight is added. A null text counts as empty; null keys share one shard, as
    do repeated keys, and each row still gets its own slot.

    Slots need no sorting of whole shards: rows are numbered within each input
    partition, behind the counts of the partitions before it. A hot key is
    thereby spread over as many tasks as it came from.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    # Stored once: both uses below must see the same partition numbers.
    placed = documents.select(
        F.col(key),
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        winning_shard(F.col(key), weights).alias("shard"),
        winning_shard(F.col(key), grown).alias("grown_shard"),
        F.spark_partition_id().alias("_part"),
    ).checkpoint()
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "_part")
        .count()
        .select("shard", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    )
    within = Window.partitionBy("shard", "_part").orderBy(key, "text_crc32", "size")
    return (
        placed.withColumn("_row", F.row_number().over(within))
        .join(offsets, ["shard", "_part"])
        .select(key, "size", "text_crc32", "shard", (F.col("_before") + F.col("_row") - 1).alias("slot"), "grown_shard")
    )


def write_shards(documents: DataFrame, weights: Sequence[float], path: str, key: str = "doc_id") -> None:
    """Write all columns as Parquet under ``path``, one folder ``shard=N`` for each shard."""
    documents.withColumn("shard", winning_shard(F.col(key), weights)).write.partitionBy("shard").parquet(path)
