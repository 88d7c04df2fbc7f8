"""Company totals that follow the feed, with revisions replacing a movie's earlier figures.

Two tables hold the state: the accepted record that counts for each movie, and the
totals of each company. A micro-batch looks up the earlier record of its own movies,
takes that movie's old figures off its companies and adds the new ones, so its cost
depends on its movies and not on how long the feed has been running. A record older
than the one that counts changes nothing, however late it comes.

Both tables are logs: a batch appends rows with its id and reads only rows of
batches before it. A batch that is run again finds what it found the first time and
writes the same rows, and the latest row of a key is the one that holds. From time
to time the logs are reduced to those.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators import validate as V
from filmlake.sources.catalog import Catalog
from filmlake.sources.feed import bus_lines

FIGURES, TOTALS = "movie_figures", "company_totals"
REDUCE_EVERY = 200


def latest_figures(records: DataFrame) -> DataFrame:
    """Per movie: the budget, revenue and distinct companies of its latest accepted record, and when that was."""
    figures = V.accepted(V.classify(bus_lines(records), "line")).select(
        "movie_id", F.struct("timestamp", "partition", "offset", "topic").alias("at"),
        "budget", "revenue", F.array_distinct(F.transform("companies", lambda c: c["id"])).alias("companies"),
    )
    values = F.struct("at", "budget", "revenue", "companies")
    return figures.groupBy("movie_id").agg(F.max(values).alias("_latest")).select("movie_id", "_latest.*")


def latest_rows(log: DataFrame, key: str) -> DataFrame:
    """The row of each key from the last batch that wrote one."""
    others = [c for c in log.columns if c != key]
    return log.groupBy(key).agg(F.max_by(F.struct(*others), "batch_id").alias("_row")).select(key, "_row.*")


def _before(sink: Catalog, table: str, keys: DataFrame, key: str, batch_id: int) -> DataFrame:
    """What earlier batches left for some keys, read from their buckets only."""
    buckets = [row[0] for row in keys.select(sink.bucket(table, F.col(key))).distinct().collect()]
    log = sink.table(table, keys.sparkSession, buckets).where(F.col("batch_id") < batch_id)
    return latest_rows(log.join(keys.select(key), key, "left_semi"), key)


def signed_changes(new: DataFrame, old: DataFrame, min_budget: int) -> DataFrame:
    """Per company: what replacing the old figures of some movies by new ones adds to its totals."""
    signed = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)), allowMissingColumns=True)
    listed = signed.where(F.col("budget") > min_budget).select("_sign", "budget", "revenue", F.explode("companies").alias("company_id"))
    return listed.groupBy("company_id").agg(
        F.sum("_sign").alias("movies"), F.sum(F.col("_sign") * F.col("budget")).alias("bud"), F.sum(F.col("_sign") * F.col("revenue")).alias("rev")
    )


def update_totals(sink: Catalog, records: DataFrame, batch_id: int, min_budget: int) -> None:
    """Bring the totals up to date with one batch of bus records."""
    found = latest_figures(records).persist(StorageLevel.MEMORY_AND_DISK)
    earlier = _before(sink, FIGURES, found, "movie_id", batch_id).persist(StorageLevel.MEMORY_AND_DISK)
    new = found.join(earlier.select("movie_id", F.col("at").alias("_at")), "movie_id", "left")
    new = new.where("_at is null or at > _at").drop("_at").persist(StorageLevel.MEMORY_AND_DISK)
    changes = signed_changes(new, earlier.join(new.select("movie_id"), "movie_id", "left_semi"), min_budget).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = _before(sink, TOTALS, changes, "company_id", batch_id).select("company_id", "movies", "bud", "rev")
        totals = totals.unionByName(changes).groupBy("company_id").agg(*[F.sum(c).alias(c) for c in ("movies", "bud", "rev")])
        sink.append(TOTALS, totals.withColumn("batch_id", F.lit(batch_id)))
        sink.append(FIGURES, new.withColumn("batch_id", F.lit(batch_id)))
    finally:
        for kept in (changes, new, earlier, found):
            kept.unpersist()


def current_totals(sink: Catalog) -> DataFrame:
    """Per company with a movie that counts: ``movies``, ``bud``, ``rev`` and ``profit``."""
    return latest_rows(sink.table(TOTALS), "company_id").where("movies > 0").select(
        "company_id", "movies", "bud", "rev", (F.col("rev") - F.col("bud")).alias("profit")
    )


def start_company_finance(
    sink: Catalog, records: DataFrame, checkpoint: str, min_budget: int, trigger: dict | None = None, reduce_every: int = REDUCE_EVERY
):
    """Keep the totals in ``sink`` current with a stream of bus records; returns the running query.

    ``min_budget`` belongs to the stored totals and must stay the same over restarts.
    """
    sink.ensure_all((FIGURES, TOTALS))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % reduce_every == 0:
            # Rows of this batch can only come from a run that failed, and are written again.
            for table, key in ((FIGURES, "movie_id"), (TOTALS, "company_id")):
                sink.compact(table, lambda log, key=key: latest_rows(log.where(F.col("batch_id") < batch_id), key))
        update_totals(sink, batch, batch_id, min_budget)

    writer = records.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "5 seconds"})).start()
