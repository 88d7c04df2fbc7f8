"""The feed ingest: validate, quarantine, unnest and load the catalog insert-only.

One micro-batch (or one batch of export lines) is classified once and
persisted, then fanned out to the catalog in dependency order:

1. rejects, overwriting this batch's partition of the quarantine table;
2. genres and companies not stored yet, one row per id;
3. movies not stored yet, one row per id;
4. movie-genre and movie-company pairs not stored yet ("accumulate"), or the
   batch's links replacing the stored ones ("snapshot": overwrite per batch,
   skipped for a batch without links);
5. one audit row per table with the rows written.

Every catalog write is an anti join against the stored keys followed by an
append, so a replayed micro-batch writes nothing new: Structured Streaming's
at-least-once ``foreachBatch`` becomes effectively exactly-once for the
catalog. Links are derived from every accepted record of the batch, not only
from new movies, so a retry after a partial failure fills any gap.

The catalog's tables lie in hash buckets of their keys, and a batch looks its keys
up in the buckets they belong to. The sources limit what one batch takes in, so a
backlog of any size is loaded in several batches.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake import schemas as S
from filmlake.operators import loads
from filmlake.operators import nested as N
from filmlake.operators import validate as V
from filmlake.session import ensure_checkpoint_dir
from filmlake.sources.catalog import Catalog
from filmlake.sources.feed import bus_lines

AUDITED_TABLES = ("genre", "company", "movie", "movie_genre", "movie_company", "rejects")


@dataclass(frozen=True)
class LoadOptions:
    links: str = "accumulate"  # or "snapshot"
    dedupe: str = "key"  # or "none": every accepted row lands, repeats included


def touched_buckets(catalog: Catalog, accepted: DataFrame) -> dict[str, list[int]]:
    """Per catalog table, the buckets that a batch's keys belong to; one pass over the batch."""
    movie = F.array("movie_id")
    keys = {"movie": movie, "movie_genre": movie, "movie_company": movie, "genre": F.col("genres")["id"], "company": F.col("companies")["id"]}
    place = lambda table: lambda key: F.struct(F.lit(table).alias("table"), catalog.bucket(table, key).alias("bucket"))
    places = [F.transform(ids, place(table)) for table, ids in keys.items()]
    touched: dict[str, list[int]] = {table: [] for table in keys}
    for table, bucket in accepted.select(F.inline(F.concat(*places))).distinct().collect():
        touched[table].append(bucket)
    return touched


def load_accepted(catalog: Catalog, accepted: DataFrame, options: LoadOptions = LoadOptions()) -> dict[str, int]:
    """Append the accepted records' new dimension rows, movies and links; return rows written per table."""
    session = accepted.sparkSession
    touched = touched_buckets(catalog, accepted)
    stored = lambda table: catalog.table(table, session, touched[table])
    written: dict[str, int] = {}
    for table, list_col in (("genre", "genres"), ("company", "companies")):
        if not touched[table]:
            written[table] = 0
            continue
        entities = N.explode_entities(accepted, list_col).select("id", "name")
        new_rows = loads.new_entities(entities, stored(table), options.dedupe)
        written[table] = catalog.append(table, new_rows)

    if not touched["movie"]:
        return written | {"movie": 0, "movie_genre": 0, "movie_company": 0}
    movies = accepted.select(*S.MOVIE_COLUMNS)
    new_movies = loads.new_movies(movies, stored("movie"), options.dedupe)
    written["movie"] = catalog.append("movie", new_movies)

    for table, batch_links, keys, list_col in (
        ("movie_genre", N.genre_links(accepted), ["movie_id", "genre_id"], "genres"),
        ("movie_company", N.company_links(accepted), ["movie_id", "company_id"], "companies"),
    ):
        if options.links == "snapshot":
            if batch_links.isEmpty():
                written[table] = 0
            else:
                written[table] = catalog.replace(table, batch_links)
        else:
            new_links = loads.new_links(batch_links, stored(table), keys)
            written[table] = catalog.append(table, new_links)
    return written


def write_audit(catalog: Catalog, batch_id: int, written: dict[str, int]) -> None:
    session = catalog.spark
    rows = [(name, int(written.get(name, 0)), int(batch_id)) for name in AUDITED_TABLES]
    catalog.overwrite_partitions("audit", session.createDataFrame(rows, S.AUDIT), "batch_id")


def ingest_records(catalog: Catalog, records: DataFrame, batch_id: int, options: LoadOptions = LoadOptions()) -> dict[str, int]:
    """Load one batch of bus records into the catalog (the body of the streaming ``foreachBatch``).

    Redelivered copies need no shuffle of the raw lines: the loads absorb them
    (anti joins, one row per key, distinct links), and only the rejected rows
    are deduplicated before they are quarantined.
    """
    classified = V.classify(bus_lines(records), "line").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = V.rejected(classified).select(
            "topic", "partition", "offset", "timestamp", "line", "reason", F.lit(batch_id).cast("bigint").alias("batch_id")
        ).dropDuplicates(["topic", "partition", "offset"])
        written = {"rejects": catalog.overwrite_partitions("rejects", rejects, "batch_id")}
        written.update(load_accepted(catalog, V.accepted(classified), options))
        write_audit(catalog, batch_id, written)
        return written
    finally:
        classified.unpersist()


def recover_quarantine(catalog: Catalog, optional: Collection[str] = V.OPTIONAL_CHECKS) -> DataFrame:
    """Check quarantined records again without the ``optional`` checks and load those that pass; returns the new movies.

    A movie that is not stored yet gets the row of its latest passing record.
    Records that pass leave the quarantine, also if their movie is stored; the
    others stay with the first check that still fails. The quarantine is rewritten
    last, so a run that stops earlier can simply be repeated.
    """
    ensure_checkpoint_dir(catalog.spark)
    checked = V.classify(catalog.table("rejects").drop("reason"), "line", optional).checkpoint()
    passing = V.accepted(checked)
    values = F.struct("timestamp", "partition", "offset", "topic", *[c for c in S.MOVIE_COLUMNS if c != "movie_id"])
    latest = passing.groupBy("movie_id").agg(F.max(values).alias("_latest")).select("movie_id", "_latest.*").select(*S.MOVIE_COLUMNS)
    movies = loads.unseen(latest, catalog.table("movie"), ["movie_id"]).checkpoint()
    catalog.append("movie", movies)
    load_accepted(catalog, passing)
    left = V.rejected(checked).select(*S.REJECT.names)
    catalog.overwrite_partitions("rejects", left, "batch_id")
    emptied = checked.select("batch_id").distinct().join(left.select("batch_id").distinct(), "batch_id", "left_anti")
    for (batch_id,) in emptied.collect():
        left.drop("batch_id").limit(0).write.mode("overwrite").parquet(f"{catalog.path('rejects')}/batch_id={batch_id}")
    return movies


def start_feed_ingest(
    catalog: Catalog,
    records_stream: DataFrame,
    checkpoint: str,
    options: LoadOptions = LoadOptions(),
    trigger: dict | None = None,
):
    """Start the streaming ingest of bus records into the catalog; returns the running query.

    ``trigger`` defaults to a 5-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain what is there and stop.
    """
    catalog.ensure_all()

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_records(catalog, batch, batch_id, options)

    writer = records_stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    return writer.start()


def ingest_dump_lines(catalog: Catalog, lines: DataFrame, header: str | None, options: LoadOptions = LoadOptions()) -> dict[str, int]:
    """Load export-file lines as one batch: drop header lines, quarantine rejects, append the rest."""
    kept = V.drop_header(lines, header, "value")
    classified = V.classify(kept, "value").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = V.rejected(classified).select("file_name", "line_no", F.col("value").alias("line"), "reason")
        catalog.ensure("dump_rejects")
        # Loading the same files again quarantines nothing twice.
        rejects = loads.unseen(rejects, catalog.table("dump_rejects"), ["file_name", "line_no"])
        written = {"rejects": catalog.append("dump_rejects", rejects)}
        written.update(load_accepted(catalog, V.accepted(classified), options))
        return written
    finally:
        classified.unpersist()
