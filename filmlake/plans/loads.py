"""Batch load jobs: insert-only loads, merges and compaction of the stored tables, and export-file ingest.

Each job starts a fresh catalog whose tables hold the data folder's stored
tables, runs the load, and returns what the load wrote (or the resulting
table), read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake import schemas as S
from filmlake.operators import analytics as A
from filmlake.operators import bus, loads, quality
from filmlake.operators import nested as N
from filmlake.operators import validate as V
from filmlake.plans.common import BASE_TABLES, read_table, seeded_catalog
from filmlake.plans.feed import (
    EXPLODE_COMPANIES_SQL, EXPLODE_GENRES_SQL, MOVIE_COMPANY_LINKS_SQL, MOVIE_GENRE_LINKS_SQL,
)
from filmlake.plans.validation_sql import DICT_RE, FEED_SOURCE, TYPED, classified_sql, dict_id
from filmlake.plans.reports import BUSY_COMPANY
from filmlake.session import work_dir
from filmlake.sources.catalog import Catalog, write_partitioned
from filmlake.sources.feed import bus_lines
from filmlake.streaming.ingest import LoadOptions, ingest_dump_lines


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.accepted(V.classify(bus_lines(read_table(spark, data_dir, "feed_messages")), "line"))


_SMALLEST = (
    "budget NULLS FIRST, popularity NULLS FIRST, release_year NULLS FIRST, release_month NULLS FIRST, "
    "revenue NULLS FIRST, title NULLS FIRST, voting_score NULLS FIRST, voting_count NULLS FIRST"
)

INCREMENTAL_MOVIES_SQL = "WITH " + classified_sql(FEED_SOURCE) + f"""
SELECT {TYPED} FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {_SMALLEST}) AS rn
  FROM classified WHERE reason IS NULL AND movie_id NOT IN (SELECT movie_id FROM movie_base))
WHERE rn = 1
"""


def incremental_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only load of the whole feed as one batch into the movie table; returns the appended rows."""
    catalog = seeded_catalog(spark, data_dir, "incremental_movies", ("movie",))
    typed = _accepted(spark, data_dir).select(*S.MOVIE_COLUMNS)
    catalog.append("movie", loads.new_movies(typed, catalog.table("movie")))
    return catalog.added("movie")


def _incremental_entities(spark: SparkSession, data_dir: str, table: str, list_col: str) -> DataFrame:
    catalog = seeded_catalog(spark, data_dir, f"incremental_{table}", (table,))
    entities = N.explode_entities(_accepted(spark, data_dir), list_col)
    catalog.append(table, loads.new_entities(entities, catalog.table(table)))
    return catalog.added(table)


INCREMENTAL_COMPANIES_SQL = (
    "WITH e AS (" + EXPLODE_COMPANIES_SQL + ") SELECT id, "
    "CASE WHEN count(*) > count(name) THEN NULL ELSE min(name) END AS name FROM e "
    "WHERE id NOT IN (SELECT id FROM company_base) GROUP BY id"
)
INCREMENTAL_GENRES_SQL = (
    "WITH e AS (" + EXPLODE_GENRES_SQL + ") SELECT id, "
    "CASE WHEN count(*) > count(name) THEN NULL ELSE min(name) END AS name FROM e "
    "WHERE id NOT IN (SELECT id FROM genre_base) GROUP BY id"
)


def incremental_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only load of the feed's genres; returns the appended rows (smallest name per new id)."""
    return _incremental_entities(spark, data_dir, "genre", "genres")


def incremental_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-only load of the feed's companies; returns the appended rows (smallest name per new id, null first)."""
    return _incremental_entities(spark, data_dir, "company", "companies")


def _links_snapshot(spark: SparkSession, data_dir: str, table: str, links) -> DataFrame:
    catalog = seeded_catalog(spark, data_dir, f"{table}_snapshot", (table,))
    batch_links = links(_accepted(spark, data_dir))
    if not batch_links.isEmpty():
        catalog.replace(table, batch_links)
    return catalog.table(table)


COMPANY_LINKS_SNAPSHOT_SQL = MOVIE_COMPANY_LINKS_SQL
GENRE_LINKS_SNAPSHOT_SQL = MOVIE_GENRE_LINKS_SQL


def company_links_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot mode: the feed's company links replace the stored link table."""
    return _links_snapshot(spark, data_dir, "movie_company", N.company_links)


def genre_links_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot mode: the feed's genre links replace the stored link table."""
    return _links_snapshot(spark, data_dir, "movie_genre", N.genre_links)


MOVIE_UPSERT_LATEST_SQL = "WITH " + classified_sql(FEED_SOURCE) + f""",
latest AS (
  SELECT {TYPED} FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM classified WHERE reason IS NULL)
  WHERE rn = 1)
SELECT {TYPED} FROM movie_base WHERE movie_id NOT IN (SELECT movie_id FROM latest)
UNION ALL SELECT * FROM latest
"""


def movie_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the movie table: the latest accepted record of each movie replaces its stored rows."""
    catalog = seeded_catalog(spark, data_dir, "movie_upsert", ("movie",))
    updates = _accepted(spark, data_dir).select("timestamp", "partition", "offset", *S.MOVIE_COLUMNS)
    merged = loads.upsert_latest(
        catalog.table("movie"), updates, "movie_id", ["timestamp", "partition", "offset"], S.MOVIE_COLUMNS
    )
    catalog.replace("movie", merged)
    return catalog.table("movie")


STORED_MOVIE_DEDUPE_SQL = f"""
SELECT {TYPED} FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {_SMALLEST}) AS rn FROM movie_base)
WHERE rn = 1
"""


def stored_movie_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the movie table to one row per id, keeping the smallest row."""
    catalog = seeded_catalog(spark, data_dir, "movie_dedupe", ("movie",))
    compact = loads.smallest_per_key(catalog.table("movie"), ["movie_id"], loads.MOVIE_ORDER)
    catalog.replace("movie", compact.select(*S.MOVIE_COLUMNS))
    return catalog.table("movie")


MOVIE_TABLE_BY_YEAR_SQL = f"SELECT {TYPED} FROM movie_base"


def movie_table_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the movie table partitioned by release year (replacing only the years present) and read it back."""
    folder = work_dir(spark, "movie_by_year")
    movies = read_table(spark, data_dir, "movie_base")
    write_partitioned(movies, folder, "release_year")
    return spark.read.schema(S.MOVIE).parquet(folder).select(*S.MOVIE_COLUMNS)


def _dump(spark: SparkSession, data_dir: str):
    lines = read_table(spark, data_dir, "catalog_dump")
    return lines, V.first_file_header(lines)


_HEADER = "(SELECT value FROM catalog_dump WHERE line_no = 1 ORDER BY file_name LIMIT 1)"
DROP_HEADER_SQL = f"SELECT file_name, line_no, value FROM catalog_dump WHERE value <> {_HEADER}"
_DUMP_SOURCE = f"SELECT file_name, line_no, value, value AS line FROM catalog_dump WHERE value <> {_HEADER}"
DUMP_REJECTED_LINES_SQL = "WITH " + classified_sql(_DUMP_SOURCE) + """
SELECT file_name, line_no, value AS line, reason FROM classified WHERE reason IS NOT NULL
"""
DUMP_FILE_PROFILE_SQL = "WITH " + classified_sql(
    f"SELECT file_name, line_no, value, value AS line, value = {_HEADER} AS is_header FROM catalog_dump"
) + """
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE is_header) AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE value = '') AS BIGINT) AS empty_lines,
       CAST(count(*) FILTER (WHERE NOT is_header AND reason IS NOT NULL) AS BIGINT) AS rejected
FROM classified GROUP BY file_name
"""
DUMP_BATCH_INGEST_SQL = "WITH " + classified_sql(_DUMP_SOURCE) + f"""
SELECT {TYPED} FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {_SMALLEST}) AS rn
  FROM classified WHERE reason IS NULL AND movie_id NOT IN (SELECT movie_id FROM movie_base))
WHERE rn = 1
"""


DUMP_COMPANY_YEARLY_FINANCE_SQL = "WITH " + classified_sql(_DUMP_SOURCE) + f""",
added AS (
  SELECT {TYPED} FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY {_SMALLEST}) AS rn
    FROM classified WHERE reason IS NULL AND movie_id NOT IN (SELECT movie_id FROM movie_base))
  WHERE rn = 1),
movies AS (SELECT {TYPED} FROM movie_base UNION ALL SELECT * FROM added),
dicts AS (SELECT movie_id, unnest(regexp_extract_all(companies_text, {DICT_RE}, 0)) AS d FROM classified WHERE reason IS NULL),
pairs AS (SELECT DISTINCT movie_id, {dict_id('d')} AS company_id FROM dicts),
links AS (
  SELECT movie_id, company_id FROM movie_company_base
  UNION ALL
  SELECT movie_id, company_id FROM pairs
  WHERE (movie_id, company_id) NOT IN (SELECT (movie_id, company_id) FROM movie_company_base))
SELECT m.release_year, CAST(sum(m.budget) AS BIGINT) AS bud, CAST(sum(m.revenue) AS BIGINT) AS rev,
       CAST(count(*) AS BIGINT) AS num
FROM movies m JOIN links l ON m.movie_id = l.movie_id
WHERE l.company_id = {BUSY_COMPANY} AND m.budget > 10000 AND m.release_year >= 1970
GROUP BY m.release_year
"""


def drop_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines without the header lines (exact matches of the first file's first line)."""
    lines, header = _dump(spark, data_dir)
    return V.drop_header(lines, header, "value")


def dump_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of export lines that fail validation, with file, line number and reason."""
    lines, header = _dump(spark, data_dir)
    classified = V.classify(V.drop_header(lines, header, "value"), "value")
    rejects = V.rejected(classified).select("file_name", "line_no", F.col("value").alias("line"), "reason")
    quarantine = Catalog(spark, work_dir(spark, "dump_rejects"))
    quarantine.append("dump_rejects", rejects)
    return quarantine.table("dump_rejects")


def dump_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, header lines, empty lines and rejected lines."""
    lines, header = _dump(spark, data_dir)
    is_header = F.coalesce(F.col("value") == F.lit(header), F.lit(False)) if header is not None else F.lit(False)
    classified = V.classify(lines.withColumn("_is_header", is_header), "value")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_is_header")).alias("header_lines"),
        F.count_if(F.col("value") == "").alias("empty_lines"),
        F.count_if(~F.col("_is_header") & F.col("reason").isNotNull()).alias("rejected"),
    )


def _ingest_dump(spark: SparkSession, data_dir: str, label: str):
    catalog = seeded_catalog(spark, data_dir, label)
    lines, header = _dump(spark, data_dir)
    ingest_dump_lines(catalog, lines, header, LoadOptions())
    return catalog


def dump_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files as one batch; returns the movie rows the load added."""
    catalog = _ingest_dump(spark, data_dir, "dump_ingest")
    return catalog.added("movie")


def dump_company_yearly_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files, then report the busiest company's yearly finance on the loaded tables."""
    catalog = _ingest_dump(spark, data_dir, "dump_finance")
    return A.company_yearly_finance(catalog.table("movie"), catalog.table("movie_company"), company_id=BUSY_COMPANY)


def dump_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie lines that two export files share, over both export runs, to find files exported twice."""
    lines, header = _dump(spark, data_dir)
    both = lines.unionByName(read_table(spark, data_dir, "catalog_rerun"))
    return quality.shared_between_files(V.accepted(V.classify(V.drop_header(both, header, "value"), "value")))


def export_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that the second export run adds, lacks or gives other values than the first."""
    lines, header = _dump(spark, data_dir)

    def movies(run: DataFrame) -> DataFrame:
        typed = V.typed_movies(V.classify(V.drop_header(run, header, "value"), "value"))
        return loads.smallest_per_key(typed, ["movie_id"], loads.MOVIE_ORDER).select(*S.MOVIE_COLUMNS)

    return loads.table_changes(movies(lines), movies(read_table(spark, data_dir, "catalog_rerun")), "movie_id")


def movie_details_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language, runtime, countries and collection of every stored movie, from all lines the feed has had for it.

    The stored movie table is written anew with these columns added, as ``movie_with_details``.
    """
    stored = read_table(spark, data_dir, "movie_base")
    ids = stored.select("movie_id").distinct()
    details = bus.movie_details(bus_lines(read_table(spark, data_dir, "feed_messages"))).join(ids, "movie_id", "right")
    catalog = Catalog(spark, work_dir(spark, "movie_details"))
    catalog.append("movie_details", details)
    found = catalog.table("movie_details")
    catalog.append("movie_with_details", stored.join(found, "movie_id", "left").select(*stored.columns, *found.columns[1:]))
    return found


def movie_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored movie as one JSON document with its genres and companies inside, written and read back."""
    table = lambda name: read_table(spark, data_dir, name)
    movies = loads.smallest_per_key(table("movie_base"), ["movie_id"], loads.MOVIE_ORDER).select(*S.MOVIE_COLUMNS)
    genres = N.nested_entities(table("movie_genre_base"), table("genre_base"), "genre_id", "genres")
    companies = N.nested_entities(table("movie_company_base"), table("company_base"), "company_id", "companies")
    none = F.array().cast("array<struct<id:bigint,name:string>>")
    documents = movies.join(genres, "movie_id", "left").join(companies, "movie_id", "left").select(
        *S.MOVIE_COLUMNS, *[F.coalesce(c, none).alias(c) for c in ("genres", "companies")]
    )
    folder = work_dir(spark, "movie_documents")
    documents.write.json(folder)
    return spark.read.schema(documents.schema).json(folder)


def catalog_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a catalog that failed loads have damaged; returns the repaired movie table.

    Linked movies that are missing come back from the feed, repeated rows go,
    links without a movie move to tables of their own, and linked companies and
    genres that are missing are added.
    """
    stored = lambda name: read_table(spark, data_dir, BASE_TABLES[name])
    catalog = seeded_catalog(spark, data_dir, "catalog_repair")
    accepted = _accepted(spark, data_dir)
    links = {"movie_company": "company_id", "movie_genre": "genre_id"}
    linked = stored("movie_company").select("movie_id").union(stored("movie_genre").select("movie_id")).distinct()
    lost = accepted.select(*S.MOVIE_COLUMNS).join(linked, "movie_id", "left_semi")
    kept = loads.smallest_per_key(stored("movie"), ["movie_id"], loads.MOVIE_ORDER).select(*S.MOVIE_COLUMNS)
    catalog.replace("movie", kept.unionByName(loads.new_movies(lost, stored("movie"))))
    for (table, target), (entity, listed) in zip(links.items(), (("company", "companies"), ("genre", "genres")), strict=True):
        pairs = stored(table).select("movie_id", target).distinct()
        movies = catalog.table("movie").select("movie_id")
        catalog.replace(table, pairs.join(movies, "movie_id", "left_semi"))
        catalog.append(f"{table}_without_movie", pairs.join(movies, "movie_id", "left_anti"))
        named = stored(entity).groupBy("id").agg(F.min("name").alias("name"))
        wanted = catalog.table(table).select(F.col(target).alias("id")).distinct()
        missing = loads.new_entities(N.explode_entities(accepted, listed), stored(entity)).join(wanted, "id", "left_semi")
        catalog.replace(entity, named.unionByName(missing.select("id", "name")))
    return catalog.table("movie")
