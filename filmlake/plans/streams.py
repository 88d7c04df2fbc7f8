"""Streaming jobs over a data folder: the feed ingest, text-stream counts and windowed reports.

Each job reads its input table as a file stream, runs the Structured
Streaming query with an ``availableNow`` trigger (drain what is there, then
stop) and checkpoints in a fresh work folder, then returns the job's output
read back from storage. With a Kafka or socket source the same query runs
continuously.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmlake import schemas as S
from filmlake.functions.text import tokens
from filmlake.operators import analytics as A
from filmlake.operators import bus, sketches
from filmlake.operators import validate as V
from filmlake.plans.common import bucketed_catalog, read_table, table_path
from filmlake.plans.feed import MOVIE_COMPANY_LINKS_SQL, MOVIE_GENRE_LINKS_SQL
from filmlake.plans.validation_sql import DISTINCT_FEED_SOURCE, classified_sql
from filmlake.session import work_dir
from filmlake.sources.catalog import Catalog
from filmlake.sources.feed import bus_lines, read_bus_stream, stream_glob
from filmlake.streaming import counts as C
from filmlake.streaming.finance import current_totals, start_company_finance
from filmlake.streaming.ingest import LoadOptions, ingest_dump_lines, ingest_records, recover_quarantine, start_feed_ingest
from filmlake.streaming.replay import number_steps, replay

DRAIN = {"availableNow": True}
# Records up to 48 hours late count; one exactly as late as the watermark would not.
FEED_LATENESS = "172801 seconds"
TEXT_LATENESS = "6 hours"


def run_feed_ingest(spark: SparkSession, data_dir: str, options: LoadOptions = LoadOptions()) -> Catalog:
    """Stream the whole feed into a catalog that starts with the stored tables; returns the catalog."""
    catalog = bucketed_catalog(spark, data_dir, "feed_ingest")
    stream = read_bus_stream(spark, table_path(data_dir, "feed_messages"))
    query = start_feed_ingest(catalog, stream, f"{catalog.root}/_checkpoint", options, DRAIN)
    query.awaitTermination()
    return catalog


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the catalog; returns the movie rows the ingest added."""
    return run_feed_ingest(spark, data_dir).added("movie")


def feed_genre_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre rows the feed ingest adds."""
    return run_feed_ingest(spark, data_dir).added("genre")


def feed_company_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company rows the feed ingest adds."""
    return run_feed_ingest(spark, data_dir).added("company")


FEED_COMPANY_LINKS_SQL = (
    "SELECT DISTINCT movie_id, company_id FROM (" + MOVIE_COMPANY_LINKS_SQL + ") "
    "WHERE (movie_id, company_id) NOT IN (SELECT (movie_id, company_id) FROM movie_company_base)"
)
FEED_GENRE_LINKS_SQL = (
    "SELECT DISTINCT movie_id, genre_id FROM (" + MOVIE_GENRE_LINKS_SQL + ") "
    "WHERE (movie_id, genre_id) NOT IN (SELECT (movie_id, genre_id) FROM movie_genre_base)"
)


def feed_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-company pairs the feed ingest adds, accumulating across batches."""
    return run_feed_ingest(spark, data_dir).added("movie_company")


def feed_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-genre pairs the feed ingest adds, accumulating across batches."""
    return run_feed_ingest(spark, data_dir).added("movie_genre")


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written per catalog table and micro-batch by the feed ingest."""
    catalog = run_feed_ingest(spark, data_dir)
    return catalog.table("audit").select("batch_id", "table_name", "rows")


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quarantined records that pass once their optional values may be missing; returns the movies added."""
    return recover_quarantine(run_feed_ingest(spark, data_dir))


def _text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.readStream.schema(S.WORD_LINE).parquet(stream_glob(table_path(data_dir, "word_lines")))


def _run_word_counts(spark: SparkSession, data_dir: str) -> Catalog:
    sink = Catalog(spark, work_dir(spark, "word_counts"))
    query = C.start_batch_word_counts(_text_stream(spark, data_dir), sink, f"{sink.root}/_checkpoint", DRAIN)
    query.awaitTermination()
    return sink


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per micro-batch of the text stream."""
    return _run_word_counts(spark, data_dir).table("word_counts").select("batch_id", "word", "count")


def batch_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten word-count rows of each micro-batch."""
    return _run_word_counts(spark, data_dir).table("word_preview").select("batch_id", "word", "count")


WORD_COUNTS_SQL = """
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM word_lines) GROUP BY word
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over all lines, counted as one batch."""
    lines = read_table(spark, data_dir, "word_lines")
    words = lines.select(F.explode(tokens("value")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent words with their counts."""
    lines = read_table(spark, data_dir, "word_lines")
    return sketches.top_words(lines.select(F.explode(tokens("value")).alias("word")), k=20)


def _run_update(spark: SparkSession, aggregated: DataFrame, label: str) -> DataFrame:
    updates = T.StructType([*aggregated.schema.fields, T.StructField("batch_id", T.LongType())])
    sink = Catalog(spark, work_dir(spark, label), {"updates": updates})
    sink.ensure("updates")
    query = C.start_update_sink(aggregated, sink, "updates", f"{sink.root}/_checkpoint", DRAIN)
    query.awaitTermination()
    return sink.table("updates")


WINDOWED_WORD_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, received_at) + INTERVAL 10 MINUTE AS window_end,
       word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT timezone('UTC', received_at) AS received_at, unnest(string_split(value, ' ')) AS word FROM word_lines)
GROUP BY ALL
"""


def windowed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per ten-minute window of arrival time, lines up to six hours late included."""
    counts = C.windowed_word_counts(_text_stream(spark, data_dir), "10 minutes", TEXT_LATENESS)
    updates = _run_update(spark, counts, "windowed_word_counts")
    return C.latest_per_key(updates, ["window_start", "word"], ["window_end", "count"]).select(
        "window_start", "window_end", "word", "count"
    )


def approx_distinct_words_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct words per hour of arrival time."""
    words = _text_stream(spark, data_dir).select("received_at", F.explode(tokens("value")).alias("word"))
    est = C.windowed_distinct(words, "received_at", "word", "1 hour", TEXT_LATENESS, "distinct_est", text=True)
    updates = _run_update(spark, est, "distinct_words_per_hour")
    return C.latest_per_key(updates, ["window_start"], ["distinct_est"])


def _feed_stream_classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated records of the feed stream, without their lines, with event time bounded by the lateness."""
    stream = read_bus_stream(spark, table_path(data_dir, "feed_messages"))
    classified = V.classify(bus_lines(stream), "line")
    return classified.select("topic", "partition", "offset", "timestamp", "reason", "movie_id").withWatermark(
        "timestamp", FEED_LATENESS
    )


FEED_COUNTS_PER_HOUR_SQL = "WITH " + classified_sql(DISTINCT_FEED_SOURCE) + """
SELECT date_trunc('hour', "timestamp") AS window_start, date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected
FROM classified GROUP BY ALL
"""


def feed_counts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records, accepted and rejected, per hour of producer time on the feed stream."""
    records = _feed_stream_classified(spark, data_dir).drop("movie_id")
    distinct = records.dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
    per_hour = bus.counts_per_hour(distinct)
    updates = _run_update(spark, per_hour, "feed_counts_per_hour")
    return C.latest_per_key(updates, ["window_start"], ["window_end", "records", "accepted", "rejected"]).select(
        "window_start", "window_end", "records", "accepted", "rejected"
    )


def approx_feed_movies_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct accepted movie ids per hour of producer time; redelivered records change nothing."""
    accepted = V.accepted(_feed_stream_classified(spark, data_dir))
    est = C.windowed_distinct(accepted, "timestamp", "movie_id", "1 hour", None, "movies_est")
    updates = _run_update(spark, est, "feed_movies_per_hour")
    return C.latest_per_key(updates, ["window_start"], ["movies_est"])


def _replay_exports(spark: SparkSession, data_dir: str, per_batch: int, unit: list[str] | None) -> DataFrame:
    lines = number_steps(read_table(spark, data_dir, "catalog_dump"), ["file_name", "line_no"], unit)
    sink = Catalog(spark, work_dir(spark, "replay"))
    sink.ensure("replayed")
    deliver = lambda batch, batch_id: sink.write_partition("replayed", batch, "batch_id", batch_id)
    replay(lines, per_batch, deliver, f"{sink.root}/_checkpoint")
    return sink.table("replayed").select("batch_id", "file_name", "line_no", "value")


def stream_replay(spark: SparkSession, data_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Replay the export files in the order of their names, some whole files in each micro-batch."""
    return _replay_exports(spark, data_dir, files_per_batch, ["file_name"])


def line_paced_replay(spark: SparkSession, data_dir: str, lines_per_batch: int = 1000) -> DataFrame:
    """Replay the export lines in order, the same number in each micro-batch, whatever file they are in."""
    return _replay_exports(spark, data_dir, lines_per_batch, None)


def catalog_compaction(spark: SparkSession, data_dir: str, batches: int = 10) -> DataFrame:
    """Load the feed in many batches, then rewrite the small files they leave; returns rows and files of each table."""
    catalog = bucketed_catalog(spark, data_dir, "catalog_compaction")
    records = read_table(spark, data_dir, "feed_messages")
    # Redelivered copies are equal in every column, so their order does not matter.
    numbered = number_steps(records, ["timestamp", "partition", "offset"])
    per_batch = max(1, numbered.count() // batches)
    replay(numbered, per_batch, lambda batch, batch_id: ingest_records(catalog, batch, batch_id), f"{catalog.root}/_checkpoint")
    before = {name: catalog.file_count(name) for name in S.CATALOG_SCHEMAS}
    for name in before:
        catalog.compact(name)
    rows = [(name, catalog.table(name).count(), files, catalog.file_count(name)) for name, files in before.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint, files_before bigint, files_after bigint")


def live_company_finance(spark: SparkSession, data_dir: str, min_budget: int = A.DEFAULT_MIN_BUDGET) -> DataFrame:
    """Each company's movies, budget, revenue and profit, brought up to date after every batch of the feed."""
    sink = Catalog(spark, work_dir(spark, "live_company_finance"))
    stream = read_bus_stream(spark, table_path(data_dir, "feed_messages"))
    start_company_finance(sink, stream, f"{sink.root}/_checkpoint", min_budget, DRAIN).awaitTermination()
    return current_totals(sink)


def catalog_from_scratch(
    spark: SparkSession,
    data_dir: str,
    company_id: int = A.DEFAULT_COMPANY,
    min_budget: int = A.DEFAULT_MIN_BUDGET,
    first_year: int = A.DEFAULT_FIRST_YEAR,
) -> DataFrame:
    """Load an empty catalog from the export files, then from the feed, and report on the tables it saved.

    Returns the movies of each company. Profit per movie and the yearly finance
    of ``company_id`` are saved beside the tables.
    """
    catalog = Catalog(spark, work_dir(spark, "catalog_from_scratch"))
    catalog.ensure_all()
    lines = read_table(spark, data_dir, "catalog_dump")
    ingest_dump_lines(catalog, lines, V.first_file_header(lines))
    stream = read_bus_stream(spark, table_path(data_dir, "feed_messages"))
    start_feed_ingest(catalog, stream, f"{catalog.root}/_checkpoint", trigger=DRAIN).awaitTermination()
    database = f"catalog_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    catalog.register(database, ["movie", "genre", "company", "movie_genre", "movie_company"])
    saved = lambda name: spark.table(f"{database}.{name}")
    catalog.append("movie_profit", A.movie_profit(saved("movie"), min_budget))
    finance = A.company_yearly_finance(saved("movie"), saved("movie_company"), company_id, min_budget, first_year)
    catalog.append("company_yearly_finance", finance)
    return A.company_movie_counts(saved("company"), saved("movie_company"))
