"""Jobs over the message-bus records of a data folder: decoding, validation, unnesting and feed reports.

Unless a job says otherwise, every record counts, redelivered copies
included; jobs that speak of distinct records first keep each
(topic, partition, offset) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake import schemas as S
from filmlake.operators import bus, quality
from filmlake.operators import nested as N
from filmlake.operators import validate as V
from filmlake.plans.common import read_table, table_path
from filmlake.plans.validation_sql import (
    DICT_RE, DISTINCT_FEED_SOURCE, FEED_SOURCE, TYPED, UTC_TS, classified_sql, dict_id, dict_name,
)
from filmlake.session import work_dir
from filmlake.sources.catalog import Catalog
from filmlake.sources.feed import bus_lines, dedupe_redeliveries, read_bus_stream


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.decode_messages(_records(spark, data_dir))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.accepted(V.classify(bus_lines(_records(spark, data_dir)), "line"))


DECODE_MESSAGES_SQL = f'SELECT "partition", "offset", {UTC_TS} AS "timestamp", decode(value) AS line FROM feed_messages'


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus records as UTF-8 text lines, key dropped."""
    return _lines(spark, data_dir)


SPLIT_RECORDS_SQL = """
SELECT "partition", "offset", string_split(decode(value), chr(9)) AS fields,
       CAST(len(string_split(decode(value), chr(9))) AS INTEGER) AS n_fields
FROM feed_messages
"""


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed line split on every tab, with the field count."""
    return V.split_records(_lines(spark, data_dir))


ARITY_FILTER_SQL = """
SELECT "partition", "offset", decode(value) AS line FROM feed_messages
WHERE len(string_split(decode(value), chr(9))) = 24
"""


def arity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines with exactly 24 tab-separated fields."""
    lines = _lines(spark, data_dir)
    return lines.where(V.has_arity(F.col("line"))).select("partition", "offset", "line")


PROJECT_FIELDS_SQL = """
SELECT "partition", "offset", f[6] AS id_text, f[3] AS budget_text, f[11] AS popularity_text,
       f[15] AS release_date_text, f[16] AS revenue_text, f[21] AS title, f[23] AS vote_average_text,
       f[24] AS vote_count_text, f[4] AS genres_text, f[13] AS companies_text
FROM (SELECT "partition", "offset", string_split(decode(value), chr(9)) AS f FROM feed_messages)
WHERE len(f) = 24
"""


def project_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten used fields, as raw text, of each 24-field feed line."""
    return V.project_fields(_lines(spark, data_dir))


VALID_FINANCIALS_SQL = """
SELECT "partition", "offset", TRY_CAST(f[3] AS BIGINT) AS budget, TRY_CAST(f[16] AS BIGINT) AS revenue
FROM (SELECT "partition", "offset", string_split(decode(value), chr(9)) AS f FROM feed_messages)
WHERE len(f) = 24
  AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) > 0
  AND regexp_full_match(f[16], '[0-9]+') AND TRY_CAST(f[16] AS BIGINT) > 0
"""


def valid_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """24-field feed lines whose budget and revenue are positive whole numbers."""
    return V.valid_financials(_lines(spark, data_dir))


RELEASE_DATE_PARTS_SQL = "WITH " + classified_sql(FEED_SOURCE) + """
SELECT "partition", "offset", _f[15] AS release_date_text,
       CASE WHEN year(_date) >= 1 THEN release_year END AS release_year,
       CASE WHEN year(_date) >= 1 THEN release_month END AS release_month
FROM classified WHERE NOT _bad_arity
"""


def release_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year and month of each 24-field feed line."""
    return V.release_date_parts(_lines(spark, data_dir))


VALIDATE_RECORDS_SQL = "WITH " + classified_sql(FEED_SOURCE) + ' SELECT "partition", "offset", reason FROM classified'


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record with its first failing check, or null when accepted."""
    return V.classify(_lines(spark, data_dir), "line").select("partition", "offset", "reason")


TYPED_MOVIES_SQL = "WITH " + classified_sql(FEED_SOURCE) + f" SELECT {TYPED} FROM classified WHERE reason IS NULL"


def typed_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed nine-column movie row of each accepted feed record."""
    return _accepted(spark, data_dir).select(*S.MOVIE_COLUMNS)


def parse_entity_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed genre and company lists of each accepted feed record."""
    return N.entity_lists(_accepted(spark, data_dir))


def _dicts_sql(text_col: str) -> str:
    """Classified feed records and ``_dicts``: one row per dict of the accepted records' list in ``text_col``."""
    return "WITH " + classified_sql(FEED_SOURCE) + f""",
_dicts AS (SELECT movie_id, unnest(regexp_extract_all({text_col}, {DICT_RE}, 0)) AS d FROM classified WHERE reason IS NULL)
"""


_COMPANY_DICTS = _dicts_sql("companies_text")
_GENRE_DICTS = _dicts_sql("genres_text")

EXPLODE_COMPANIES_SQL = _COMPANY_DICTS + f"SELECT movie_id, {dict_id('d')} AS id, {dict_name('d')} AS name FROM _dicts"
EXPLODE_GENRES_SQL = _GENRE_DICTS + f"SELECT movie_id, {dict_id('d')} AS id, {dict_name('d')} AS name FROM _dicts"
MOVIE_COMPANY_LINKS_SQL = _COMPANY_DICTS + f"SELECT movie_id, {dict_id('d')} AS company_id FROM _dicts"
MOVIE_GENRE_LINKS_SQL = _GENRE_DICTS + f"SELECT movie_id, {dict_id('d')} AS genre_id FROM _dicts"
DISTINCT_COMPANIES_SQL = _COMPANY_DICTS + f"SELECT DISTINCT {dict_id('d')} AS id, {dict_name('d')} AS name FROM _dicts"


def explode_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per company element of every accepted record."""
    return N.explode_entities(_accepted(spark, data_dir), "companies")


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre element of every accepted record."""
    return N.explode_entities(_accepted(spark, data_dir), "genres")


def movie_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-company link rows of every accepted record, not deduplicated."""
    return N.company_links(_accepted(spark, data_dir))


def movie_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-genre link rows of every accepted record, not deduplicated."""
    return N.genre_links(_accepted(spark, data_dir))


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (id, name) company pairs named in accepted records."""
    return N.distinct_entities(_accepted(spark, data_dir), "companies")


FIELD_VALUE_COUNTS_SQL = """
SELECT value, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(string_split(decode(value), chr(9))) AS value FROM feed_messages WHERE value IS NOT NULL)
GROUP BY value
"""


def field_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every tab-separated field text over all feed lines."""
    return V.field_value_counts(_lines(spark, data_dir))


FEED_REDELIVERY_DEDUPE_SQL = f'SELECT DISTINCT key, value, topic, "partition", "offset", {UTC_TS} AS "timestamp", "timestampType" FROM feed_messages'


def feed_redelivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bus records with redelivered copies removed."""
    return dedupe_redeliveries(_records(spark, data_dir))


REJECTED_RECORDS_SQL = "WITH " + classified_sql(DISTINCT_FEED_SOURCE) + """
SELECT topic, "partition", "offset", "timestamp", line, reason FROM classified WHERE reason IS NOT NULL
"""


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of distinct rejected records with their reason, written as one batch's partition."""
    classified = bus.classified_records(_records(spark, data_dir))
    rejects = V.rejected(classified).select(
        "topic", "partition", "offset", "timestamp", "line", "reason", F.lit(0).cast("bigint").alias("batch_id")
    )
    quarantine = Catalog(spark, work_dir(spark, "rejected_records"))
    quarantine.overwrite_partitions("rejects", rejects, "batch_id")
    return quarantine.table("rejects").drop("batch_id")


REJECT_REASON_SUMMARY_SQL = "WITH " + classified_sql(DISTINCT_FEED_SOURCE) + """
SELECT reason, CAST(count(*) AS BIGINT) AS records, count(*) / (SELECT count(*) FROM classified) AS share
FROM classified WHERE reason IS NOT NULL GROUP BY reason
"""


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records rejected per reason and their share of all records."""
    return bus.reject_reason_summary(_records(spark, data_dir))


UNSEEN_MOVIE_IDS_SQL = "WITH " + classified_sql(FEED_SOURCE) + """
SELECT DISTINCT movie_id FROM classified
WHERE reason IS NULL AND movie_id NOT IN (SELECT movie_id FROM movie_base)
"""


def unseen_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted movie ids the stored movie table does not hold."""
    ids = _accepted(spark, data_dir).select("movie_id").distinct()
    return ids.join(read_table(spark, data_dir, "movie_base").select("movie_id"), "movie_id", "left_anti")


IGNORED_FEED_UPDATES_SQL = "WITH " + classified_sql(FEED_SOURCE) + f"""
SELECT DISTINCT {TYPED} FROM classified t
WHERE reason IS NULL AND movie_id IN (SELECT movie_id FROM movie_base)
  AND NOT EXISTS (
    SELECT 1 FROM movie_base m
    WHERE m.movie_id IS NOT DISTINCT FROM t.movie_id AND m.budget IS NOT DISTINCT FROM t.budget
      AND m.popularity IS NOT DISTINCT FROM t.popularity AND m.release_year IS NOT DISTINCT FROM t.release_year
      AND m.release_month IS NOT DISTINCT FROM t.release_month AND m.revenue IS NOT DISTINCT FROM t.revenue
      AND m.title IS NOT DISTINCT FROM t.title AND m.voting_score IS NOT DISTINCT FROM t.voting_score
      AND m.voting_count IS NOT DISTINCT FROM t.voting_count)
"""


def ignored_feed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows for stored movies whose values an insert-only load discards."""
    stored = read_table(spark, data_dir, "movie_base")
    typed = _accepted(spark, data_dir).select(*S.MOVIE_COLUMNS).distinct()
    known = typed.join(stored.select("movie_id").distinct(), "movie_id", "left_semi")
    return quality.unmatched_rows(known, stored)


FEED_REVISION_COUNTS_SQL = "WITH " + classified_sql(DISTINCT_FEED_SOURCE) + f"""
SELECT movie_id, CAST(count(*) AS BIGINT) AS records,
       CAST((SELECT count(*) FROM (SELECT DISTINCT {TYPED} FROM classified v WHERE v.reason IS NULL AND v.movie_id = c.movie_id)) AS BIGINT) AS versions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM classified c WHERE reason IS NULL GROUP BY movie_id
"""


def feed_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each accepted movie is re-sent, its distinct versions and time span."""
    return bus.revision_counts(_records(spark, data_dir))


COMPANY_NAME_CONFLICTS_SQL = _COMPANY_DICTS + f"""
SELECT id, CAST(count(*) AS BIGINT) AS n_names, list_sort(list(name)) AS names FROM (
  SELECT DISTINCT id, name FROM (
    SELECT id, name FROM company_base
    UNION ALL SELECT {dict_id('d')} AS id, {dict_name('d')} AS name FROM _dicts)
  WHERE name IS NOT NULL)
GROUP BY id HAVING count(*) >= 2
"""


def company_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company ids with more than one name across the stored dimension and the feed."""
    stored = read_table(spark, data_dir, "company_base").select("id", "name")
    fed = N.explode_entities(_accepted(spark, data_dir), "companies").select("id", "name")
    return quality.name_conflicts(stored.unionByName(fed))


GENRE_NAME_CONFLICTS_SQL = _GENRE_DICTS + f"""
SELECT id, CAST(count(*) AS BIGINT) AS n_names, list_sort(list(name)) AS names FROM (
  SELECT DISTINCT id, name FROM (
    SELECT id, name FROM genre_base
    UNION ALL SELECT {dict_id('d')} AS id, {dict_name('d')} AS name FROM _dicts)
  WHERE name IS NOT NULL)
GROUP BY id HAVING count(*) >= 2
"""


def genre_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre ids with more than one name across the stored dimension and the feed (such as drama and Drama)."""
    stored = read_table(spark, data_dir, "genre_base").select("id", "name")
    fed = N.explode_entities(_accepted(spark, data_dir), "genres").select("id", "name")
    return quality.name_conflicts(stored.unionByName(fed))


LATE_FEED_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp",
       epoch_us(prev_max) - epoch_us("timestamp") AS lateness_us
FROM (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM (SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp" FROM feed_messages))
WHERE prev_max > "timestamp"
"""


def late_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records earlier in producer time than a record before them in the same partition."""
    return bus.late_records(_records(spark, data_dir))


TOP_FEED_KEYS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key FROM feed_messages)
SELECT key, CAST(count(*) AS BIGINT) AS records, count(*) / (SELECT count(*) FROM d) AS share
FROM d WHERE key IS NOT NULL GROUP BY key ORDER BY records DESC, key ASC LIMIT 10
"""


def top_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten producer keys with the most distinct records."""
    return bus.top_keys(_records(spark, data_dir), k=10)


KEY_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT topic, "partition", "offset", key, timezone('UTC', "timestamp") AS "timestamp"
           FROM feed_messages WHERE key IS NOT NULL),
s AS (SELECT key, "timestamp",
             CASE WHEN lag("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") IS NULL
                    OR "timestamp" - lag("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") >= INTERVAL 1 HOUR
                  THEN 1 ELSE 0 END AS new_session
      FROM d),
n AS (SELECT *, sum(new_session) OVER (PARTITION BY key ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT key, min("timestamp") AS session_start, max("timestamp") + INTERVAL 1 HOUR AS session_end,
       CAST(count(*) AS BIGINT) AS records
FROM n GROUP BY key, session
"""


def key_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of records per producer key separated by a quiet hour.

    The feed is a stream: its keys and times are appended to a table, micro-batch
    by micro-batch, and the sessions are found over what has arrived.
    """
    folder = work_dir(spark, "key_sessions")
    arrived = read_bus_stream(spark, table_path(data_dir, "feed_messages")).select(
        "topic", "partition", "offset", "key", "timestamp"
    )
    writer = arrived.writeStream.format("parquet").option("checkpointLocation", f"{folder}/_checkpoint")
    writer.trigger(availableNow=True).start(f"{folder}/keys").awaitTermination()
    return bus.key_sessions(spark.read.schema(arrived.schema).parquet(f"{folder}/keys"))


def feed_genre_name_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre names on the feed that differ from the stored ones, to decide which spellings to merge."""
    drift = bus.name_drift(_records(spark, data_dir), read_table(spark, data_dir, "genre_base"), "genres")
    return drift.withColumnRenamed("id", "genre_id")


def movies_kept_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies that were sent but never accepted and are not stored, with the latest reason."""
    return bus.kept_out(_records(spark, data_dir), read_table(spark, data_dir, "movie_base"))


def movie_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each movie on the feed with the time span in which it held."""
    return bus.movie_history(_records(spark, data_dir))
