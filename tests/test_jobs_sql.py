"""Feed, load and stream jobs equal their plain-SQL statements, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from filmlake.plans import feed, loads, streams
from tests.compare import duckdb_rows, spark_rows

CASES = [
    (feed.decode_messages, feed.DECODE_MESSAGES_SQL),
    (feed.split_records, feed.SPLIT_RECORDS_SQL),
    (feed.arity_filter, feed.ARITY_FILTER_SQL),
    (feed.project_fields, feed.PROJECT_FIELDS_SQL),
    (feed.valid_financials, feed.VALID_FINANCIALS_SQL),
    (feed.release_date_parts, feed.RELEASE_DATE_PARTS_SQL),
    (feed.validate_records, feed.VALIDATE_RECORDS_SQL),
    (feed.typed_movies, feed.TYPED_MOVIES_SQL),
    (feed.explode_companies, feed.EXPLODE_COMPANIES_SQL),
    (feed.explode_genres, feed.EXPLODE_GENRES_SQL),
    (feed.movie_company_links, feed.MOVIE_COMPANY_LINKS_SQL),
    (feed.movie_genre_links, feed.MOVIE_GENRE_LINKS_SQL),
    (feed.distinct_companies, feed.DISTINCT_COMPANIES_SQL),
    (feed.field_value_counts, feed.FIELD_VALUE_COUNTS_SQL),
    (feed.feed_redelivery_dedupe, feed.FEED_REDELIVERY_DEDUPE_SQL),
    (feed.rejected_records, feed.REJECTED_RECORDS_SQL),
    (feed.reject_reason_summary, feed.REJECT_REASON_SUMMARY_SQL),
    (feed.unseen_movie_ids, feed.UNSEEN_MOVIE_IDS_SQL),
    (feed.ignored_feed_updates, feed.IGNORED_FEED_UPDATES_SQL),
    (feed.feed_revision_counts, feed.FEED_REVISION_COUNTS_SQL),
    (feed.company_name_conflicts, feed.COMPANY_NAME_CONFLICTS_SQL),
    (feed.genre_name_conflicts, feed.GENRE_NAME_CONFLICTS_SQL),
    (feed.late_feed_records, feed.LATE_FEED_RECORDS_SQL),
    (feed.top_feed_keys, feed.TOP_FEED_KEYS_SQL),
    (feed.key_sessions, feed.KEY_SESSIONS_SQL),
    (loads.incremental_movies, loads.INCREMENTAL_MOVIES_SQL),
    (loads.incremental_companies, loads.INCREMENTAL_COMPANIES_SQL),
    (loads.incremental_genres, loads.INCREMENTAL_GENRES_SQL),
    (loads.company_links_snapshot, loads.COMPANY_LINKS_SNAPSHOT_SQL),
    (loads.genre_links_snapshot, loads.GENRE_LINKS_SNAPSHOT_SQL),
    (loads.movie_upsert_latest, loads.MOVIE_UPSERT_LATEST_SQL),
    (loads.stored_movie_dedupe, loads.STORED_MOVIE_DEDUPE_SQL),
    (loads.movie_table_by_year, loads.MOVIE_TABLE_BY_YEAR_SQL),
    (loads.drop_header, loads.DROP_HEADER_SQL),
    (loads.dump_rejected_lines, loads.DUMP_REJECTED_LINES_SQL),
    (loads.dump_file_profile, loads.DUMP_FILE_PROFILE_SQL),
    (loads.dump_batch_ingest, loads.DUMP_BATCH_INGEST_SQL),
    (loads.dump_company_yearly_finance, loads.DUMP_COMPANY_YEARLY_FINANCE_SQL),
    (streams.feed_company_links, streams.FEED_COMPANY_LINKS_SQL),
    (streams.feed_genre_links, streams.FEED_GENRE_LINKS_SQL),
    (streams.word_counts, streams.WORD_COUNTS_SQL),
    (streams.windowed_word_counts, streams.WINDOWED_WORD_COUNTS_SQL),
    (streams.feed_counts_per_hour, streams.FEED_COUNTS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert spark_rows(job(spark, data_dir)) == duckdb_rows(data_dir, sql)
