"""Each report job equals its plain-SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from filmlake.plans import reports
from tests.compare import duckdb_rows, spark_rows

CASES = [
    ("movie_profit", reports.movie_profit, reports.MOVIE_PROFIT_SQL),
    ("profit_series", reports.profit_series, reports.PROFIT_SERIES_SQL),
    ("company_movie_counts", reports.company_movie_counts, reports.COMPANY_MOVIE_COUNTS_SQL),
    ("company_series", reports.company_series, reports.COMPANY_SERIES_SQL),
    ("genre_movie_counts", reports.genre_movie_counts, reports.GENRE_MOVIE_COUNTS_SQL),
    ("company_yearly_finance", reports.company_yearly_finance, reports.COMPANY_YEARLY_FINANCE_SQL),
    ("yearly_finance_series", reports.yearly_finance_series, reports.YEARLY_FINANCE_SERIES_SQL),
    ("genre_yearly_finance", reports.genre_yearly_finance, reports.GENRE_YEARLY_FINANCE_SQL),
    ("company_profit_totals", reports.company_profit_totals, reports.COMPANY_PROFIT_TOTALS_SQL),
    ("return_on_budget_by_genre", reports.return_on_budget_by_genre, reports.RETURN_ON_BUDGET_BY_GENRE_SQL),
    ("company_revenue_share_by_year", reports.company_revenue_share_by_year, reports.COMPANY_REVENUE_SHARE_BY_YEAR_SQL),
    ("top_profit_movies", reports.top_profit_movies, reports.TOP_PROFIT_MOVIES_SQL),
    ("profit_rank_within_year", reports.profit_rank_within_year, reports.PROFIT_RANK_WITHIN_YEAR_SQL),
    ("yearly_release_rollup", reports.yearly_release_rollup, reports.YEARLY_RELEASE_ROLLUP_SQL),
    ("genre_year_cube", reports.genre_year_cube, reports.GENRE_YEAR_CUBE_SQL),
    ("company_active_years", reports.company_active_years, reports.COMPANY_ACTIVE_YEARS_SQL),
    ("company_coproduction_pairs", reports.company_coproduction_pairs, reports.COMPANY_COPRODUCTION_PAIRS_SQL),
    ("company_genre_mix", reports.company_genre_mix, reports.COMPANY_GENRE_MIX_SQL),
    ("budget_percentiles_by_decade", reports.budget_percentiles_by_decade, reports.BUDGET_PERCENTILES_BY_DECADE_SQL),
    ("orphan_company_links", reports.orphan_company_links, reports.ORPHAN_COMPANY_LINKS_SQL),
    ("duplicate_movie_ids", reports.duplicate_movie_ids, reports.DUPLICATE_MOVIE_IDS_SQL),
    ("dangling_company_links", reports.dangling_company_links, reports.DANGLING_COMPANY_LINKS_SQL),
    ("unknown_genre_links", reports.unknown_genre_links, reports.UNKNOWN_GENRE_LINKS_SQL),
    ("movie_null_report", reports.movie_null_report, reports.MOVIE_NULL_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, data_root, folder, name, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(job(spark, data_dir))
    want = duckdb_rows(data_dir, sql)
    assert got == want
