"""Report jobs over the stored catalog tables of a data folder.

Each job takes ``(spark, data_dir)``, reads the stored tables it needs and
returns the report as a DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over views named after the input tables; the tests run
them with DuckDB and compare.

The company and genre chosen by the jobs are those the stored catalog links
most (``BUSY_COMPANY``, ``BUSY_GENRE``); the operators themselves default to
company 6194, budget above 10000 and years from 1970.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators import analytics as A
from filmlake.operators import estimates, graph, loads, quality, related, sketches
from filmlake.plans.common import read_table

BUSY_COMPANY = 4173
BUSY_GENRE = 3


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


MOVIE_PROFIT_SQL = """
SELECT title, budget, revenue, revenue - budget AS profit
FROM movie_base WHERE budget > 10000
"""


def movie_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit of every stored movie row with budget above 10000."""
    return A.movie_profit(_t(spark, data_dir, "movie_base"))


PROFIT_SERIES_SQL = """
SELECT budget AS x, revenue - budget AS y, title AS label
FROM movie_base WHERE budget > 10000
"""


def profit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit scatter data: budget against profit, labelled by title."""
    return A.profit_series(movie_profit(spark, data_dir))


def profit_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profit scatter thinned to a bounded number of points that keeps its shape and extremes."""
    return A.thin_points(profit_series(spark, data_dir))


COMPANY_MOVIE_COUNTS_SQL = """
SELECT c.id AS company_id, c.name, CAST(count(*) AS BIGINT) AS movienum
FROM company_base c JOIN movie_company_base mc ON c.id = mc.company_id
GROUP BY c.id, c.name
"""


def company_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked movies per company as the link table counts them (no budget threshold)."""
    return A.company_movie_counts(_t(spark, data_dir, "company_base"), _t(spark, data_dir, "movie_company_base"))


COMPANY_SERIES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS x, CAST(count(*) AS BIGINT) AS y, c.name AS label
FROM company_base c JOIN movie_company_base mc ON c.id = mc.company_id
GROUP BY c.id, c.name
"""


def company_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company scatter data: movie count on both axes, labelled by name."""
    return A.company_series(company_movie_counts(spark, data_dir))


GENRE_MOVIE_COUNTS_SQL = """
SELECT g.id AS genre_id, g.name, CAST(count(*) AS BIGINT) AS movienum
FROM genre_base g JOIN movie_genre_base mg ON g.id = mg.genre_id
GROUP BY g.id, g.name
"""


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked movies per genre, counted from the stored link table."""
    return A.genre_movie_counts(_t(spark, data_dir, "genre_base"), _t(spark, data_dir, "movie_genre_base"))


COMPANY_YEARLY_FINANCE_SQL = f"""
SELECT m.release_year, CAST(sum(m.budget) AS BIGINT) AS bud, CAST(sum(m.revenue) AS BIGINT) AS rev,
       CAST(count(*) AS BIGINT) AS num
FROM movie_base m JOIN movie_company_base mc ON m.movie_id = mc.movie_id
WHERE mc.company_id = {BUSY_COMPANY} AND m.budget > 10000 AND m.release_year >= 1970
GROUP BY m.release_year
"""


def company_yearly_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly budget, revenue and count for the busiest company, budget above 10000, from 1970."""
    return A.company_yearly_finance(
        _t(spark, data_dir, "movie_base"), _t(spark, data_dir, "movie_company_base"), company_id=BUSY_COMPANY
    )


YEARLY_FINANCE_SERIES_SQL = f"""
WITH f AS ({COMPANY_YEARLY_FINANCE_SQL})
SELECT 'Budget' AS series, release_year AS x, bud AS y, num AS label FROM f
UNION ALL
SELECT 'Revenue' AS series, release_year AS x, rev AS y, CAST(NULL AS BIGINT) AS label FROM f
"""


def yearly_finance_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grouped-bar data of the busiest company's yearly finance."""
    return A.yearly_finance_series(company_yearly_finance(spark, data_dir))


GENRE_YEARLY_FINANCE_SQL = f"""
SELECT m.release_year, CAST(sum(m.budget) AS BIGINT) AS bud, CAST(sum(m.revenue) AS BIGINT) AS rev,
       CAST(count(*) AS BIGINT) AS num
FROM movie_base m JOIN movie_genre_base mg ON m.movie_id = mg.movie_id
WHERE mg.genre_id = {BUSY_GENRE} AND m.budget > 10000 AND m.release_year >= 1970
GROUP BY m.release_year
"""


def genre_yearly_finance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly budget, revenue and count for the most common genre."""
    return A.genre_yearly_finance(_t(spark, data_dir, "movie_base"), _t(spark, data_dir, "movie_genre_base"), BUSY_GENRE)


COMPANY_PROFIT_TOTALS_SQL = """
SELECT mc.company_id, CAST(sum(m.budget) AS BIGINT) AS bud, CAST(sum(m.revenue) AS BIGINT) AS rev,
       CAST(sum(m.revenue) - sum(m.budget) AS BIGINT) AS profit, CAST(count(*) AS BIGINT) AS num
FROM movie_base m JOIN movie_company_base mc ON m.movie_id = mc.movie_id
WHERE m.budget > 10000
GROUP BY mc.company_id
"""


def company_profit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Budget, revenue and profit totals of each company's linked movies above the threshold."""
    return A.company_profit_totals(_t(spark, data_dir, "movie_base"), _t(spark, data_dir, "movie_company_base"))


COMPANY_REVENUE_SHARE_BY_YEAR_SQL = """
WITH q AS (SELECT * FROM movie_base WHERE budget > 10000 AND release_year IS NOT NULL),
t AS (SELECT release_year, sum(revenue) AS total FROM q GROUP BY release_year)
SELECT mc.company_id, q.release_year, CAST(sum(q.revenue) AS BIGINT) AS rev,
       CAST(sum(q.revenue) AS DOUBLE) / CAST(t.total AS DOUBLE) AS share
FROM q JOIN movie_company_base mc ON q.movie_id = mc.movie_id JOIN t ON q.release_year = t.release_year
GROUP BY mc.company_id, q.release_year, t.total
"""


def company_revenue_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's revenue per release year and its share of that year's total revenue."""
    return A.revenue_share_by_year(_t(spark, data_dir, "movie_base"), _t(spark, data_dir, "movie_company_base"), "company_id")


RETURN_ON_BUDGET_BY_GENRE_SQL = """
SELECT mg.genre_id, CAST(count(*) AS BIGINT) AS pairs, CAST(sum(m.budget) AS BIGINT) AS bud,
       CAST(sum(m.revenue) AS BIGINT) AS rev, CAST(sum(m.revenue) AS DOUBLE) / CAST(sum(m.budget) AS DOUBLE) AS ratio
FROM movie_base m JOIN movie_genre_base mg ON m.movie_id = mg.movie_id
WHERE m.budget > 10000
GROUP BY mg.genre_id
"""


def return_on_budget_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per unit of budget per genre, over movies above the threshold."""
    return A.return_on_budget_by_genre(_t(spark, data_dir, "movie_base"), _t(spark, data_dir, "movie_genre_base"))


TOP_PROFIT_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue - budget DESC, movie_id ASC, title ASC) AS INTEGER) AS rank,
       movie_id, title, budget, revenue, revenue - budget AS profit
FROM movie_base WHERE budget > 10000
ORDER BY revenue - budget DESC, movie_id ASC, title ASC
LIMIT 10
"""


def top_profit_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most profitable stored movie rows above the budget threshold."""
    return A.top_profit_movies(_t(spark, data_dir, "movie_base"), k=10)


PROFIT_RANK_WITHIN_YEAR_SQL = """
SELECT movie_id, release_year, revenue - budget AS profit,
       CAST(rank() OVER (PARTITION BY release_year ORDER BY revenue - budget DESC) AS INTEGER) AS year_rank,
       CAST(count(*) OVER (PARTITION BY release_year) AS BIGINT) AS movies_in_year
FROM movie_base WHERE budget > 10000 AND release_year IS NOT NULL
"""


def profit_rank_within_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each stored movie row by profit within its release year."""
    return A.profit_rank_within_year(_t(spark, data_dir, "movie_base"))


YEARLY_RELEASE_ROLLUP_SQL = """
SELECT CASE grouping(release_year, release_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       release_year, release_month, CAST(count(*) AS BIGINT) AS movies,
       CAST(sum(budget) AS BIGINT) AS bud, CAST(sum(revenue) AS BIGINT) AS rev
FROM movie_base
GROUP BY ROLLUP (release_year, release_month)
"""


def yearly_release_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, budget and revenue by year and month with yearly subtotals and a grand total."""
    return A.yearly_release_rollup(_t(spark, data_dir, "movie_base"))


GENRE_YEAR_CUBE_SQL = """
SELECT CASE grouping(mg.genre_id, m.release_year) WHEN 0 THEN 'both' WHEN 1 THEN 'genre' WHEN 2 THEN 'year' ELSE 'all' END AS level,
       mg.genre_id, m.release_year, CAST(count(*) AS BIGINT) AS pairs, CAST(sum(m.revenue) AS BIGINT) AS rev
FROM movie_base m JOIN movie_genre_base mg ON m.movie_id = mg.movie_id
GROUP BY CUBE (mg.genre_id, m.release_year)
"""


def genre_year_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked pair counts and revenue for every genre and year combination, with subtotals."""
    return A.genre_year_cube(_t(spark, data_dir, "movie_base"), _t(spark, data_dir, "movie_genre_base"))


COMPANY_ACTIVE_YEARS_SQL = """
SELECT mc.company_id, min(m.release_year) AS first_year, max(m.release_year) AS last_year,
       CAST(count(DISTINCT m.movie_id) AS BIGINT) AS movies
FROM movie_base m JOIN movie_company_base mc ON m.movie_id = mc.movie_id
GROUP BY mc.company_id
"""


def company_active_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last release year and distinct movies of each linked company."""
    return A.company_active_years(_t(spark, data_dir, "movie_base"), _t(spark, data_dir, "movie_company_base"))


COMPANY_COPRODUCTION_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT movie_id, company_id FROM movie_company_base)
SELECT a.company_id AS company_a, b.company_id AS company_b, CAST(count(*) AS BIGINT) AS shared
FROM l a JOIN l b ON a.movie_id = b.movie_id AND a.company_id < b.company_id
GROUP BY a.company_id, b.company_id
"""


def company_coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company pairs sharing movies, with the number of shared movies."""
    return A.company_coproduction_pairs(_t(spark, data_dir, "movie_company_base"))


COMPANY_GENRE_MIX_SQL = """
WITH mc AS (SELECT DISTINCT movie_id, company_id FROM movie_company_base),
     mg AS (SELECT DISTINCT movie_id, genre_id FROM movie_genre_base),
     p AS (SELECT mc.company_id, mg.genre_id, count(*) AS movies
           FROM mc JOIN mg ON mc.movie_id = mg.movie_id GROUP BY mc.company_id, mg.genre_id),
     t AS (SELECT company_id, count(*) AS n FROM mc
           WHERE movie_id IN (SELECT movie_id FROM mg) GROUP BY company_id)
SELECT p.company_id, p.genre_id, CAST(p.movies AS BIGINT) AS movies, CAST(p.movies AS DOUBLE) / t.n AS share
FROM p JOIN t ON p.company_id = t.company_id
"""


def company_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and genre: shared distinct movies and their share of the company's genre-linked movies."""
    return A.company_genre_mix(_t(spark, data_dir, "movie_company_base"), _t(spark, data_dir, "movie_genre_base"))


BUDGET_PERCENTILES_BY_DECADE_SQL = """
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS movies,
       CAST(quantile_cont(budget, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(budget, 0.9) AS DOUBLE) AS p90
FROM movie_base WHERE release_year IS NOT NULL
GROUP BY 1
"""


def budget_percentiles_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th-percentile budget per release decade."""
    return A.budget_percentiles_by_decade(_t(spark, data_dir, "movie_base"))


def sample_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of the stored movie table."""
    return A.sample_movies(_t(spark, data_dir, "movie_base"), fraction=0.01, seed=42)


def approx_movies_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct linked movies per company (HyperLogLog sketch)."""
    return sketches.approx_movies_per_company(_t(spark, data_dir, "movie_company_base"))


def approx_profit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate profit quartiles per release year over movies above the threshold."""
    return sketches.approx_profit_quantiles(_t(spark, data_dir, "movie_base"))


def company_collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of companies connected through chains of shared movies."""
    return graph.company_components(_t(spark, data_dir, "movie_company_base"))


ORPHAN_COMPANY_LINKS_SQL = """
SELECT movie_id, company_id FROM movie_company_base mc
WHERE NOT EXISTS (SELECT 1 FROM movie_base m WHERE m.movie_id = mc.movie_id)
"""


def orphan_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored company links whose movie is missing from the movie table."""
    return quality.orphan_links(_t(spark, data_dir, "movie_company_base"), _t(spark, data_dir, "movie_base"))


DUPLICATE_MOVIE_IDS_SQL = """
SELECT movie_id, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT movie_id, budget, popularity, release_year, release_month, revenue, title, voting_score,
             voting_count, count(*) AS n
      FROM movie_base GROUP BY ALL)
GROUP BY movie_id HAVING sum(n) >= 2
"""


def duplicate_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids stored more than once, with how many rows and distinct rows."""
    return quality.duplicate_ids(_t(spark, data_dir, "movie_base"))


DANGLING_COMPANY_LINKS_SQL = """
SELECT company_id, CAST(count(*) AS BIGINT) AS links, CAST(count(DISTINCT movie_id) AS BIGINT) AS movies
FROM movie_company_base mc
WHERE NOT EXISTS (SELECT 1 FROM company_base c WHERE c.id = mc.company_id)
GROUP BY company_id
"""


def dangling_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies referenced by links but absent from the company dimension."""
    return quality.dangling_links(_t(spark, data_dir, "movie_company_base"), _t(spark, data_dir, "company_base"), "company_id")


UNKNOWN_GENRE_LINKS_SQL = """
SELECT genre_id, CAST(count(*) AS BIGINT) AS links, CAST(count(DISTINCT movie_id) AS BIGINT) AS movies
FROM movie_genre_base mg
WHERE NOT EXISTS (SELECT 1 FROM genre_base g WHERE g.id = mg.genre_id)
GROUP BY genre_id
"""


def unknown_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres referenced by links but absent from the genre dimension."""
    return quality.dangling_links(_t(spark, data_dir, "movie_genre_base"), _t(spark, data_dir, "genre_base"), "genre_id")


MOVIE_NULL_REPORT_SQL = """
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, CAST(empties AS BIGINT) AS empties, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'movie_id' AS column_name, count(*) - count(movie_id) AS nulls, 0 AS empties, count(*) AS rows FROM movie_base
  UNION ALL SELECT 'budget', count(*) - count(budget), 0, count(*) FROM movie_base
  UNION ALL SELECT 'popularity', count(*) - count(popularity), 0, count(*) FROM movie_base
  UNION ALL SELECT 'release_year', count(*) - count(release_year), 0, count(*) FROM movie_base
  UNION ALL SELECT 'release_month', count(*) - count(release_month), 0, count(*) FROM movie_base
  UNION ALL SELECT 'revenue', count(*) - count(revenue), 0, count(*) FROM movie_base
  UNION ALL SELECT 'title', count(*) - count(title), count(*) FILTER (WHERE title = ''), count(*) FROM movie_base
  UNION ALL SELECT 'voting_score', count(*) - count(voting_score), 0, count(*) FROM movie_base
  UNION ALL SELECT 'voting_count', count(*) - count(voting_count), 0, count(*) FROM movie_base
)
"""


def movie_null_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and empty counts per column of the stored movie table."""
    return quality.null_report(_t(spark, data_dir, "movie_base"))


def expected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stored movie should have earned, judged by the other movies."""
    movies = loads.smallest_per_key(read_table(spark, data_dir, "movie_base"), ["movie_id"], loads.MOVIE_ORDER)
    links = {"genres": read_table(spark, data_dir, "movie_genre_base"), "companies": read_table(spark, data_dir, "movie_company_base")}
    return estimates.expected_revenue(movies, links)


def related_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most related to each stored movie by genres and companies, for a 'more like this' list."""
    links = {"genre_id": _t(spark, data_dir, "movie_genre_base"), "company_id": _t(spark, data_dir, "movie_company_base")}
    return related.related_movies(_t(spark, data_dir, "movie_base"), links)
