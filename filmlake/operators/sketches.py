"""Approximate answers from mergeable sketches.

Sketches aggregate partially on every map task and merge after the shuffle,
so memory per group is bounded however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog with 2^14 buckets: relative standard error about 0.8%, so a 5%
# bound sits beyond six standard errors. Small sets stay in the sketch's exact
# list mode and come back exact.
HLL_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def distinct_estimate(col: str, text: bool = False) -> F.Column:
    """HyperLogLog estimate of the distinct values of ``col``.

    The sketch skips empty strings, so text is sketched with a fixed one-character
    prefix: the mapping is one to one and the empty text counts like any other.
    """
    value = F.concat(F.lit("."), F.col(col)) if text else F.col(col)
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K))).cast("double")


def approx_movies_per_company(movie_company: DataFrame) -> DataFrame:
    """Distinct movies per company, exact at every size: two aggregations, each combined before its shuffle."""
    pairs = movie_company.select("company_id", "movie_id").distinct()
    return pairs.groupBy("company_id").agg(F.count("movie_id").cast("double").alias("movies_est"))


def approx_profit_quantiles(movies: DataFrame, min_budget: int = 10000) -> DataFrame:
    """Approximate profit quartiles per release year, with the exact row count."""
    rows = movies.where((F.col("budget") > min_budget) & F.col("release_year").isNotNull()).select(
        "release_year", (F.col("revenue") - F.col("budget")).alias("profit")
    )
    q = rows.groupBy("release_year").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("profit", [0.25, 0.5, 0.75], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("release_year", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(("q25", "q50", "q75"))])


def top_words(words: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent tokens with their counts.

    Counting is a grouped aggregation with map-side combining, so each task
    ships one partial count per distinct token; the top k is taken without a
    global sort. Counts are exact, which is within any error bound.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("count_est"))
    return counts.orderBy(F.col("count_est").desc(), F.col("word").asc()).limit(k)
