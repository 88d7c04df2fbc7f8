"""Expected revenue of stored movies, learned from other movies.

A linear model of log revenue is fitted for each of five folds on the movies of
the other four, so a movie's own revenue never reaches its own estimate. The
cluster sums the normal equations, a few dozen numbers a fold, and only those
come to the driver to be solved.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLDS = 5
# Features of a movie besides its links: a constant, the budget, and five values with a marker each.
VALUES = 12


def _features(movies: DataFrame, links: dict[str, DataFrame]) -> DataFrame:
    """One numeric array a movie: values on log or centred scales, 0 with a marker of their own where unknown."""
    for name, table in links.items():
        counted = table.distinct().groupBy("movie_id").agg(F.count(F.lit(1)).alias(name))
        movies = movies.join(counted, "movie_id", "left")
    known = lambda column, value: [F.coalesce(value, F.lit(0.0)), F.col(column).isNull().cast("double")]
    values = [
        F.lit(1.0), F.log("budget"),
        *known("release_year", (F.col("release_year") - 2000) / 20.0),
        *known("release_month", F.sin(F.col("release_month") * F.lit(np.pi / 6))),
        *known("popularity", F.log1p(F.greatest("popularity", F.lit(0.0)))),
        *known("voting_score", F.col("voting_score") / 10),
        *known("voting_count", F.log1p(F.greatest("voting_count", F.lit(0)))),
        *[F.log1p(F.coalesce(name, F.lit(0))) for name in links],
    ]
    fold = F.pmod(F.xxhash64("movie_id"), F.lit(FOLDS)).cast("int")
    return movies.select("movie_id", "budget", "revenue", F.array(*values).alias("_x"), fold.alias("_fold"))


def expected_revenue(movies: DataFrame, links: dict[str, DataFrame], min_budget: int = 10000, ridge: float = 1.0) -> DataFrame:
    """Per movie above the threshold with revenue: budget, revenue, the expected revenue and their ratio.

    ``links`` names tables of (movie_id, entity) pairs; how many a movie has is a feature.
    """
    rows = _features(movies.where((F.col("budget") > min_budget) & (F.col("revenue") > 0)), links)
    width = VALUES + len(links)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    sums = rows.groupBy("_fold").agg(
        F.array(*[F.sum(F.col("_x")[i] * F.col("_x")[j]) for i, j in pairs]).alias("xx"),
        F.array(*[F.sum(F.col("_x")[i] * F.log("revenue")) for i in range(width)]).alias("xy"),
    ).collect()
    xx, xy = np.zeros((FOLDS, width, width)), np.zeros((FOLDS, width))
    for row in sums:
        for (i, j), value in zip(pairs, row.xx, strict=True):
            xx[row._fold, i, j] = xx[row._fold, j, i] = value
        xy[row._fold] = row.xy
    penalty = ridge * np.diag([1e-6, *[1.0] * (width - 1)])
    weights = [np.linalg.solve(xx.sum(0) - xx[k] + penalty, xy.sum(0) - xy[k]).tolist() for k in range(FOLDS)]
    own = F.array(*[F.array(*map(F.lit, w)) for w in weights])[F.col("_fold")]
    product = F.aggregate(F.zip_with("_x", own, lambda x, w: x * w), F.lit(0.0), lambda total, x: total + x)
    # Bounded to what a double can hold as a positive number.
    expected = F.exp(F.greatest(F.least(product, F.lit(600.0)), F.lit(-600.0)))
    return rows.select("movie_id", "budget", "revenue", expected.alias("expected"), (F.col("revenue") / expected).alias("ratio"))
