"""The movies most related to each movie by the genres and companies they share.

A pair's score adds 1 / n for everything both movies are linked to, n being the
number of movies linked to it. Genres and large studios are shared by so many
movies that comparing all pairs is out of the question. It is not needed either:
a movie's best partners are found through the combinations of its own links. For
every combination, ``count + 1`` movies that have all of it are enough, since any
further one scores no higher through it. The work grows with the number of movies
and the cost of a popular genre stays that of its few representatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.session import ensure_checkpoint_dir

# A movie with n links has 2^n - 1 combinations; movies with more links are compared one by one.
MAX_COMBINED_LINKS = 10


def weighted_links(movies: DataFrame, links: dict[str, DataFrame]) -> DataFrame:
    """Distinct links of known movies that another movie shares: movie_id, entity, weight, and links of the movie."""
    tables = [
        table.select("movie_id", F.concat(F.lit(f"{column}="), F.col(column).cast("string")).alias("entity"))
        for column, table in links.items()
    ]
    stacked = tables[0]
    for table in tables[1:]:
        stacked = stacked.unionByName(table)
    known = stacked.where(F.col("entity").isNotNull()).distinct().join(movies.select("movie_id").distinct(), "movie_id", "left_semi")
    shared = known.groupBy("entity").agg(F.count(F.lit(1)).alias("_movies")).where("_movies > 1")
    return known.join(shared, "entity").select(
        "movie_id", "entity", (1 / F.col("_movies")).alias("weight"),
        F.count(F.lit(1)).over(Window.partitionBy("movie_id")).alias("links"),
    )


def _combinations(links: Column) -> Column:
    """All combinations of a sorted array of (entity, weight), with their summed weight; the empty one is among them."""
    start = F.array(F.struct(F.lit("").alias("combination"), F.lit(0.0).alias("weight")))
    add = lambda found, link: F.concat(
        found,
        F.transform(
            found,
            lambda c: F.struct(
                F.concat(c.combination, F.lit(" "), link.entity).alias("combination"), (c.weight + link.weight).alias("weight")
            ),
        ),
    )
    return F.aggregate(links, start, add)


def _through_combinations(links: DataFrame, count: int) -> DataFrame:
    """Candidates (movie_id, related_id, score) that hold each movie's ``count`` best partners with their exact scores."""
    sets = links.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("entity", "weight"))).alias("_links"))
    combined = sets.select("movie_id", F.inline(_combinations(F.col("_links")))).where("combination != ''")
    place = F.row_number().over(Window.partitionBy("combination").orderBy("movie_id"))
    members = (
        combined.select("combination", "movie_id").withColumn("_place", place).where(F.col("_place") <= count + 1)
        .groupBy("combination").agg(F.collect_list("movie_id").alias("_members")).where(F.size("_members") > 1)
    )
    # A combination with more than ``count`` members supplies enough partners: lighter ones cannot add better.
    enough = F.max(F.when(F.size("_members") > count, F.col("weight"))).over(Window.partitionBy("movie_id"))
    useful = combined.join(members, "combination").withColumn("_enough", enough).where("_enough is null or weight >= _enough")
    partners = useful.select("movie_id", "weight", F.explode("_members").alias("related_id")).where("movie_id != related_id")
    return partners.groupBy("movie_id", "related_id").agg(F.max("weight").alias("score"))


def _one_by_one(links: DataFrame, max_links: int) -> DataFrame:
    """Scores of all pairs in which a movie has more than ``max_links`` links, in both directions."""
    other = links.select(F.col("movie_id").alias("related_id"), "entity", F.col("links").alias("_other_links"))
    pairs = links.where(F.col("links") > max_links).join(other, "entity").where("movie_id != related_id")
    scored = pairs.groupBy("movie_id", "related_id", "_other_links").agg(F.sum("weight").alias("score"))
    both = F.array(F.struct("movie_id", "related_id"), F.struct(F.col("related_id").alias("movie_id"), F.col("movie_id").alias("related_id")))
    # A pair of two such movies is already there in both directions.
    ways = F.when(F.col("_other_links") > max_links, F.slice(both, 1, 1)).otherwise(both)
    return scored.select(F.inline(ways), "score")


def related_movies(
    movies: DataFrame, links: dict[str, DataFrame], count: int = 10, max_links: int = MAX_COMBINED_LINKS
) -> DataFrame:
    """Per movie its ``count`` highest-scoring others: movie_id, rank, related_id, score.

    ``links`` maps the name of an id column to a table of (movie_id, that column).
    Repeated links count once, links of movies outside ``movies`` not at all. Equal
    scores are ranked by id. A movie that shares nothing has no row.
    """
    ensure_checkpoint_dir(movies.sparkSession)
    weighted = weighted_links(movies, links).checkpoint()
    found = _through_combinations(weighted.where(F.col("links") <= max_links), count).unionByName(
        _one_by_one(weighted, max_links)
    )
    best = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("score"), "related_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= count).select("movie_id", "rank", "related_id", "score")
