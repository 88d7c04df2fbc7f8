"""Data-quality reports over the stored catalog and the feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake import schemas as S


def orphan_links(links: DataFrame, movies: DataFrame) -> DataFrame:
    """Link rows whose movie is missing from the movie table (repeats stay repeated)."""
    return links.join(movies.select("movie_id"), "movie_id", "left_anti")


def dangling_links(links: DataFrame, entities: DataFrame, target: str) -> DataFrame:
    """Per referenced id absent from the dimension: link rows and distinct movies."""
    missing = links.join(entities.select(F.col("id").alias(target)), target, "left_anti")
    per_pair = missing.groupBy(target, "movie_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy(target).agg(F.sum("_n").alias("links"), F.count(F.lit(1)).alias("movies"))


def duplicate_ids(movies: DataFrame, key: str = "movie_id") -> DataFrame:
    """Ids held by two or more rows: how many rows, and how many distinct rows (nulls equal nulls)."""
    per_row = movies.groupBy(*movies.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_id.where(F.col("rows") >= 2)


def null_report(movies: DataFrame, columns=S.MOVIE_COLUMNS, text_columns=("title",)) -> DataFrame:
    """Null and empty-string counts per column, from one scan of the table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
        empty = F.count_if(F.col(c) == "") if c in text_columns else F.lit(0).cast("bigint")
        aggs.append(empty.alias(f"_e_{c}"))
    totals = movies.agg(*aggs)
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("nulls"), F.col(f"_e_{c}").cast("bigint").alias("empties"))
            for c in columns
        ])
    )
    return totals.select(rows.alias("r"), "_rows").select("r.*", F.col("_rows").alias("rows"))


def name_conflicts(named_ids: DataFrame) -> DataFrame:
    """Ids carrying two or more distinct non-null names; names sorted by code point."""
    pairs = named_ids.where(F.col("name").isNotNull()).select("id", "name").distinct()
    grouped = pairs.groupBy("id").agg(F.array_sort(F.collect_list("name")).alias("names"))
    return grouped.select("id", F.size("names").cast("bigint").alias("n_names"), "names").where(F.col("n_names") >= 2)


def unmatched_rows(candidates: DataFrame, stored: DataFrame, columns=S.MOVIE_COLUMNS) -> DataFrame:
    """Distinct candidate rows equal to no stored row in every column (nulls equal nulls)."""
    cand = candidates.select(*columns).distinct()
    ref = stored.select(*[F.col(c).alias(f"_s_{c}") for c in columns]).distinct()
    cond = reduce(lambda a, b: a & b, [cand[c].eqNullSafe(ref[f"_s_{c}"]) for c in columns])
    return cand.join(ref, cond, "left_anti")


def shared_between_files(typed: DataFrame, columns=S.MOVIE_COLUMNS) -> DataFrame:
    """Per pair of files: distinct typed rows that both hold, and the lines of either file that hold them."""
    counted = typed.groupBy("file_name", F.struct(*columns).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    one = counted.select("_row", F.col("file_name").alias("file_a"), F.col("_n").alias("_a"))
    other = counted.select("_row", F.col("file_name").alias("file_b"), F.col("_n").alias("_b"))
    return one.join(other, "_row").where("file_a < file_b").groupBy("file_a", "file_b").agg(
        F.count(F.lit(1)).alias("shared"), F.sum("_a").alias("lines_a"), F.sum("_b").alias("lines_b")
    )
