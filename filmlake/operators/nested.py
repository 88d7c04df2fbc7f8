"""Unnesting the genre and company lists of accepted records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def entity_lists(accepted: DataFrame) -> DataFrame:
    """One row per accepted record: its movie id and both parsed lists."""
    return accepted.select("movie_id", "genres", "companies")


def explode_entities(accepted: DataFrame, list_col: str) -> DataFrame:
    """One row per list element (repeats kept); an empty list gives no rows."""
    return accepted.select("movie_id", F.inline(list_col))


def links(accepted: DataFrame, list_col: str, target: str) -> DataFrame:
    """Movie-to-entity link rows, one per list element, not deduplicated."""
    return accepted.select("movie_id", F.explode(F.col(list_col).getField("id")).alias(target))


def genre_links(accepted: DataFrame) -> DataFrame:
    return links(accepted, "genres", "genre_id")


def company_links(accepted: DataFrame) -> DataFrame:
    return links(accepted, "companies", "company_id")


def distinct_entities(accepted: DataFrame, list_col: str) -> DataFrame:
    """Distinct (id, name) pairs over the whole pair: one id under two spellings gives two rows."""
    return explode_entities(accepted, list_col).select("id", "name").distinct()


def nested_entities(links: DataFrame, entities: DataFrame, target: str, name: str) -> DataFrame:
    """Per movie: its distinct linked entities as ``name``, an array of (id, name) ordered by id.

    An entity with several names takes the smallest; one without keeps a null name.
    """
    names = entities.groupBy("id").agg(F.min("name").alias("name"))
    pairs = links.select("movie_id", F.col(target).alias("id")).distinct().join(names, "id", "left")
    return pairs.groupBy("movie_id").agg(F.array_sort(F.collect_list(F.struct("id", "name"))).alias(name))
