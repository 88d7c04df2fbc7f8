"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake import schemas as S
from filmlake.session import work_dir
from filmlake.sources.catalog import Catalog

INPUT_SCHEMAS = {
    "feed_messages": S.BUS_RECORD,
    "catalog_dump": S.DUMP_LINE,
    "catalog_rerun": S.DUMP_LINE,
    "movie_base": S.MOVIE,
    "movie_company_base": S.MOVIE_COMPANY,
    "movie_genre_base": S.MOVIE_GENRE,
    "company_base": S.COMPANY,
    "genre_base": S.GENRE,
    "word_lines": S.WORD_LINE,
}

# Stored catalog tables and the input tables that hold their earlier contents.
BASE_TABLES = {
    "movie": "movie_base",
    "genre": "genre_base",
    "company": "company_base",
    "movie_genre": "movie_genre_base",
    "movie_company": "movie_company_base",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in INPUT_SCHEMAS:
        reader = reader.schema(INPUT_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def seeded_catalog(spark: SparkSession, data_dir: str, label: str, tables=tuple(BASE_TABLES)) -> Catalog:
    """A fresh catalog; the given tables start with the stored ones of the data folder, read in place."""
    stored = {name: table_path(data_dir, BASE_TABLES[name]) for name in tables}
    return Catalog(spark, work_dir(spark, label), stored=stored)


def bucketed_catalog(spark: SparkSession, data_dir: str, label: str) -> Catalog:
    """As :func:`seeded_catalog`, with the stored rows copied into buckets: for loads of many batches."""
    catalog = seeded_catalog(spark, data_dir, label)
    catalog.move_in(*BASE_TABLES)
    return catalog
