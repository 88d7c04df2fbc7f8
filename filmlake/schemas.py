"""Declared schemas of every table the pipeline reads or writes.

Schemas are never inferred: each stored table has one StructType here, and
every writer conforms its rows to it before saving.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Positions of the used fields in a 24-field movie line (zero-based).
NUM_FIELDS = 24
POS_COLLECTION = 1
POS_BUDGET = 2
POS_GENRES = 3
POS_ID = 5
POS_LANGUAGE = 7
POS_POPULARITY = 10
POS_COMPANIES = 12
POS_COUNTRIES = 13
POS_RELEASE_DATE = 14
POS_REVENUE = 15
POS_RUNTIME = 16
POS_TITLE = 20
POS_VOTE_AVERAGE = 22
POS_VOTE_COUNT = 23

# Names of the 24 line fields, in order, as an export file's header line lists them.
LINE_FIELD_NAMES = (
    "adult", "collection", "budget", "genres", "homepage", "id", "external_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "companies", "countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average",
    "vote_count",
)

# Validation checks in the order they are applied; a rejected record carries the first failing one.
REASONS = (
    "arity", "budget", "revenue", "movie_id", "popularity", "release_date",
    "voting_score", "voting_count", "genres", "companies",
)

MOVIE_COLUMNS = (
    "movie_id", "budget", "popularity", "release_year", "release_month",
    "revenue", "title", "voting_score", "voting_count",
)

MOVIE = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("budget", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("release_year", T.IntegerType()),
    T.StructField("release_month", T.IntegerType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("voting_score", T.DoubleType()),
    T.StructField("voting_count", T.IntegerType()),
])

ENTITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])
GENRE = ENTITY
COMPANY = ENTITY

ENTITY_LIST = T.ArrayType(ENTITY)

MOVIE_GENRE = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("genre_id", T.LongType()),
])

MOVIE_COMPANY = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
])

# The record layout of a message-bus topic (the same columns Spark's Kafka source yields).
BUS_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Lines of tab-separated export files.
DUMP_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Lines of a text stream.
WORD_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Quarantine of rejected feed records, partitioned by the micro-batch that saw them.
REJECT = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# Quarantine of rejected export-file lines.
DUMP_REJECT = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])

# Rows written per table and micro-batch.
AUDIT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

CATALOG_SCHEMAS = {
    "movie": MOVIE,
    "genre": GENRE,
    "company": COMPANY,
    "movie_genre": MOVIE_GENRE,
    "movie_company": MOVIE_COMPANY,
}

# Word counts of one micro-batch of a text stream.
BATCH_WORD_COUNT = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

# Export lines with the micro-batch of a replay that delivered them.
REPLAYED_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])

# Where the current rows of a bucketed table lie: in these generations, cut into so many buckets.
LAYOUT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("first", T.IntegerType()),
    T.StructField("latest", T.IntegerType()),
])

# The accepted record that counts for a movie, as each micro-batch left it.
MOVIE_FIGURES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("at", T.StructType([
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
    ])),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("companies", T.ArrayType(T.LongType())),
    T.StructField("batch_id", T.LongType()),
])

# A company's totals, as each micro-batch that changed them left them.
COMPANY_TOTALS = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("movies", T.LongType()),
    T.StructField("bud", T.LongType()),
    T.StructField("rev", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])
