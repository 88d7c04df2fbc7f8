"""Validation of raw movie lines: split, check, type, and quarantine with a reason.

A line is accepted when all ten checks pass; otherwise it carries the first
failing check as its ``reason``, in this order: ``arity`` (null line or not
exactly 24 fields), ``budget`` and ``revenue`` (ASCII digits, value 1 to
2^63-1), ``movie_id`` (ASCII digits within BIGINT), ``popularity`` (decimal
number), ``release_date`` (real month/day/four-digit-year date),
``voting_score`` (decimal number), ``voting_count`` (ASCII digits within INT),
``genres`` and ``companies`` (Python-literal lists of {id, name} dicts).

The line is split once into an array column and each checked value is
computed once; the reason and the typed movie columns are then derived from
those values, so nothing is parsed twice per row.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake import schemas as S
from filmlake.functions import literals as L
from filmlake.functions import records as R

TYPED_COLUMNS = S.MOVIE_COLUMNS


def decode_messages(records: DataFrame) -> DataFrame:
    """Bus records to text lines; the producer key plays no part."""
    return records.select("partition", "offset", "timestamp", R.decode_utf8("value").alias("line"))


def split_records(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Each line as its array of tab-separated fields and the field count (null for a null line)."""
    split = lines.select(*keep, R.split_fields(line_col).alias("fields"))
    return split.withColumn("n_fields", F.when(F.col("fields").isNotNull(), F.size("fields")))


def has_arity(line: Column, n_fields: int = S.NUM_FIELDS) -> Column:
    """True when the line is not null and splits into exactly ``n_fields`` tab-separated fields."""
    return F.coalesce(F.size(R.split_fields(line)) == n_fields, F.lit(False))


def project_fields(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The ten used fields of each 24-field line, as raw text, by position."""
    fields = R.split_fields(line_col)
    picked = lines.select(*keep, fields.alias("_f")).where(F.size("_f") == S.NUM_FIELDS)

    def f(i: int) -> Column:
        return R.field(F.col("_f"), i)

    return picked.select(
        *keep,
        f(S.POS_ID).alias("id_text"),
        f(S.POS_BUDGET).alias("budget_text"),
        f(S.POS_POPULARITY).alias("popularity_text"),
        f(S.POS_RELEASE_DATE).alias("release_date_text"),
        f(S.POS_REVENUE).alias("revenue_text"),
        f(S.POS_TITLE).alias("title"),
        f(S.POS_VOTE_AVERAGE).alias("vote_average_text"),
        f(S.POS_VOTE_COUNT).alias("vote_count_text"),
        f(S.POS_GENRES).alias("genres_text"),
        f(S.POS_COMPANIES).alias("companies_text"),
    )


# Checks of values that a movie may do without.
OPTIONAL_CHECKS = ("popularity", "release_date", "voting_score", "voting_count")


def classify(lines: DataFrame, line_col: str = "line", optional: Collection[str] = ()) -> DataFrame:
    """Add ``reason`` (null when accepted), the nine typed movie columns, ``genres`` and ``companies``.

    Checks named in ``optional``, of those in ``OPTIONAL_CHECKS``, reject no record:
    a value that fails one becomes null.

    Every input row is kept; rows of any shape get a reason. Typed columns are
    only meaningful for accepted rows.

    Each step is its own projection and every value is referenced by name, so
    the split, each check and each list parse run once per row. The split
    array and ``reason`` are emitted by one-row generators: a later filter on
    them (keeping accepted or rejected rows) cannot be pushed beneath a
    generator, which would otherwise inline and re-run the split and every
    check inside the filter.
    """
    # The split array also comes out of a one-row generator, so a filter on a
    # checked field (say a non-null movie id) never re-splits the whole line.
    fields = lines.select("*", F.inline(F.array(F.struct(R.split_fields(line_col).alias("_f")))))

    def f(i: int) -> Column:
        return R.field(F.col("_f"), i)

    checked = fields.select(
        "*",
        (F.col(line_col).isNull() | (F.size("_f") != S.NUM_FIELDS)).alias("_bad_arity"),
        R.positive_long(f(S.POS_BUDGET)).alias("_budget"),
        R.positive_long(f(S.POS_REVENUE)).alias("_revenue"),
        R.digits_long(f(S.POS_ID)).alias("_id"),
        R.decimal_double(f(S.POS_POPULARITY)).alias("_popularity"),
        R.mdy_date(f(S.POS_RELEASE_DATE)).alias("_date"),
        R.decimal_double(f(S.POS_VOTE_AVERAGE)).alias("_score"),
        R.digits_int(f(S.POS_VOTE_COUNT)).alias("_count"),
        f(S.POS_TITLE).alias("_title"),
        f(S.POS_GENRES).alias("_genres_text"),
        f(S.POS_COMPANIES).alias("_companies_text"),
    ).drop("_f")
    scalar_reason = F.when(F.col("_bad_arity"), F.lit("arity"))
    checks = ("budget", "_budget"), ("revenue", "_revenue"), ("movie_id", "_id"), ("popularity", "_popularity"), (
        "release_date", "_date"), ("voting_score", "_score"), ("voting_count", "_count")
    for check, value in checks:
        if check not in optional:
            scalar_reason = scalar_reason.when(F.col(value).isNull(), F.lit(check))
    # Lists are checked only for rows that passed every earlier check, companies only after valid genres;
    # they are parsed (names and escapes decoded) only for accepted rows, and only when selected.
    scalars = checked.withColumn("_scalar_reason", scalar_reason)
    # Few lists hold further keys, so these are cut out only where the plain list is not valid.
    genres = scalars.withColumn("_genres_plain", F.col("_scalar_reason").isNull() & L.is_entity_list(F.col("_genres_text")))
    genres = genres.withColumn(
        "_genres_ok", F.col("_genres_plain") | (F.col("_scalar_reason").isNull() & L.is_entity_list(L.only_pairs(F.col("_genres_text"), L.ENTITY_PAIR)))
    )
    lists_checked = genres.withColumn("_companies_plain", F.col("_genres_ok") & L.is_entity_list(F.col("_companies_text")))
    lists_checked = lists_checked.withColumn(
        "_companies_ok", F.col("_companies_plain") | (F.col("_genres_ok") & L.is_entity_list(L.only_pairs(F.col("_companies_text"), L.ENTITY_PAIR)))
    )
    reason = (
        F.when(F.col("_scalar_reason").isNotNull(), F.col("_scalar_reason"))
        .when(~F.col("_genres_ok"), F.lit("genres"))
        .when(~F.col("_companies_ok"), F.lit("companies"))
    )
    with_reason = lists_checked.select("*", F.inline(F.array(F.struct(reason.alias("reason")))))
    ok = F.col("reason").isNull()

    def entities(name: str) -> Column:
        text = F.col(f"_{name}_text")
        return F.when(ok, L.parse_entity_list(F.when(F.col(f"_{name}_plain"), text).otherwise(L.only_pairs(text, L.ENTITY_PAIR)))).alias(name)

    return with_reason.select(
        *lines.columns,
        "reason",
        F.col("_id").alias("movie_id"),
        F.col("_budget").alias("budget"),
        F.col("_popularity").alias("popularity"),
        F.year("_date").alias("release_year"),
        F.month("_date").alias("release_month"),
        F.col("_revenue").alias("revenue"),
        F.col("_title").alias("title"),
        F.col("_score").alias("voting_score"),
        F.col("_count").alias("voting_count"),
        entities("genres"),
        entities("companies"),
    )


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def typed_movies(classified: DataFrame) -> DataFrame:
    """The nine-column movie row of each accepted record."""
    return accepted(classified).select(*TYPED_COLUMNS)


def valid_financials(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """24-field lines whose budget and revenue are positive whole numbers, with both values."""
    fields = lines.select(*keep, R.split_fields(line_col).alias("_f")).where(F.size("_f") == S.NUM_FIELDS)
    values = fields.select(
        *keep,
        R.positive_long(R.field(F.col("_f"), S.POS_BUDGET)).alias("budget"),
        R.positive_long(R.field(F.col("_f"), S.POS_REVENUE)).alias("revenue"),
    )
    return values.where(F.col("budget").isNotNull() & F.col("revenue").isNotNull())


def release_date_parts(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Release date text of each 24-field line with its year and month (null when not a real M/d/yyyy date)."""
    fields = lines.select(*keep, R.split_fields(line_col).alias("_f")).where(F.size("_f") == S.NUM_FIELDS)
    dated = fields.select(*keep, R.field(F.col("_f"), S.POS_RELEASE_DATE).alias("release_date_text"))
    parsed = dated.withColumn("_d", R.mdy_date(F.col("release_date_text")))
    return parsed.select(
        *keep,
        "release_date_text",
        F.year("_d").alias("release_year"),
        F.month("_d").alias("release_month"),
    )


def field_value_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every field text over all fields of all non-null lines."""
    values = lines.where(F.col(line_col).isNotNull()).select(F.explode(R.split_fields(line_col)).alias("value"))
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("count"))


def drop_header(lines: DataFrame, header: str | None, line_col: str = "value") -> DataFrame:
    """Drop every line exactly equal to the header, wherever it occurs."""
    if header is None:
        return lines
    return lines.where(F.col(line_col).isNull() | (F.col(line_col) != F.lit(header)))


def first_file_header(dump_lines: DataFrame) -> str | None:
    """The header of an export: line 1 of the first file by name (a single value)."""
    first = (
        dump_lines.where(F.col("line_no") == 1)
        .select(F.min(F.struct("file_name", "value")).alias("m"))
        .first()
    )
    return None if first is None or first["m"] is None else first["m"]["value"]
