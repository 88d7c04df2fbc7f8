"""Insert-only loads: pick one row per key, then keep only keys not stored yet.

Every load is an anti join against the stored keys (only key columns are
read), so replaying a batch appends nothing. Picking one row per key is an
aggregation of ``min(struct(...))`` rather than a window: partial aggregation
collapses a hot key on each map task before the shuffle, so a movie re-sent in
a large share of all records never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake import schemas as S

MOVIE_ORDER = tuple(c for c in S.MOVIE_COLUMNS if c != "movie_id")


def smallest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order`` compared left to right, nulls first, text by code point."""
    keys = list(keys)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_m"))
    return picked.select(*keys, *[F.col("_m").getField(c).alias(c) for c in order])


def unseen(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key matches no stored key."""
    keys = list(keys)
    return batch.join(stored.select(*keys), on=keys, how="left_anti")


def new_movies(batch_movies: DataFrame, stored_movies: DataFrame, dedupe: str = "key") -> DataFrame:
    """Movie rows to append: ids not stored yet.

    ``dedupe="key"`` keeps one row per id (the smallest, so reruns agree), picked
    before the stored ids are looked up; ``dedupe="none"`` keeps every accepted
    row of an unseen id, repeats included.
    """
    movies = batch_movies.where(F.col("movie_id").isNotNull())
    if dedupe == "key":
        movies = smallest_per_key(movies, ["movie_id"], MOVIE_ORDER)
    return unseen(movies, stored_movies, ["movie_id"]).select(*S.MOVIE_COLUMNS)


def new_entities(batch_entities: DataFrame, stored_entities: DataFrame, dedupe: str = "key") -> DataFrame:
    """Dimension rows to append: ids not stored yet; with ``dedupe="key"`` the smallest name per id, null first."""
    pairs = batch_entities.select("id", "name").where(F.col("id").isNotNull())
    pairs = pairs.distinct() if dedupe == "none" else smallest_per_key(pairs, ["id"], ["name"])
    return unseen(pairs, stored_entities, ["id"])


def new_links(batch_links: DataFrame, stored_links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link pairs to append: distinct pairs not stored yet."""
    keys = list(keys)
    return unseen(batch_links.select(*keys).distinct(), stored_links, keys)


def upsert_latest(stored: DataFrame, updates: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Merge: each key with an update takes its latest row (largest ``order``); other stored rows stay as stored."""
    latest = updates.groupBy(key).agg(F.max(F.struct(*order, *[c for c in columns if c != key])).alias("_m"))
    latest = latest.select(key, *[F.col("_m").getField(c).alias(c) for c in columns if c != key])
    kept = unseen(stored, latest, [key])
    return kept.select(*columns).unionByName(latest.select(*columns))


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose row is ``added``, ``removed`` or ``changed`` between two tables of the same columns with one row a key.

    ``fields`` names the columns that differ, in their order; it is empty unless the row is changed.
    """
    columns = [c for c in before.columns if c != key]
    old, new = (df.select(key, F.struct(*columns).alias(name)) for df, name in ((before, "_old"), (after, "_new")))
    both = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("_old").isNull(), F.lit("added")).when(F.col("_new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    fields = F.when(both, differing).otherwise(F.array().cast("array<string>"))
    return old.join(new, key, "full").select(key, change.alias("change"), fields.alias("fields")).where((F.col("change") != "changed") | (F.size("fields") > 0))
