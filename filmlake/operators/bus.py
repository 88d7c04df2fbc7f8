"""Analyses of message-bus records: redeliveries, lateness, keys, sessions and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake import schemas as S
from filmlake.functions import literals as L
from filmlake.functions import records as R
from filmlake.operators import validate as V
from filmlake.operators.scans import previous_max, previous_row, previous_value, running_max
from filmlake.sources.feed import bus_lines, dedupe_redeliveries

HOUR_US = 3600 * 1_000_000


def classified_records(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Bus records (each once when ``dedupe``) with their validation result.

    Lines are validated where they are read, so only the columns that a report
    uses cross the shuffle that finds redelivered copies.
    """
    classified = V.classify(bus_lines(records), "line")
    return dedupe_redeliveries(classified) if dedupe else classified


def reject_reason_summary(records: DataFrame) -> DataFrame:
    """Rejected records per reason and their share of all distinct records."""
    classified = classified_records(records)
    # One pass: count per reason, accepted records (null reason) included; the total is
    # then summed over these few rows (one per reason) rather than re-validating the feed.
    per_reason = classified.groupBy("reason").agg(F.count(F.lit(1)).alias("records"))
    total = F.sum("records").over(Window.partitionBy())
    shared = per_reason.select("reason", "records", (F.col("records") / total).alias("share"))
    return shared.where(F.col("reason").isNotNull())


def late_records(records: DataFrame) -> DataFrame:
    """Records whose timestamp is earlier than that of a record with a smaller offset in the same partition."""
    distinct = dedupe_redeliveries(records).select("topic", "partition", "offset", "timestamp")
    prev = previous_max(distinct, ["topic", "partition"], "offset", "timestamp")
    lateness = F.unix_micros("_prev_max") - F.unix_micros("timestamp")
    return prev.where(lateness > 0).select("topic", "partition", "offset", "timestamp", lateness.alias("lateness_us"))


def top_keys(records: DataFrame, k: int = 10) -> DataFrame:
    """The k non-null keys with the most distinct records (ties by key bytes), with their share of all records."""
    distinct = dedupe_redeliveries(records).select("topic", "partition", "offset", "key")
    # Counts per key, the null key included; the total is summed from this aggregate, whose
    # shuffle the scalar subquery shares, instead of from a second pass over the records.
    per_key = distinct.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = per_key.select(F.sum("records")).scalar()
    top = per_key.where(F.col("key").isNotNull()).orderBy(F.col("records").desc(), F.col("key").asc()).limit(k)
    return top.select("key", "records", (F.col("records") / total).alias("share"))


def key_sessions(records: DataFrame, gap_us: int = HOUR_US) -> DataFrame:
    """Bursts per producer key: a new session starts one gap or more after the previous record.

    The previous record of each row, and the start of the session it belongs
    to, come from range-partitioned scans, so a key that sends a large share of
    all records is still spread over many tasks.
    """
    rows = dedupe_redeliveries(records).where(F.col("key").isNotNull()).select(
        "key", F.unix_micros("timestamp").alias("_ts")
    )
    with_prev = previous_value(rows, ["key"], "_ts")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_ts") - F.col("_prev") >= gap_us), F.col("_ts"))
    )
    sessions = running_max(starts, ["key"], "_ts", "_start", "_session")
    per = sessions.groupBy("key", "_session").agg(F.count(F.lit(1)).alias("records"), F.max("_ts").alias("_last"))
    return per.select(
        "key",
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros(F.col("_last") + gap_us).alias("session_end"),
        "records",
    )


def revision_counts(records: DataFrame) -> DataFrame:
    """Per accepted movie id: accepted records, distinct typed rows, first and last producer time."""
    accepted = V.accepted(classified_records(records))
    per_version = accepted.groupBy("movie_id", *[c for c in S.MOVIE_COLUMNS if c != "movie_id"]).agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last")
    )
    return per_version.groupBy("movie_id").agg(
        F.sum("_n").alias("records"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )


def counts_per_hour(classified: DataFrame) -> DataFrame:
    """Records, accepted and rejected per one-hour window of producer time."""
    w = F.window("timestamp", "1 hour")
    agg = classified.groupBy(w.alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "accepted", "rejected")


def name_drift(records: DataFrame, stored: DataFrame, list_col: str) -> DataFrame:
    """Per stored id: names given to it on the feed that differ from its stored name, and how many records do so."""
    lists = V.accepted(classified_records(records)).select(F.explode(F.array_distinct(list_col)).alias("_e"))
    named = lists.select(F.col("_e.id").alias("id"), F.col("_e.name").alias("feed_name")).where("feed_name is not null")
    counted = named.groupBy("id", "feed_name").agg(F.count(F.lit(1)).alias("records"))
    names = stored.select("id", F.col("name").alias("stored_name")).distinct()
    return counted.join(names, "id").where("feed_name != stored_name").select("id", "stored_name", "feed_name", "records")


def kept_out(records: DataFrame, movies: DataFrame) -> DataFrame:
    """Movies with rejected records only that the catalog lacks: how many, and the latest one's time and reason."""
    named = classified_records(records).select("topic", "partition", "offset", "timestamp", "reason", "movie_id").where(
        "movie_id is not null and (reason is null or reason != 'arity')"
    )
    latest = F.max(F.when(F.col("reason").isNotNull(), F.struct("timestamp", "partition", "offset", "topic", "reason")))
    per_movie = named.groupBy("movie_id").agg(
        F.count("reason").alias("records"), F.count_if(F.col("reason").isNull()).alias("_accepted"), latest.alias("_latest")
    )
    return per_movie.where("_accepted = 0").join(movies.select("movie_id"), "movie_id", "left_anti").select(
        "movie_id", "records", F.col("_latest.reason").alias("last_reason"), F.col("_latest.timestamp").alias("last_seen")
    )


def movie_history(records: DataFrame) -> DataFrame:
    """Every version of each accepted movie's values, numbered from 1, with the time span in which it held.

    Records are compared with the one before through a range-partitioned scan,
    so a movie that is re-sent very often is spread over many tasks; only the
    records that change something are then numbered movie by movie.
    """
    values = [c for c in S.MOVIE_COLUMNS if c != "movie_id"]
    rows = V.accepted(classified_records(records)).select(
        "movie_id", F.struct("timestamp", "partition", "offset", "topic").alias("_order"), F.struct(*values).alias("_values")
    )
    compared = previous_row(rows, ["movie_id"], "_order", "_values")
    starts = compared.where(F.col("_previous").isNull() | ~F.col("_values").eqNullSafe(F.col("_previous")))
    in_order = Window.partitionBy("movie_id").orderBy("_order")
    return starts.select(
        "movie_id", *[F.col("_values").getField(c).alias(c) for c in values],
        F.row_number().over(in_order).cast("bigint").alias("version"),
        F.col("_order.timestamp").alias("valid_from"),
        F.lead("_order.timestamp").over(in_order).alias("valid_to"),
    )


def movie_details(lines: DataFrame) -> DataFrame:
    """Per movie id on the feed: language, runtime, countries and collection, each from the latest record that has it.

    Any line with 24 fields and a valid id counts, whatever else is wrong with it.
    """
    fields = lines.select(F.struct("timestamp", "partition", "offset", "topic").alias("at"), R.split_fields("line").alias("_f"))
    text = lambda position: R.field(F.col("_f"), position)
    details = {
        "language": F.when(text(S.POS_LANGUAGE) != "", text(S.POS_LANGUAGE)),
        "runtime": R.digits_int(text(S.POS_RUNTIME)),
        "countries": L.text_values(text(S.POS_COUNTRIES), "iso_3166_1"),
        "collection": L.text_value(text(S.POS_COLLECTION), "name"),
    }
    values = fields.where(F.size("_f") == S.NUM_FIELDS).select("at", R.digits_long(text(S.POS_ID)).alias("movie_id"), *[v.alias(n) for n, v in details.items()])
    latest = [F.max(F.when(F.col(n).isNotNull(), F.struct("at", n)))[n].alias(n) for n in details]
    return values.where("movie_id is not null").groupBy("movie_id").agg(*latest)
