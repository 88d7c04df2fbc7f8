"""Command line: run the feed ingest, load export files, count words, or write a report.

    python -m filmlake ingest --kafka broker:9092 --topic catalog.movies --catalog PATH --checkpoint PATH
    python -m filmlake ingest --bus-records PATH --catalog PATH --checkpoint PATH --once
    python -m filmlake load-exports --exports PATH --catalog PATH
    python -m filmlake word-counts --lines PATH --sink PATH --checkpoint PATH --once
    python -m filmlake report company_yearly_finance --data-dir PATH --output PATH
    python -m filmlake catalog-report company_yearly_finance --catalog PATH --company 6194 --output PATH
"""

from __future__ import annotations

import argparse

from filmlake.operators.analytics import DEFAULT_COMPANY, DEFAULT_FIRST_YEAR, DEFAULT_MIN_BUDGET
from filmlake.session import build_session


def _options(args):
    from filmlake.streaming.ingest import LoadOptions

    return LoadOptions(links=args.links, dedupe=args.dedupe)


def _trigger(args, seconds: int):
    return {"availableNow": True} if args.once else {"processingTime": f"{seconds} seconds"}


def cmd_ingest(spark, args) -> None:
    from filmlake.sources.catalog import Catalog
    from filmlake.sources.feed import read_bus_stream, read_kafka_stream
    from filmlake.streaming.ingest import start_feed_ingest

    if args.kafka:
        records = read_kafka_stream(spark, args.kafka, args.topic, min_partitions=args.min_partitions)
    else:
        records = read_bus_stream(spark, args.bus_records, max_files_per_trigger=args.files_per_trigger)
    catalog = Catalog(spark, args.catalog)
    start_feed_ingest(catalog, records, args.checkpoint, _options(args), _trigger(args, args.trigger_seconds)).awaitTermination()


def cmd_load_exports(spark, args) -> None:
    from filmlake.operators.validate import first_file_header
    from filmlake.sources.catalog import Catalog
    from filmlake.sources.files import read_export_files
    from filmlake.streaming.ingest import ingest_dump_lines

    catalog = Catalog(spark, args.catalog)
    catalog.ensure_all()
    lines = read_export_files(spark, args.exports)
    written = ingest_dump_lines(catalog, lines, first_file_header(lines), _options(args))
    print(written)


def cmd_word_counts(spark, args) -> None:
    from filmlake import schemas as S
    from filmlake.sources.catalog import Catalog
    from filmlake.sources.feed import stream_glob
    from filmlake.sources.files import read_socket_stream
    from filmlake.streaming.counts import start_batch_word_counts

    if args.socket:
        host, port = args.socket.rsplit(":", 1)
        lines = read_socket_stream(spark, host, int(port))
    else:
        lines = spark.readStream.schema(S.WORD_LINE).parquet(stream_glob(args.lines))
    sink = Catalog(spark, args.sink)
    start_batch_word_counts(lines, sink, args.checkpoint, _trigger(args, 1), args.separator).awaitTermination()


def cmd_report(spark, args) -> None:
    from filmlake.plans import feed, loads, reports, streams

    for module in (reports, feed, loads, streams):
        job = getattr(module, args.name, None)
        if callable(job):
            job(spark, args.data_dir).write.mode("overwrite").parquet(args.output)
            return
    raise SystemExit(f"unknown report {args.name}")


def cmd_catalog_report(spark, args) -> None:
    """Analyse the tables that an ingest or export load has written."""
    from filmlake.operators import analytics as A
    from filmlake.sources.catalog import Catalog

    catalog = Catalog(spark, args.catalog)
    table, threshold = catalog.table, args.min_budget
    reports = {
        "movie_profit": lambda: A.movie_profit(table("movie"), threshold),
        "top_profit_movies": lambda: A.top_profit_movies(table("movie"), min_budget=threshold),
        "company_movie_counts": lambda: A.company_movie_counts(table("company"), table("movie_company")),
        "genre_movie_counts": lambda: A.genre_movie_counts(table("genre"), table("movie_genre")),
        "company_profit_totals": lambda: A.company_profit_totals(table("movie"), table("movie_company"), threshold),
        "company_yearly_finance": lambda: A.company_yearly_finance(
            table("movie"), table("movie_company"), args.company, threshold, args.first_year
        ),
        "genre_yearly_finance": lambda: A.genre_yearly_finance(
            table("movie"), table("movie_genre"), args.genre, threshold, args.first_year
        ),
    }
    if args.name not in reports:
        raise SystemExit(f"unknown report {args.name}; choose from {', '.join(reports)}")
    reports[args.name]().write.mode("overwrite").parquet(args.output)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="filmlake")
    sub = parser.add_subparsers(dest="command", required=True)

    ingest = sub.add_parser("ingest", help="stream bus records into the catalog")
    src = ingest.add_mutually_exclusive_group(required=True)
    src.add_argument("--kafka", help="bootstrap servers")
    src.add_argument("--bus-records", help="folder of stored bus records (Parquet)")
    ingest.add_argument("--topic", default="catalog.movies")
    ingest.add_argument("--min-partitions", type=int)
    ingest.add_argument("--files-per-trigger", type=int)
    ingest.add_argument("--trigger-seconds", type=int, default=5)
    for p in (ingest,):
        p.add_argument("--catalog", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--once", action="store_true", help="process what is there, then stop")

    exports = sub.add_parser("load-exports", help="load export files into the catalog as one batch")
    exports.add_argument("--exports", required=True)
    exports.add_argument("--catalog", required=True)

    for p in (ingest, exports):
        p.add_argument("--links", choices=("accumulate", "snapshot"), default="accumulate")
        p.add_argument("--dedupe", choices=("key", "none"), default="key")

    words = sub.add_parser("word-counts", help="count words per micro-batch of a text stream")
    wsrc = words.add_mutually_exclusive_group(required=True)
    wsrc.add_argument("--socket", help="host:port")
    wsrc.add_argument("--lines", help="folder of stored text lines (Parquet)")
    words.add_argument("--sink", required=True)
    words.add_argument("--checkpoint", required=True)
    words.add_argument("--separator", default=" ")
    words.add_argument("--once", action="store_true")

    report = sub.add_parser("report", help="run a job over a data folder and write its result")
    report.add_argument("name")
    report.add_argument("--data-dir", required=True)
    report.add_argument("--output", required=True)

    stored = sub.add_parser("catalog-report", help="analyse an ingested catalog and write the result")
    stored.add_argument("name")
    stored.add_argument("--catalog", required=True)
    stored.add_argument("--output", required=True)
    stored.add_argument("--company", type=int, default=DEFAULT_COMPANY)
    stored.add_argument("--genre", type=int)
    stored.add_argument("--min-budget", type=int, default=DEFAULT_MIN_BUDGET)
    stored.add_argument("--first-year", type=int, default=DEFAULT_FIRST_YEAR)

    args = parser.parse_args(argv)
    spark = build_session()
    handlers = {
        "ingest": cmd_ingest,
        "load-exports": cmd_load_exports,
        "word-counts": cmd_word_counts,
        "report": cmd_report,
        "catalog-report": cmd_catalog_report,
    }
    handlers[args.command](spark, args)


if __name__ == "__main__":
    main()
