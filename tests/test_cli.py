"""The command line: loading made-up export files and ingesting stored bus records into a scratch catalog."""

from __future__ import annotations

import os

from filmlake.cli import main
from filmlake.sources.catalog import Catalog
from tests.feedlines import companies, movie_line, write_batches


def test_load_exports_then_ingest(spark, scratch):
    exports = os.path.join(scratch, "exports")
    os.makedirs(exports)
    header = "\t".join(f"h{i}" for i in range(24))
    with open(os.path.join(exports, "catalog-export-00000.tsv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, movie_line(id="1"), "", movie_line(id="2", budget="0")]) + "\n")
    with open(os.path.join(exports, "catalog-export-00001.tsv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([header, movie_line(id="3", companies=companies((8, "South")))]) + "\n")
    catalog_dir = os.path.join(scratch, "catalog")
    main(["load-exports", "--exports", exports, "--catalog", catalog_dir])
    catalog = Catalog(spark, catalog_dir)
    assert sorted(r[0] for r in catalog.table("movie").select("movie_id").collect()) == [1, 3]
    assert sorted(tuple(r) for r in catalog.table("company").collect()) == [(7, "North"), (8, "South")]
    rejects = sorted((r["file_name"], r["line_no"], r["reason"]) for r in catalog.table("dump_rejects").collect())
    assert rejects == [("catalog-export-00000.tsv", 3, "arity"), ("catalog-export-00000.tsv", 4, "budget")]

    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    write_batches(spark, feed, [[movie_line(id="3"), movie_line(id="4")]])
    main(["ingest", "--bus-records", feed, "--catalog", catalog_dir, "--checkpoint", os.path.join(scratch, "ck"), "--once"])
    assert sorted(r[0] for r in catalog.table("movie").select("movie_id").collect()) == [1, 3, 4]

    # Reports read what was just loaded, for any company.
    output = os.path.join(scratch, "report")
    for company, expected in (("8", 1), ("7", 3)):
        main(["catalog-report", "company_yearly_finance", "--catalog", catalog_dir, "--company", company, "--output", output])
        assert sum(r.num for r in spark.read.parquet(output).collect()) == expected
    spark.sql("CREATE DATABASE IF NOT EXISTS cli_test")
    catalog.register("cli_test", ["movie", "company"])
    assert spark.sql("SELECT count(*) FROM cli_test.movie").first()[0] == 3
    spark.sql("DROP DATABASE cli_test CASCADE")
    assert catalog.table("movie").count() == 3
