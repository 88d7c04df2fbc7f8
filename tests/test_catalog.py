"""Bucketed catalog tables: pruning, compaction and what survives a rewrite that stops halfway."""

from __future__ import annotations

import os

import pytest

from filmlake import schemas as S
from filmlake.sources.catalog import Catalog
from filmlake.sources.feed import read_bus_stream
from filmlake.streaming.ingest import start_feed_ingest, touched_buckets
from tests.feedlines import companies, movie_line, write_batches


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def entities(spark, *ids):
    return spark.createDataFrame([(i, f"name {i}") for i in ids], S.ENTITY)


def test_lookup_reads_only_the_buckets_of_its_keys(spark, scratch):
    catalog = Catalog(spark, scratch)
    catalog.append("company", entities(spark, *range(200)))
    batch = spark.createDataFrame([(5, [], [(17, "x"), (17, "x")])], "movie_id bigint, genres array<struct<id:bigint,name:string>>, companies array<struct<id:bigint,name:string>>")
    touched = touched_buckets(catalog, batch)
    assert len(touched["company"]) == len(touched["movie"]) == 1 and touched["genre"] == []
    part = catalog.table("company", buckets=touched["company"])
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and f"bucket" in plan.split("PartitionFilters")[1].split("]")[0]
    files = {r[0] for r in part.select("_metadata.file_path").distinct().collect()} if "_metadata" in part.columns else None
    assert files is None or len(files) == 1
    found = {r["id"] for r in part.collect()}
    assert 17 in found and len(found) < 100


def test_compaction_keeps_rows_and_leaves_few_files(spark, scratch):
    catalog = Catalog(spark, scratch)
    for i in range(5):
        catalog.append("company", entities(spark, *range(i, i + 20)))
    catalog.append("company", spark.createDataFrame([(None, None), (3, None), (3, None)], S.ENTITY))
    catalog.register("default", ["company"])
    before, files = rows(catalog.table("company")), catalog.file_count("company")
    catalog.compact("company")
    assert rows(catalog.table("company")) == rows(spark.table("default.company")) == before
    assert catalog.file_count("company") <= 4 < files
    # Later appends count, for this catalog object, for one opened anew, and by name.
    catalog.append("company", entities(spark, 999))
    assert rows(Catalog(spark, scratch).table("company")) == rows(spark.table("default.company")) == rows(catalog.table("company"))
    assert catalog.table("company").count() == len(before) + 1


def test_compaction_that_stops_halfway_changes_nothing(spark, scratch, monkeypatch):
    catalog = Catalog(spark, scratch)
    for i in range(3):
        catalog.append("company", entities(spark, *range(i * 10, i * 10 + 15)))
    before = rows(catalog.table("company"))

    def stop(self, layouts):
        # Made-up fault for the test: the new files are written, but never become current.
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(Catalog, "_set_layouts", stop)
        with pytest.raises(RuntimeError):
            catalog.compact("company")
    reopened = Catalog(spark, scratch)
    assert rows(reopened.table("company")) == before
    reopened.append("company", entities(spark, 500))
    reopened.compact("company")
    assert rows(reopened.table("company")) == sorted([*before, (500, "name 500")], key=repr)


def test_stored_rows_moved_in_do_not_count_as_added(spark, scratch):
    folder = os.path.join(scratch, "elsewhere")
    entities(spark, 1, 2, 2).write.parquet(folder)
    catalog = Catalog(spark, os.path.join(scratch, "catalog"), stored={"genre": folder})
    catalog.move_in("genre")
    catalog.append("genre", entities(spark, 3))
    assert rows(catalog.added("genre")) == [(3, "name 3")]
    assert [r[0] for r in rows(Catalog(spark, catalog.root).table("genre"))] == [1, 2, 2, 3]
    catalog.replace("genre", entities(spark, 8))
    assert rows(catalog.table("genre")) == [(8, "name 8")]


def test_one_batch_or_many_load_the_same_tables(spark, scratch):
    batches = [[movie_line(id=str(10 * i + j), companies=companies((j, f"c{j}"))) for j in range(1, 4)] for i in range(3)]
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    write_batches(spark, folder, batches)
    tables = []
    for limit in (1, 100):
        catalog = Catalog(spark, os.path.join(scratch, f"catalog{limit}"))
        start_feed_ingest(catalog, read_bus_stream(spark, folder, limit), f"{catalog.root}/_checkpoint", trigger={"availableNow": True}).awaitTermination()
        assert catalog.table("audit").select("batch_id").distinct().count() == (3 if limit == 1 else 1)
        tables.append([rows(catalog.table(name)) for name in S.CATALOG_SCHEMAS])
    assert tables[0] == tables[1]
