"""Replays of stored rows at a fixed pace, with stops in the middle of a file."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from filmlake.plans import streams
from filmlake.plans.common import read_table


def invented_lines(spark):
    rows = [(name, i, f"{name} {i}") for name, n in (("b", 7), ("a", 5), ("c", 1)) for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, value string").repartition(4)


def test_replay_jobs_deliver_every_line_once_in_order(spark, odd):
    want = Counter(map(tuple, read_table(spark, odd, "catalog_dump").select("file_name", "line_no", "value").collect()))
    for job, pace in ((streams.line_paced_replay, 300), (streams.stream_replay, 2)):
        got = job(spark, odd, pace).collect()
        assert Counter((r["file_name"], r["line_no"], r["value"]) for r in got) == want
        ordered = sorted(got, key=lambda r: (r["file_name"].encode(), r["line_no"]))
        assert [r["batch_id"] for r in ordered] == sorted(r["batch_id"] for r in got)
        files = defaultdict(set)
        for r in got:
            files[r["batch_id"]].add(r["file_name"])
        if job is streams.stream_replay:
            assert max(map(len, files.values())) <= 2 and sum(map(len, files.values())) == len({r["file_name"] for r in got})
        else:
            sizes = Counter(r["batch_id"] for r in got)
            assert all(sizes[i] == 300 for i in sorted(sizes)[:-1])
