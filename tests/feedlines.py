"""Building made-up 24-field movie lines and bus records for tests."""

from __future__ import annotations

import datetime
import os

from filmlake import schemas as S


def movie_line(**over) -> str:
    """A made-up movie line: the base record of the edge-case tests, with fields replaced by position name."""
    f = [""] * 24
    f[S.POS_ID] = "1"
    f[S.POS_BUDGET] = "20000"
    f[S.POS_REVENUE] = "50000"
    f[S.POS_RELEASE_DATE] = "2/3/1995"
    f[S.POS_TITLE] = "Alpha"
    f[S.POS_POPULARITY] = "1.5"
    f[S.POS_VOTE_AVERAGE] = "7.5"
    f[S.POS_VOTE_COUNT] = "10"
    f[S.POS_GENRES] = "[{'id': 1, 'name': 'Noir'}]"
    f[S.POS_COMPANIES] = "[{'name': 'North', 'id': 7}]"
    names = {"id": S.POS_ID, "budget": S.POS_BUDGET, "revenue": S.POS_REVENUE, "date": S.POS_RELEASE_DATE,
             "title": S.POS_TITLE, "popularity": S.POS_POPULARITY, "score": S.POS_VOTE_AVERAGE,
             "count": S.POS_VOTE_COUNT, "genres": S.POS_GENRES, "companies": S.POS_COMPANIES}
    for k, v in over.items():
        f[names[k]] = v
    return "\t".join(f)


def companies(*pairs) -> str:
    return "[" + ", ".join(f"{{'name': '{n}', 'id': {i}}}" for i, n in pairs) + "]"


def bus_records(lines, start_offset=0, partition=0):
    base = datetime.datetime(2026, 11, 1, tzinfo=datetime.timezone.utc)
    out = []
    for i, line in enumerate(lines):
        value = None if line is None else line.encode("utf-8")
        off = start_offset + i
        out.append((str(off).encode(), value, "catalog.movies", partition, off, base + datetime.timedelta(minutes=off), 0))
    return out


def write_batches(spark, folder, batches):
    """One Parquet file per batch, with modification times in batch order."""
    offset = 0
    for n, lines in enumerate(batches):
        rows = bus_records(lines, offset)
        offset += len(rows)
        part = f"{folder}/_tmp{n}"
        spark.createDataFrame(rows, S.BUS_RECORD).coalesce(1).write.parquet(part)
        src = [p for p in os.listdir(part) if p.endswith(".parquet")][0]
        dst = f"{folder}/batch-{n:03d}.parquet"
        os.rename(f"{part}/{src}", dst)
        os.utime(dst, (1_700_000_000 + n * 10, 1_700_000_000 + n * 10))
