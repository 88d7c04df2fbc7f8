"""Lists of fixed-size values per document, sent in bulk.

A task that finds something about many documents would emit a row for each. Here
it sends one row for each part of the documents instead, and the parts are put
together document by document, so the rows that cross the shuffle depend on the
number of tasks and not on that of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmlake.llm.text import mix

PACKED = "part bigint, owners binary, counts binary, entries binary"


def pack_lists(owners: np.ndarray, entries: np.ndarray, parts: int) -> pa.Table:
    """One row for each part of the owners; ``entries[i]`` belongs to the 64-bit key ``owners[i]``."""
    part = (mix(owners.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((owners, part))
    part, owners, entries = part[order], owners[order], np.ascontiguousarray(entries[order])
    rows = {"part": [], "owners": [], "counts": [], "entries": []}
    cuts = np.flatnonzero(np.append(True, np.diff(part) != 0))[: len(part)]
    for begin, end in zip(cuts, np.append(cuts[1:], len(part)), strict=False):
        own, counts = np.unique(owners[begin:end], return_counts=True)
        values = part[begin], own.tobytes(), counts.astype(np.int32).tobytes(), entries[begin:end].tobytes()
        for column, value in zip(rows.values(), values, strict=True):
            column.append(value)
    return pa.table({"part": pa.array(rows.pop("part"), pa.int64()), **{k: pa.array(v, pa.binary()) for k, v in rows.items()}})


def gather_lists(packed: DataFrame, owner: str, name: str, width: int) -> DataFrame:
    """One row for each owner with all its entries, of ``width`` bytes each, as one binary value."""

    def run(table: pa.Table) -> pa.Table:
        read = lambda column, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(column).to_pylist()])
        owners = np.repeat(read("owners", np.int64), read("counts", np.int32))
        entries = read("entries", np.uint8).reshape(-1, width)
        order = np.argsort(owners, kind="stable")
        owners, entries = owners[order], entries[order]
        distinct, begins = np.unique(owners, return_index=True)
        lists = [entries[a:b].tobytes() for a, b in zip(begins, np.append(begins[1:], len(owners)), strict=True)]
        return pa.table({owner: pa.array(distinct, pa.int64()), name: pa.array(lists, pa.binary())})

    return packed.groupBy("part").applyInArrow(run, f"{owner} bigint, {name} binary")
