"""Connected components of members that share groups, such as companies that share movies.

Every group links its members to the smallest of them. Each task then settles the
links it holds: it keeps one link for each of its members, to the smallest member
they lead to. What is left mostly fits a bounded table, which one more such step
finishes, so that the number of Spark jobs does not depend on how long the chains are.

A larger rest forms a bipartite graph of members and groups. Each round, every
group takes the smallest label of its members and every member the smallest label
of its groups, so labels spread two hops per round without ever listing the pairs
of a group; then each member also takes the label of the member its label names
(pointer jumping), which shortens long label chains geometrically. Labels are
checkpointed each round to cut lineage, and the loop runs until no label
changes; labels only decrease and always name a member of the same component,
so it ends with the smallest id. Each round is two shuffles keyed by group and
member; the label table has one row per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.session import ensure_checkpoint_dir

# Links that a task settles at once.
TASK_LINKS = 1 << 20


def smallest_connected(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct members of links, and for each the smallest member that the links connect it with."""
    members, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = places[: len(left)], places[len(left) :]
    label = np.arange(len(members))
    while True:
        one, other = label[left], label[right]
        apart = one != other
        if not apart.any():
            return members, members[label]
        left, right, one, other = (x[apart] for x in (left, right, one, other))
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label != (further := label[label])).any():
            label = further


def _settle(links: DataFrame, at_once: int) -> DataFrame:
    """Links that connect the same members: one for each member of every ``at_once`` links of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def settled() -> pa.RecordBatch:
            columns = (np.concatenate([batch.column(i).to_numpy(zero_copy_only=False) for batch in held]) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x in smallest_connected(*columns)], ["_member", "component"])

        for batch in batches:
            kind = batch.schema.field(0).type
            if held and size + batch.num_rows > at_once:
                yield settled()
                held, size = [], 0
            held.append(batch)
            size += batch.num_rows
        if size:
            yield settled()

    kind = links.schema["_member"].dataType.simpleString()
    return links.select("_member", "component").mapInArrow(run, f"_member {kind}, component {kind}")


def connected_members(memberships: DataFrame, group: str, member: str, at_once: int = TASK_LINKS) -> DataFrame:
    """Per ``member``: ``component``, the smallest member reachable through shared groups."""
    ensure_checkpoint_dir(memberships.sparkSession)
    edges = memberships.select(F.col(group).alias("_group"), F.col(member).alias("_member")).where("_member is not null")
    edges = edges.distinct().checkpoint()
    smallest = edges.groupBy("_group").agg(F.min("_member").alias("component"))
    links = edges.join(smallest, "_group", "left").select("_member", F.coalesce("component", "_member").alias("component"))
    links = _settle(links, at_once).checkpoint()
    if links.count() <= at_once:
        return _settle(links.coalesce(1), at_once).withColumnRenamed("_member", member).checkpoint()
    return _spread_labels(links.withColumnRenamed("component", "_group")).withColumnRenamed("_member", member)


def _spread_labels(edges: DataFrame) -> DataFrame:
    """``_member`` and ``component`` by rounds over all links, for graphs of any size."""
    labels = edges.select("_member").distinct().withColumn("component", F.col("_member")).checkpoint()
    while True:
        group_label = edges.join(labels, "_member").groupBy("_group").agg(F.min("component").alias("_m"))
        spread = edges.join(group_label, "_group").groupBy("_member").agg(F.min("_m").alias("_new"))
        stepped = labels.join(spread, "_member", "left").select(
            "_member", F.least("component", F.coalesce("_new", "component")).alias("component")
        )
        # Pointer jumping: a label is itself a member, so take that member's label when it is smaller.
        parents = stepped.select(F.col("_member").alias("component"), F.col("component").alias("_grand"))
        updated = (
            stepped.join(parents, "component", "left")
            .select("_member", F.least("component", F.coalesce("_grand", "component")).alias("component"))
            .checkpoint()
        )
        changed = updated.join(labels.withColumnRenamed("component", "_old"), "_member").where(
            F.col("component") != F.col("_old")
        )
        labels = updated
        if changed.isEmpty():
            return labels


def company_components(movie_company: DataFrame) -> DataFrame:
    """Per company: the smallest company id reachable through shared movies, and the component size."""
    labels = connected_members(movie_company, "movie_id", "company_id")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("company_id", "component", "size")
