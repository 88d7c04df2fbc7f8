"""Similarity join of documents on their sets of five-word shingles.

Documents with equal sets are one node from the start. Shingles are ordered
globally from rare to frequent, and shingles that one node has alone are only
counted. Two similar nodes must then share a shingle among the first quarter of
either set, so nodes fall into groups that no link can leave.

Within a group, nodes are first compared with one of them, the pivot, which
settles a crowd of near copies at one comparison each. The nodes left over are
stored in a prefix tree, and all nodes of the group walk it: sets with a common
beginning share its overlap, and a subtree is given up once even all of its
remaining shingles could not reach the needed overlap. Large groups are cut into
blocks, so a task never holds more than a bounded number of sets, and of the
links found in a block only those are kept that connect something new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.lists import PACKED, gather_lists, pack_lists
from filmlake.llm.text import NOT_SPACE, chunks, hash_windows, hash_words, mix, powers, release_memory, text_bytes, with_row_key
from filmlake.operators.graph import connected_members
from filmlake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
BLOCK_NODES = 4000


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; fewer than five words make one shingle."""
    words = hash_words(data, offsets, NOT_SPACE)
    runs = hash_windows(words.hashes, SHINGLE_WORDS)
    out = []
    for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
        if end - begin >= SHINGLE_WORDS:
            out.append(np.unique(runs[begin : end - SHINGLE_WORDS + 1]))
        else:
            out.append(hash_windows(words.hashes[begin:end], end - begin) if end > begin else np.zeros(0, np.uint64))
    return out


def set_digest(shingles: np.ndarray) -> int:
    """One 64-bit value for a sorted set."""
    total = (mix(shingles) * powers(len(shingles) + 1)[1:]).sum(dtype=np.uint64, keepdims=True)
    return int(mix(total).astype(np.int64)[0])


def similar(overlap: int, left: int, right: int) -> bool:
    return 100 * overlap >= 75 * (left + right - overlap)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    release_memory()
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for begin, end in chunks(offsets):
            own = offsets[begin : end + 1]
            yield batch.slice(begin, end - begin), shingle_sets(data[own[0] : own[-1]], own - own[0])
    batch = data = None
    release_memory()


def describe(texts: DataFrame) -> DataFrame:
    """``key``, ``n_shingles`` and the set's ``node``, null for a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches):
            nodes = pa.array([set_digest(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array([len(s) for s in sets], pa.int64()), nodes], ["key", "n_shingles", "node"]
            )

    return texts.mapInArrow(run, f"key {texts.schema['key'].dataType.simpleString()}, n_shingles bigint, node bigint")


def shared_shingles(texts: DataFrame, buckets: int) -> DataFrame:
    """Per node: ``items``, its shingles that other nodes have too, as numbers in global order.

    A number holds how many nodes have the shingle, then 48 bits of its hash.
    """
    schema = pa.schema([("bucket", pa.int64()), ("nodes", pa.binary()), ("counts", pa.binary()), ("shingles", pa.binary())])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches):
            distinct = {set_digest(s): s for s in sets if len(s)}
            if not distinct:
                continue
            nodes = np.array(list(distinct), np.int64)
            shingles = np.concatenate(list(distinct.values()))
            owner = np.repeat(np.arange(len(nodes)), [len(s) for s in distinct.values()])
            bucket = ((shingles >> np.uint64(48)) % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((owner, bucket))
            bucket, owner, shingles = bucket[order], owner[order], shingles[order]
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            rows = []
            for i, (begin, end) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                if begin < end:
                    own, counts = np.unique(owner[begin:end], return_counts=True)
                    low = np.ascontiguousarray(shingles[begin:end].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])
                    rows.append((i, nodes[own].tobytes(), counts.astype(np.int32).tobytes(), low.tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    def meet(table: pa.Table) -> pa.Table:
        release_memory()
        read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
        nodes = np.repeat(read("nodes", np.int64), read("counts", np.int32))
        shingles = np.zeros((len(nodes), 8), np.uint8)
        shingles[:, :6] = read("shingles", np.uint8).reshape(-1, 6)
        shingles = shingles.view("<u8").ravel()
        order = np.lexsort((nodes, shingles))
        nodes, shingles = nodes[order], shingles[order]
        # A set that several tasks met counts once.
        new = np.append(True, (np.diff(nodes) != 0) | (np.diff(shingles) != 0))[: len(nodes)]
        nodes, shingles = nodes[new], shingles[new]
        _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        often = counts[place]
        nodes, shingles, often = (x[often > 1] for x in (nodes, shingles, often))
        items = (np.minimum(often, 0x7FFF).astype(np.uint64) << np.uint64(48)) | shingles
        return pack_lists(nodes, items, buckets)

    dealt = texts.select("text").mapInArrow(deal, "bucket bigint, nodes binary, counts binary, shingles binary")
    return gather_lists(dealt.groupBy("bucket").applyInArrow(meet, PACKED), "node", "items", 8)


def _with_prefixes(nodes: DataFrame) -> DataFrame:
    """Sort each node's ``items`` and add ``prefix``: those of which a similar node must share one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, items, prefixes = batch.column("n").to_pylist(), [], []
            for n, shared in zip(sizes, batch.column("items").to_pylist(), strict=True):
                ordered = np.sort(np.frombuffer(shared, np.int64))
                # The n - len(ordered) shingles of this node alone stand before all others.
                prefixes.append(ordered[: n - (3 * n + 3) // 4 + 1 - (n - len(ordered))])
                items.append(ordered.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("n"), pa.array(items, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                ["node", "n", "items", "prefix"],
            )

    return nodes.select("node", "n", "items").mapInArrow(run, "node bigint, n bigint, items binary, prefix array<bigint>")


class PrefixTree:
    """Ordered sets as paths; a tree node is a stretch that all sets below it share."""

    def __init__(self, sets: list[np.ndarray], sizes: list[int]):
        self.sizes = sizes
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes())
        self.root = self._grow([(i, sets[i]) for i in order], 0)

    def _grow(self, members: list[tuple[int, np.ndarray]], depth: int) -> tuple:
        """(stretch, sets that end with it, children, longest rest below, smallest set below)."""
        head, tail = members[0][1][depth:], members[-1][1][depth:]
        shortest = min(len(head), len(tail))
        differs = np.flatnonzero(head[:shortest] != tail[:shortest])
        common = int(differs[0]) if len(differs) else shortest
        at = depth + common
        ends = [i for i, s in members if len(s) == at]
        children, group = [], []
        for member in members[len(ends) :]:
            if group and member[1][at] != group[0][1][at]:
                children.append(self._grow(group, at))
                group = []
            group.append(member)
        if group:
            children.append(self._grow(group, at))
        rest = max((len(s) - at for _, s in members), default=0)
        return head[:common], ends, children, rest, min(self.sizes[i] for i, _ in members)

    def matches(self, items: np.ndarray, size: int) -> Iterator[int]:
        """Sets of the tree that are similar to a set of ``size`` shingles with the given shared ones."""
        stack = [(self.root, 0)]
        while stack:
            (stretch, ends, children, rest, smallest), overlap = stack.pop()
            if len(stretch) and len(items):
                place = np.minimum(np.searchsorted(items, stretch), len(items) - 1)
                overlap += int((items[place] == stretch).sum())
            for i in ends:
                if similar(overlap, size, self.sizes[i]):
                    yield i
            left = len(items) - int(np.searchsorted(items, stretch[-1], side="right")) if len(stretch) else len(items)
            if similar(overlap + min(rest, left), size, smallest):
                stack.extend((child, overlap) for child in children)


def _compare_with_pivot(nodes: DataFrame) -> DataFrame:
    """Nodes with ``linked``: whether they are similar to their group's pivot, or are it."""
    pivots = nodes.groupBy("group").agg(F.min("node").alias("pivot"), F.count("*").alias("group_size")).where("group_size > 1")
    sets = nodes.select(F.col("node").alias("pivot"), F.col("n").alias("pivot_n"), F.col("items").alias("pivot_items"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("n", "items", "pivot_n", "pivot_items"))
            linked = []
            for n, items, pivot_n, pivot_items in zip(*columns, strict=True):
                both = np.intersect1d(np.frombuffer(items, np.int64), np.frombuffer(pivot_items, np.int64), True)
                linked.append(similar(len(both), n, pivot_n))
            kept = [batch.column(name) for name in ("node", "n", "items", "group", "group_size", "pivot")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(linked)], ["node", "n", "items", "group", "group_size", "pivot", "linked"])

    return nodes.drop("prefix").join(pivots.join(sets, "pivot"), "group").mapInArrow(
        run, "node bigint, n bigint, items binary, group bigint, group_size bigint, pivot bigint, linked boolean"
    )


def _walk_blocks(compared: DataFrame, block: int) -> DataFrame:
    """Links (``left``, ``right``) between the nodes that no pivot settled and all nodes of their group."""
    open_groups = compared.where("not linked").groupBy("group").agg(F.count("*").alias("open"))
    rows = compared.join(open_groups, "group").select(
        "node", "n", "items", "group", "linked", "pivot",
        F.floor((F.col("open") - 1) / block + 1).alias("trees"), F.floor((F.col("group_size") - 1) / block + 1).alias("parts"),
    )
    deal = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    stored = rows.where("not linked").withColumn("tree", deal("trees")).withColumn("part", every("parts")).withColumn("stored", F.lit(True))
    walking = rows.withColumn("part", deal("parts")).withColumn("tree", every("trees")).withColumn("stored", F.lit(False))

    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["node", "n", "items", "linked", "pivot", "stored"]).to_pylist()
        for row in rows:
            row["items"] = np.frombuffer(row["items"], np.int64)
        inside = [row for row in rows if row["stored"]]
        links: list[tuple[int, int]] = []
        parent: dict[int, int] = {}

        def find(node: int) -> int:
            while (up := parent.setdefault(node, node)) != node:
                parent[node] = node = parent[up]
            return node

        for row in rows:
            if row["linked"]:
                parent[find(row["node"])] = find(row["pivot"])
        tree = PrefixTree([row["items"] for row in inside], [row["n"] for row in inside]) if inside else None
        for row in rows:
            if row["stored"] or not tree:
                continue
            for i in tree.matches(row["items"], row["n"]):
                one, other = find(row["node"]), find(inside[i]["node"])
                if one != other:
                    parent[one] = other
                    links.append((row["node"], inside[i]["node"]))
        return pa.table({"left": pa.array([a for a, _ in links], pa.int64()), "right": pa.array([b for _, b in links], pa.int64())})

    columns = ["node", "n", "items", "group", "linked", "pivot", "tree", "part", "stored"]
    dealt = stored.select(columns).unionByName(walking.select(columns))
    return dealt.groupBy("group", "tree", "part").applyInArrow(run, "left bigint, right bigint")


def near_duplicate_components(
    documents: DataFrame, key: str = "doc_id", text: str = "text", block: int = BLOCK_NODES
) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``.

    Words are separated by ASCII white space, A to Z are lower-cased. Documents
    are linked when their sets share at least three quarters of their union;
    ``component_id`` is the smallest key reachable over links. A null or empty
    text has no shingles and forms a component of its own. Rows that repeat a
    key are documents of their own; null keys never name a component unless it
    has no other.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    described = describe(texts).checkpoint()
    sizes = described.where("node is not null").groupBy("node").agg(F.max("n_shingles").alias("n"), F.min("key").alias("first_key"))
    # A similar node shares at least three quarters of this one's shingles.
    candidates = shared_shingles(texts, buckets).join(sizes, "node").where("4 * octet_length(items) >= 3 * 8 * n")
    nodes = _with_prefixes(candidates).checkpoint()
    groups = connected_members(
        nodes.select(F.explode("prefix").alias("_shingle"), "node"), "_shingle", "node"
    ).select("node", F.col("component").alias("group"))
    compared = _compare_with_pivot(nodes.join(groups, "node")).checkpoint()
    links = compared.where("linked and node != pivot").select(F.col("node").alias("left"), F.col("pivot").alias("right"))
    links = links.unionByName(_walk_blocks(compared, block))
    members = links.select("left", F.explode(F.array("left", "right")).alias("node"))
    linked = connected_members(members, "left", "node").select("node", "component")
    placed = sizes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("first_key").alias("component_id"))
    named = placed.join(names, "component").select(F.col("node").alias("_node"), "component_id")
    return described.join(named, F.col("node") == F.col("_node"), "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id")
    )


def keep_one_per_component(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document, with all its columns, of each component: that with the smallest key.

    Repeated rows are near duplicates too, so one of them stays.
    """
    rows, row = with_row_key(documents, key, text)
    first = near_duplicate_components(rows, row, text).where(F.col(row) == F.col("component_id")).select(row).distinct()
    return rows.join(first, row, "left_semi").dropDuplicates([row]).select(documents.columns)
