"""A prefix trie over conversations, built as a burst trie.

A node is a distinct sequence of first turns. Its conversations share everything up to there, so work done
once for the node, such as computing a model's state, serves all of them.

All conversations begin in one container under the root. A container with too many different
ones bursts: its head becomes a node of the trie, and what follows is dealt to new containers by
the next turn. A container that fits is sorted, and one sweep over it makes all of its nodes. The
nodes that burst are then added up from the containers below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import md5, sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.tables import keep
from tickvault.operators.joins import join_dimension

#: Different conversations that a container holds before it bursts.
CONTAINER_SIZE = 10_000
#: A node's id: a 128-bit hash of all turns up to it, and the size of its last text in bytes.
HASH_BYTES, SIZE_BYTES = 16, 4
STEP = HASH_BYTES + SIZE_BYTES
#: Ids that are sorted together: those that agree in all but so many low bits.
ID_BITS = 16

SUMS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
NODE = "node_id binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, above binary"


@dataclass(frozen=True)
class Trie:
    """``nodes`` of a trie, and for each conversation (``ends``) the node of its last turn.

    ``nodes`` has node_id, depth, conv_id (the smallest of its conversations), parent_conv_id (that of its parent),
    n_convs, n_children, n_leaves (of its subtree) and saved_bytes: the text that its subtree shares,
    counted once for each conversation but the first. The root's node_id is empty.
    """

    nodes: DataFrame
    ends: DataFrame


def paths_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation the ids of all nodes that it passes, one after the other."""
    for batch in batches:
        paths = []
        for turns in batch["turns"].to_pylist():
            node, path = b"", []
            for turn in turns:
                node = md5(node + turn["key"]).digest()
                path += node, turn["size"].to_bytes(SIZE_BYTES, "big")
            paths.append(b"".join(path))
        yield pa.record_batch([batch["conv_id"], pa.array(paths, pa.binary())], ["conv_id", "path"])


def sweep(rows: list[tuple[bytes, int, int]], depth: int) -> list[list]:
    """The nodes of one container, whose sorted rows hold a path, its smallest conversation and their number.

    The container's head has the given depth and comes first.
    """
    nodes: list[list] = []
    parents: list[int] = []
    open_nodes: list[int] = []  # the current path, from the head on

    def close() -> None:
        node = nodes[open_nodes.pop()]
        node[6] = node[6] or 1
        node[7] += (node[4] - 1) * int.from_bytes(node[0][HASH_BYTES:], "big")
        if open_nodes:
            parent = nodes[open_nodes[-1]]
            parent[2] = min(parent[2], node[2])
            parent[4] += node[4]
            parent[5] += 1
            parent[6] += node[6]
            parent[7] += node[7]

    for path, conv_id, count in rows:
        at = 0
        while at < len(open_nodes) and nodes[open_nodes[at]][0] == path[max(0, depth + at - 1) * STEP : (depth + at) * STEP]:
            at += 1
        while len(open_nodes) > at:
            close()
        for level in range(depth + at, len(path) // STEP + 1):
            parents.append(open_nodes[-1] if open_nodes else -1)
            open_nodes.append(len(nodes))
            nodes.append([path[max(0, level - 1) * STEP : level * STEP], level, conv_id, None, 0, 0, 0, 0, None])
        last = nodes[open_nodes[-1]]
        last[2] = min(last[2], conv_id)
        last[4] += count
    while open_nodes:
        close()
    for node, parent in zip(nodes, parents):
        node[3] = nodes[parent][2] if parent >= 0 else None
    nodes[0][8] = rows[0][0][: max(0, depth - 1) * STEP]
    return nodes


def sweep_containers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers of a task, whose rows come sorted by container and path."""
    names = [part.split()[0] for part in NODE.split(", ")]
    types = [{"binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}[part.split()[1]] for part in NODE.split(", ")]
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (depth, _), container in groupby(rows, key=lambda row: row[:2]):
        nodes = sweep([row[2:] for row in container], depth)
        yield pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*nodes), types)], names)


def node_at(depth: int | Column) -> Column:
    """The node of a path at a depth; empty for the root."""
    depth = F.lit(depth) if isinstance(depth, int) else depth
    start = (F.greatest(depth, F.lit(1)) - 1) * STEP + 1
    return F.substring(F.col("path"), start, F.when(depth > 0, STEP).otherwise(0))


def last_node(path: str) -> Column:
    """The last node of a path, empty for an empty path."""
    return F.substring(path, F.greatest(F.octet_length(path) - STEP + 1, F.lit(1)), F.lit(STEP))


def burst(paths: DataFrame, container_size: int) -> tuple[DataFrame, int]:
    """Give each path the depth of its container's head; returns also how often containers burst.

    A path that ends at a node that burst gets the depth below that node.
    """
    held, bursts = keep(paths.withColumn("depth", F.lit(0))), 0
    while True:
        fits_here = (F.col("depth") == bursts) & (F.octet_length("path") >= bursts * STEP)
        opened = held.withColumn("head", F.when(fits_here, node_at(bursts)))
        sizes = opened.where("head is not null").groupBy("head").agg(F.count(F.lit(1)).alias("size"))
        heads = keep(sizes.where(F.col("size") > container_size).select(F.col("head").alias("burst_head")))
        if heads.isEmpty():
            return held, bursts
        moved = join_dimension(opened, heads, F.col("head") == F.col("burst_head"))
        bursts += 1
        held = keep(moved.withColumn("depth", F.when(F.col("burst_head").isNull(), F.col("depth")).otherwise(bursts)).select(held.columns))


def add_up(below: DataFrame, bursts: int) -> DataFrame:
    """The nodes that burst, level by level from the lowest, out of what lies directly below them."""
    parts, found = below, None
    for depth in reversed(range(bursts)):
        children = parts.where(F.col("depth") == depth + 1)
        text_bytes = F.conv(F.hex(F.substring("node_id", HASH_BYTES + 1, SIZE_BYTES)), 16, 10).cast("long")
        heads = keep(
            children.groupBy("above")
            .agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS if c != "n_children"), F.sum("is_node").alias("n_children"))
            .withColumn("node_id", last_node("above"))
            .withColumn("saved_bytes", F.col("saved_bytes") + (F.col("n_convs") - 1) * F.coalesce(text_bytes, F.lit(0)))
            .withColumns({"depth": F.lit(depth), "is_node": F.lit(1), "above": F.substring("above", 1, max(0, depth - 1) * STEP)})
            .select(below.columns)
        )
        parts = below.unionByName(heads)
        found = heads if found is None else found.unionByName(heads)
    return found


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, container_size: int = CONTAINER_SIZE) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns come in the order of ``turn``, null first, and those of equal number in the order of their hashes. A null role or text
    counts as empty, and repeated turns stay. ``conversations`` may name (conv_id) further ones that have no
    turns; they end at the root. Rows without a conv_id are passed over, and without any conversation there
    are no nodes. One task holds the ids of a conversation's nodes, 20 bytes a turn.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary")))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", key.alias("key"), F.octet_length(text).alias("size"))
    gathered = (
        turns.where("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("t")).alias("turns"))
    )
    paths = gathered.mapInArrow(paths_of, "conv_id long, path binary")
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(b"").alias("path"))
        paths = paths.union(named).groupBy("conv_id").agg(F.max("path").alias("path"))
    paths = keep(paths)
    ends = paths.select("conv_id", last_node("path").alias("node_id"))

    different = paths.groupBy(last_node("path").alias("node_id")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("path").alias("path")
    )
    held, bursts = burst(different.select("path", "conv_id", "n_convs"), container_size)
    inside = F.octet_length("path") >= F.col("depth") * STEP
    swept = keep(
        held.where(inside)
        .select("depth", node_at(F.col("depth")).alias("head"), "path", "conv_id", "n_convs")
        .repartition("head")
        .sortWithinPartitions("depth", "head", "path")
        .mapInArrow(sweep_containers, NODE)
    )
    if not bursts:
        return Trie(swept.drop("above"), ends)

    tops = swept.where("above is not null").withColumn("is_node", F.lit(1))
    ended = held.where(~inside).select(
        "depth", "conv_id", "n_convs", F.col("path").alias("above"), F.lit(b"").alias("node_id"), *(F.lit(0).cast("long").alias(c) for c in SUMS[1:]), F.lit(0).alias("is_node")
    )
    heads = add_up(tops.drop("parent_conv_id").unionByName(ended), bursts)
    upper = tops.drop("parent_conv_id").unionByName(heads).withColumn("parent", F.when(F.col("depth") > 0, last_node("above")))
    parents = heads.select(F.col("node_id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = join_dimension(upper, parents, "parent").select(swept.columns).union(swept.where("above is null"))
    return Trie(nodes.drop("above"), ends)


def digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node the SHA-256 of its comma-joined ids, which come in sorted parts."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for node, parts in groupby(rows, key=lambda row: row[0]):
        digest = sha256()
        for number, (_, _, ids) in enumerate(parts):
            digest.update(f"{',' if number else ''}{ids}".encode())
        found.append((node, digest.hexdigest()))
    columns = [*zip(*found)] or [[], []]
    yield pa.record_batch([pa.array(columns[0], pa.binary()), pa.array(columns[1], pa.string())], ["ended", "ends_sha256"])


def shared_prefixes(trie: Trie) -> DataFrame:
    """Every node of a trie with its figures and a digest of the conversations that end there.

    The digest is the SHA-256 of their ids, ascending and joined by commas. Ids are sorted in parts, so that a node
    where very many conversations end is no large group.
    """
    parts = trie.ends.groupBy("node_id", F.shiftright("conv_id", ID_BITS).alias("part")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )
    digests = parts.repartition("node_id").sortWithinPartitions("node_id", "part").mapInArrow(digest_ids, "ended binary, ends_sha256 string")
    return trie.nodes.join(digests, F.col("node_id") == F.col("ended"), "left").select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )
