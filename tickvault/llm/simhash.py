"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint's bit is the majority of that bit over the hashes of all word shingles. Two
fingerprints that differ in at most ``max_distance`` bits link their documents.

Links are found among distinct fingerprints only. The 64 bits are cut into
``max_distance + 2`` blocks; two linked fingerprints agree on at least two whole blocks, so
they meet under the key of some pair of blocks. Within a key, fingerprints are sorted by
Gray rank, where neighbours share long bit patterns, and a tree is built on that order: a node
holds the mask of the bits that all its fingerprints share, and their values. Two nodes whose
shared bits differ too often are dropped with everything below them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickvault.llm.components import connected_components
from tickvault.llm.tables import keep, map_texts
from tickvault.session import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints of one key that one task compares; a larger key is cut into pairs of parts.
PART_SIZE = 20_000
#: Shingle hashes counted at a time, so that a very long text needs no more memory.
HASHES_PER_STEP = 1 << 16

UPPER = bytes(range(65, 91))
LOWER_CASE = bytes.maketrans(UPPER, UPPER.lower())
#: Fingerprints below one lowest node, and nodes below each upper node.
FAN_OUT = 8


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of a text's word shingles, repeats included."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, last = ends - sizes, min(shingle_words, len(words)) - 1
    spans = zip(starts.tolist(), ends[last:].tolist(), strict=False)
    ones, count = np.zeros(64, np.int64), len(words) - last
    for _ in range(0, count, HASHES_PER_STEP):
        taken = [xxh64_intdigest(joined[a:b], HASH_SEED) for (a, b), _ in zip(spans, range(HASHES_PER_STEP))]
        octets = np.array(taken, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's place in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def shared_bits(codes: np.ndarray, masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level up the tree: the bits that every ``FAN_OUT`` neighbours share, and which those are."""
    cuts = np.arange(0, len(codes), FAN_OUT)
    ones = np.bitwise_and.reduceat(codes & masks, cuts)
    zeros = np.bitwise_and.reduceat(~codes & masks, cuts)
    return ones, ones | zeros


def linked_pairs(codes: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of distinct ``codes`` in Gray order that differ in at most ``max_distance`` bits.

    Pairs of tree nodes are followed from the root down while their shared patterns differ in
    no more bits than allowed. They come in pieces, so that memory stays bounded.
    """
    levels = [(codes, np.full(len(codes), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        levels.append(shared_bits(*levels[-1]))
    steps = np.arange(FAN_OUT)
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        level, a, b = todo.pop()
        if level == 0:
            yield a[a < b], b[a < b]
            continue
        if len(a) > 1 << 14:
            half = len(a) // 2
            todo += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
            continue
        bits, masks = levels[level - 1]
        a = np.repeat((a[:, None] * FAN_OUT + steps).ravel(), FAN_OUT)
        b = np.repeat((b * FAN_OUT)[:, None] + steps, FAN_OUT, axis=0).ravel()
        inside = (a <= b) & (b < len(bits))
        a, b = a[inside], b[inside]
        near = np.bitwise_count((bits[a] ^ bits[b]) & masks[a] & masks[b]) <= max_distance
        todo.append((level - 1, a[near], b[near]))


def spanning_links(codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what all links among ``codes`` connect: fewer than one per code."""
    codes = codes[np.argsort(gray_rank(codes))]
    root = np.arange(len(codes))
    for a, b in linked_pairs(codes, max_distance):
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            if (low == high).all():
                break
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    linked = root != np.arange(len(codes))
    return codes[linked], codes[root[linked]]


def block_keys(code: Column, max_distance: int) -> Column:
    """A key for each pair of blocks: its number and the fingerprint's bits in both blocks."""
    edges = [64 * i // (max_distance + 2) for i in range(max_distance + 3)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    return F.array(
        *(
            F.struct(F.lit(i).alias("blocks"), code.bitwiseAND(F.lit(signed(x | y))).alias("bits"))
            for i, (x, y) in enumerate(combinations(masks, 2))
        )
    )


def fingerprint_links(codes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``code`` within ``max_distance`` of each other.

    ``codes`` holds distinct fingerprints. A key with more than ``PART_SIZE`` of them is dealt into parts, and every
    two parts meet in a task of their own.
    """
    keyed = codes.select("code", F.explode(block_keys(F.col("code"), max_distance)).alias("key"))
    sizes = keyed.groupBy("key").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART_SIZE).cast("int")
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    met = (
        keyed.join(sizes, "key")
        .select("key", "code", parts.alias("parts"))
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("key", F.least("part", "other"), F.greatest("part", "other"))
        .agg(F.collect_list("code").alias("codes"))
        .select("codes")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for codes in batch.column(0):
                found = spanning_links(codes.values.to_numpy().view(np.uint64), max_distance)
                yield pa.record_batch([pa.array(x.view(np.int64)) for x in found], ["a", "b"])

    return met.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    carry: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """The columns ``carry`` of each document with ``code``, ``component`` and ``component_id``.

    ``code`` is the fingerprint as a signed long. Documents linked over any number of steps share
    ``component``, one of their fingerprints, and ``component_id``, the smallest of their ids
    (null if none has one). A null, empty or blank text has
    fingerprint zero and links like any other; a text of fewer words than a shingle is one
    shingle. Repeated rows stay and share their component. Documents with equal fingerprints
    count as one node, so a large group of copies adds neither links nor a large group.
    """

    def codes(rows: pa.RecordBatch) -> list[pa.Array]:
        found = [fingerprint(text, shingle_words) for text in rows["text"].to_pylist()]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    carry = [c for c in carry if c.lower() not in ("code", "component", "component_id")]
    marked = keep(map_texts(docs, codes, "code long", dict.fromkeys([*carry, "doc_id"])))
    nodes = keep(marked.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(fingerprint_links(nodes.select("code"), max_distance))
    joined = nodes.join(components.withColumnRenamed("node", "code"), "code", "left").select(
        "code", F.coalesce("component", "code").alias("component"), "first_id"
    )
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(firsts, "component").select("code", "component", "component_id")
    return marked.join(named, "code").select(*carry, "code", "component", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )
