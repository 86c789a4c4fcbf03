"""Removal of word passages that occur earlier in the corpus.

A window is a run of ``window_words`` words. A first pass counts windows in a count-min sketch. To
keep it small, a window is counted through its anchor: the run of ``ANCHOR_WORDS`` words
inside it whose hash is smallest. Equal windows have equal anchors, and one anchor stands for
many neighbouring windows, so the sketch estimates a window's count too high but never too low.
Each task sketches its own texts, and the sketches are added up cell by cell.

A second pass takes only windows whose estimate is two or more, and groups them exactly, by a
128-bit hash of their words. All but the first of each group are then removed.

The sketch has a fixed size. A corpus that fills it makes more windows look repeated, which the
exact grouping settles: the result stays the same, with more rows to group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tickvault.llm.tables import keep, map_texts, with_columns_aside
from tickvault.session import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8

#: Cells of one sketch row, as a power of two, and of the blocks that are added up separately.
CELL_BITS, BLOCK_BITS = 28, 16
#: One odd factor for each row of the sketch; the top bits of the product number the cell.
ROW_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Anchors that a task gathers before it hands on a sketch.
ANCHORS_PER_SKETCH = 1 << 21

#: Windows that a task gathers from several documents before it hands them on.
WINDOWS_PER_BATCH = 1 << 16

#: For hashes of runs: an odd factor for each further word, and its inverse modulo 2**64.
STEP = 0xD6E8FEB86659FD93
INVERSE_STEP = pow(STEP, -1, 1 << 64)
#: Low bits that hold an anchor's place while the smallest hash is looked for.
PLACE = np.uint64((1 << 28) - 1)

#: Names that columns have on the way to the result.
INNER_COLUMNS = ("copy_number", "first_starts", "owner_unnamed", "owner_major", "owner_minor")


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` words, column by column of their word hashes."""
    factors = np.ones((2, len(hashes) + 1, 1), np.uint64)
    factors[0, 1:], factors[1, 1:] = np.uint64(STEP), np.uint64(INVERSE_STEP)
    up, down = np.multiply.accumulate(factors, axis=1)
    sums = np.concatenate([np.zeros_like(hashes[:1]), np.cumsum(hashes * up[:-1], axis=0, dtype=np.uint64)])
    return (sums[length:] - sums[:-length]) * down[: len(hashes) - length + 1]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 128-bit hash of each word, as two columns."""
    return np.frombuffer(b"".join(map(xxh3_128_digest, words)), np.uint64).reshape(-1, 2)


def anchors(hashes: np.ndarray, window_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every anchor run, and for each window the place of its anchor.

    Of equal hashes in a window the leftmost counts, so equal windows have their anchors at
    equal offsets, and two windows of a repeating text do not share one place.
    """
    length = min(ANCHOR_WORDS, window_words)
    runs = run_hashes(hashes[:, :1], length)[:, 0] * ROW_FACTORS[0]
    ordered = (runs & ~PLACE) | np.arange(len(runs), dtype=np.uint64)
    views = np.lib.stride_tricks.sliding_window_view(ordered, window_words - length + 1)
    return runs, (views.min(axis=1) & PLACE).astype(np.int64)


def cells_of(runs: np.ndarray, row: int) -> np.ndarray:
    """The cell of each anchor in one row of the sketch."""
    return ((runs ^ (runs >> np.uint64(31))) * ROW_FACTORS[row]) >> np.uint64(64 - CELL_BITS)


def sketch_blocks(runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The cells that some anchors fall in, by row and block; no cell counts above two."""
    for row in range(len(ROW_FACTORS)):
        cells = np.sort(cells_of(runs, row))
        third = np.zeros(len(cells), bool)
        third[2:] = cells[2:] == cells[:-2]
        cells = cells[~third]
        blocks, starts = np.unique(cells >> np.uint64(BLOCK_BITS), return_index=True)
        offsets = (2 * np.append(starts, len(cells))).astype(np.int32)
        low = (cells & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint16)
        data = pa.BinaryArray.from_buffers(pa.binary(), len(blocks), [None, pa.py_buffer(offsets), pa.py_buffer(low)])
        yield pa.record_batch(
            [pa.array(np.full(len(blocks), row, np.int32)), pa.array(blocks.astype(np.int32)), data],
            ["row", "block", "cells"],
        )


def repeated_cells(docs: DataFrame, window_words: int) -> np.ndarray:
    """For each row of the merged sketch, one bit per cell that counted two or more."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                if len(words) >= window_words:
                    runs, places = anchors(word_hashes(words), window_words)
                    gathered.append(runs[np.unique(places)])
                    size += len(gathered[-1])
                if size >= ANCHORS_PER_SKETCH:
                    yield from sketch_blocks(np.concatenate(gathered))
                    gathered, size = [], 0
        if gathered:
            yield from sketch_blocks(np.concatenate(gathered))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, once, twice = None, None, None
        for batch in batches:
            for row, block, cells in zip(*(column.to_pylist() for column in batch.columns)):
                if (row, block) != at:
                    if at:
                        yield packed(at, twice)
                    at, (once, twice) = (row, block), np.zeros((2, 1 << BLOCK_BITS), bool)
                cells = np.frombuffer(cells, np.uint16)
                twice[cells[once[cells]]] = True
                twice[cells[1:][cells[1:] == cells[:-1]]] = True
                once[cells] = True
        if at:
            yield packed(at, twice)

    def packed(at: tuple[int, int], twice: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(twice, bitorder="little").tobytes()
        return pa.record_batch([pa.array([v]) for v in (*at, bits)], ["row", "block", "bits"])

    sketches = docs.select("text").mapInArrow(sketch, "row int, block int, cells binary")
    merged = (
        sketches.repartition("row", "block")
        .sortWithinPartitions("row", "block")
        .mapInArrow(add, "row long, block long, bits binary")
    )
    bits = np.zeros((len(ROW_FACTORS), 1 << (CELL_BITS - BLOCK_BITS), (1 << BLOCK_BITS) // 8), np.uint8)
    for part in keep(merged).toLocalIterator():
        bits[part["row"], part["block"]] = np.frombuffer(part["bits"], np.uint8)
    return bits.reshape(len(ROW_FACTORS), -1)


def maybe_repeated(hashes: np.ndarray, bits: np.ndarray, window_words: int) -> np.ndarray:
    """Starts of the windows whose estimated count is two or more."""
    runs, places = anchors(hashes, window_words)
    found = np.ones(len(runs), bool)
    for row in range(len(bits)):
        cells = cells_of(runs, row)
        found &= (bits[row, (cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return np.flatnonzero(found[places])


def told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``copy_number`` that differs between rows without a doc_id."""
    # Numbers depend on how the rows are split into tasks, so they are written once.
    unnamed = keep(docs.where("doc_id is null").withColumn("copy_number", F.monotonically_increasing_id()))
    named = docs.where("doc_id is not null").withColumn("copy_number", F.lit(0).cast("long"))
    return named if unnamed.isEmpty() else named.union(unnamed)


def remove_repeats(
    docs: DataFrame, window_words: int = WINDOW_WORDS, carry: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Remove the words covered by windows that start earlier elsewhere.

    Earlier means in a document of smaller ``doc_id``, or further left in the same document.
    Different texts under one doc_id are different documents, in the order of their hashes. Rows
    without a doc_id are documents of their own and come last, also by hash; of equal ones any
    is the first. All windows are judged on the texts as given. Returns the columns ``carry``, ``n_words``,
    ``n_removed`` and ``kept_text``, the words left, joined by one space. A null text has no
    words, and one shorter than a window is kept whole. A text repeated under one
    doc_id counts as one document: each row keeps what the other keeps.
    """
    carry = [*carry]
    if any(c.lower() in INNER_COLUMNS for c in carry):
        return with_columns_aside(lambda d, c: remove_repeats(d, window_words, c), docs, carry, INNER_COLUMNS)
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, window_words))
    docs = told_apart(docs)
    text_hash, doc_id = F.xxhash64("text"), F.col("doc_id").cast("long")
    # What identifies a document, in the order in which documents count as earlier.
    owner = {
        "unnamed": doc_id.isNull(),
        "major": F.coalesce(doc_id, text_hash),
        "minor": F.when(doc_id.isNull(), F.col("copy_number")).otherwise(text_hash),
    }
    names = [*owner]

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gathered, size = [], 0
            for row, text in enumerate(batch["text"]):
                words = words_of(text.as_py())
                if len(words) >= window_words:
                    hashes = word_hashes(words)
                    starts = maybe_repeated(hashes, shared.value, window_words)
                    gathered.append((run_hashes(hashes, window_words)[starts], starts, np.full(len(starts), row)))
                    size += len(starts)
                if size >= WINDOWS_PER_BATCH or size and row == batch.num_rows - 1:
                    keys, starts, rows = map(np.concatenate, zip(*gathered))
                    columns = [pa.array(key.copy()) for key in keys.view(np.int64).T]
                    columns += [batch[name].take(pa.array(rows)) for name in names]
                    yield pa.record_batch([*columns, pa.array(starts.astype(np.int32))], ["high", "low", *names, "start"])
                    gathered, size = [], 0

    found = docs.select(*(part.alias(name) for name, part in owner.items()), "text").mapInArrow(
        windows, "high long, low long, unnamed boolean, major long, minor long, start int"
    )
    firsts = (
        found.groupBy("high", "low")
        .agg(F.min(F.struct(*names, "start")).alias("first"))
        .groupBy(*(F.col(f"first.{name}").alias(f"owner_{name}") for name in names))
        .agg(F.collect_list("first.start").alias("first_starts"))
    )

    def remove(rows: pa.RecordBatch) -> list[pa.Array]:
        sizes, removed, texts = [], [], []
        for text, firsts in zip(rows["text"], rows["first_starts"]):
            words = words_of(text.as_py())
            stays = np.ones(len(words), bool)
            if len(words) >= window_words:
                starts = maybe_repeated(word_hashes(words), shared.value, window_words)
                if firsts.is_valid:
                    starts = np.setdiff1d(starts, firsts.values.to_numpy(), assume_unique=True)
                edges = np.zeros(len(words) + 1, np.int64)
                edges[starts] += 1
                edges[starts + window_words] -= 1
                stays = np.cumsum(edges[:-1]) == 0
            sizes.append(len(words))
            removed.append(len(words) - int(stays.sum()))
            texts.append(b" ".join(compress(words, stays.tolist())).decode("utf-8", "surrogatepass"))
        return [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.string())]

    joined = docs.select(*dict.fromkeys([*carry, "doc_id", "text", "copy_number"])).join(
        firsts, [part == F.col(f"owner_{name}") for name, part in owner.items()], "left"
    )
    added = "n_words long, n_removed long, kept_text string"
    return map_texts(joined, remove, added, carry, ["text", "first_starts"])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words removed from every document as repeats, and a digest of what stays."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
