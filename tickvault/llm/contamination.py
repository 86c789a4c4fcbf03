"""Benchmark passages inside training documents, found by a prefix-filtered set join.

A window is a run of ``window_words`` consecutive words of a benchmark item, or the whole item
if it is shorter. A document holds a window only if it holds every one of its words, so one
word is enough to find candidates: the rarest, by the number of documents it occurs in. The
offset of that word in the window gives the only place where the window could start; places that
would run over an end of the document are dropped, and the rest are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import keep, map_texts
from tickvault.session import read_table

WINDOW_WORDS = 10
#: Item words that are sent to all tasks at once, some 300 bytes each. Larger sets of items are
#: worked off in blocks of this size.
BLOCK_WORDS = 100_000
#: Documents are counted for so many groups of words, as a power of two. Words that share a count with a
#: common one only look less rare, which costs time but loses nothing.
COUNT_BITS = 18

#: Lower case for A-Z, and a space for every other ASCII character but digits and letters.
WORD_BYTES = bytes(
    b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()
)


def words_of(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


class ItemWindows:
    """The windows of some benchmark items, and where to look for them."""

    def __init__(self, items: list[Row], window_words: int):
        self.items: dict[tuple[bytes, ...], set[int]] = defaultdict(set)
        for item in items:
            words = words_of(item["text"])
            length = min(window_words, len(words))
            for start in range(len(words) - length + 1) if words else ():
                held_by = self.items[tuple(words[start : start + length])]
                if item["item_id"] is not None:
                    held_by.add(item["item_id"])
        #: By a window's rarest word: its offset in the window and the window's length.
        self.places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)

    def order_by_rarity(self, documents_with: np.ndarray) -> None:
        """Choose the word by which each window is looked up, from the documents counted in each cell."""
        for window in self.items:
            rarest = min(window, key=lambda word: (documents_with[cell_of(word)], word))
            self.places[rarest].add((window.index(rarest), len(window)))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[int]]]:
        """Start, end and items of every window in a document's words."""
        if not (rare := self.places.keys() & set(words)):
            return
        for at, word in enumerate(words):
            if word in rare:
                for offset, length in self.places[word]:
                    start = at - offset
                    if 0 <= start <= len(words) - length:
                        window = tuple(words[start : start + length])
                        if window in self.items:
                            yield start, start + length, self.items[window]


def item_blocks(items: DataFrame, window_words: int) -> Iterator[ItemWindows]:
    """Windows of all items with words, in blocks of about ``BLOCK_WORDS``."""
    block, size = [], 0
    for item in items.select("item_id", "text").dropna(subset=["text"]).toLocalIterator():
        block.append(item)
        size += len(words_of(item["text"]))
        if size >= BLOCK_WORDS:
            yield ItemWindows(block, window_words)
            block, size = [], 0
    yield ItemWindows(block, window_words)


def cell_of(word: bytes) -> int:
    """The cell in which a word's documents are counted."""
    return crc32(word) >> (32 - COUNT_BITS)


def document_counts(docs: DataFrame) -> np.ndarray:
    """In how many documents the words of each cell occur, from one pass over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                words = set(words_of(text.as_py()))
                cells = np.fromiter(map(crc32, words), np.uint32, len(words)) >> np.uint32(32 - COUNT_BITS)
                np.add.at(total, cells, 1)
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled), pa.array(total[filled])], ["cell", "n"])

    counts = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << COUNT_BITS, np.int64)
    total[counts["cell"].to_numpy()] = counts["n"].to_numpy()
    return total


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    carry: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """Find the words of each document that lie in a window of a benchmark item.

    Returns the columns ``carry`` with ``n_words``, ``hit_spans`` (disjoint word ranges, end
    exclusive) and ``hit_items`` (ascending ids of items with a window in the document). A
    null or empty text has no words. Items without text are passed over; passages of items without an
    id count as hits, but add nothing to ``hit_items``. Items repeated under one id count once. Repeated documents stay.
    """
    added = "n_words long, hit_spans array<struct<start: long, end: long>>, hit_items array<long>"
    carry, found, context = [*carry], docs, docs.sparkSession.sparkContext
    documents_with = document_counts(docs)
    for number, block in enumerate(item_blocks(items, window_words)):
        block.order_by_rarity(documents_with)
        shared = context.broadcast(block)

        def mark(rows: pa.RecordBatch, shared=shared, earlier=number > 0) -> list[pa.Array]:
            sizes, spans, items = [], [], []
            for row, text in enumerate(rows["text"].to_pylist()):
                words = words_of(text)
                hits = [*shared.value.find(words)]
                ranges = [(start, end) for start, end, _ in hits]
                held = set().union(*(ids for *_, ids in hits))
                if earlier:
                    ranges += [(s["start"], s["end"]) for s in rows["hit_spans"][row].as_py()]
                    held |= {*rows["hit_items"][row].as_py()}
                joined = []
                for start, end in sorted(ranges):
                    if joined and start <= joined[-1]["end"]:
                        joined[-1]["end"] = max(end, joined[-1]["end"])
                    else:
                        joined.append({"start": start, "end": end})
                sizes.append(len(words))
                spans.append(joined)
                items.append(sorted(held))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            return [pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(items, pa.list_(pa.int64()))]

        needs = ["text"]
        if number:
            # Written between blocks, so that no task holds more than one of them.
            found, needs = keep(found), ["text", "hit_spans", "hit_items"]
        found = map_texts(found, mark, added, dict.fromkeys([*carry, "text"]), needs)
    return found.select(*carry, "n_words", "hit_spans", "hit_items")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    docs = read_table(spark, tables_dir, "documents")
    marked = mark_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    names = F.array_sort(F.transform("hit_items", lambda i: i.cast("string")))
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
