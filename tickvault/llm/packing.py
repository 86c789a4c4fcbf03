"""Packing of tokenised documents into rows of equal length.

Best fit, longest first: each piece goes into the open row that it fills best. A segment tree over
the free lengths finds that row in logarithmic time. Documents longer than a row are cut
into full rows and a rest, so no token is lost.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import map_texts
from tickvault.session import read_table

ROW_TOKENS = 2048
#: Tokens that a task gathers and packs together; memory follows it, and so does how full rows get.
TOKENS_PER_GROUP = 1 << 22

RANKS_FILE = "byte_bpe_50k.tiktoken"
PAD_ID = 50256
#: The rank file's split pattern.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White-space runs from this length on are encoded in parts.
LONG_SPACE_CHARS = 500_000
LONG_SPACE = regex.compile(rf"\p{{White_Space}}{{{LONG_SPACE_CHARS},}}")

PACKED = "input_ids binary, segment_ends array<int>, position_ids binary, doc_ids array<long>, doc_offsets array<long>"


@lru_cache(maxsize=1)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a rank file, one per Python worker."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def encode_text(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a whole text.

    The tokenizer fails on runs of about a million white-space characters, so long ones are cut out.
    As the pattern has it, a run is a word of its own but for its last character, which goes with what follows.
    """
    ids, at = [], 0
    if len(text) < LONG_SPACE_CHARS:
        return encoding.encode_ordinary(text)
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at : run.start()])
        for start in range(run.start(), end, LONG_SPACE_CHARS):
            ids += encoding.encode_ordinary(text[start : min(end, start + LONG_SPACE_CHARS)])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def token_ids(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """doc_id and ``ids`` (little-endian uint16) of each whole text; a null text has none."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)

    def encode(rows: pa.RecordBatch) -> list[pa.Array]:
        encoding = load_encoding(path)
        ids = [np.array(encode_text(encoding, text or ""), "<u2").tobytes() for text in rows["text"].to_pylist()]
        return [pa.array(ids, pa.binary())]

    return map_texts(docs, encode, "ids binary")


class FreeLengths:
    """Open rows by their free length, with the smallest sufficient one found by a segment tree."""

    def __init__(self, longest: int):
        self.leaves = 1 << longest.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(longest + 1)]

    def change(self, length: int, by: int) -> None:
        node = self.leaves + length
        while node:
            self.count[node] += by
            node >>= 1

    def put(self, length: int, row: int) -> None:
        self.rows[length].append(row)
        self.change(length, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return the row with the least free length of at least ``needed``."""
        node = self.leaves + needed
        while not self.count[node]:
            while node & 1:  # a right child: all above it to the right is another subtree
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        length = node - self.leaves
        self.change(length, -1)
        return length, self.rows[length].pop()


def pack(sizes: list[int], row_tokens: int) -> list[list[tuple[int, int, int]]]:
    """Rows of (document, start, end) that hold every token of documents of the given sizes."""
    pieces = [
        (min(row_tokens, size - start), number, start)
        for number, size in enumerate(sizes)
        for start in range(0, size, row_tokens)
    ]
    rows: list[list[tuple[int, int, int]]] = []
    free = FreeLengths(row_tokens)
    for size, number, start in sorted(pieces, key=lambda piece: (-piece[0], piece[1], piece[2])):
        left, row = free.take(size) or (row_tokens, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append((number, start, start + size))
        if left > size:
            free.put(left - size, row)
    return rows


def packed_rows(ids: list[int | None], tokens: list[np.ndarray], row_tokens: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    """The packed rows of some documents, in batches of bounded size."""
    rows = pack([*map(len, tokens)], row_tokens)
    for first in range(0, len(rows), 256):
        part = rows[first : first + 256]
        matrix = np.full((len(part), row_tokens), pad_id, "<u2")
        places = np.zeros((len(part), row_tokens), "<u2")
        ends = []
        for line, pieces in enumerate(part):
            at, own = 0, []
            for number, start, end in pieces:
                stop = at + end - start
                matrix[line, at:stop] = tokens[number][start:end]
                places[line, at:stop] = np.arange(end - start)
                own.append(at := stop)
            ends.append([0, *own])
        yield pa.record_batch(
            [
                pa.array([line.tobytes() for line in matrix], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array([line.tobytes() for line in places], pa.binary()),
                pa.array([[ids[n] for n, *_ in pieces] for pieces in part], pa.list_(pa.int64())),
                pa.array([[start for _, start, _ in pieces] for pieces in part], pa.list_(pa.int64())),
            ],
            ["input_ids", "segment_ends", "position_ids", "doc_ids", "doc_offsets"],
        )


def pack_documents(tokens: DataFrame, row_tokens: int = ROW_TOKENS, pad_id: int = PAD_ID) -> DataFrame:
    """Pack documents (``doc_id``, ``ids`` as little-endian uint16) into rows of ``row_tokens``.

    Each result row is one line of the id matrix: ``input_ids`` (uint16, padded with ``pad_id``),
    ``segment_ends`` (0 and the cumulative ends of its segments), ``position_ids`` (uint16, from
    0 again in every segment), and the document and token offset each segment comes from.
    Null and empty token lists take no room; repeated documents are packed as often as they occur.
    ``row_tokens`` is at most 65536.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, data in zip(*batch.columns):
                if data.is_valid:
                    ids.append(doc_id.as_py())
                    held.append(np.frombuffer(data.as_py(), "<u2"))
                    size += len(held[-1])
                if size >= TOKENS_PER_GROUP:
                    yield from packed_rows(ids, held, row_tokens, pad_id)
                    ids, held, size = [], [], 0
        yield from packed_rows(ids, held, row_tokens, pad_id)

    return tokens.select(F.col("doc_id").cast("long"), "ids").mapInArrow(run, PACKED)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document tokenised and packed into training rows."""
    return pack_documents(token_ids(read_table(spark, tables_dir, "documents")))
