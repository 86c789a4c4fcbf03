"""Byte-pair encoding of whole documents, and decoding back to vocabulary strings.

The merges of one word run over a doubly linked list of symbols. A priority queue holds
the rank of every mergeable neighbouring pair; an entry whose pair has changed since it
was queued is skipped when it comes up. The cost of a word of n bytes is O(n log n), so
a text without any white space is no special case.
"""

from __future__ import annotations

import gc
import json
import os
import unicodedata
from array import array
from collections.abc import Iterable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import map_texts
from tickvault.session import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
#: Pieces, and words in them, whose encoding a Python worker remembers; a full store is emptied.
REMEMBERED_WORDS = 250_000
#: Longer pieces (characters) are rarely seen twice.
LONGEST_REMEMBERED = 64

#: Separators that str.split() takes for white space and Unicode doesn't.
CONTROL_SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")
#: The vocabulary's own word pattern: English endings, letter runs, single digits, other runs.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"
)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in a byte-level vocabulary."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder(dict):
    """Maps a piece of text without white space to its ids, as little-endian uint32 bytes.

    It is a dictionary that works out missing entries, so a repeated word costs one look-up.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.remembered = remembered
        self.words: dict[str, bytes] = {}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.strings = {i: s for s, i in (vocabulary | self.special).items()}
        self.inner = [vocabulary[c] for c in byte_symbols()]
        self.final = [vocabulary[c + WORD_END] for c in byte_symbols()]
        self.rank = {
            vocabulary[a] << 20 | vocabulary[b]: r for r, (a, b) in enumerate(merges)
        }
        self.merged = [vocabulary[a + b] for a, b in merges]

    def merge(self, ids: list[int]) -> list[int]:
        """Join neighbouring symbols, lowest rank first and leftmost among equals."""
        size, rank_of, merged = len(ids), self.rank.get, self.merged
        ids.append(-1)
        after, before = [*range(1, size + 2)], [*range(-1, size)]
        queue = [
            r * size + i
            for i in range(size - 1)
            if (r := rank_of(ids[i] << 20 | ids[i + 1])) is not None
        ]
        heapify(queue)
        while queue:
            r, i = divmod(heappop(queue), size)
            j = after[i]
            if rank_of(ids[i] << 20 | ids[j]) != r:
                continue
            ids[i], ids[j] = merged[r], -1
            after[i] = right = after[j]
            before[right] = i
            if (r := rank_of(ids[i] << 20 | ids[right])) is not None:
                heappush(queue, r * size + i)
            left = before[i]
            if left >= 0 and (r := rank_of(ids[left] << 20 | ids[i])) is not None:
                heappush(queue, r * size + left)
        return [i for i in ids if i >= 0]

    def word_ids(self, word: str) -> bytes:
        """Ids of one word in normal form, which must not be normalised again."""
        entry = self.words.get(word)
        if entry is None:
            data = word.encode("utf-8", "replace")
            ids = self.merge([self.inner[b] for b in data[:-1]] + [self.final[data[-1]]])
            entry = array("I", ids).tobytes()
            if len(word) <= LONGEST_REMEMBERED:
                if len(self.words) >= self.remembered:
                    self.words.clear()
                self.words[word] = entry
        return entry

    def __missing__(self, piece: str) -> bytes:
        if "<|" in piece and len(parts := self.split_special.split(piece)) > 1:
            return b"".join(
                self.special[p].to_bytes(4, "little") if p in self.special else self[p]
                for p in parts
                if p
            )
        # Character by character: lower() would treat a final sigma differently.
        lower = piece.lower() if piece.isascii() else "".join(
            map(str.lower, unicodedata.normalize("NFC", piece))
        )
        entry = b"".join(map(self.word_ids, WORDS.findall(lower)))
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= self.remembered:
                self.clear()
            self[piece] = entry
        return entry

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text as little-endian uint32."""
        text = text or ""
        pieces = text.split()
        if CONTROL_SEPARATORS.search(text):
            pieces = [p for p in WHITE_SPACE.split(text) if p]
        return b"".join([self[p] for p in pieces])

    def decode(self, ids: bytes) -> str:
        """The tokens' vocabulary strings, joined by one space: the vocabulary has no decoder."""
        return " ".join(map(self.strings.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    """One encoder per Python worker and vocabulary file."""
    encoder = Encoder(path)
    gc.freeze()  # keeps the collector from walking the vocabulary again and again
    return encoder


def encode_documents(
    docs: DataFrame, vocabulary_path: str | None = None, carry: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Encode each row's whole ``text`` and decode the ids again.

    Returns the columns ``carry``, ``token_ids`` (binary: the ids as little-endian uint32),
    ``decoded`` (the tokens' vocabulary strings) and ``n_tokens``. A null text counts as
    empty and gives no ids; repeated rows stay. The vocabulary file defaults to the one in
    the folder that TOKENIZER_DIR names, and must be readable where tasks run.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)

    def encode(rows: pa.RecordBatch) -> list[pa.Array]:
        encoder = load_encoder(path)
        ids = [encoder.encode(text) for text in rows["text"].to_pylist()]
        return [pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())]

    encoded = map_texts(docs, encode, "token_ids binary, decoded string", carry)
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return encode_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
