"""Removal of byte strings that occur in an earlier document, through sorted suffixes.

Of the suffixes at every byte only those that can matter are sorted. Each string of ``length`` bytes has
an anchor: of the 24-byte strings inside it the one with the smallest hash. Equal strings have equal
anchors, and one anchor serves some thirteen neighbouring strings.

1. Anchors are dealt into buckets by their hashes, to find those that several texts hold.
2. Around each of these a passage is cut out that holds all strings with this anchor. Sampled splitters
   deal the passages into ranges by the anchor's first bytes, so equal strings meet in one range.
3. A range sorts the suffixes that start in its passages, by multikey quicksort over eight bytes at a
   time, and compares neighbours. All but those in the earliest document are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import map_texts
from tickvault.session import read_table

STRING_BYTES = 50
#: Stands for the id of documents without one.
LAST_DOC = (1 << 63) - 1
ANCHOR_BYTES = 24
FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)]

#: Bytes that are worked on at once, and the low bits that hold a place among them.
SLICE_BYTES = 1 << 20
PLACE = np.uint64((1 << 23) - 1)
#: Bytes of text whose anchors make up one bucket, and one range.
BUCKET_BYTES, RANGE_BYTES = 1 << 25, 1 << 23
#: Anchors, and passages, that a task gathers before it hands them on.
ANCHORS_HELD, PASSAGES_HELD = 1 << 20, 1 << 17
#: Suffixes that are sorted at once.
SUFFIXES_SORTED = 1 << 19
#: Texts that splitters are taken from, about.
SAMPLED_TEXTS = 2000
#: Bits of an anchor's hash that are sent; the rest is its bucket.
KEY_BITS = np.uint64(40)

#: A run of strings that are repeats, by the first and last place where one starts.
RUN = np.dtype([("text", "S16"), ("first", "<i4"), ("last", "<i4")])
#: A passage of a text: its document, its start in the text, its anchor's place in it, and its size.
PASSAGE = np.dtype([("text", "S16"), ("doc", "<i8"), ("start", "<i4"), ("anchor", "<i4"), ("size", "<i4")])


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every place on, as one number that sorts like them."""
    words, width = data.astype(np.uint64), 1
    while width < 8:
        words = words[:-width] << np.uint64(8 * width) | words[width:]
        width *= 2
    return words


def anchors_of(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors of all strings of ``length`` bytes in texts that begin at ``starts`` in ``data``.

    Yields arrays: places of anchors, their hashes, and the first and last string that each serves.
    """
    inside = np.zeros(len(data) + 1, np.int8)
    ends = np.append(starts[1:], len(data))
    long_enough = ends - starts >= length
    inside[starts[long_enough]] = 1
    inside[ends[long_enough] - length + 1] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    for base in range(0, len(data) - length + 1, SLICE_BYTES):
        words = words_at(data[base : base + SLICE_BYTES + length - 1])
        hashes = words[:-16] * FACTORS[0] + words[8:-8] * FACTORS[1] + words[16:] * FACTORS[2]
        hashes ^= hashes >> np.uint64(32)
        hashes *= FACTORS[0]
        hashes ^= hashes >> np.uint64(29)
        least, width = (hashes & ~PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        while width < length - ANCHOR_BYTES + 1:
            step = min(width, length - ANCHOR_BYTES + 1 - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        strings = np.flatnonzero(inside[base : base + len(least)])
        if len(strings):
            places = (least[strings] & PLACE).astype(np.int64)
            new = np.flatnonzero((np.diff(places) != 0) | (np.diff(strings) != 1)) + 1
            first, last = np.append(0, new), np.append(new, len(strings)) - 1
            yield places[first] + base, hashes[places[first]], strings[first] + base, strings[last] + base


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A hash's bucket, followed by its low bits."""
    return (hashes >> KEY_BITS) % np.uint64(buckets) << KEY_BITS | hashes & np.uint64((1 << int(KEY_BITS)) - 1)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one array of bytes, and where each begins."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])[:-1]


def anchor_rows(keys: np.ndarray, texts: np.ndarray, names: np.ndarray, offset: int) -> Iterator[pa.RecordBatch]:
    """Keys by bucket, each with the texts that hold them; ``offset`` is added to the bucket."""
    buckets = keys >> KEY_BITS
    order = np.lexsort((texts, buckets))
    keys, texts, buckets = keys[order], texts[order], buckets[order]
    for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(buckets)) + 1):
        if len(part):
            own = texts[part]
            runs = np.append(0, np.flatnonzero(np.diff(own)) + 1)
            sizes = np.diff(np.append(runs, len(own))).astype("<u4")
            low = np.ascontiguousarray(keys[part], "<u8").view(np.uint8).reshape(-1, 8)[:, :5]
            values = [int(buckets[part[0]]) + offset, names[own[runs]].tobytes(), sizes.tobytes(), low.tobytes()]
            yield pa.record_batch([pa.array([v]) for v in values], ["bucket", "texts", "sizes", "keys"])


def several(keys: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs of key and text, and whether a pair's key comes with several texts."""
    order = np.lexsort((texts, keys))
    keys, texts = keys[order], texts[order]
    other = np.append(True, (np.diff(keys) != 0) | (np.diff(texts) != 0))[: len(keys)]
    keys, texts = keys[other], texts[other]
    same = np.diff(keys) == 0
    return keys, texts, (np.append(same, False) | np.append(False, same))[: len(keys)]


def shared_anchors(texts: DataFrame, buckets: int, length: int) -> DataFrame:
    """For each text (text_key) the keys of its anchors that other texts hold too.

    What a task already finds in several of its own texts is settled there, so a very common
    anchor reaches its bucket once from each task.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        names: list[bytes] = []

        def hand_on() -> Iterator[pa.RecordBatch]:
            keys, texts, common = several(*map(np.concatenate, zip(*held)))
            table = np.array([*names, bytes(16)], "V16")
            once = np.unique(keys[common])
            yield from anchor_rows(
                np.append(keys[~common], once), np.append(texts[~common], np.full(len(once), len(names))), table, 0
            )
            yield from anchor_rows(keys[common], texts[common], table, buckets)

        for batch in batches:
            data, starts = joined(batch["text"].to_pylist())
            for places, hashes, *_ in anchors_of(data, starts, length):
                held.append((short_keys(hashes, buckets), np.searchsorted(starts, places, "right") - 1 + len(names)))
            names += batch["text_key"].to_pylist()
            if sum(len(keys) for keys, _ in held) >= ANCHORS_HELD:
                yield from hand_on()
                held, names = [], []
        if held:
            yield from hand_on()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for bucket, parts in groupby(rows, key=itemgetter(0)):
            names, keys, texts, known = [], [], [], 0
            for _, name, sizes, low in parts:
                sizes = np.frombuffer(sizes, "<u4")
                wide = np.zeros((len(low) // 5, 8), np.uint8)
                wide[:, :5] = np.frombuffer(low, np.uint8).reshape(-1, 5)
                keys.append(wide.view("<u8")[:, 0] | np.uint64(bucket % buckets) << KEY_BITS)
                texts.append(np.repeat(np.arange(known, known + len(sizes)), sizes))
                names.append(np.frombuffer(name, "V16"))
                known += len(sizes)
            names, numbers = np.unique(np.concatenate(names).view("S16"), return_inverse=True)
            found, texts, common = several(np.concatenate(keys), numbers[np.concatenate(texts)])
            chosen = (common if bucket < buckets else np.ones(len(found), bool)) & (names[texts] != b"")
            order = np.argsort(texts[chosen], kind="stable")
            found, texts = found[chosen][order], texts[chosen][order]
            runs = np.append(0, np.flatnonzero(np.diff(texts)) + 1) if len(texts) else np.zeros(0, int)
            offsets = (8 * np.append(runs, len(found))).astype(np.int32)
            column = pa.BinaryArray.from_buffers(pa.binary(), len(runs), [None, pa.py_buffer(offsets), pa.py_buffer(found.tobytes())])
            own = np.ascontiguousarray(names[texts[runs]]).view(np.uint8).reshape(-1, 16)
            yield pa.record_batch([pa.array([row.tobytes() for row in own], pa.binary()), column], ["text_key", "keys"])

    sent = texts.select("text_key", "text").mapInArrow(send, "bucket long, texts binary, sizes binary, keys binary")
    found = sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(find, "text_key binary, keys binary")
    return found.groupBy("text_key").agg(F.collect_list("keys").alias("keys"))


def splitters_of(texts: DataFrame, rows: int, ranges: int, length: int) -> np.ndarray:
    """First bytes of anchors that part a sample of texts into about equal ranges."""

    def first_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = joined(batch["text"].to_pylist())
            for places, *_ in anchors_of(data, starts, length):
                yield pa.record_batch([pa.array(words_at(data)[places[::16]].view(np.int64))], ["first"])

    sample = texts.select("text").sample(min(1.0, SAMPLED_TEXTS / max(1, rows)), seed=5)
    found = [row["first"] for row in sample.mapInArrow(first_bytes, "first long").toLocalIterator()]
    values = np.sort(np.array(found, np.int64).view(np.uint64))
    return np.unique(values[np.arange(1, ranges) * len(values) // ranges]) if found else values


def groups_of_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for each string of ``length`` bytes at ``starts``, equal for equal strings.

    Multikey quicksort: strings are sorted by eight bytes, then only those that still
    have an equal by the next eight. The last step takes the last eight bytes.
    """
    words, groups = words_at(data), np.zeros(len(starts), np.int64)
    active = np.arange(len(starts))
    for offset in [*range(0, length - 8, 8), length - 8]:
        keys = words[starts[active] + offset]
        order = np.lexsort((keys, groups[active]))
        active, keys = active[order], keys[order]
        new = np.append(True, (np.diff(keys) != 0) | (np.diff(groups[active]) != 0))[: len(active)]
        firsts = np.flatnonzero(new)
        # Numbers are places of first members, so that they never clash with those of settled strings.
        groups[active] = active[firsts][np.cumsum(new) - 1]
        sizes = np.diff(np.append(firsts, len(active)))
        active = active[np.repeat(sizes > 1, sizes)]
        if not len(active):
            break
    return groups


def repeats_in(passages: np.ndarray, data: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """The strings of some passages that also start in an earlier document, as runs of places."""
    begins = np.cumsum(passages["size"]) - passages["size"]
    counts = passages["size"] - length + 1
    owner = np.repeat(np.arange(len(passages)), counts)
    steps = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    groups = groups_of_strings(data, begins[owner] + steps, length)
    docs = passages["doc"][owner]
    order = np.argsort(groups, kind="stable")
    firsts = np.flatnonzero(np.append(True, np.diff(groups[order]) != 0))
    earliest = np.empty(len(owner), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(docs[order], firsts), np.diff(np.append(firsts, len(order))))
    repeated = np.flatnonzero(earliest < docs)
    if len(repeated):
        new = np.flatnonzero((np.diff(repeated) != 1) | (np.diff(owner[repeated]) != 0)) + 1
        first, last = repeated[np.append(0, new)], repeated[np.append(new, len(repeated)) - 1]
        runs, own = np.empty(len(first), RUN), passages[owner[first]]
        runs["text"], runs["first"], runs["last"] = own["text"], own["start"] + steps[first], own["start"] + steps[last]
        yield run_rows(runs)


def run_rows(runs: np.ndarray) -> pa.RecordBatch:
    names = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), len(runs), [None, pa.py_buffer(runs["text"].tobytes())])
    columns = [names.cast(pa.binary()), *(pa.array(np.ascontiguousarray(runs[c])) for c in ("first", "last"))]
    return pa.record_batch(columns, ["text_key", "first", "last"])


def unpacked(column: pa.Array) -> list[bytes]:
    """The texts of a column of compressed ones."""
    return [*map(zstandard.ZstdDecompressor().decompress, column.to_pylist())]


def repeated_runs(shared: DataFrame, splitters: np.ndarray, buckets: int, length: int) -> DataFrame:
    """For each text the runs (first, last) of places where strings start that an earlier document holds.

    ``shared`` holds texts (text_key, packed) with their document (doc) and shared anchors (keys). A string that a task finds
    in several of its own texts is settled there for all but the earliest.
    """
    cut = shared.sparkSession.sparkContext.broadcast(splitters)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        seen: dict[bytes, int] = {}
        held: list[tuple] = []
        settled: list[tuple] = []

        def hand_on() -> Iterator[pa.RecordBatch]:
            # Settled runs are no part of any range; their number only spreads them over the tasks.
            found = [(-1 - settled[0][0][0], pack(np.array(settled, RUN).tobytes()))] if settled else []
            held.sort(key=itemgetter(0))
            for number, part in groupby(held, key=itemgetter(0)):
                part = [*part]
                table = np.array([passage[1:6] for passage in part], PASSAGE)
                body = b"".join(passage[6] for passage in part)
                found.append((number, pack(len(part).to_bytes(8, "little") + table.tobytes() + body)))
            numbers, bodies = [*zip(*found)] or [[], []]
            yield pa.record_batch([pa.array(numbers, pa.int32()), pa.array(bodies, pa.binary())], ["range", "passages"])

        for batch in batches:
            data, starts = joined(unpacked(batch["packed"]))
            whole, names, docs = data.tobytes(), batch["text_key"].to_pylist(), batch["doc"].to_pylist()
            keys = [np.frombuffer(part, "<u8") for parts in batch["keys"].to_pylist() for part in parts]
            common = np.unique(np.concatenate(keys))
            for places, hashes, first, last in anchors_of(data, starts, length):
                chosen = np.isin(short_keys(hashes, buckets), common)
                places, first, last = places[chosen], first[chosen], last[chosen]
                owners = np.searchsorted(starts, places, "right") - 1
                heads = np.array([int.from_bytes(whole[at : at + 8], "big") for at in places.tolist()], np.uint64)
                ranges = np.searchsorted(cut.value, heads, "right")
                rows = zip(*(a.tolist() for a in (ranges, owners, places, first, last, starts[owners])))
                for number, owner, place, begin, end, origin in rows:
                    passage, doc = whole[begin : end + length], docs[owner]
                    if seen.get(passage, doc) < doc:
                        settled.append((names[owner], begin - origin, end - origin))
                    else:
                        seen[passage] = doc
                        held.append((number, names[owner], doc, begin - origin, place - begin, len(passage), passage))
            if len(held) + len(settled) >= PASSAGES_HELD:
                yield from hand_on()
                seen, held, settled = {}, [], []
        yield from hand_on()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for number, parts in groupby(rows, key=itemgetter(0)):
            tables, bodies = [], []
            for data in (unpack(body) for _, body in parts):
                if number < 0:
                    yield run_rows(np.frombuffer(data, RUN))
                    continue
                size = 8 + int.from_bytes(data[:8], "little") * PASSAGE.itemsize
                tables.append(np.frombuffer(data[8:size], PASSAGE))
                bodies.append(data[size:])
            if tables:
                yield from sorted_in_parts(np.concatenate(tables), np.frombuffer(b"".join(bodies), np.uint8), length)

    sent = shared.mapInArrow(send, "range int, passages binary")
    return sent.repartition("range").sortWithinPartitions("range").mapInArrow(find, "text_key binary, first int, last int")


def sorted_in_parts(passages: np.ndarray, data: np.ndarray, length: int) -> Iterator[pa.RecordBatch]:
    """``repeats_in`` for the passages of a range, those with equal anchors together."""
    begins = np.cumsum(passages["size"]) - passages["size"]
    heads = words_at(data)[begins + passages["anchor"]]
    order = np.argsort(heads, kind="stable")
    counts = np.cumsum(passages["size"][order] - length + 1)
    # A part ends where the first bytes of anchors change, once it is large enough.
    changes = np.append(np.flatnonzero(np.diff(heads[order])) + 1, len(order))
    at = 0
    while at < len(order):
        done = counts[at - 1] if at else 0
        enough = np.searchsorted(counts, done + SUFFIXES_SORTED)
        end = changes[min(np.searchsorted(changes, max(enough, at + 1)), len(changes) - 1)]
        own = order[at:end]
        sizes = passages["size"][own].astype(np.int64)
        places = np.repeat(begins[own] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        yield from repeats_in(passages[own], data[places], length)
        at = end


def remove_repeated_strings(
    docs: DataFrame, length: int = STRING_BYTES, carry: Iterable[str] = ("doc_id",)
) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which an earlier document holds too.

    Earlier means a smaller ``doc_id``. Documents without an id come after all others, and neither they nor
    different texts under one id are earlier than one another. Strings are judged on the texts as given. Returns the columns
    ``carry``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the bytes
    left. A null text counts as empty; one shorter than ``length`` is kept whole.
    """
    carry = [*carry]
    doc, text = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_DOC)), F.coalesce("text", F.lit("")).cast("binary")
    own = {c: f"own_{i}" for i, c in enumerate(carry)}
    texts = docs.select(
        *(F.col(c).alias(name) for c, name in own.items()), doc.alias("doc"), F.unhex(F.md5(text)).alias("text_key"), text.alias("text")
    )
    size = texts.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    buckets, ranges = (1 + (size["bytes"] or 0) // part for part in (BUCKET_BYTES, RANGE_BYTES))
    splitters = splitters_of(texts, size["rows"], ranges, length)

    def pack(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(map(zstandard.ZstdCompressor().compress, rows["text"].to_pylist()), pa.binary())]

    # Both joins below take the same columns, so that the texts are shuffled once for both.
    packed = map_texts(texts, pack, "packed binary", [*own.values(), "doc", "text_key"])
    earliest = texts.groupBy("text_key").agg(F.min("doc").alias("earliest"))
    shared = packed.join(shared_anchors(texts, buckets, length).join(earliest, "text_key"), "text_key")
    runs = repeated_runs(shared.where("doc = earliest"), splitters, buckets, length)
    gathered = runs.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("runs"))

    def remove(rows: pa.RecordBatch) -> list[pa.Array]:
        sizes, removed, spans, kept = [], [], [], []
        for text, doc, first, runs in zip(unpacked(rows["packed"]), *(rows[c].to_pylist() for c in ("doc", "earliest")), rows["runs"]):
            edges = np.zeros(len(text) + 1, np.int32)
            if len(text) >= length and first < doc:
                edges[0] = 1
            elif runs.is_valid:
                starts, ends = (runs.values.field(c).to_numpy() for c in ("first", "last"))
                np.add.at(edges, starts, 1)
                np.add.at(edges, ends + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            sizes.append(len(text))
            removed.append(int(gone.sum()))
            spans.append(int((np.diff(gone, prepend=False) & gone).sum()))
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
        return [*(pa.array(numbers, pa.int64()) for numbers in (sizes, removed, spans)), pa.array(kept, pa.binary())]

    judged = packed.join(earliest.join(gathered, "text_key", "left"), "text_key", "left")
    added = "n_bytes long, n_removed long, n_spans long, kept binary"
    result = map_texts(judged, remove, added, own.values(), judged.columns)
    names = [c for c in carry if c.lower() not in ("n_bytes", "n_removed", "n_spans", "kept")]
    return result.select(*(F.col(own[c]).alias(c) for c in names), "n_bytes", "n_removed", "n_spans", "kept")


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document as repeats of earlier ones, and a digest of what stays."""
    return remove_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
