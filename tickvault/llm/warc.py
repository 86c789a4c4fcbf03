"""Web archives as seekable Zstandard bundles.

Records are grouped into frames that are compressed independently, and many frames make one
bundle file. A seek table at its end, in a frame that decompressors skip, gives every
frame's size. An index maps each record to its bundle, its frame and its place inside the
frame, so one record costs one short read. A bundle remains an ordinary ``.warc.zst`` file.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.tables import keep
from tickvault.session import fresh_dir, read_table

FRAME_BYTES = 1 << 18
BUNDLE_BYTES = 1 << 27
#: Equal payloads of at least this many bytes are stored once.
SMALLEST_SHARED_PAYLOAD = 0

#: Zstandard's seekable format: a skippable frame of entries, then a footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")

CAPTURE_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, bundle string, frame int, start int, length int"
RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in base 32."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, first_id: int | None) -> bytes:
    """One archive record; with ``first_id`` it only points to the record that holds the payload."""
    fields = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": CAPTURE_DATE,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if url:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if first_id is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{first_id}>", "WARC-Profile": REVISIT_PROFILE}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += payload if first_id is None else b""
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of a record that ``record_bytes`` made; a response's digest is worked out anew."""
    head, http, payload = record[:-4].split(b"\r\n\r\n", 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(found[1]) if (found := re.search(r"page:(-?\d+)", fields.get(name, ""))) else None
    response = fields["WARC-Type"] == "response"
    size = int(http.rpartition(b": ")[2])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if response and (len(payload) != size or payload_digest(payload) != digest):
        raise ValueError(f"damaged archive record {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload if response else None,
    }


class BundleWriter:
    """Writes records into one bundle after another in a shared folder."""

    def __init__(self, folder: str):
        self.files, self.folder = FileSystem.from_uri(folder)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.file = None
        self.frame, self.size, self.records = [], 0, []

    def add(self, page_id: int | None, record: bytes) -> Iterator[pa.RecordBatch]:
        """Take a record; gives index rows whenever a frame is full."""
        self.records.append((page_id, self.size, len(record)))
        self.frame.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            yield self.end_frame()

    def end_frame(self) -> pa.RecordBatch:
        if not self.file:
            self.name, self.entries = f"{uuid.uuid4().hex}.warc.zst", []
            self.file = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        data = self.compressor.compress(b"".join(self.frame))
        self.file.write(data)
        rows = [(page_id, self.name, len(self.entries), at, size) for page_id, at, size in self.records]
        self.entries.append((len(data), self.size))
        self.frame, self.size, self.records = [], 0, []
        if sum(size for size, _ in self.entries) >= BUNDLE_BYTES:
            self.close()
        types = pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32()
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["page_id", "bundle", "frame", "start", "length"])

    def close(self) -> None:
        """Append the seek table and end the file."""
        if self.file:
            table = b"".join(ENTRY.pack(*entry) for entry in self.entries)
            table += FOOTER.pack(len(self.entries), 0, SEEKABLE_MAGIC)
            self.file.write(ENTRY.pack(SKIPPABLE_MAGIC, len(table)) + table)
            self.file.close()
            self.file = None


class BundleReader:
    """Reads single frames of one bundle by its seek table."""

    def __init__(self, folder: str, name: str):
        files, path = FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        end = self.file.size()
        count, _, magic = FOOTER.unpack(self.file.read_at(FOOTER.size, end - FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{name} has no seek table")
        table = self.file.read_at(count * ENTRY.size, end - FOOTER.size - count * ENTRY.size)
        self.frames, at = [], 0
        for packed, size in ENTRY.iter_unpack(table):
            self.frames.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        """The decompressed records of one frame."""
        at, packed, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=size)


def write_archives(pages: DataFrame, folder: str, smallest: int = SMALLEST_SHARED_PAYLOAD) -> DataFrame:
    """Write a record for each page into bundles under ``folder`` and return their index.

    ``folder`` is a path or address that every executor can write to. The payload is the whole
    ``html`` in UTF-8, empty for null. Of equal payloads of at least ``smallest`` bytes, the
    page with the smallest id holds it and the others refer to that page. Repeated rows each
    get a record. A task that runs again writes new bundles; the index names only those of the run that counted.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    source = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload")).withColumn(
        "digest", F.unhex(F.sha1("payload"))
    )
    firsts = (
        source.where(F.octet_length("payload") >= smallest)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    first_id = F.when(F.col("first_id") != F.coalesce("page_id", F.lit(-1)), F.col("first_id"))
    records = source.join(firsts, "digest", "left").select("page_id", "url", "payload", first_id.alias("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(folder)
        for batch in batches:
            for page_id, url, payload, first in zip(*batch.columns):
                page_id = page_id.as_py()
                record = record_bytes(page_id, url.as_py(), payload.as_py(), first.as_py())
                yield from writer.add(page_id, record)
        if writer.records:
            yield writer.end_frame()
        writer.close()

    return keep(records.mapInArrow(write, INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The archived records that rows of an index name, with payloads.

    Rows of one frame that follow each other, as in a whole index, share one read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, number, bundle, frame = None, None, None, b""
        for batch in batches:
            found, size = [], 0
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, number, bundle = row["bundle"], None, BundleReader(folder, row["bundle"])
                if row["frame"] != number:
                    number, frame = row["frame"], bundle.frame(row["frame"])
                found.append(parse_record(frame[row["start"] : row["start"] + row["length"]]))
                size += row["length"]
                if size >= FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
            if found:
                yield pa.RecordBatch.from_pylist(found, schema)

    types = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()
    schema = pa.schema([*zip((field.split()[0] for field in RECORDS.split(", ")), types)])
    return index.mapInArrow(read, RECORDS)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the cluster's shared one, by an address that Spark and pyarrow both take."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(fresh_dir(spark, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    return re.sub("^file:/+", "/", files.makeQualified(path).toString())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page under the shared folder, then read all records back."""
    folder = new_folder(spark, "archives")
    index = write_archives(read_table(spark, tables_dir, "pages"), folder)
    records = read_records(index, folder).drop("payload")
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return records.select(*first, *[c for c in records.columns if c not in first])
