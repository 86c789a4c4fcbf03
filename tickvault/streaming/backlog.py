"""Working off a topic's backlog in batches of limited size.

A topic that has gathered messages for weeks is read from its earliest offset to its last one, so many
messages at a time, so that no batch outgrows the cluster. Each batch writes its records and one row
per message, both into folders named after the batch. A batch that is repeated after a failure
replaces them, and a restart goes on after the last finished batch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickvault.functions.codec import decode_records
from tickvault.schemas import BAR_RECORD, TRADE_RECORD
from tickvault.session import remembered
from tickvault.sources.archive import recovered_dir
from tickvault.sources.topics import TopicSpec, read_topic
from tickvault.streaming.ingest import await_all

MESSAGE_LOG = "topic string, partition int, offset long, batch long, records int"


@dataclass(frozen=True)
class BacklogTargets:
    """Where a backlog goes: the bar archive, the trade index, and the checkpoints of both topics."""

    archive_dir: str
    index_dir: str
    checkpoint_dir: str

    def log_dir(self, topic: str) -> str:
        """The folder that tells which batch took each message of a topic."""
        return f"{self.checkpoint_dir.rstrip('/')}/{topic}-messages"


def in_batches(topic: TopicSpec, messages: int) -> TopicSpec:
    """The topic from its earliest offset, at most ``messages`` at a time.

    A topic folder is read file by file, so its files bound its batches.
    """
    if topic.kind == "folder":
        return replace(topic, starting_offsets="earliest", max_files_per_trigger=1)
    return replace(topic, starting_offsets="earliest", options={**topic.options, "maxOffsetsPerTrigger": str(messages)})


def start_backlog(
    spark: SparkSession, topic: TopicSpec, record: T.StructType, out_dir: str, out_format: str, log_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Start writing the records of all messages that a topic holds now."""
    new_id = lambda: spark.createDataFrame([(uuid.uuid4().hex,)], "id string")
    writer_id = remembered(spark, checkpoint_dir, "writer-id", new_id).first()["id"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        place = f"{writer_id}-{batch_id:012d}"  # no name=value, which would be read as a column
        decoded = batch.select("topic", "partition", "offset", decode_records("value", record).alias("records")).persist()
        decoded.select(F.inline("records")).write.format(out_format).mode("overwrite").save(f"{out_dir}/{place}")
        decoded.select(
            "topic",
            "partition",
            "offset",
            F.lit(batch_id).cast("long").alias("batch"),
            F.when(F.col("records").isNull(), 0).otherwise(F.size("records")).alias("records"),
        ).write.mode("overwrite").parquet(f"{log_dir}/{place}")
        decoded.unpersist()

    stream = read_topic(spark, topic, checkpoint_dir)
    return stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def ingest_backlog(
    spark: SparkSession, bars: TopicSpec, trades: TopicSpec, targets: BacklogTargets, batch_messages: int | dict[str, int]
) -> DataFrame:
    """Work off both topics side by side, into the bar archive and the trade index.

    ``batch_messages`` bounds the messages of a batch, for both topics or by topic name. Returns one row per
    message taken so far: topic, partition, offset, batch and its number of records.
    """
    jobs = [
        (bars, BAR_RECORD, recovered_dir(targets.archive_dir), "json"),
        (trades, TRADE_RECORD, targets.index_dir.rstrip("/"), "parquet"),
    ]
    queries = []
    for topic, record, out_dir, out_format in jobs:
        size = batch_messages if isinstance(batch_messages, int) else batch_messages[topic.topic]
        checkpoint = f"{targets.checkpoint_dir.rstrip('/')}/{topic.topic}"
        queries.append(
            start_backlog(spark, in_batches(topic, size), record, out_dir, out_format, targets.log_dir(topic.topic), checkpoint)
        )
    await_all(queries)
    logs = spark.read.schema(MESSAGE_LOG).option("recursiveFileLookup", "true")
    return logs.parquet(*(targets.log_dir(topic.topic) for topic in (bars, trades)))
