"""Topic readers: a Kafka subscription, or a folder of message files.

Both deliver the same envelope columns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``, ``timestampType``) as a streaming
DataFrame, so ingest jobs do not care which one feeds them. The folder form
serves replays, backfills and environments without a broker: each file holds
message rows, and files appear in the folder as messages arrive.

``starting_offsets`` is ``"latest"`` by default: a first start skips what is
already in the topic and reads only what arrives afterwards. A restarted
query resumes from its checkpoint; a topic folder's starting offsets are kept there
too, so messages that arrived while the query was down are read.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.schemas import MESSAGE
from tickvault.session import path_exists, remembered


@dataclass(frozen=True)
class TopicSpec:
    """Where a topic lives and how a new subscription starts.

    ``kind`` is ``"kafka"`` (``location`` holds the bootstrap servers) or
    ``"folder"`` (``location`` is the folder of message files).
    ``fail_on_data_loss`` makes a query stop when messages it counted on are
    gone. Kafka checks this itself; a folder is checked whenever the query
    starts again (see ``check_offsets``). Offsets that a topic never held, as
    compaction and transactions leave them out, are no loss.
    ``options`` go to the Kafka reader as they are: security settings, or
    ``maxOffsetsPerTrigger`` to bound a batch.
    """

    kind: str
    location: str
    topic: str
    starting_offsets: str = "latest"
    fail_on_data_loss: bool = True
    max_files_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def bar_topic(kind: str, location: str, topic: str = "bars", starting_offsets: str = "latest") -> TopicSpec:
    """The bar topic: a new subscription starts at the latest offsets and
    carries on past lost offsets (bars missed can be re-crawled)."""
    return TopicSpec(kind, location, topic, starting_offsets, fail_on_data_loss=False)


def trade_topic(kind: str, location: str, topic: str = "trades", starting_offsets: str = "latest") -> TopicSpec:
    """The trade topic: a new subscription starts at the latest offsets and
    stops when offsets were lost."""
    return TopicSpec(kind, location, topic, starting_offsets, fail_on_data_loss=True)


def subscribe(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """A Kafka topic as a stream of envelope rows (needs the Kafka connector)."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
        .options(**(options or {}))
        .load()
    )


class TopicDataLoss(RuntimeError):
    """Messages that a query counted on are gone from a topic."""


def check_offsets(spark: SparkSession, folder: str, checkpoint_dir: str) -> None:
    """Raise ``TopicDataLoss`` if a topic folder lost messages since a query last started.

    Every start notes in the query's checkpoint folder, per topic partition, the last offset and how many are
    missing before it. If more are missing there at the next start, messages are gone. Those removed from
    the front, as retention does, leave no such gap.
    """
    noted = f"{checkpoint_dir.rstrip('/')}/known-offsets"
    messages = spark.read.schema(MESSAGE).parquet(folder)
    missing = lambda last: last - F.min("offset") + 1 - F.count_distinct("offset")
    if path_exists(spark, f"{noted}/*.parquet"):
        known = spark.read.parquet(noted).groupBy("partition").agg(F.max_by(F.struct("last", "missing"), "at").alias("known"))
        earlier = messages.join(F.broadcast(known.select("partition", "known.*")), "partition").where("offset <= last")
        if not earlier.groupBy("partition", "last", "missing").agg(missing(F.col("last")).alias("now")).where("now > missing").isEmpty():
            raise TopicDataLoss(f"messages are gone from topic folder {folder}")
    last = F.max("offset")
    present = messages.groupBy("partition").agg(last.alias("last"), missing(last).alias("missing"))
    present.withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(noted)


def read_topic_folder(
    spark: SparkSession,
    folder: str,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
    fail_on_data_loss: bool = False,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """A folder of message Parquet files as a stream of envelope rows.

    With ``"latest"``, rows at or below each partition's highest offset at
    the first start are skipped. ``checkpoint_dir`` keeps these offsets for later
    starts; without it, every call is a first start. That per-partition table has one row
    per topic partition, a number fixed by the topic's layout, so it is
    broadcast into the stream-static join. With ``fail_on_data_loss``,
    messages gone since an earlier start raise ``TopicDataLoss`` before the
    stream starts.
    """
    if fail_on_data_loss and checkpoint_dir:
        check_offsets(spark, folder, checkpoint_dir)
    reader = spark.readStream.schema(MESSAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)
    if starting_offsets == "earliest":
        return stream
    if starting_offsets != "latest":
        raise ValueError("a topic folder starts at 'earliest' or 'latest'")

    def present() -> DataFrame:
        existing = spark.read.schema(MESSAGE).parquet(folder)
        return existing.groupBy("partition").agg(F.max("offset").alias("_start"))

    start = remembered(spark, checkpoint_dir, "starting-offsets", present) if checkpoint_dir else present()
    joined = stream.join(F.broadcast(start), "partition", "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") > F.col("_start"))).select(
        *MESSAGE.fieldNames()
    )


def read_topic(spark: SparkSession, spec: TopicSpec, checkpoint_dir: str | None = None) -> DataFrame:
    """The topic described by ``spec`` as a stream of envelope rows.

    ``checkpoint_dir`` is that of the query that will consume it.
    """
    if spec.kind == "kafka":
        return subscribe(
            spark, spec.location, spec.topic, spec.starting_offsets, spec.fail_on_data_loss, spec.options
        )
    if spec.kind == "folder":
        return read_topic_folder(
            spark,
            spec.location,
            spec.starting_offsets,
            spec.max_files_per_trigger,
            spec.fail_on_data_loss,
            checkpoint_dir,
        )
    raise ValueError(f"unknown topic kind {spec.kind!r}")
