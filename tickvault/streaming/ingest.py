"""Ingest streams: bar messages to the archive, trade pages to the index.

Each stream reads its topic with the fixed envelope schema, decodes values
with the fixed record schema and flattens the records, with no filtering or
de-duplication: a message published twice archives its records twice.
The plan is stateless (project, generate, project) and needs no shuffle.

Every sink is its own streaming query with its own checkpoint, so sinks
fail, restart and advance independently. Queries start without blocking one
another; ``await_all`` waits for every query, then raises if any failed.
Restarting a job with the same checkpoint resumes after the last committed
offsets: nothing is lost and nothing repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickvault.operators.messages import flatten_records
from tickvault.schemas import BAR_RECORD, TRADE_RECORD
from tickvault.sinks.files import CONSOLE_ROWS, start_archive_sink, start_console_sink, start_index_append
from tickvault.sources.topics import TopicSpec, read_topic


def bar_rows(spark: SparkSession, topic: TopicSpec, checkpoint_dir: str | None = None) -> DataFrame:
    """The bar topic decoded into a stream of bar rows."""
    return flatten_records(read_topic(spark, topic, checkpoint_dir), BAR_RECORD)


def trade_rows(spark: SparkSession, topic: TopicSpec, checkpoint_dir: str | None = None) -> DataFrame:
    """The trade topic decoded into a stream of trade rows."""
    return flatten_records(read_topic(spark, topic, checkpoint_dir), TRADE_RECORD)


def start_bar_ingest(
    spark: SparkSession,
    topic: TopicSpec,
    archive_dir: str,
    checkpoint_dir: str,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start archiving decoded bar records as JSON lines."""
    return start_archive_sink(
        bar_rows(spark, topic, checkpoint_dir),
        archive_dir,
        checkpoint_dir,
        available_now=available_now,
        processing_time=processing_time,
    )


@dataclass(frozen=True)
class TickIngestTargets:
    """Where the trade ingest writes: the index, each query's checkpoint, and rows shown per batch."""

    index_dir: str
    index_checkpoint: str
    console_checkpoint: str | None = None
    console_rows: int = CONSOLE_ROWS


def start_tick_ingest(
    spark: SparkSession,
    topic: TopicSpec,
    targets: TickIngestTargets,
    available_now: bool = False,
    processing_time: str | None = None,
    index_format: str = "parquet",
    index_options: dict[str, str] | None = None,
) -> list[StreamingQuery]:
    """Start the trade ingest: a console view and an index append, as two queries.

    Each query reads the topic itself and keeps its own offsets, so a failing
    index never holds back the console view and vice versa.
    """
    queries = []
    errors = []
    if targets.console_checkpoint:
        try:
            queries.append(
                start_console_sink(
                    trade_rows(spark, topic, targets.console_checkpoint),
                    targets.console_checkpoint,
                    available_now=available_now,
                    processing_time=processing_time,
                    num_rows=targets.console_rows,
                )
            )
        except Exception as exc:
            errors.append(exc)
    try:
        queries.append(
            start_index_append(
                trade_rows(spark, topic, targets.index_checkpoint),
                targets.index_dir,
                targets.index_checkpoint,
                available_now=available_now,
                processing_time=processing_time,
                index_format=index_format,
                options=index_options,
            )
        )
    except Exception as exc:
        errors.append(exc)
    if errors:
        raise SinkFailure(errors, running=queries)
    return queries


class SinkFailure(RuntimeError):
    """One or more sinks failed after every sink was tried.

    ``running`` holds queries that did start; they keep their own offsets
    and output, and the caller decides whether to wait for or stop them.
    """

    def __init__(self, errors: list[BaseException], running: list[StreamingQuery] | None = None):
        super().__init__("; ".join(str(e) for e in errors))
        self.errors = errors
        self.running = running or []


def await_all(queries: list[StreamingQuery], raise_errors: bool = True) -> list[BaseException]:
    """Wait for every query to end, then raise if any of them failed."""
    errors = []
    for query in queries:
        try:
            query.awaitTermination()
        except Exception as exc:
            errors.append(exc)
    if errors and raise_errors:
        raise SinkFailure(errors)
    return errors


def await_any(spark: SparkSession, queries: list[StreamingQuery], timeout_seconds: int | None = None) -> bool:
    """Block until any query of the session ends (or the timeout passes).

    Returns whether one ended. A query that ended with an error raises here;
    the others keep running with their own checkpoints.
    """
    if timeout_seconds is None:
        spark.streams.awaitAnyTermination()
        return True
    ended = spark.streams.awaitAnyTermination(timeout_seconds)
    return bool(ended) or any(not q.isActive for q in queries)


def start_concurrent_ingest(
    spark: SparkSession,
    bar_topic: TopicSpec,
    archive_dir: str,
    archive_checkpoint: str,
    trade_topic: TopicSpec,
    targets: TickIngestTargets,
    available_now: bool = False,
    processing_time: str | None = None,
) -> list[StreamingQuery]:
    """Start bar and trade ingest side by side in one session, neither blocking.

    Queries run on Spark's own stream threads; the caller waits on all of
    them (``await_all``) or on the first to end (``await_any``). If one cannot start, the
    other still does, and the ``SinkFailure`` raised names every running query.
    """
    queries, errors = [], []
    try:
        queries.append(
            start_bar_ingest(
                spark, bar_topic, archive_dir, archive_checkpoint, available_now, processing_time
            )
        )
    except Exception as exc:
        errors.append(exc)
    try:
        queries += start_tick_ingest(spark, trade_topic, targets, available_now, processing_time)
    except SinkFailure as exc:
        queries += exc.running
        errors += exc.errors
    if errors:
        raise SinkFailure(errors, running=queries)
    return queries
