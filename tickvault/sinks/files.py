"""Append and overwrite sinks on files.

* The bar archive is append-only JSON lines written by a streaming file sink.
  Its checkpoint records the consumed offsets and its commit log lists every
  file it wrote, so a restart neither loses nor repeats a batch and batch
  readers never see files of an unfinished batch.
* The trade index is append-only: every delivered record is a new document,
  repeats included, because no document id is set.
* The metrics index is replaced on every run: keys absent from the run
  disappear.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickvault.session import remembered

# Formats written as files by Spark itself rather than through a connector.
FILE_FORMATS = {"parquet", "json", "orc", "csv"}
# Rows of a micro-batch that the console view prints.
CONSOLE_ROWS = 20


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def start_archive_sink(
    rows: DataFrame,
    archive_dir: str,
    checkpoint_dir: str,
    name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append a stream of bar rows to the JSON-lines archive."""
    writer = (
        rows.writeStream.format("json")
        .outputMode("append")
        .option("path", archive_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def start_index_append(
    rows: DataFrame,
    index_dir: str,
    checkpoint_dir: str,
    name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    index_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append a stream of records to a document index.

    With a file format (the default, Parquet) each micro-batch goes to its
    own ``writer=<id>/batch=<id>`` folder inside the index, replaced whole if the batch
    is replayed after a failure. The writer's id belongs to the checkpoint, so an
    ingest with a new checkpoint adds to what others wrote, so every record lands exactly once and the
    documents already in the index stay visible (read it with
    ``read_index``). Any other format names a connector (a search engine,
    say) that receives the stream directly with ``options``.
    """
    if index_format in FILE_FORMATS:
        spark = rows.sparkSession
        new_id = lambda: spark.createDataFrame([(uuid.uuid4().hex,)], "id string")
        writer_id = remembered(spark, checkpoint_dir, "writer-id", new_id).first()["id"]

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            target = f"{index_dir.rstrip('/')}/writer={writer_id}/batch={batch_id:012d}"
            batch.write.format(index_format).mode("overwrite").options(**(options or {})).save(target)

        writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    else:
        writer = (
            rows.writeStream.format(index_format)
            .outputMode("append")
            .option("checkpointLocation", checkpoint_dir)
            .options(**(options or {}))
        )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def read_index(spark, index_dir: str, schema, index_format: str = "parquet") -> DataFrame:
    """Every document of a file index, earlier content and appended batches alike."""
    return spark.read.schema(schema).format(index_format).option("recursiveFileLookup", "true").load(index_dir)


def start_console_sink(
    rows: DataFrame,
    checkpoint_dir: str,
    name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
    num_rows: int = CONSOLE_ROWS,
) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each micro-batch, and how many more it holds.

    Only the printed rows and that number reach the driver.
    """

    def show_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        total = batch.count()
        print(f"Batch {batch_id}")
        batch.show(num_rows, truncate=False)
        if total > num_rows:
            print(f"{total - num_rows} more rows of batch {batch_id} are not shown")
        batch.unpersist()

    writer = rows.writeStream.foreachBatch(show_batch).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now, processing_time).start()


def overwrite_index(
    rows: DataFrame,
    index_dir: str,
    index_format: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Replace the whole metrics index with ``rows``."""
    rows.write.format(index_format).mode("overwrite").options(**(options or {})).save(index_dir)


def append_rows(rows: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Append a batch of rows to a folder of files."""
    rows.write.format(fmt).mode("append").save(folder)
