"""A changelog sink for streaming aggregates in update mode.

Each micro-batch's updated rows are appended, stamped with the batch id. The
current value of a key is its row from the highest batch. A stream with a new
checkpoint numbers its batches on from those already in the log. Writes stay
append-only, so the cost of a batch follows the keys it changed, not the size
of the table. A batch that is replayed after a failure appends the same rows
under the same id, which leaves the current view unchanged.

Every batch has a folder of its own, ``_batch=<id>``. ``fold_changelog`` puts the
current rows of all finished batches into one snapshot, beside which readers
then open only the folders of later batches. Folders that a snapshot covers may be deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickvault.session import path_exists, remembered
from tickvault.sinks.keyed_store import read_store, write_store

BATCH_COLUMN = "_batch"
#: Folder of the snapshots inside a changelog; its name hides it from those who read the log.
FOLDED = "_folded"


def start_changelog(
    updates: DataFrame,
    folder: str,
    checkpoint_dir: str,
    name: str | None = None,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append each batch's updated rows, with its batch id, to ``folder``."""

    spark = updates.sparkSession

    def earlier_batches() -> DataFrame:
        log = spark.read.schema(f"{BATCH_COLUMN} long").parquet(folder) if path_exists(spark, folder) else None
        return log.agg(F.coalesce(F.max(BATCH_COLUMN) + 1, F.lit(0)).alias("n")) if log else spark.range(1).select(F.lit(0).alias("n"))

    before = remembered(spark, checkpoint_dir, "earlier-batches", earlier_batches).first()["n"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={before + batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """The row of every key from its highest batch."""
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*rows.columns), BATCH_COLUMN).alias("_row"))
    return latest.select("_row.*")


def known_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the last snapshot and of all batches after it, with their batch ids."""
    log = spark.read.parquet(folder)
    batch = F.col(BATCH_COLUMN).cast("long").alias(BATCH_COLUMN)
    typed = log.select(*[c for c in log.columns if c != BATCH_COLUMN], batch)
    folded = read_store(spark, f"{folder.rstrip('/')}/{FOLDED}", typed.schema)
    # The last batch that a snapshot took in is the latest of every key it changed, so it always shows.
    last = folded.agg(F.max(BATCH_COLUMN)).first()[0]
    return typed if last is None else folded.unionByName(typed.where(F.col(BATCH_COLUMN) > last))


def current_view(spark: SparkSession, folder: str, key: list[str]) -> DataFrame:
    """The latest row of every key in a changelog folder."""
    return latest_rows(known_rows(spark, folder), key).drop(BATCH_COLUMN)


def fold_changelog(spark: SparkSession, folder: str, key: list[str]) -> None:
    """Write the latest row of every key into a new snapshot; the current view stays the same.

    It may run beside the stream: the newest batch, which may still be being written or be written again,
    is left for the next time.
    """
    rows = known_rows(spark, folder)
    newest = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    finished = rows.where(F.col(BATCH_COLUMN) < newest) if newest is not None else rows.limit(0)
    if not finished.isEmpty():
        write_store(spark, f"{folder.rstrip('/')}/{FOLDED}", latest_rows(finished, key))
