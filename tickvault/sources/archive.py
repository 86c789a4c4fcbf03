"""Readers of the bar archive.

The archive stream writes JSON lines. Reading it with the fixed bar schema
avoids the extra pass of schema inference and keeps columns that happen to
be null in every row; integers come back as 64-bit. When the folder was
written by a streaming file sink, Spark reads only the files listed in the
sink's commit log, so half-written files of a failed batch never show up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickvault.schemas import BAR_RECORD
from tickvault.session import path_exists


def recovered_dir(path: str) -> str:
    """Where an archive keeps bars that a batch job added.

    The sink's commit log hides such files in the folder that the stream itself writes to.
    """
    return f"{path.rstrip('/')}/recovered"


def read_archive(spark: SparkSession, path: str, schema: T.StructType = BAR_RECORD) -> DataFrame:
    """The JSON-lines bar archive as a batch table with the fixed bar schema, recovered bars included."""
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    bars, recovered = reader.json(path), recovered_dir(path)
    if not path_exists(spark, recovered):
        return bars
    return bars.unionByName(reader.option("recursiveFileLookup", "true").json(recovered))


def read_bar_csv(spark: SparkSession, path: str, schema: T.StructType = BAR_RECORD) -> DataFrame:
    """Headed bar CSV files read with a given schema; empty fields read as null."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_compacted_archive(spark: SparkSession, path: str) -> DataFrame:
    """The typed archive written by compaction, partitioned by ``trade_date``.

    Filters on ``trade_date`` prune whole partition folders.
    """
    return spark.read.parquet(path)


def stream_bar_rows(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """A folder of bar-row files as a stream (new files become new batches)."""
    return spark.readStream.schema(BAR_RECORD).format(fmt).load(folder)
