"""A keyed table on plain files with upsert writes.

A write behaves like an insert into a table with a primary key: a key that is
already stored takes every written column's value (a written null replaces
the old value) and keeps the columns the write does not carry; a new key gets
null in those; keys not written stay as they were. Writing the same rows
twice leaves the same table.

Files are never rewritten in place while being read. Each write produces a
new numbered snapshot folder next to the old ones, and readers take the
highest snapshot whose commit marker (``_SUCCESS``) exists, so a failed
write leaves the previous snapshot current. The merge is a full outer join on
the key; the store holds one row per key, so both sides are as small as the
number of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickvault.session import checkpointed

_SNAPSHOT = "snapshot-"


def _fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _snapshots(spark: SparkSession, store_dir: str) -> list[int]:
    """Numbers of the committed snapshots of a store, ascending."""
    fs, root = _fs(spark, store_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_SNAPSHOT):
            committed = fs.exists(status.getPath().suffix("/_SUCCESS"))
            if committed and name[len(_SNAPSHOT):].isdigit():
                found.append(int(name[len(_SNAPSHOT):]))
    return sorted(found)


def _snapshot_path(store_dir: str, number: int) -> str:
    return f"{store_dir.rstrip('/')}/{_SNAPSHOT}{number:08d}"


def read_store(spark: SparkSession, store_dir: str, schema: T.StructType) -> DataFrame:
    """The current content of a store (empty with ``schema`` if none yet)."""
    numbers = _snapshots(spark, store_dir)
    if not numbers:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_snapshot_path(store_dir, numbers[-1]))


def write_store(spark: SparkSession, store_dir: str, rows: DataFrame) -> str:
    """Commit ``rows`` as the store's next snapshot; returns its folder."""
    numbers = _snapshots(spark, store_dir)
    target = _snapshot_path(store_dir, (numbers[-1] + 1) if numbers else 1)
    rows.write.mode("errorifexists").parquet(target)
    return target


class KeyViolation(ValueError):
    """Incoming rows with a null key part or a key given twice."""


def check_keys(rows: DataFrame, key: list[str]) -> None:
    """Raise ``KeyViolation`` if a key part is null or a key repeats.

    One grouped pass over the incoming rows; only the count of bad keys
    reaches the driver.
    """
    null_key = F.lit(False)
    for k in key:
        null_key = null_key | F.col(k).isNull()
    bad = (
        rows.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"), F.max(null_key.cast("int")).alias("_null"))
        .where((F.col("_n") > 1) | (F.col("_null") == 1))
    )
    found = bad.limit(1).count()
    if found:
        raise KeyViolation(f"incoming rows hold null or repeated keys on {key}")


def merge_upsert(stored: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """The store after upserting ``incoming``; columns in the store's order.

    A row-present flag, not ``coalesce``, chooses each value, so an incoming
    null replaces a stored value.
    """
    written = [c for c in incoming.columns if c not in key]
    new = incoming.select(*key, *[F.col(c).alias(f"_new_{c}") for c in written], F.lit(True).alias("_new"))
    merged = stored.join(new, key, "full_outer")
    columns = []
    for field in stored.schema.fields:
        c = field.name
        if c in key:
            columns.append(F.col(c))
        elif c in written:
            columns.append(
                F.when(F.col("_new").isNotNull(), F.col(f"_new_{c}").cast(field.dataType))
                .otherwise(F.col(c))
                .alias(c)
            )
        else:
            columns.append(F.col(c))
    return merged.select(*columns)


def upsert(
    spark: SparkSession,
    store_dir: str,
    incoming: DataFrame,
    key: list[str],
    schema: T.StructType,
) -> DataFrame:
    """Validate ``incoming`` keys, merge it into the store, commit a snapshot.

    The incoming rows are computed once, into the checkpoint folder, for both steps.
    Returns the committed store content.
    """
    incoming = checkpointed(incoming)
    check_keys(incoming, key)
    stored = read_store(spark, store_dir, schema)
    merged = merge_upsert(stored, incoming, key)
    target = write_store(spark, store_dir, merged)
    return spark.read.schema(schema).parquet(target)
