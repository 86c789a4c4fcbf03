"""Archive maintenance: compaction, bar validation and payload validation.

Compaction turns the JSON-lines archive into a typed Parquet table
partitioned by trading date, so date-bounded jobs (a weekly report, a
backfill check) read only their days' folders, column by column. Validation
jobs route failing rows to a quarantine folder, unchanged, and pass the rest
on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.functions.timefmt import parse_wire_time
from tickvault.operators import profiles
from tickvault.operators.messages import flatten_records
from tickvault.operators.profiles import company_type_periods, restamp_company_type
from tickvault.operators.quality import label_bars, payload_validation
from tickvault.schemas import BAR_FIELDS, BAR_RECORD, KEY, TRADE_RECORD
from tickvault.session import checkpointed, fresh_dir, read_table
from tickvault.sinks.files import append_rows
from tickvault.sinks.keyed_store import check_keys, merge_upsert
from tickvault.sinks.messages import publish
from tickvault.sources.archive import read_archive, recovered_dir
from tickvault.sources.topics import TopicSpec

COMPACTED_COLUMNS = [
    "ts",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "ticker",
    "company_type",
]


def typed_archive(bars: DataFrame) -> DataFrame:
    """Bars with parsed time and trading date, every row kept."""
    ts = parse_wire_time("time")
    return bars.select(
        ts.alias("ts"),
        F.to_date(ts).alias("trade_date"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "ticker",
        F.col("companyType").alias("company_type"),
    )


def compact_archive(bars: DataFrame, out_dir: str, max_records_per_file: int = 5_000_000) -> None:
    """Write the archive as Parquet partitioned by ``trade_date``.

    Rows are rebalanced by date first: quiet days share a task and get one file
    each, and a busy day is split over several tasks and files. Rows without
    a valid time go to the null-date partition.
    """
    (
        typed_archive(bars)
        .hint("rebalance", "trade_date")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("trade_date")
        .parquet(out_dir)
    )


def archive_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the bar archive into a fresh folder and read the table back."""
    out_dir = fresh_dir(spark, "compacted-archive")
    compact_archive(read_table(spark, tables_dir, "bar_archive"), out_dir)
    return spark.read.parquet(out_dir).select(*COMPACTED_COLUMNS)


def company_type_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the archive with the company types valid at each bar's time to a fresh folder.

    Returns each ticker's company types by period, with the number of bars that changed theirs.
    """
    bars = read_table(spark, tables_dir, "bar_archive")
    periods = checkpointed(company_type_periods(read_table(spark, tables_dir, "listings")))
    append_rows(restamp_company_type(bars, periods), fresh_dir(spark, "restamped-archive"), "json")
    return profiles.company_type_history(bars, periods)


def backfill_archive(spark: SparkSession, messages: DataFrame, archive_dir: str) -> DataFrame:
    """Append every bar record of ``messages`` that the archive lacks; return the rows appended.

    Records are compared in all fields, nulls equal to nulls, and each missing one is added once, so
    a second run adds nothing. They are worked out in full before the archive changes.
    """
    missing = checkpointed(flatten_records(messages, BAR_RECORD).subtract(read_archive(spark, archive_dir)))
    append_rows(missing, recovered_dir(archive_dir), "json")
    return missing


def quarantine_bars(bars: DataFrame, quarantine_dir: str) -> DataFrame:
    """Write failing bars with their reason to ``quarantine_dir``; return valid bars."""
    labelled = label_bars(bars)
    labelled.where(F.col("reason").isNotNull()).write.mode("append").parquet(quarantine_dir)
    return labelled.where(F.col("reason").isNull()).select(*BAR_FIELDS)


def bar_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine the archive's failing bars; return the quarantined rows."""
    quarantine_dir = fresh_dir(spark, "bar-quarantine")
    quarantine_bars(read_table(spark, tables_dir, "bar_archive"), quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def quarantine_messages(messages: DataFrame, record, quarantine_dir: str) -> DataFrame:
    """Write messages whose payload is not ``ok`` to ``quarantine_dir``, bytes unchanged.

    Returns the status of every message. Each message is decoded once: the statuses are
    checkpointed, with the bytes of the bad messages only.
    """
    is_bad = F.col("status") != "ok"
    bytes_of_bad = {name: F.when(is_bad, F.col(name)) for name in ("key", "value")}
    checked = checkpointed(payload_validation(messages, record).withColumns(bytes_of_bad))
    bad = checked.where(is_bad).select("key", "value", "topic", "partition", "offset", "status")
    bad.write.mode("append").parquet(quarantine_dir)
    return checked.select("topic", "partition", "offset", "status", "records")


def payload_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every bar and trade message and quarantine the bad ones."""
    quarantine_dir = fresh_dir(spark, "message-quarantine")
    bars = quarantine_messages(read_table(spark, tables_dir, "bar_messages"), BAR_RECORD, quarantine_dir)
    ticks = quarantine_messages(
        read_table(spark, tables_dir, "tick_messages"), TRADE_RECORD, quarantine_dir
    )
    return bars.unionByName(ticks)


def republish_messages(spark: SparkSession, tables_dir: str, topic: str = "bars_republished") -> DataFrame:
    """Republish every bar message with a value to a new topic folder; read it back."""
    folder = fresh_dir(spark, "topic")
    messages = read_table(spark, tables_dir, "bar_messages").where(F.col("value").isNotNull())
    publish(messages, TopicSpec("folder", folder, topic))
    return spark.read.parquet(folder).select("key", "value")


def ensure_serving_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the metrics serving table if absent, keyed by (ticker, company_type).

    Spark tables have no primary key; the key is recorded as a table property
    and enforced by ``load_serving_table``.
    """
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {name} (
          ticker STRING, company_type STRING, total_volume BIGINT,
          max_high DOUBLE, min_low DOUBLE,
          first_time TIMESTAMP_NTZ, first_open_value DOUBLE,
          end_time TIMESTAMP_NTZ, end_open_value DOUBLE,
          price_range_percent DOUBLE, growth DOUBLE)
        USING parquet LOCATION '{location}'
        TBLPROPERTIES ('primary_key' = 'ticker,company_type')
        """
    )


def coerce_to_serving(rows: DataFrame) -> DataFrame:
    """Cast untyped metrics rows to the serving table's order and types.

    Time text becomes a zone-less timestamp (unparseable text null), integer
    prices become doubles and volumes 64-bit integers.
    """
    return rows.select(
        F.col("ticker").cast("string").alias("ticker"),
        F.col("company_type").cast("string").alias("company_type"),
        F.col("total_volume").cast("bigint").alias("total_volume"),
        F.col("max_high").cast("double").alias("max_high"),
        F.col("min_low").cast("double").alias("min_low"),
        parse_wire_time(F.col("first_time").cast("string")).alias("first_time"),
        F.col("first_open_value").cast("double").alias("first_open_value"),
        parse_wire_time(F.col("end_time").cast("string")).alias("end_time"),
        F.col("end_open_value").cast("double").alias("end_open_value"),
        F.col("price_range_percent").cast("double").alias("price_range_percent"),
        F.col("growth").cast("double").alias("growth"),
    )


def load_serving_table(spark: SparkSession, rows: DataFrame, name: str, location: str) -> DataFrame:
    """Coerce ``rows``, create the serving table if absent and merge them by key.

    Stored rows with an incoming key are replaced. Incoming rows with a null key part or
    a repeated key raise ``KeyViolation`` and leave the table as it was. The merged
    rows are checkpointed before the table they come from is overwritten.
    """
    ensure_serving_table(spark, name, location)
    incoming = checkpointed(coerce_to_serving(rows))
    check_keys(incoming, KEY)
    merged = checkpointed(merge_upsert(spark.table(name), incoming, KEY))
    merged.write.insertInto(name, overwrite=True)
    return spark.table(name)
