"""Publishing jobs: metrics to the search index and the keyed store.

The weekly job computes the metrics once, then previews them, replaces the
metrics index and upserts the keyed store. The metrics are checkpointed to
the cluster's shared folder first: every sink reads the same rows, the bar
archive is scanned once, and a lost executor does not send the job back to
the archive. Every sink is tried even if an earlier one fails; the job then
raises with all failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickvault.operators.indicators import extended_metrics
from tickvault.operators.metrics import index_view, show_metrics_preview, ticker_metrics
from tickvault.schemas import EXTENDED_METRICS, KEY
from tickvault.session import checkpointed
from tickvault.sinks.files import overwrite_index
from tickvault.sinks.keyed_store import read_store, upsert
from tickvault.streaming.ingest import SinkFailure


def publish_metrics(
    spark: SparkSession,
    bars: DataFrame,
    store_dir: str,
    index_dir: str,
    preview_rows: int = 35,
    index_format: str = "parquet",
    index_options: dict[str, str] | None = None,
    table_format: str | None = None,
    table_options: dict[str, str] | None = None,
) -> DataFrame:
    """Compute ticker metrics over ``bars`` and publish them to every sink.

    ``table_format`` names the connector of a keyed database table, which gets the
    metrics as well; such a table replaces rows with equal keys by itself. Returns the
    keyed store after the run.
    """
    metrics = checkpointed(ticker_metrics(bars))
    errors: list[BaseException] = []
    try:
        show_metrics_preview(metrics, preview_rows)
    except Exception as exc:
        errors.append(exc)
    try:
        overwrite_index(index_view(metrics), index_dir, index_format, index_options)
    except Exception as exc:
        errors.append(exc)
    try:
        upsert(spark, store_dir, metrics, KEY, EXTENDED_METRICS)
    except Exception as exc:
        errors.append(exc)
    if table_format:
        try:
            metrics.write.format(table_format).mode("append").options(**(table_options or {})).save()
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise SinkFailure(errors)
    return read_store(spark, store_dir, EXTENDED_METRICS)


def publish_extended_metrics(spark: SparkSession, bars: DataFrame, store_dir: str) -> DataFrame:
    """Compute the sixteen-column metrics and upsert them into the keyed store."""
    return upsert(spark, store_dir, extended_metrics(bars), KEY, EXTENDED_METRICS)
