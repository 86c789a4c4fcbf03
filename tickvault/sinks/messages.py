"""Publishing messages keyed by ticker.

Rows with ``key`` and ``value`` columns are written by Spark's Kafka sink,
which keeps one pooled producer per executor and batches every row of a
task through it, or, for a topic folder, as one file of message rows per
task. Either way no producer is created per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickvault.sources.topics import TopicSpec


def publish(messages: DataFrame, spec: TopicSpec) -> None:
    """Publish ``key``/``value`` rows to the topic in ``spec``."""
    rows = messages.select("key", "value")
    if spec.kind == "kafka":
        (
            rows.write.format("kafka")
            .option("kafka.bootstrap.servers", spec.location)
            .option("topic", spec.topic)
            .save()
        )
    elif spec.kind == "folder":
        rows.withColumn("topic", F.lit(spec.topic)).write.mode("append").parquet(spec.location)
    else:
        raise ValueError(f"unknown topic kind {spec.kind!r}")
