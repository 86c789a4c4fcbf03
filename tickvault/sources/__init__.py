"""Readers: bar archive (JSON lines or CSV), Parquet tables and topics."""

from tickvault.sources.archive import read_archive, read_bar_csv, read_compacted_archive, stream_bar_rows
from tickvault.sources.topics import TopicSpec, bar_topic, read_topic, read_topic_folder, subscribe, trade_topic

__all__ = [
    "read_archive",
    "read_bar_csv",
    "read_compacted_archive",
    "stream_bar_rows",
    "TopicSpec",
    "bar_topic",
    "trade_topic",
    "read_topic",
    "read_topic_folder",
    "subscribe",
]
