"""Readers and writers: stored tables, landed JSON, message streams, databases, the catalog."""

from postlytics.sources.brokers import kafka_messages, kafka_stream
from postlytics.sources.catalog import load_tables, register_views, save_table
from postlytics.sources.files import read_json, read_named_format, read_topic
from postlytics.sources.jdbc import read_jdbc
from postlytics.sources.tables import (
    message_stream,
    read_landed,
    read_messages,
    read_source,
    read_table,
    table_path,
)

__all__ = [
    "kafka_messages",
    "kafka_stream",
    "load_tables",
    "message_stream",
    "read_jdbc",
    "read_json",
    "read_landed",
    "read_messages",
    "read_named_format",
    "read_source",
    "read_table",
    "read_topic",
    "register_views",
    "save_table",
    "table_path",
]
