"""Good records of the topic stream, typed and cleaned, for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.operators.cleaning import CLEAN_COLUMNS
from postlytics.operators.envelopes import decode_topic, record_fields
from postlytics.schemas import RAW, TOPICS


def good_records(messages: DataFrame, topic: str | None = None) -> DataFrame:
    """Decoded non-corrupt records, optionally of one topic; retried messages stay separate."""
    decoded = decode_topic(messages).where(~F.col("corrupt"))
    return decoded if topic is None else decoded.where(F.col("topic") == topic)


def clean_feed_records(messages: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good records of one feed's topic cleaned exactly as landed rows are, plus ``keep`` columns."""
    records = good_records(messages, TOPICS[feed]).select(*keep, "value")
    typed = record_fields(records, RAW[feed])
    return typed.select(*keep, *CLEAN_COLUMNS[feed]())


def clean_post_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good ``posts.pin`` records cleaned exactly as landed post rows are, plus ``keep`` columns."""
    return clean_feed_records(messages, "pin", keep)
