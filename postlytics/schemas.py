"""Declared schemas of the raw feeds, the landed records, the messages and the clean tables.

Every read of a feed passes one of these schemas, so no job pays for a schema
inference pass and a field never flips between bigint and string depending on
which files happen to be read.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Texts the post service writes instead of a missing value. Each one is matched
# as a whole value, case and spaces included.
PLACEHOLDERS = (
    "No description available",
    "No description available Story format",
    "User Info Error",
    "N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",
    "No Title Data Available",
    "Image src error.",
)

# Prefix the service puts in front of every save path.
SAVE_LOCATION_PREFIX = "Local save in "

FEEDS = ("pin", "geo", "user")

# Message routing: topic name, keyed stream name and the constant partition key of each feed.
TOPICS = {"pin": "posts.pin", "geo": "posts.geo", "user": "posts.user"}
STREAMS = {"pin": "posts-pin", "geo": "posts-geo", "user": "posts-user"}
PARTITION_KEYS = {"pin": "partition-1", "geo": "partition-2", "user": "partition-3"}

# Name of the post-number field inside a record of each feed.
KEY_FIELDS = {"pin": "index", "geo": "ind", "user": "ind"}

PIN_RAW = T.StructType(
    [
        T.StructField("index", T.LongType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("follower_count", T.StringType()),
        T.StructField("poster_name", T.StringType()),
        T.StructField("tag_list", T.StringType()),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("downloaded", T.LongType()),
        T.StructField("save_location", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

GEO_RAW = T.StructType(
    [
        T.StructField("ind", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

USER_RAW = T.StructType(
    [
        T.StructField("ind", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.LongType()),
        T.StructField("date_joined", T.StringType()),
    ]
)

RAW = {"pin": PIN_RAW, "geo": GEO_RAW, "user": USER_RAW}


def landed(schema: T.StructType) -> T.StructType:
    """Schema of a landed record: the raw row plus the topic partition it came from."""
    return T.StructType(list(schema.fields) + [T.StructField("partition", T.IntegerType())])


LANDED = {feed: landed(schema) for feed, schema in RAW.items()}

PIN_CLEAN = T.StructType(
    [
        T.StructField("ind", T.IntegerType()),
        T.StructField("unique_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("follower_count", T.IntegerType()),
        T.StructField("poster_name", T.StringType()),
        T.StructField("tag_list", T.StringType()),
        T.StructField("is_image_or_video", T.StringType()),
        T.StructField("image_src", T.StringType()),
        T.StructField("save_location", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

GEO_CLEAN = T.StructType(
    [
        T.StructField("ind", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("coordinates", T.ArrayType(T.DoubleType())),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

USER_CLEAN = T.StructType(
    [
        T.StructField("ind", T.IntegerType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("date_joined", T.TimestampType()),
    ]
)

CLEAN = {"pin": PIN_CLEAN, "geo": GEO_CLEAN, "user": USER_CLEAN}
CLEAN_TABLES = {"pin": "pin_clean", "geo": "geo_clean", "user": "user_clean"}

TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

STREAM_MESSAGES = T.StructType(
    [
        T.StructField("stream_name", T.StringType()),
        T.StructField("shard_id", T.StringType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.StringType()),
    ]
)

# Envelope shapes used when decoding. The record value is read as raw JSON text
# so that every field of the row survives, whatever the feed.
TOPIC_ENVELOPE = T.StructType(
    [
        T.StructField(
            "records",
            T.ArrayType(T.StructType([T.StructField("value", T.StringType())])),
        )
    ]
)

KEYED_ENVELOPE = T.StructType([T.StructField("value", T.StringType())])
