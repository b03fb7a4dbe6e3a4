"""Single operations of the pipeline as stand-alone results: scans, casts, filters and buckets.

The reports use these operations inside larger plans; here each one is its
own result, so it can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from postlytics.functions import age_group, in_years
from postlytics.operators import cleaning
from postlytics.operators.cleaning import CLEAN_TABLES_SQL, PLACEHOLDERS
from postlytics.plans.reports import AGE_GROUP_SQL


def year_range_filter(geo: DataFrame, first: int = 2018, last: int = 2023) -> DataFrame:
    """Clean location records whose UTC post year lies in ``[first, last]``."""
    return geo.where(in_years("timestamp", first, last))


def age_bucket(users: DataFrame) -> DataFrame:
    """Clean user records with their age group."""
    return users.withColumn("age_group", age_group("age"))


def null_placeholders(pin: DataFrame) -> DataFrame:
    """Raw post records with every placeholder text in a string column set to NULL."""
    return cleaning.null_placeholders(pin)


def cast_columns(pin: DataFrame) -> DataFrame:
    """Raw post records with post number and download flag as int; unfit values become NULL."""
    return cleaning.cast_columns(pin, {"index": "int", "downloaded": "int"})


PARQUET_SCAN_SQL = "SELECT * FROM pin_landed"

_STRINGS = ["unique_id", "title", "description", "follower_count", "poster_name", "tag_list",
            "is_image_or_video", "image_src", "save_location", "category"]
_VALUES = ", ".join("'" + v.replace("'", "''") + "'" for v in PLACEHOLDERS)


def _nulled(c: str) -> str:
    return f"CASE WHEN {c} IN ({_VALUES}) THEN NULL ELSE {c} END AS {c}"


NULL_PLACEHOLDERS_SQL = f"""
SELECT "index", {", ".join(_nulled(c) for c in _STRINGS[:8])}, downloaded,
  {_nulled("save_location")}, {_nulled("category")}, "partition"
FROM pin_landed
"""

CAST_COLUMNS_SQL = f"""
SELECT TRY_CAST("index" AS INTEGER) AS "index", {", ".join(_STRINGS[:8])},
  TRY_CAST(downloaded AS INTEGER) AS downloaded, save_location, category, "partition"
FROM pin_landed
"""

YEAR_RANGE_FILTER_SQL = f"""{CLEAN_TABLES_SQL}
SELECT * FROM geo WHERE year("timestamp") BETWEEN 2018 AND 2023
"""

AGE_BUCKET_SQL = f"""{CLEAN_TABLES_SQL}
SELECT *, {AGE_GROUP_SQL} AS age_group FROM users
"""
