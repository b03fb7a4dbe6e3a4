"""Column expressions: parsing raw text, UTC calendar fields and labels.

Every function here takes and returns ``Column`` objects built from
``pyspark.sql.functions``, so all of them run inside whole-stage code
generation and none of them calls back into Python.
"""

from postlytics.functions.calendar import (
    in_years,
    iso_day_of_week,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_month_start,
    utc_timestamp,
    utc_year,
)
from postlytics.functions.labels import age_group, age_status, follower_tier
from postlytics.functions.parsing import (
    coordinates,
    full_name,
    null_if_placeholder,
    parse_count,
    parse_timestamp,
    strip_text,
    timestamp_text_ok,
)

__all__ = [
    "age_group",
    "age_status",
    "coordinates",
    "follower_tier",
    "full_name",
    "in_years",
    "iso_day_of_week",
    "null_if_placeholder",
    "parse_count",
    "parse_timestamp",
    "strip_text",
    "timestamp_text_ok",
    "utc_date",
    "utc_hour",
    "utc_hour_start",
    "utc_month_start",
    "utc_timestamp",
    "utc_year",
]
