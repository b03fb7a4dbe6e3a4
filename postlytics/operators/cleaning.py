"""Cleaning of landed records into the typed post, location and user tables.

Each cleaner is a single projection over its input: no shuffle, no Python,
one output row per input row. Repeated deliveries stay; callers that want one
row per post de-duplicate on purpose.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.functions.parsing import (
    coordinates,
    full_name,
    null_if_placeholder,
    parse_count,
    parse_timestamp,
    strip_text,
)
from postlytics.schemas import PLACEHOLDERS, SAVE_LOCATION_PREFIX


def null_placeholders(df: DataFrame, values: Iterable[str] = PLACEHOLDERS, columns: Iterable[str] | None = None) -> DataFrame:
    """Set a string cell to NULL when it equals one of ``values`` exactly.

    Only string columns are touched, so numeric columns never get compared
    with text. Empty strings stay.
    """
    values = list(values)
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = [c for c in (columns if columns is not None else df.columns) if c in strings]
    return df.withColumns({c: null_if_placeholder(F.col(c), values) for c in targets})


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to the given types; text that does not fit becomes NULL instead of failing."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def clean_post_columns(placeholders: Iterable[str] = PLACEHOLDERS) -> list[Column]:
    """The projection ``clean_posts`` applies, for use beside other columns."""
    values = list(placeholders)

    def text(name: str) -> Column:
        return null_if_placeholder(F.col(name), values)

    return [
        F.col("index").try_cast("int").alias("ind"),
        text("unique_id").alias("unique_id"),
        text("title").alias("title"),
        text("description").alias("description"),
        parse_count(text("follower_count")).alias("follower_count"),
        text("poster_name").alias("poster_name"),
        text("tag_list").alias("tag_list"),
        text("is_image_or_video").alias("is_image_or_video"),
        text("image_src").alias("image_src"),
        strip_text(text("save_location"), SAVE_LOCATION_PREFIX).alias("save_location"),
        text("category").alias("category"),
    ]


def clean_posts(raw: DataFrame, placeholders: Iterable[str] = PLACEHOLDERS) -> DataFrame:
    """Post records to the post table.

    Placeholders become NULL first, then follower text becomes a number, the
    save path loses its prefix and ``index`` becomes the int ``ind``.
    ``downloaded`` and any landing columns are left out.
    """
    return raw.select(*clean_post_columns(placeholders))


def clean_geo_columns() -> list[Column]:
    """The projection ``clean_geo`` applies, for use beside other columns."""
    return [
        F.col("ind").try_cast("int").alias("ind"),
        F.col("country"),
        coordinates("latitude", "longitude").alias("coordinates"),
        parse_timestamp("timestamp").alias("timestamp"),
    ]


def clean_geo(raw: DataFrame) -> DataFrame:
    """Location records to the location table: coordinates as a pair, post time parsed."""
    return raw.select(*clean_geo_columns())


def clean_user_columns() -> list[Column]:
    """The projection ``clean_users`` applies, for use beside other columns."""
    return [
        F.col("ind").try_cast("int").alias("ind"),
        full_name("first_name", "last_name").alias("user_name"),
        F.col("age").try_cast("int").alias("age"),
        parse_timestamp("date_joined").alias("date_joined"),
    ]


def clean_users(raw: DataFrame) -> DataFrame:
    """User records to the user table: full name, age as int, join time parsed."""
    return raw.select(*clean_user_columns())


CLEANERS = {"pin": clean_posts, "geo": clean_geo, "user": clean_users}
CLEAN_COLUMNS = {"pin": clean_post_columns, "geo": clean_geo_columns, "user": clean_user_columns}


# The three cleaners stated again in DuckDB SQL, used by the tests to
# check the Spark plans against an independent engine over the same tables.
def _placeholder_sql(column: str) -> str:
    values = ", ".join("'" + v.replace("'", "''") + "'" for v in PLACEHOLDERS)
    return f"CASE WHEN {column} IN ({values}) THEN NULL ELSE {column} END"


def _count_sql(text: str) -> str:
    whole = f"coalesce(nullif(ltrim(regexp_extract({text}, '^([0-9]+)', 1), '0'), ''), '0')"
    frac = f"regexp_extract({text}, '^[0-9]+\\.([0-9]+)', 1)"
    value = (
        f"CASE right({text}, 1) "
        f"WHEN 'k' THEN TRY_CAST({whole} AS BIGINT) * 1000 + TRY_CAST(substr(rpad({frac}, 3, '0'), 1, 3) AS BIGINT) "
        f"WHEN 'M' THEN TRY_CAST({whole} AS BIGINT) * 1000000 + TRY_CAST(substr(rpad({frac}, 6, '0'), 1, 6) AS BIGINT) "
        f"ELSE TRY_CAST({whole} AS BIGINT) END"
    )
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]+(\\.[0-9]+)?[kM]?') AND length({whole}) <= 10 "
        f"AND ({value}) <= 2147483647 THEN CAST(({value}) AS INTEGER) END"
    )


def _timestamp_sql(text: str) -> str:
    layout = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?"
    local = f"TRY_CAST(substr({text}, 1, 10) || ' ' || regexp_extract({text}, '[ T]([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?)', 1) AS TIMESTAMP)"
    offset = (
        f"CASE WHEN regexp_matches({text}, '[+-][0-9]{{2}}:[0-9]{{2}}$') "
        f"THEN (CASE WHEN substr({text}, -6, 1) = '-' THEN -1 ELSE 1 END) "
        f"* (CAST(substr({text}, -5, 2) AS INTEGER) * 60 + CAST(substr({text}, -2, 2) AS INTEGER)) ELSE 0 END"
    )
    return f"CASE WHEN regexp_full_match({text}, '{layout}') THEN {local} - to_minutes({offset}) END"


CLEAN_POSTS_SQL = f"""
SELECT
  TRY_CAST("index" AS INTEGER) AS ind,
  {_placeholder_sql('unique_id')} AS unique_id,
  {_placeholder_sql('title')} AS title,
  {_placeholder_sql('description')} AS description,
  {_count_sql(_placeholder_sql('follower_count'))} AS follower_count,
  {_placeholder_sql('poster_name')} AS poster_name,
  {_placeholder_sql('tag_list')} AS tag_list,
  {_placeholder_sql('is_image_or_video')} AS is_image_or_video,
  {_placeholder_sql('image_src')} AS image_src,
  replace({_placeholder_sql('save_location')}, '{SAVE_LOCATION_PREFIX}', '') AS save_location,
  {_placeholder_sql('category')} AS category
FROM pin_landed
"""

CLEAN_GEO_SQL = f"""
SELECT
  TRY_CAST(ind AS INTEGER) AS ind,
  country,
  [latitude, longitude] AS coordinates,
  {_timestamp_sql('"timestamp"')} AS "timestamp"
FROM geo_landed
"""

CLEAN_USERS_SQL = f"""
SELECT
  TRY_CAST(ind AS INTEGER) AS ind,
  first_name || ' ' || last_name AS user_name,
  TRY_CAST(age AS INTEGER) AS age,
  {_timestamp_sql('date_joined')} AS date_joined
FROM user_landed
"""

PARSE_COUNT_SQL = _count_sql
PARSE_TIMESTAMP_SQL = _timestamp_sql

# A WITH clause naming the three clean tables posts, geo and users.
CLEAN_TABLES_SQL = f"WITH posts AS ({CLEAN_POSTS_SQL}), geo AS ({CLEAN_GEO_SQL}), users AS ({CLEAN_USERS_SQL})"
