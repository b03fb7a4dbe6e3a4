"""Data-quality audits of the landed feeds: placeholders, parse failures, repeats and coverage.

The audits read the raw landed records (before cleaning) because their job
is to show what cleaning has to deal with.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlytics.functions import age_status, parse_count, parse_timestamp
from postlytics.operators.cleaning import PARSE_COUNT_SQL, PARSE_TIMESTAMP_SQL
from postlytics.schemas import KEY_FIELDS, LANDED, PLACEHOLDERS

_TRIM = r"(?U)^\s+|\s+$"


def placeholder_audit(pin: DataFrame, placeholders: Iterable[str] = PLACEHOLDERS) -> DataFrame:
    """Rows equal to each placeholder text, per string column, where there are any.

    One scan computes every (column, placeholder) count as a conditional
    count; the single result row is then unpivoted.
    """
    placeholders = list(placeholders)
    columns = [f.name for f in pin.schema.fields if isinstance(f.dataType, T.StringType)]
    cells = [(c, i) for c in columns for i in range(len(placeholders))]
    counts = pin.agg(*[F.count_if(F.col(c) == F.lit(placeholders[i])).alias(f"_{n}") for n, (c, i) in enumerate(cells)])
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(placeholders[i]).alias("placeholder"), F.col(f"_{n}").alias("hits"))
            for n, (c, i) in enumerate(cells)
        ]
    )
    return counts.select(F.inline(entries)).where(F.col("hits") > 0)


def placeholder_audit_sql(columns: Iterable[str]) -> str:
    values = ", ".join("'" + v.replace("'", "''") + "'" for v in PLACEHOLDERS)
    parts = [
        f"SELECT '{c}' AS column_name, {c} AS placeholder, COUNT(*) AS hits FROM pin_landed "
        f"WHERE {c} IN ({values}) GROUP BY {c}"
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


PLACEHOLDER_AUDIT_SQL = placeholder_audit_sql(
    ["unique_id", "title", "description", "follower_count", "poster_name", "tag_list",
     "is_image_or_video", "image_src", "save_location", "category"]
)


def parse_abbreviated_count(pin: DataFrame) -> DataFrame:
    """Every distinct non-NULL raw follower text with the number it parses to (or NULL)."""
    raw = pin.where(F.col("follower_count").isNotNull()).select(F.col("follower_count").alias("raw")).dropDuplicates()
    return raw.select("raw", parse_count("raw").alias("followers"))


PARSE_ABBREVIATED_COUNT_SQL = f"""
SELECT raw, {PARSE_COUNT_SQL('raw')} AS followers
FROM (SELECT DISTINCT follower_count AS raw FROM pin_landed WHERE follower_count IS NOT NULL)
"""


def follower_count_parse_failures(pin: DataFrame) -> DataFrame:
    """Raw follower texts that do not parse to a number, with the rows holding each."""
    failing = pin.where(F.col("follower_count").isNotNull() & parse_count("follower_count").isNull())
    return failing.groupBy(F.col("follower_count").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))


FOLLOWER_COUNT_PARSE_FAILURES_SQL = f"""
SELECT follower_count AS raw, COUNT(*) AS "rows" FROM pin_landed
WHERE follower_count IS NOT NULL AND ({PARSE_COUNT_SQL('follower_count')}) IS NULL
GROUP BY follower_count
"""


def timestamp_parse_quarantine(geo: DataFrame, user: DataFrame) -> DataFrame:
    """Location and user records whose time text is NULL or does not parse; repeats stay."""
    bad_geo = geo.where(parse_timestamp("timestamp").isNull()).select(
        F.lit("geo").alias("source"), "ind", "partition", F.col("timestamp").alias("raw")
    )
    bad_user = user.where(parse_timestamp("date_joined").isNull()).select(
        F.lit("user").alias("source"), "ind", "partition", F.col("date_joined").alias("raw")
    )
    return bad_geo.unionByName(bad_user)


TIMESTAMP_PARSE_QUARANTINE_SQL = f"""
SELECT 'geo' AS source, ind, "partition", "timestamp" AS raw FROM geo_landed
WHERE ({PARSE_TIMESTAMP_SQL('"timestamp"')}) IS NULL
UNION ALL
SELECT 'user' AS source, ind, "partition", date_joined AS raw FROM user_landed
WHERE ({PARSE_TIMESTAMP_SQL('date_joined')}) IS NULL
"""


def coordinate_range_check(geo: DataFrame) -> DataFrame:
    """Landed locations with a missing or impossible latitude or longitude."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    outside = (~lat.between(-90, 90)) | (~lon.between(-180, 180))
    return geo.where(missing | outside).select(
        "ind", "latitude", "longitude", F.when(missing, "missing").otherwise("out_of_range").alias("problem")
    )


COORDINATE_RANGE_CHECK_SQL = """
SELECT ind, latitude, longitude,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing' ELSE 'out_of_range' END AS problem
FROM geo_landed
WHERE latitude IS NULL OR longitude IS NULL OR latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
"""


def age_anomaly_report(user: DataFrame) -> DataFrame:
    """Landed user rows per age validity status."""
    return user.groupBy(age_status("age").alias("status")).agg(F.count(F.lit(1)).alias("rows"))


AGE_ANOMALY_REPORT_SQL = """
SELECT CASE WHEN age IS NULL THEN 'missing' WHEN age BETWEEN 1 AND 17 THEN 'under_18'
            WHEN age < 1 OR age > 110 THEN 'implausible' ELSE 'ok' END AS status, COUNT(*) AS "rows"
FROM user_landed GROUP BY 1
"""


def distinct_post_records(pin: DataFrame) -> DataFrame:
    """Landed post records without exact redeliveries, with how many copies landed."""
    columns = [c for c in pin.columns if c != "partition"]
    return pin.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


DISTINCT_POST_RECORDS_SQL = """
SELECT "index", unique_id, title, description, follower_count, poster_name, tag_list, is_image_or_video,
  image_src, downloaded, save_location, category, COUNT(*) AS copies
FROM pin_landed
GROUP BY ALL
"""


def _keys(landed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {feed: df.select(F.col(KEY_FIELDS[feed]).cast("long").alias("ind")) for feed, df in landed.items()}


def duplicate_delivery_profile(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and delivery count n: posts landed exactly n times, and the rows they make."""
    parts = []
    for feed, keys in _keys(landed).items():
        per_post = keys.groupBy("ind").agg(F.count(F.lit(1)).alias("deliveries"))
        parts.append(
            per_post.groupBy("deliveries").agg(F.count(F.lit(1)).alias("posts")).select(
                F.lit(feed).alias("feed"), "deliveries", "posts", (F.col("deliveries") * F.col("posts")).alias("rows")
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


DUPLICATE_DELIVERY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, deliveries, COUNT(*) AS posts, deliveries * COUNT(*) AS "rows"
FROM (SELECT {key} AS ind, COUNT(*) AS deliveries FROM {feed}_landed GROUP BY {key}) GROUP BY deliveries"""
    for feed, key in [("pin", '"index"'), ("geo", "ind"), ("user", "ind")]
)


def feed_key_reconciliation(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Post numbers landed in some feeds but not all three, with where each appears."""
    keys = _keys(landed)
    flags = None
    for feed in ("pin", "geo", "user"):
        part = keys[feed].select(
            "ind", *[F.lit(feed == other).alias(f"in_{other}") for other in ("pin", "geo", "user")]
        )
        flags = part if flags is None else flags.unionByName(part)
    seen = flags.groupBy("ind").agg(*[F.max(f"in_{f}").alias(f"in_{f}") for f in ("pin", "geo", "user")])
    return seen.where(~(F.col("in_pin") & F.col("in_geo") & F.col("in_user")))


FEED_KEY_RECONCILIATION_SQL = """
WITH k AS (
  SELECT "index" AS ind, TRUE AS p, FALSE AS g, FALSE AS u FROM pin_landed
  UNION ALL SELECT ind, FALSE, TRUE, FALSE FROM geo_landed
  UNION ALL SELECT ind, FALSE, FALSE, TRUE FROM user_landed),
s AS (SELECT ind, bool_or(p) AS in_pin, bool_or(g) AS in_geo, bool_or(u) AS in_user FROM k GROUP BY ind)
SELECT * FROM s WHERE NOT (in_pin AND in_geo AND in_user)
"""


def source_landing_coverage(sources: Mapping[str, DataFrame], landed: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed: source rows, distinct landed posts, posts never landed, landed posts unknown to the source."""
    src_keys, landed_keys = _keys(sources), _keys(landed)
    parts = []
    for feed in ("pin", "geo", "user"):
        both = src_keys[feed].select("ind", F.lit(1).alias("_src"), F.lit(False).alias("_landed")).unionByName(
            landed_keys[feed].select("ind", F.lit(0).alias("_src"), F.lit(True).alias("_landed"))
        )
        per_key = both.groupBy("ind").agg(F.sum("_src").alias("_src"), F.max("_landed").alias("_landed"))
        parts.append(
            per_key.agg(
                F.sum("_src").alias("source_posts"),
                F.count_if(F.col("_landed")).alias("landed_posts"),
                F.count_if((F.col("_src") > 0) & ~F.col("_landed")).alias("never_landed"),
                F.count_if((F.col("_src") == 0) & F.col("_landed")).alias("unknown"),
            ).select(F.lit(feed).alias("feed"), "*")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "feed",
        F.coalesce(F.col("source_posts").cast("long"), F.lit(0).cast("long")).alias("source_posts"),
        "landed_posts",
        "never_landed",
        "unknown",
    )


SOURCE_LANDING_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed,
  (SELECT COUNT(*) FROM {feed}_source) AS source_posts,
  (SELECT COUNT(DISTINCT {key}) FROM {feed}_landed) AS landed_posts,
  (SELECT COUNT(*) FROM (SELECT DISTINCT {key} FROM {feed}_source EXCEPT SELECT DISTINCT {key} FROM {feed}_landed)) AS never_landed,
  (SELECT COUNT(*) FROM (SELECT DISTINCT {key} FROM {feed}_landed EXCEPT SELECT DISTINCT {key} FROM {feed}_source)) AS unknown"""
    for feed, key in [("pin", '"index"'), ("geo", "ind"), ("user", "ind")]
)


def _variants(values: DataFrame, raw: str, norm) -> DataFrame:
    per_text = values.groupBy(F.col(raw).alias("_raw")).agg(F.count(F.lit(1)).alias("_rows"))
    per_norm = per_text.groupBy(norm(F.col("_raw")).alias("norm")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows")
    )
    return per_norm.where(F.col("variants") > 1)


def category_text_variants(pin: DataFrame) -> DataFrame:
    """Categories that differ only by case or surrounding white space."""
    return _variants(
        pin.where(F.col("category").isNotNull()), "category", lambda c: F.lower(F.regexp_replace(c, _TRIM, ""))
    )


CATEGORY_TEXT_VARIANTS_SQL = """
WITH t AS (SELECT category, COUNT(*) AS n FROM pin_landed WHERE category IS NOT NULL GROUP BY category)
SELECT lower(trim(category)) AS norm, COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS "rows" FROM t
GROUP BY 1 HAVING COUNT(*) > 1
"""


def poster_name_conflicts(pin: DataFrame) -> DataFrame:
    """Poster names that appear with leading or trailing white space variants (case kept)."""
    names = pin.where(F.col("poster_name").isNotNull() & (F.col("poster_name") != "User Info Error"))
    return _variants(names, "poster_name", lambda c: F.regexp_replace(c, _TRIM, ""))


POSTER_NAME_CONFLICTS_SQL = """
WITH t AS (SELECT poster_name, COUNT(*) AS n FROM pin_landed
           WHERE poster_name IS NOT NULL AND poster_name <> 'User Info Error' GROUP BY poster_name)
SELECT trim(poster_name) AS norm, COUNT(*) AS variants, CAST(SUM(n) AS BIGINT) AS "rows" FROM t
GROUP BY 1 HAVING COUNT(*) > 1
"""


def redelivery_by_partition(landed: Mapping[str, DataFrame]) -> DataFrame:
    """Per feed and topic partition: rows, distinct posts, copies beyond the first, and shared posts.

    ``repeats`` counts rows beyond the first of each post number within the
    partition; ``shared_posts`` counts post numbers of the partition that also
    landed in another partition of the same feed. A partition with a high
    share of either points at a producer or sink that resends.
    """
    parts = []
    for feed, keys in _keys_with_partition(landed).items():
        per_key = keys.groupBy("ind", "partition").agg(F.count(F.lit(1)).alias("_n"))
        spread = per_key.groupBy("ind").agg(F.count(F.lit(1)).alias("_parts"))
        joined = per_key.join(spread, "ind")
        parts.append(
            joined.groupBy("partition").agg(
                F.sum("_n").alias("rows"),
                F.count(F.lit(1)).alias("posts"),
                F.sum(F.col("_n") - 1).alias("repeats"),
                F.count_if(F.col("_parts") > 1).alias("shared_posts"),
            ).select(F.lit(feed).alias("feed"), "partition", "rows", "posts", "repeats", "shared_posts")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _keys_with_partition(landed: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        feed: df.select(F.col(KEY_FIELDS[feed]).cast("long").alias("ind"), "partition") for feed, df in landed.items()
    }


REDELIVERY_BY_PARTITION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, k."partition", CAST(SUM(k.n) AS BIGINT) AS "rows", COUNT(*) AS posts,
  CAST(SUM(k.n - 1) AS BIGINT) AS repeats, COUNT(*) FILTER (WHERE s.parts > 1) AS shared_posts
FROM (SELECT {key} AS ind, "partition", COUNT(*) AS n FROM {feed}_landed GROUP BY 1, 2) k
JOIN (SELECT ind, COUNT(*) AS parts FROM (SELECT DISTINCT {key} AS ind, "partition" FROM {feed}_landed) GROUP BY ind) s
  ON k.ind = s.ind
GROUP BY k."partition\""""
    for feed, key in [("pin", '"index"'), ("geo", "ind"), ("user", "ind")]
)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, distinct values and the most frequent value of every column of ``tables``.

    Text is compared exactly; of equally frequent texts the first in code point order is
    named. Other columns name no value. NaN equals NaN, and -0.0 equals 0.0. Each table is
    read once; a value's copies are counted before they are shuffled, so a frequent one
    spreads over all tasks.
    """
    parts = []
    for name, table in tables.items():
        cells = []
        for field in table.schema.fields:
            value = F.col(field.name)
            if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
                value = value + F.lit(0.0)  # turns -0.0 into 0.0
            is_text = F.lit(isinstance(field.dataType, T.StringType))
            cells.append(F.struct(F.lit(field.name).alias("column_name"), is_text.alias("text"), value.cast("string").alias("value")))
        values = table.select(F.inline(F.array(*cells))).groupBy("column_name", "text", "value").agg(F.count("*").alias("n"))
        held = F.col("value").isNotNull()
        profile = values.groupBy("column_name", "text").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(~held, F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.min(F.when(held, F.struct((-F.col("n")).alias("less"), "value"))).alias("top"),
        )
        parts.append(
            profile.select(
                F.lit(name).alias("table_name"), "column_name", "rows", "nulls", "distinct_values",
                F.when(F.col("text"), F.col("top.value")).alias("top_value"),
                F.coalesce(-F.col("top.less"), F.lit(0)).alias("top_rows"),
            )
        )
    return reduce(DataFrame.union, parts)


def column_profile_sql(tables: Mapping[str, T.StructType]) -> str:
    """The same profile in DuckDB SQL."""
    parts = []
    for table, schema in tables.items():
        for field in schema.fields:
            text = isinstance(field.dataType, T.StringType)
            name = f'"{field.name}"'
            value = f"{name} + 0.0" if isinstance(field.dataType, T.DoubleType) else name
            parts.append(
                f"""SELECT '{table}' AS table_name, '{field.name}' AS column_name,
  (SELECT COUNT(*) FROM {table}) AS "rows", (SELECT COUNT(*) FROM {table} WHERE {name} IS NULL) AS nulls,
  COUNT(v) AS distinct_values, {"arg_min(v, (-n, v))" if text else "CAST(NULL AS VARCHAR)"} AS top_value,
  coalesce(MAX(n), 0) AS top_rows
FROM (SELECT {value} AS v, COUNT(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY 1)"""
            )
    return "\nUNION ALL\n".join(parts)


LANDED_COLUMN_PROFILE_SQL = column_profile_sql({f"{feed}_landed": LANDED[feed] for feed in LANDED})
