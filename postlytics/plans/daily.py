"""The daily job: refresh the clean tables, then store every report as a table of its own.

Readers open a stored report instead of running its query. All figures are exact,
so a rerun on unchanged input stores the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.plans import ingest, reports
from postlytics.sources.catalog import save_table

REPORTS = (
    reports.top_country_categories, reports.category_counts_by_year, reports.poster_followers_by_country,
    reports.top_poster_per_country, reports.top_country_by_followers, reports.top_category_per_age_group,
    reports.median_followers_by_age_group, reports.users_joined_by_year, reports.median_followers_by_join_year,
    reports.median_followers_by_age_and_join_year,
)
#: Columns by which the reports group, with their types.
GROUPS = {"country": "string", "category": "string", "poster_name": "string", "age_group": "string", "post_year": "int"}


def store_reports(spark: SparkSession, table_root: str, target: str) -> list[str]:
    """Build every report from the clean tables under ``table_root`` and replace its table under ``target``."""
    for report in REPORTS:
        rows = ingest.report_on_clean_tables(spark, table_root, report)
        save_table(rows, report.__name__, f"{target.rstrip('/')}/{report.__name__}")
    return [report.__name__ for report in REPORTS]


def refresh_and_report(spark: SparkSession, landed: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Replace the clean tables and the report tables under ``target``; return all stored reports in one table."""
    ingest.full_refresh(spark, landed, target)
    names = store_reports(spark, target, f"{target.rstrip('/')}/reports")
    return stored_reports(spark, names, f"{target.rstrip('/')}/reports")


def stored_reports(spark: SparkSession, names: list[str], target: str) -> DataFrame:
    """The rows of stored reports side by side: ``report``, the columns of ``GROUPS`` and the figure as ``value``.

    Groups that a report does not have are NULL. A rank is left out.
    """
    parts = []
    for name in names:
        rows = spark.read.parquet(f"{target}/{name}")
        (figure,) = set(rows.columns) - set(GROUPS) - {"rank"}
        groups = [(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in GROUPS.items()]
        parts.append(rows.select(F.lit(name).alias("report"), *groups, F.col(figure).cast("long").alias("value")))
    return reduce(DataFrame.union, parts)


def _part_sql(name: str, sql: str, groups: str, figure: str) -> str:
    columns = ", ".join(f"CAST({c if c in groups.split() else 'NULL'} AS {t}) AS {c}" for c, t in GROUPS.items())
    return f"SELECT '{name}' AS report, {columns}, CAST({figure} AS BIGINT) AS value FROM ({sql}) AS r"


DAILY_REPORTS_SQL = "\nUNION ALL\n".join((
    _part_sql("top_country_categories", reports.TOP_COUNTRY_CATEGORIES_SQL, "country category", "most_pop_cat"),
    _part_sql("category_counts_by_year", reports.CATEGORY_COUNTS_BY_YEAR_SQL, "category post_year", "yearly_post"),
    _part_sql("poster_followers_by_country", reports.POSTER_FOLLOWERS_BY_COUNTRY_SQL, "country poster_name", "total_followers"),
    _part_sql("top_poster_per_country", reports.TOP_POSTER_PER_COUNTRY_SQL, "country poster_name", "follower_count"),
    _part_sql("top_country_by_followers", reports.TOP_COUNTRY_BY_FOLLOWERS_SQL, "country", "total_followers"),
    _part_sql("top_category_per_age_group", reports.TOP_CATEGORY_PER_AGE_GROUP_SQL, "category age_group", "cat_count"),
    _part_sql("median_followers_by_age_group", reports.MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL, "age_group", "median"),
    _part_sql("users_joined_by_year", reports.USERS_JOINED_BY_YEAR_SQL, "post_year", "number_users_joined"),
    _part_sql("median_followers_by_join_year", reports.MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL, "post_year", "median_follower_count"),
    _part_sql(
        "median_followers_by_age_and_join_year", reports.MEDIAN_FOLLOWERS_BY_AGE_AND_JOIN_YEAR_SQL,
        "age_group post_year", "median_follower_count",
    ),
))
