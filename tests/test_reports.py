"""Reports and audits against their DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_rows, spark_rows
from postlytics import jobs
from postlytics.operators import cleaning
from postlytics.plans import dashboards, estimates, ingest, messages, operations, quality, reports

from conftest import data_dir

CHECKED = {
    "post_report_cube": (jobs.post_report_cube, dashboards.POST_REPORT_CUBE_SQL),
    "poster_retention_cohorts": (jobs.poster_retention_cohorts, dashboards.POSTER_RETENTION_COHORTS_SQL),
    "category_growth_by_country": (jobs.category_growth_by_country, dashboards.CATEGORY_GROWTH_BY_COUNTRY_SQL),
    "landed_column_profile": (jobs.landed_column_profile, quality.LANDED_COLUMN_PROFILE_SQL),
    "clean_posts": (jobs.clean_posts, cleaning.CLEAN_POSTS_SQL),
    "parquet_scan": (jobs.parquet_scan, operations.PARQUET_SCAN_SQL),
    "null_placeholders": (jobs.null_placeholders, operations.NULL_PLACEHOLDERS_SQL),
    "cast_columns": (jobs.cast_columns, operations.CAST_COLUMNS_SQL),
    "year_range_filter": (jobs.year_range_filter, operations.YEAR_RANGE_FILTER_SQL),
    "age_bucket": (jobs.age_bucket, operations.AGE_BUCKET_SQL),
    "clean_geo": (jobs.clean_geo, cleaning.CLEAN_GEO_SQL),
    "clean_users": (jobs.clean_users, cleaning.CLEAN_USERS_SQL),
    "top_country_categories": (jobs.top_country_categories, reports.TOP_COUNTRY_CATEGORIES_SQL),
    "category_counts_by_year": (jobs.category_counts_by_year, reports.CATEGORY_COUNTS_BY_YEAR_SQL),
    "poster_followers_by_country": (jobs.poster_followers_by_country, reports.POSTER_FOLLOWERS_BY_COUNTRY_SQL),
    "top_poster_per_country": (jobs.top_poster_per_country, reports.TOP_POSTER_PER_COUNTRY_SQL),
    "top_country_by_followers": (jobs.top_country_by_followers, reports.TOP_COUNTRY_BY_FOLLOWERS_SQL),
    "top_category_per_age_group": (jobs.top_category_per_age_group, reports.TOP_CATEGORY_PER_AGE_GROUP_SQL),
    "median_followers_by_age_group": (jobs.median_followers_by_age_group, reports.MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL),
    "users_joined_by_year": (jobs.users_joined_by_year, reports.USERS_JOINED_BY_YEAR_SQL),
    "median_followers_by_join_year": (jobs.median_followers_by_join_year, reports.MEDIAN_FOLLOWERS_BY_JOIN_YEAR_SQL),
    "median_followers_by_age_and_join_year": (
        jobs.median_followers_by_age_and_join_year, reports.MEDIAN_FOLLOWERS_BY_AGE_AND_JOIN_YEAR_SQL,
    ),
    "exact_median_followers_by_age_group": (
        jobs.exact_median_followers_by_age_group, reports.EXACT_MEDIAN_FOLLOWERS_BY_AGE_GROUP_SQL,
    ),
    "median_followers_by_country": (jobs.median_followers_by_country, reports.MEDIAN_FOLLOWERS_BY_COUNTRY_SQL),
    "median_followers_by_country_and_year": (
        jobs.median_followers_by_country_and_year, reports.MEDIAN_FOLLOWERS_BY_COUNTRY_AND_YEAR_SQL,
    ),
    "rank_posters_by_followers": (jobs.rank_posters_by_followers, reports.RANK_POSTERS_BY_FOLLOWERS_SQL),
    "top_category_per_country": (jobs.top_category_per_country, reports.TOP_CATEGORY_PER_COUNTRY_SQL),
    "posts_by_country_and_year": (jobs.posts_by_country_and_year, reports.POSTS_BY_COUNTRY_AND_YEAR_SQL),
    "category_share_by_country": (jobs.category_share_by_country, reports.CATEGORY_SHARE_BY_COUNTRY_SQL),
    "poster_yearly_peak_followers": (jobs.poster_yearly_peak_followers, reports.POSTER_YEARLY_PEAK_FOLLOWERS_SQL),
    "posting_hour_profile": (jobs.posting_hour_profile, reports.POSTING_HOUR_PROFILE_SQL),
    "age_group_by_post_year": (jobs.age_group_by_post_year, reports.AGE_GROUP_BY_POST_YEAR_SQL),
    "post_profile_wide": (jobs.post_profile_wide, reports.POST_PROFILE_WIDE_SQL),
    "media_mix_by_category": (jobs.media_mix_by_category, reports.MEDIA_MIX_BY_CATEGORY_SQL),
    "poster_activity_summary": (jobs.poster_activity_summary, reports.POSTER_ACTIVITY_SUMMARY_SQL),
    "follower_tier_distribution": (jobs.follower_tier_distribution, reports.FOLLOWER_TIER_DISTRIBUTION_SQL),
    "tag_counts_by_category": (jobs.tag_counts_by_category, reports.TAG_COUNTS_BY_CATEGORY_SQL),
    "join_cohort_monthly": (jobs.join_cohort_monthly, reports.JOIN_COHORT_MONTHLY_SQL),
    "approx_median_followers_by_category": (
        jobs.approx_median_followers_by_category, estimates.APPROX_MEDIAN_FOLLOWERS_BY_CATEGORY_SQL,
    ),
    "approx_follower_quartiles_by_category": (
        jobs.approx_follower_quartiles_by_category, estimates.APPROX_FOLLOWER_QUARTILES_BY_CATEGORY_SQL,
    ),
    "placeholder_audit": (jobs.placeholder_audit, quality.PLACEHOLDER_AUDIT_SQL),
    "parse_abbreviated_count": (jobs.parse_abbreviated_count, quality.PARSE_ABBREVIATED_COUNT_SQL),
    "follower_count_parse_failures": (jobs.follower_count_parse_failures, quality.FOLLOWER_COUNT_PARSE_FAILURES_SQL),
    "timestamp_parse_quarantine": (jobs.timestamp_parse_quarantine, quality.TIMESTAMP_PARSE_QUARANTINE_SQL),
    "coordinate_range_check": (jobs.coordinate_range_check, quality.COORDINATE_RANGE_CHECK_SQL),
    "age_anomaly_report": (jobs.age_anomaly_report, quality.AGE_ANOMALY_REPORT_SQL),
    "distinct_post_records": (jobs.distinct_post_records, quality.DISTINCT_POST_RECORDS_SQL),
    "duplicate_delivery_profile": (jobs.duplicate_delivery_profile, quality.DUPLICATE_DELIVERY_PROFILE_SQL),
    "feed_key_reconciliation": (jobs.feed_key_reconciliation, quality.FEED_KEY_RECONCILIATION_SQL),
    "redelivery_by_partition": (jobs.redelivery_by_partition, quality.REDELIVERY_BY_PARTITION_SQL),
    "source_landing_coverage": (jobs.source_landing_coverage, quality.SOURCE_LANDING_COVERAGE_SQL),
    "category_text_variants": (jobs.category_text_variants, quality.CATEGORY_TEXT_VARIANTS_SQL),
    "poster_name_conflicts": (jobs.poster_name_conflicts, quality.POSTER_NAME_CONFLICTS_SQL),
    "topic_offset_gaps": (jobs.topic_offset_gaps, messages.TOPIC_OFFSET_GAPS_SQL),
    "message_delay_profile": (jobs.message_delay_profile, messages.MESSAGE_DELAY_PROFILE_SQL),
    "late_message_report": (jobs.late_message_report, messages.LATE_MESSAGE_REPORT_SQL),
    "landed_vs_topic_reconciliation": (jobs.landed_vs_topic_reconciliation, messages.LANDED_VS_TOPIC_RECONCILIATION_SQL),
    "redelivered_messages": (jobs.redelivered_messages, messages.REDELIVERED_MESSAGES_SQL),
    "keyed_stream_shard_load": (jobs.keyed_stream_shard_load, messages.KEYED_STREAM_SHARD_LOAD_SQL),
    "hourly_message_counts": (jobs.hourly_message_counts, messages.HOURLY_MESSAGE_COUNTS_SQL),
    "post_page_slice": (jobs.post_page_slice, ingest.POST_PAGE_SLICE_SQL),
    "distinct_top_country_categories": (jobs.distinct_top_country_categories, reports.DISTINCT_TOP_COUNTRY_CATEGORIES_SQL),
    "category_trend_by_year": (jobs.category_trend_by_year, reports.CATEGORY_TREND_BY_YEAR_SQL),
    "poster_follower_history": (jobs.poster_follower_history, reports.POSTER_FOLLOWER_HISTORY_SQL),
    "follower_concentration_by_country": (
        jobs.follower_concentration_by_country, reports.FOLLOWER_CONCENTRATION_BY_COUNTRY_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKED))
def test_matches_duckdb(spark, duck, folder, name):
    run, sql = CHECKED[name]
    assert_same_rows(spark_rows(run(spark, data_dir(folder))), duckdb_rows(duck(folder), sql))


def _sorted_by(rows, key):
    keys = [key(r) for r in rows]
    return all(a <= b for a, b in zip(keys, keys[1:]))


def _nulls_last_desc(v):
    return (v is None, -(v or 0))


ORDERED = {
    "top_country_categories": lambda r: (-r[2], r[1] is None, r[1] or "", r[0] is None, r[0] or ""),
    "category_counts_by_year": lambda r: (-r[2], -r[1]),
    "poster_followers_by_country": lambda r: _nulls_last_desc(r[1]),
    "median_followers_by_age_group": lambda r: (r[0] is not None, r[0] or ""),
    "users_joined_by_year": lambda r: -r[0],
    "median_followers_by_age_and_join_year": lambda r: (r[0] is not None, r[0] or "", -r[1]),
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order(spark, name):
    rows = [tuple(r) for r in CHECKED[name][0](spark, data_dir("sf0.01")).collect()]
    assert rows and _sorted_by(rows, ORDERED[name])
