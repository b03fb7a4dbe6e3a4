"""Physical plan shapes: no Python in relational plans, no cross products, pruned scans."""

from __future__ import annotations

import pytest

from postlytics import jobs

from conftest import data_dir

BATCH_REPORTS = [
    "clean_posts", "clean_geo", "clean_users", "top_country_categories", "category_counts_by_year",
    "poster_followers_by_country", "top_poster_per_country", "top_country_by_followers",
    "top_category_per_age_group", "users_joined_by_year", "rank_posters_by_followers",
    "top_category_per_country", "posts_by_country_and_year", "category_share_by_country",
    "poster_yearly_peak_followers", "posting_hour_profile", "age_group_by_post_year", "post_profile_wide",
    "approx_distinct_posters_by_country", "approx_follower_quartiles_by_category", "media_mix_by_category",
    "poster_activity_summary", "follower_tier_distribution", "tag_counts_by_category", "join_cohort_monthly",
    "placeholder_audit", "parse_abbreviated_count", "follower_count_parse_failures", "coordinate_range_check",
    "age_anomaly_report", "distinct_post_records", "duplicate_delivery_profile", "feed_key_reconciliation",
    "source_landing_coverage", "category_text_variants", "poster_name_conflicts", "topic_offset_gaps",
    "message_delay_profile", "redelivered_messages", "late_message_report", "median_followers_by_age_group",
    "median_followers_by_country", "distinct_top_country_categories", "category_trend_by_year",
    "poster_follower_history", "follower_concentration_by_country", "landed_vs_topic_reconciliation",
    "parquet_scan", "null_placeholders", "cast_columns", "year_range_filter", "age_bucket",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_and_no_cross_product(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


@pytest.mark.parametrize("name", ["clean_posts", "clean_geo", "clean_users"])
def test_cleaners_do_not_shuffle(spark, name):
    assert "Exchange" not in plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_scan_reads_only_needed_columns(spark):
    df = jobs.top_country_categories(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<index:bigint,category:string>" in plan
    assert "ReadSchema: struct<ind:bigint,country:string>" in plan


def test_windows_always_have_a_partition_key(spark):
    for name in ("median_followers_by_age_group", "rank_posters_by_followers"):
        df = getattr(jobs, name)(spark, data_dir("sf0.001"))
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        for line in plan.splitlines():
            if "Window [" in line:
                assert "], [" in line and not line.rstrip().endswith("[], []"), line


def test_top_k_keeps_only_k_per_task(spark):
    plan = plan_text(jobs.top_country_categories(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan
