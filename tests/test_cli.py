"""The command-line job runner."""

from __future__ import annotations

import pytest

from postlytics.__main__ import job_names, main

from conftest import data_dir


def test_job_names_cover_the_jobs():
    names = job_names()
    assert "top_country_categories" in names and "full_refresh" in names
    assert all(not n.startswith("_") for n in names)


def test_main_writes_a_result_and_refuses_to_overwrite(spark, scratch):
    out = f"{scratch}/users_by_year"
    assert main(["users_joined_by_year", data_dir("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["post_year", "number_users_joined"] and written.count() > 0
    with pytest.raises(Exception):
        main(["users_joined_by_year", data_dir("sf0.001"), "--out", out])
    assert main(["users_joined_by_year", data_dir("sf0.001"), "--out", out, "--replace"]) == 0


def test_every_job_says_what_it_returns():
    import postlytics.jobs as jobs

    missing = [name for name in job_names() if not (getattr(jobs, name).__doc__ or "").strip()]
    assert not missing, missing
