"""Labels that bucket numeric columns for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(age: Column | str) -> Column:
    """``18-24``, ``25-35``, ``36-50`` or ``50+``; NULL under 18 or when age is NULL."""
    age = _col(age)
    return (
        F.when(age.between(18, 24), "18-24")
        .when(age.between(25, 35), "25-35")
        .when(age.between(36, 50), "36-50")
        .when(age > 50, "50+")
    )


def follower_tier(followers: Column | str) -> Column:
    """``unknown``, ``small`` (<1k), ``medium`` (<100k), ``large`` (<1M) or ``huge``."""
    f = _col(followers)
    return (
        F.when(f.isNull(), "unknown")
        .when(f < 1_000, "small")
        .when(f < 100_000, "medium")
        .when(f < 1_000_000, "large")
        .otherwise("huge")
    )


def age_status(age: Column | str) -> Column:
    """``missing``, ``under_18`` (1 to 17), ``implausible`` (below 1 or above 110) or ``ok``."""
    a = _col(age)
    return (
        F.when(a.isNull(), "missing")
        .when(a.between(1, 17), "under_18")
        .when((a < 1) | (a > 110), "implausible")
        .otherwise("ok")
    )
