"""The URL filter: parsing and rules case by case, the model by its held-out accuracy, on made-up addresses."""

from __future__ import annotations

from pyspark.sql import functions as F

from postlytics.llm import jobs, urls

SCHEMA = "page_id long, url string, host int, rule string"


def judge(spark, addresses: list[str | None], model: urls.AddressModel):
    pages = spark.createDataFrame([(i, url, 1, "x") for i, url in enumerate(addresses)], SCHEMA)
    return sorted(urls.judged(pages, jobs.URL_RULES, model).collect(), key=lambda r: r.page_id)


def test_longest_rule_decides_and_odd_addresses_have_a_result(spark):
    neutral = urls.AddressModel([0.0] * urls.BUCKETS, -1.0)
    cases = {
        "https://News.Example.ORG/es/1?q=/en/1": ("news.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "http://example.org/en/23#x": ("example.org", "/en/23", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://a.com/fr/x://b": ("a.com", "/fr/x://b", "com/fr/", "allow"),
        "ftp://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
        "http://a.com/DE/": ("a.com", "/DE/", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://ÄB.net?x/y": ("Äb.net", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "http://a.net/\n/" + "x" * 100_000: ("a.net", "/\n/" + "x" * 100_000, None, "allow"),
    }
    found = judge(spark, [*cases, None, None], neutral)
    assert [tuple(r)[1:] for r in found] == [*cases.values(), ("", "", None, "allow"), ("", "", None, "allow")]


def test_model_tells_apart_addresses_it_has_not_seen(spark):
    labelled = spark.createDataFrame(urls.labelled_urls(), "url string, blocked int")
    fold = F.pmod(F.xxhash64("url"), F.lit(4))
    right = total = 0
    for part in range(4):
        model = urls.fit(labelled.where(fold != part))
        guess = model.blocked(*urls.host_and_path(F.col("url"))) >= 0.5
        unseen = labelled.where(fold == part).select((guess.cast("int") == F.col("blocked")).alias("right"))
        right, total = right + unseen.where("right").count(), total + unseen.count()
    assert total == len(urls.labelled_urls()) and right / total >= 0.85


def test_nothing_to_learn_from(spark):
    for rows, verdict in ([], "allow"), ([("http://a.net/", 0), (None, 1)], "allow"), ([("http://a.net/", 1)], "block"):
        model = urls.fit(spark.createDataFrame(rows, "url string, blocked int"))
        assert [r.verdict for r in judge(spark, ["http://b.net/", None], model)] == [verdict] * 2
    assert urls.judged(spark.createDataFrame([], SCHEMA), jobs.URL_RULES, model).count() == 0
