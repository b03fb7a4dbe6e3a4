"""Jobs over the test tables whose results are checked by properties rather than SQL."""

from __future__ import annotations

import glob
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from postlytics import jobs
from postlytics.plans import ingest
from postlytics.sources.files import read_topic
from postlytics.sources.tables import read_source, read_landed

from conftest import data_dir


def _hashable(row):
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def test_full_refresh_twice_gives_identical_tables(spark, scratch):
    root = data_dir("sf0.01")
    landed = {f: read_landed(spark, root, f) for f in ("pin", "geo", "user")}
    first = {tuple(r) for r in ingest.full_refresh(spark, landed, scratch).collect()}
    tables = ingest.read_clean_tables(spark, scratch)
    snapshot = {f: [_hashable(r) for r in tables[f].collect()] for f in tables}
    second = {tuple(r) for r in ingest.full_refresh(spark, landed, scratch).collect()}
    assert first == second
    assert first == {(f"{f}_clean", landed[f].count()) for f in ("pin", "geo", "user")}
    again = ingest.read_clean_tables(spark, scratch)
    for f in again:
        assert Counter(_hashable(r) for r in again[f].collect()) == Counter(snapshot[f])
    files = glob.glob(f"{scratch}/geo_clean/*.parquet")
    ts_type = pq.read_schema(files[0]).field("timestamp").type
    assert str(ts_type).startswith("timestamp[us")


def test_topic_partition_scan_reads_chosen_partitions(spark):
    root = data_dir("sf0.01")
    everything = jobs.topic_partition_scan(spark, root)
    zero = jobs.topic_partition_scan(spark, root, [0])
    assert everything.count() == read_landed(spark, root, "pin").count()
    assert zero.count() == everything.where(F.col("partition") == 0).count() > 0
    assert zero.where(F.col("partition") != 0).count() == 0


def test_read_topic_prunes_partition_folders(spark, scratch):
    rows = [(1, "A", 1.0, 2.0, "2020-01-01 00:00:00", 0), (2, "B", None, 2.0, None, 1)]
    df = spark.createDataFrame(rows, "ind bigint, country string, latitude double, longitude double, timestamp string, partition int")
    df.write.partitionBy("partition").json(f"{scratch}/posts.geo")
    from postlytics.schemas import GEO_RAW

    both = read_topic(spark, scratch, "posts.geo", GEO_RAW)
    assert sorted(tuple(r) for r in both.collect()) == sorted(rows)
    only0 = read_topic(spark, scratch, "posts.geo", GEO_RAW, partitions=[0])
    assert [tuple(r) for r in only0.collect()] == [rows[0]]


def test_approx_distinct_posters_within_bound(spark):
    root = data_dir("sf0.01")
    got = {r[0]: r[1] for r in jobs.approx_distinct_posters_by_country(spark, root).collect()}
    posts, geo = jobs.clean_posts(spark, root), jobs.clean_geo(spark, root)
    exact = posts.join(geo, "ind").groupBy("country").agg(F.countDistinct("poster_name").alias("n"))
    exact = {r[0]: r[1] for r in exact.collect()}
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        assert (got[country] == 0) if n == 0 else abs(got[country] - n) <= 0.15 * n


def test_approx_top_posters_bounds(spark):
    root = data_dir("sf0.01")
    got = {r[0]: r[1] for r in jobs.approx_top_posters(spark, root).collect()}
    posts = jobs.clean_posts(spark, root).where(F.col("poster_name").isNotNull())
    total = posts.count()
    exact = {r[0]: r[1] for r in posts.groupBy("poster_name").count().collect()}
    assert len(got) <= 20
    for name, n in exact.items():
        if n > 0.05 * total:
            assert name in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.01 * total


def test_category_classifier_learns_when_text_carries_the_category(spark):
    import random

    from postlytics.plans import modeling
    from postlytics.schemas import PIN_CLEAN

    rng = random.Random(3)
    words = {"baking": ["flour", "oven", "crumb"], "travel": ["train", "map", "harbour"], "fitness": ["squat", "run", "sweat"]}
    rows = []
    # Made-up posts for the test: each title draws from its category's words plus filler.
    for i in range(900):
        cat = rng.choice(sorted(words))
        title = " ".join(rng.choice(words[cat]) for _ in range(3)) + " " + rng.choice(["keha", "isra", "zogor"])
        rows.append((i, None, title, None, None, None, None, None, None, None, cat))
    rows += [(1000 + i, None, "oven flour crumb", None, None, None, None, None, None, None, None) for i in range(5)]
    posts = spark.createDataFrame(rows, PIN_CLEAN)
    model = modeling.train_category_model(posts)
    assert model.holdout_accuracy > 0.9 > model.holdout_majority
    filled = modeling.fill_categories(posts, model)
    assert {r[0] for r in filled.where("category IS NULL").select("filled_category").collect()} == {"baking"}


def test_category_classifier_learns_from_the_held_out_posts_too(spark):
    from postlytics.plans import modeling

    # Made-up posts for the test: one category occurs in held-out posts only.
    posts = spark.range(300).select(F.col("id").cast("int").alias("ind")).withColumn("held", modeling.in_holdout())
    posts = posts.select(
        "ind", F.when(F.col("held"), "wool needle yarn").otherwise("oven flour crumb").alias("title"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("string").alias("tag_list"),
        F.when(F.col("held"), "knitting").otherwise("baking").alias("category"),
    )
    held = posts.where(modeling.in_holdout())
    filled = modeling.fill_categories(held, modeling.train_category_model(posts))
    assert {r[0] for r in filled.select("predicted_category").distinct().collect()} == {"knitting"}


def test_category_classifier_is_no_worse_than_guessing_on_the_tables(spark):
    from postlytics.plans import modeling

    posts = jobs.clean_posts(spark, data_dir("sf0.01"))
    model = modeling.train_category_model(posts)
    assert model.holdout_accuracy >= model.holdout_majority - 0.02
    filled = modeling.fill_categories(posts, model)
    assert filled.count() == posts.count()
    assert filled.where(F.col("filled_category").isNull()).count() == 0


def test_location_clusters_cover_valid_points(spark):
    root = data_dir("sf0.01")
    out = jobs.location_clusters(spark, root, k=5)
    geo = jobs.clean_geo(spark, root)
    valid = geo.where(
        F.col("coordinates")[0].between(-90, 90) & F.col("coordinates")[1].between(-180, 180)
    ).count()
    assert out.count() == valid
    assert {r[0] for r in out.select("cluster").distinct().collect()} <= set(range(5))


def test_land_keyed_stream_equals_good_messages(spark):
    root = data_dir("sf0.01")
    landed = jobs.land_keyed_stream(spark, root)
    decoded = jobs.decode_keyed_messages(spark, root).where(~F.col("corrupt"))
    columns = ["stream_name", "ind", "value"]
    assert landed.select(columns).exceptAll(decoded.select(columns)).count() == 0
    assert decoded.select(columns).exceptAll(landed.select(columns)).count() == 0


def test_sql_over_views_answers_caller_sql(spark):
    root = data_dir("sf0.01")
    out = jobs.sql_over_views(spark, root, "SELECT COUNT(*) AS n FROM pin")
    assert out.first()["n"] == read_landed(spark, root, "pin").count()


def test_catalog_scan_reads_back_the_clean_posts(spark):
    root = data_dir("sf0.001")
    back = jobs.catalog_scan(spark, root)
    direct = jobs.clean_posts(spark, root)
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_send_messages_runs_on_every_partition(spark, scratch):
    import os

    from postlytics.plans.ingest import send_messages, topic_messages_of
    from postlytics.sources.tables import read_source

    msgs = topic_messages_of({"geo": read_source(spark, data_dir("sf0.001"), "geo")}).repartition(3)

    def sender(rows):
        # Stands in for a client: writes what it would send to a file per task.
        rows = list(rows)
        with open(os.path.join(scratch, f"{os.getpid()}-{id(rows)}.txt"), "w") as fh:
            fh.write("\n".join(r["payload"] for r in rows))

    send_messages(msgs, sender)
    sent = []
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name)) as fh:
            sent.extend(line for line in fh.read().split("\n") if line)
    assert len(sent) == msgs.count()


def test_read_json_keeps_malformed_lines_visible(spark, scratch):
    import os

    from postlytics.schemas import GEO_RAW
    from postlytics.sources.files import read_json

    os.makedirs(f"{scratch}/t", exist_ok=True)
    with open(f"{scratch}/t/part-0.json", "w") as fh:
        # Made-up landed lines for the test: one good record, one cut short.
        fh.write('{"ind": 1, "country": "A", "latitude": 1.5, "longitude": null, "timestamp": "2020-01-01 00:00:00"}\n')
        fh.write('{"ind": 2, "country": "B", "lat\n')
    rows = read_json(spark, f"{scratch}/t", GEO_RAW, corrupt_column="_corrupt").collect()
    rows = sorted(rows, key=lambda r: r["_corrupt"] is not None)
    assert rows[0]["ind"] == 1 and rows[0]["_corrupt"] is None
    assert rows[1]["_corrupt"].startswith('{"ind": 2')


def test_read_named_format_reads_parquet_and_json(spark, scratch):
    from postlytics.sources.files import read_named_format

    df = spark.createDataFrame([(1, "a")], "k int, v string")
    df.write.json(f"{scratch}/j")
    df.write.parquet(f"{scratch}/p")
    assert read_named_format(spark, f"{scratch}/p", "parquet").collect() == df.collect()
    got = read_named_format(spark, f"{scratch}/j", "json", schema=df.schema).collect()
    assert got == df.collect()


def test_location_clusters_assign_points_to_nearest_center(spark):
    out = jobs.location_clusters(spark, data_dir("sf0.01"), k=5)
    centers = {r[0]: (r[1], r[2]) for r in out.groupBy("cluster").agg(F.avg("latitude"), F.avg("longitude")).collect()}
    points = out.collect()

    def nearest(lat, lon):
        return min(centers, key=lambda c: (centers[c][0] - lat) ** 2 + (centers[c][1] - lon) ** 2)

    agree = sum(1 for p in points if nearest(p["latitude"], p["longitude"]) == p["cluster"])
    assert agree >= 0.99 * len(points)


def test_keyed_publish_decodes_back_to_sources(spark):
    from postlytics.operators.envelopes import decode_keyed
    from postlytics.schemas import GEO_RAW

    root = data_dir("sf0.001")
    published = jobs.keyed_stream_publish(spark, root)
    msgs = published.select(
        "stream_name", F.lit("s").alias("shard_id"), F.lit("0").alias("sequence_number"),
        F.lit(None).cast("timestamp").alias("arrival_time"), "partition_key", "data",
    )
    decoded = decode_keyed(msgs).where((F.col("stream_name") == "posts-geo") & ~F.col("corrupt"))
    back = decoded.select(F.from_json("value", GEO_RAW).alias("r")).select("r.*")
    source = spark.read.schema(GEO_RAW).parquet(f"{root}/geo_source.parquet")
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0
    keys = {r[0] for r in published.where(F.col("stream_name") == "posts-geo").select("partition_key").distinct().collect()}
    assert keys == {"partition-2"}


def test_year_filter_reaches_the_refreshed_scan(spark, scratch):
    from postlytics.functions import in_years

    root = data_dir("sf0.01")
    landed = {f: read_landed(spark, root, f) for f in ("pin", "geo", "user")}
    ingest.full_refresh(spark, landed, scratch)
    geo = ingest.read_clean_tables(spark, scratch)["geo"]
    filtered = geo.where(in_years("timestamp", 2018, 2023))
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan and "LessThan(timestamp" in plan
    expected = jobs.clean_geo(spark, root).where(in_years("timestamp", 2018, 2023))
    assert filtered.count() == expected.count()


def test_read_jdbc_asks_for_parallel_key_ranges(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    from postlytics.sources.jdbc import read_jdbc

    calls = []

    def fake_jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None,
                  predicates=None, properties=None):
        # Stands in for a database: records the request, answers the bounds probe with made-up bounds.
        calls.append(dict(table=table, column=column, lower=lowerBound, upper=upperBound, parts=numPartitions))
        if table.startswith("(SELECT MIN"):
            return spark.createDataFrame([(3, 9001)], "lo long, hi long")
        return spark.createDataFrame([(1,)], "index long")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    read_jdbc(spark, "jdbc:mysql://db", "pin", "index", partitions=16)
    assert calls[0]["table"].startswith("(SELECT MIN(`index`)")
    assert calls[1] == dict(table="pin", column="index", lower=3, upper=9001, parts=16)
    read_jdbc(spark, "jdbc:test://db", "geo", "ind", partitions=4, bounds=(0, 0))
    assert calls[2] == dict(table="geo", column="ind", lower=0, upper=1, parts=4)


def test_write_messages_shapes_broker_records(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from postlytics.sources.tables import read_source

    seen = {}

    def fake_save(self, path=None, format=None, mode=None, partitionBy=None, **options):
        # Stands in for a broker: keeps what would be sent.
        seen["rows"] = self._df.collect()

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    msgs = ingest.topic_messages_of({"geo": read_source(spark, data_dir("sf0.001"), "geo")})
    ingest.write_messages(msgs, "unused", by="topic", kafka_options={"kafka.bootstrap.servers": "broker:9092"})
    rows = seen["rows"]
    assert len(rows) == msgs.count()
    assert set(rows[0].asDict()) == {"topic", "value"}
    assert {r["topic"] for r in rows} == {"posts.geo"}
    keyed = ingest.keyed_messages_of({"geo": read_source(spark, data_dir("sf0.001"), "geo")})
    ingest.write_messages(keyed, "unused", by="stream_name", kafka_options={"kafka.bootstrap.servers": "broker:9092"})
    assert {(r["topic"], r["key"]) for r in seen["rows"]} == {("posts-geo", "partition-2")}


def test_source_extract_returns_every_source_post(spark):
    root = data_dir("sf0.001")
    rows, source = jobs.source_extract(spark, root), read_source(spark, root, "pin")
    assert rows.exceptAll(source).count() == 0 and source.exceptAll(rows).count() == 0


def test_read_named_format_keeps_the_partition_of_landed_tables(spark, scratch):
    root = data_dir("sf0.001")
    landed = jobs.read_named_format(spark, root, name="pin_landed")
    assert landed.where("partition is not null").count() == landed.count() > 0
    landed.write.orc(f"{scratch}/table")
    again = jobs.read_named_format(spark, root, "orc", "pin_landed", f"{scratch}/table")
    assert again.exceptAll(landed).count() == 0


def test_upsert_into_an_existing_table_keeps_its_other_posts(spark):
    root = data_dir("sf0.001")
    # A made-up post that no message mentions.
    base = jobs.clean_posts(spark, root).limit(1).withColumn("ind", F.lit(-5))
    merged = jobs.upsert_posts_from_topic(spark, root, base)
    assert merged.where("ind = -5").count() == 1
    assert merged.where("ind <> -5").count() == jobs.upsert_posts_from_topic(spark, root).count()


def test_full_refresh_replaces_the_tables_at_its_target(spark, scratch):
    root = data_dir("sf0.001")
    for _ in range(2):
        jobs.full_refresh(spark, root, scratch)
    assert spark.read.parquet(f"{scratch}/pin_clean").count() == jobs.clean_posts(spark, root).count()


def test_reports_on_refreshed_tables_equal_reports_on_landed_feeds(spark, scratch):
    from postlytics.plans import reports

    root = data_dir("sf0.01")
    landed = {f: read_landed(spark, root, f) for f in ("pin", "geo", "user")}
    ingest.full_refresh(spark, landed, scratch)
    for report, job in ((reports.top_country_categories, jobs.top_country_categories),
                        (reports.median_followers_by_age_and_join_year, jobs.median_followers_by_age_and_join_year),
                        (reports.post_profile_wide, jobs.post_profile_wide)):
        stored = ingest.report_on_clean_tables(spark, scratch, report)
        direct = job(spark, root)
        assert stored.exceptAll(direct).count() == 0 and direct.exceptAll(stored).count() == 0


def test_refresh_is_repeated_after_a_failure_but_not_for_a_wrong_path(spark, scratch):
    tries = []

    def unsteady():
        tries.append(1)
        if len(tries) < 3:
            raise RuntimeError("made up")
        return spark.range(1)

    assert ingest.run_with_retries(unsteady, wait_s=0).count() == 1 and len(tries) == 3
    with pytest.raises(AnalysisException):
        ingest.run_with_retries(lambda: tries.append(1) or spark.read.parquet(f"{scratch}/nothing"), wait_s=0)
    assert len(tries) == 4
