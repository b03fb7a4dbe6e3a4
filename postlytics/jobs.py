"""Every report and job as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the service's tables as Parquet
(``pin_landed.parquet``, ``topic_messages.parquet`` ...). Each function reads
what it needs with declared schemas, builds the plan from the library's
operators and returns a DataFrame. Jobs that write (landing, refreshing,
publishing, streaming) write under a new folder inside the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics import schemas as S
from postlytics.operators import envelopes
from postlytics.operators.cleaning import CLEANERS
from postlytics.operators.relational import aligned_sample as draw_aligned_sample
from postlytics.plans import (
    daily, dashboards, erasure, estimates, ingest, messages, modeling, operations, quality, reports, resend,
)
from postlytics.session import work_dir
from postlytics.sources.catalog import load_tables, register_views, save_table
from postlytics.sources.files import read_named_format as read_format
from postlytics.sources.files import read_topic
from postlytics.sources.tables import message_stream, read_landed, read_messages, read_source, source_stream, table_path
from postlytics.streaming import aggregates, history, joins, landing, merge, profiles, publishing, trends
from postlytics.streaming.records import clean_post_records
from postlytics.streaming.sinks import UpdateLog


def _clean(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return CLEANERS[feed](read_landed(spark, root, feed))


def _landed(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {feed: read_landed(spark, root, feed) for feed in S.FEEDS}


def _sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {feed: read_source(spark, root, feed) for feed in S.FEEDS}


# ---------------------------------------------------------------- cleaning and ingestion


def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """Landed post records cleaned into the post table."""
    return _clean(spark, root, "pin")


def clean_geo(spark: SparkSession, root: str) -> DataFrame:
    """Landed location records cleaned into the location table."""
    return _clean(spark, root, "geo")


def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """Landed user records cleaned into the user table."""
    return _clean(spark, root, "user")


def full_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The daily refresh: clean every landed record and replace the three clean tables.

    ``target`` is the folder whose tables are replaced; without it a run writes to a new folder.
    """
    target = target or work_dir(spark, "full_refresh")
    return ingest.run_with_retries(lambda: ingest.full_refresh(spark, _landed(spark, root), target))


def daily_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The daily job: refresh the clean tables, then replace the stored table of each of the ten reports.

    ``target`` is the folder whose tables are replaced; without it a run writes to a new folder.
    Returns the rows of all reports in one table.
    """
    target = target or work_dir(spark, "daily_reports")
    return ingest.run_with_retries(lambda: daily.refresh_and_report(spark, _landed(spark, root), target))


def erase_posters(spark: SparkSession, root: str, posters: list[str] | None = None) -> DataFrame:
    """Write the landed tables without the posts of ``posters`` and refresh the clean tables from them.

    Without ``posters`` the poster with the most landed rows goes. Returns the rows removed
    per post number. The new tables lie beside each other in a new folder, ready to replace the old ones.
    """
    out = work_dir(spark, "erase_posters")
    landed = _landed(spark, root)
    names = erasure.busiest_poster(landed["pin"]) if posters is None else posters
    erasure.posts_of(names, read_source(spark, root, "pin"), landed["pin"]).write.parquet(f"{out}/erased")
    erased = spark.read.schema("ind long").parquet(f"{out}/erased")
    for feed, rows in erasure.without_posts(landed, erased).items():
        rows.write.parquet(table_path(out, f"{feed}_landed"))
    ingest.full_refresh(spark, _landed(spark, out), f"{out}/clean")
    return erasure.removed_rows(landed, erased)


def catalog_scan(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the clean post table, then read it back from the catalog by name."""
    name = S.CLEAN_TABLES["pin"]
    save_table(_clean(spark, root, "pin"), name, f"{work_dir(spark, 'catalog_scan')}/{name}")
    return load_tables(spark, [name])[name]


def topic_partition_scan(spark: SparkSession, root: str, partitions: list[int] | None = None) -> DataFrame:
    """Landed post records of the chosen topic partitions (all by default)."""
    return ingest.topic_partition_scan(read_landed(spark, root, "pin"), partitions)


def source_extract(spark: SparkSession, root: str) -> DataFrame:
    """The three source tables read in full; the post table is returned, the others written beside it.

    Against the service database use ``plans.ingest.extract_jdbc``, which reads
    each table in parallel post-number ranges.
    """
    sources = _sources(spark, root)
    out = work_dir(spark, "source_extract")
    for feed in ("geo", "user"):
        sources[feed].write.parquet(f"{out}/{feed}_source")
    return sources["pin"]


def aligned_sample(spark: SparkSession, root: str, n: int = 11001, seed: int = 42) -> DataFrame:
    """Seeded draws with replacement taking the same post from all three source tables.

    The drawn rows of each table are written beside the draws.
    """
    src = _sources(spark, root)
    sample = draw_aligned_sample(src["pin"], src["geo"], src["user"], n=n, seed=seed)
    out = work_dir(spark, "aligned_sample")
    for feed in S.FEEDS:
        getattr(sample, feed).write.parquet(f"{out}/{feed}")
    return sample.draws


def topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Every source row as a topic message, written offline and read back."""
    out = work_dir(spark, "topic_publish")
    ingest.write_messages(ingest.topic_messages_of(_sources(spark, root)), out, by="topic")
    return spark.read.parquet(out).select("topic", "ind", "payload")


def keyed_stream_publish(spark: SparkSession, root: str) -> DataFrame:
    """Every source row as a keyed-stream message, written offline and read back."""
    out = work_dir(spark, "keyed_stream_publish")
    ingest.write_messages(ingest.keyed_messages_of(_sources(spark, root)), out, by="stream_name")
    return spark.read.parquet(out).select("stream_name", "partition_key", "ind", "data")


def _write_with_quarantine(spark: SparkSession, decoded: DataFrame, job: str, columns: list[str], text: str) -> DataFrame:
    """Write decoded messages once, split by ``corrupt``; the ``corrupt=true`` part is the quarantine table.

    The quarantine keeps each message's ``text`` as ``message``, for inspection and replay.
    """
    out = work_dir(spark, job)
    table = decoded.select(*columns, F.when(F.col("corrupt"), F.col(text)).alias("message"))
    table.write.partitionBy("corrupt").parquet(out)
    return spark.read.schema(table.schema).parquet(out).select(*columns)


def decode_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records recovered from topic envelopes; corrupt messages land in their own quarantine partition."""
    decoded = envelopes.decode_topic(read_messages(spark, root))
    columns = ["topic", "partition", "offset", "record_no", "ind", "value", "corrupt"]
    return _write_with_quarantine(spark, decoded, "decode_topic_messages", columns, "payload")


def decode_keyed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Records recovered from keyed-stream messages; corrupt ones land in their own quarantine partition."""
    decoded = envelopes.decode_keyed(read_messages(spark, root, keyed=True))
    columns = ["stream_name", "shard_id", "sequence_number", "partition_key", "ind", "value", "corrupt"]
    return _write_with_quarantine(spark, decoded, "decode_keyed_messages", columns, "data")


def post_page_slice(spark: SparkSession, root: str, offset: int = 0, n: int = 1000) -> DataFrame:
    """One page of source posts in post-number order."""
    return ingest.post_page_slice(read_source(spark, root, "pin"), offset, n)


def sql_over_views(spark: SparkSession, root: str, query: str | None = None) -> DataFrame:
    """Clean tables registered as views ``pin``, ``geo`` and ``user``, queried with caller SQL.

    Without ``query`` it answers the ten most frequent country and category pairs.
    """
    register_views({"pin": _clean(spark, root, "pin"), "geo": _clean(spark, root, "geo"), "user": _clean(spark, root, "user")})
    default = """
        SELECT p.category, g.country, COUNT(p.category) AS most_pop_cat
        FROM pin p JOIN geo g ON p.ind = g.ind
        GROUP BY g.country, p.category
        ORDER BY most_pop_cat DESC, g.country ASC NULLS LAST, p.category ASC NULLS LAST
        LIMIT 10"""
    return spark.sql(query or default)


def read_named_format(
    spark: SparkSession, root: str, fmt: str = "parquet", name: str = "geo_source", path: str | None = None
) -> DataFrame:
    """A stored table read in the caller-named format, from ``path`` if it lies elsewhere."""
    feed, _, stage = name.partition("_")
    schema = {"source": S.RAW, "landed": S.LANDED}.get(stage, {}).get(feed)
    return read_format(spark, path or table_path(root, name), fmt, schema=schema)


# ---------------------------------------------------------------- single operations


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed post records read from Parquet with the declared schema."""
    return read_landed(spark, root, "pin")


def null_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """Landed post records with every placeholder text in a string column set to NULL."""
    return operations.null_placeholders(read_landed(spark, root, "pin"))


def cast_columns(spark: SparkSession, root: str) -> DataFrame:
    """Landed post records with post number and download flag as int; unfit values become NULL."""
    return operations.cast_columns(read_landed(spark, root, "pin"))


def year_range_filter(spark: SparkSession, root: str) -> DataFrame:
    """Clean location records whose UTC post year lies in 2018 to 2023."""
    return operations.year_range_filter(_clean(spark, root, "geo"))


def age_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Clean user records with their age group."""
    return operations.age_bucket(_clean(spark, root, "user"))


# ---------------------------------------------------------------- reports over joined posts


def top_country_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` most frequent (country, category) pairs over all joined posts."""
    return reports.top_country_categories(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def category_counts_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Joined posts with a category per category and UTC post year within ``[first, last]``."""
    return reports.category_counts_by_year(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def poster_followers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Largest follower count of each (poster, country), most followed first, NULLs last."""
    return reports.poster_followers_by_country(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def top_poster_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The most followed poster(s) of each country, ties kept; a country with only NULLs keeps them."""
    return reports.top_poster_per_country(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def top_country_by_followers(spark: SparkSession, root: str) -> DataFrame:
    """One row: the country and follower count of the single most followed poster."""
    return reports.top_country_by_followers(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def top_category_per_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent category per user age group, ties kept; ``rank`` is always 1."""
    return reports.top_category_per_age_group(_clean(spark, root, "pin"), _clean(spark, root, "user"))


def median_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count of joined rows per user age group, age group ascending (NULL first)."""
    return reports.median_followers_by_age_group(_clean(spark, root, "pin"), _clean(spark, root, "user"))


def users_joined_by_year(spark: SparkSession, root: str) -> DataFrame:
    """User rows per UTC year of joining within ``[first, last]``, latest year first; no join."""
    return reports.users_joined_by_year(_clean(spark, root, "user"))


def median_followers_by_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per UTC year users joined, within ``[first, last]``."""
    return reports.median_followers_by_join_year(_clean(spark, root, "pin"), _clean(spark, root, "user"))


def median_followers_by_age_and_join_year(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count per age group and joining year; age group ascending, year descending."""
    return reports.median_followers_by_age_and_join_year(_clean(spark, root, "pin"), _clean(spark, root, "user"))


def exact_median_followers_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """Exact lower median (rank ``ceil(n/2)``) of follower counts per user age group."""
    return reports.exact_median_followers_by_age_group(_clean(spark, root, "pin"), _clean(spark, root, "user"))


def median_followers_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Median follower count of joined rows per country (NULL country a group)."""
    return reports.median_followers_by_country(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def median_followers_by_country_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Lower median follower count of joined rows per country and UTC post year."""
    return reports.median_followers_by_country_and_year(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def rank_posters_by_followers(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of every poster within their country by largest follower count."""
    return reports.rank_posters_by_followers(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def top_category_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Per country, every non-NULL category with the country's largest joined row count."""
    return reports.top_category_per_country(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def posts_by_country_and_year(spark: SparkSession, root: str) -> DataFrame:
    """Joined post rows per country and UTC post year (NULLs are groups)."""
    return reports.posts_by_country_and_year(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def category_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows per (country, category) and their share of the country's rows; NULL countries drop."""
    return reports.category_share_by_country(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def poster_yearly_peak_followers(spark: SparkSession, root: str) -> DataFrame:
    """Largest follower count of each poster per UTC post year (NULL poster and year are groups)."""
    return reports.poster_yearly_peak_followers(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def posting_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Joined posts per ISO day of week and UTC hour of the post time; NULL times drop."""
    return reports.posting_hour_profile(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def age_group_by_post_year(spark: SparkSession, root: str) -> DataFrame:
    """Joined location and user rows per user age group and UTC post year."""
    return reports.age_group_by_post_year(_clean(spark, root, "geo"), _clean(spark, root, "user"))


def post_profile_wide(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per matching post, location and user record (a*b*c rows per post number)."""
    return reports.post_profile_wide(_clean(spark, root, "pin"), _clean(spark, root, "geo"), _clean(spark, root, "user"))


def distinct_top_country_categories(spark: SparkSession, root: str) -> DataFrame:
    """``top_country_categories`` over exact-distinct post and location records."""
    return reports.distinct_top_country_categories(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def category_trend_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Joined posts per category and UTC post year, with the previous year's count and the change."""
    return reports.category_trend_by_year(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def poster_follower_history(spark: SparkSession, root: str) -> DataFrame:
    """Per poster: first and last post time, followers at each, and the change between them."""
    return reports.poster_follower_history(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def follower_concentration_by_country(spark: SparkSession, root: str) -> DataFrame:
    """How concentrated reach is in each country: share of summed peaks held by its top 1 % of posters."""
    return reports.follower_concentration_by_country(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def approx_distinct_posters_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct non-NULL poster names per country of joined posts (HyperLogLog++)."""
    return estimates.approx_distinct_posters_by_country(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


# ---------------------------------------------------------------- reports over posts or users alone


def approx_follower_quartiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate first, second and third quartile of follower counts per category."""
    return estimates.approx_follower_quartiles_by_category(_clean(spark, root, "pin"))


def approx_median_followers_by_category(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median follower count per category; rank error at most ``n / accuracy``."""
    return estimates.approx_median_followers_by_category(_clean(spark, root, "pin"), accuracy)


def approx_top_posters(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Up to ``k`` posters with the most rows, estimated in one pass."""
    return estimates.approx_top_posters(_clean(spark, root, "pin"), k)


def media_mix_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Share of each media kind (image, video, story) within each category; NULLs form groups."""
    return reports.media_mix_by_category(_clean(spark, root, "pin"))


def poster_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per poster: landed rows, distinct posts, peak followers and distinct categories."""
    return reports.poster_activity_summary(_clean(spark, root, "pin"))


def follower_tier_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Posts per follower tier within each category."""
    return reports.follower_tier_distribution(_clean(spark, root, "pin"))


def tag_counts_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Uses of each tag within each category; tags are the trimmed, non-empty comma-separated parts."""
    return reports.tag_counts_by_category(_clean(spark, root, "pin"))


def join_cohort_monthly(spark: SparkSession, root: str) -> DataFrame:
    """User rows per first day of the UTC month of joining; NULL times drop."""
    return reports.join_cohort_monthly(_clean(spark, root, "user"))


def category_text_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train a category classifier on post text and fill in missing categories."""
    posts = _clean(spark, root, "pin")
    model = modeling.train_category_model(posts)
    return modeling.fill_categories(posts, model)


def location_clusters(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """k-means clusters of the landed post locations."""
    return modeling.location_clusters(_clean(spark, root, "geo"), k=k)


# ---------------------------------------------------------------- audits of the landed feeds


def placeholder_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows equal to each placeholder text, per string column, where there are any."""
    return quality.placeholder_audit(read_landed(spark, root, "pin"))


def parse_abbreviated_count(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-NULL raw follower text with the number it parses to (or NULL)."""
    return quality.parse_abbreviated_count(read_landed(spark, root, "pin"))


def follower_count_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw follower texts that do not parse to a number, with the rows holding each."""
    return quality.follower_count_parse_failures(read_landed(spark, root, "pin"))


def timestamp_parse_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records whose time text does not parse, also written to their own table."""
    bad = quality.timestamp_parse_quarantine(read_landed(spark, root, "geo"), read_landed(spark, root, "user"))
    out = work_dir(spark, "timestamp_quarantine")
    bad.write.parquet(out)
    return spark.read.parquet(out)


def coordinate_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed locations with a missing or impossible latitude or longitude."""
    return quality.coordinate_range_check(read_landed(spark, root, "geo"))


def age_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed user rows per age validity status."""
    return quality.age_anomaly_report(read_landed(spark, root, "user"))


def distinct_post_records(spark: SparkSession, root: str) -> DataFrame:
    """Landed post records without exact redeliveries, with how many copies landed."""
    return quality.distinct_post_records(read_landed(spark, root, "pin"))


def duplicate_delivery_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and delivery count n: posts landed exactly n times, and the rows they make."""
    return quality.duplicate_delivery_profile(_landed(spark, root))


def redelivery_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct posts, repeats and posts shared with other partitions, per feed and topic partition."""
    return quality.redelivery_by_partition(_landed(spark, root))


def feed_key_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Post numbers landed in some feeds but not all three, with where each appears."""
    return quality.feed_key_reconciliation(_landed(spark, root))


def source_landing_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: source rows, distinct landed posts, posts never landed, landed posts unknown to the source."""
    return quality.source_landing_coverage(_sources(spark, root), _landed(spark, root))


def category_text_variants(spark: SparkSession, root: str) -> DataFrame:
    """Categories that differ only by case or surrounding white space."""
    return quality.category_text_variants(read_landed(spark, root, "pin"))


def poster_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Poster names that appear with leading or trailing white space variants (case kept)."""
    return quality.poster_name_conflicts(read_landed(spark, root, "pin"))


# ---------------------------------------------------------------- message traffic (batch)


def topic_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages, first and last offset, and offsets in between that no message holds."""
    return messages.topic_offset_gaps(read_messages(spark, root))


def message_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and UTC day of sending: messages, late messages and the largest delay."""
    return messages.message_delay_profile(read_messages(spark, root))


def redelivered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: distinct payload texts and the rows beyond the first copy of each."""
    return messages.redelivered_messages(read_messages(spark, root))


def landed_vs_topic_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Good topic records against landed rows per topic and partition."""
    return messages.landed_vs_topic_reconciliation(read_messages(spark, root), _landed(spark, root))


def late_message_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages stored more than a minute after they were sent, with the delay in microseconds."""
    return messages.late_message_report(read_messages(spark, root))


def message_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Records of each topic and stream per field and JSON type they carry, to see a changed source early."""
    return messages.message_schema_profile(read_messages(spark, root), read_messages(spark, root, keyed=True))


# ---------------------------------------------------------------- dashboards


def post_report_cube(spark: SparkSession, root: str) -> DataFrame:
    """Posts, posters and largest follower count for every combination of country, category, age group and year."""
    return dashboards.post_report_cube(*(_clean(spark, root, feed) for feed in S.FEEDS))


def poster_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Posters still posting in the months after their first post, per month of first post."""
    return dashboards.poster_retention_cohorts(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def category_growth_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Joined posts per country, category and year, with the year before and the change."""
    return dashboards.category_growth_by_country(_clean(spark, root, "pin"), _clean(spark, root, "geo"))


def related_posts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every post up to ``k`` others that share its tags."""
    return dashboards.related_posts(_clean(spark, root, "pin"), k)


def nearby_posts(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every post the ``k`` other posts made nearest to it."""
    return dashboards.nearby_posts(read_landed(spark, root, "geo"), k)


def landed_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, NULLs, distinct values and the most frequent value of every column of the landed tables."""
    return quality.column_profile({f"{feed}_landed": rows for feed, rows in _landed(spark, root).items()})


# ---------------------------------------------------------------- sending again


def backfill_missing_records(spark: SparkSession, root: str) -> DataFrame:
    """Every source row that never landed, published again as a topic message."""
    out = work_dir(spark, "backfill_missing_records")
    ingest.write_messages(resend.missing_records(_sources(spark, root), _landed(spark, root)), out, by="topic")
    return spark.read.schema("ind long, payload string, topic string").parquet(out).select("topic", "ind", "payload")


def corrupt_message_replay(spark: SparkSession, root: str) -> DataFrame:
    """Every broken message of both feeds with the reason, set aside in a table; what can be recovered is sent again."""
    out = work_dir(spark, "corrupt_message_replay")
    broken = resend.broken_messages(read_messages(spark, root), read_messages(spark, root, keyed=True))
    broken.write.parquet(f"{out}/quarantine")
    kept = spark.read.schema(broken.schema).parquet(f"{out}/quarantine")
    ingest.write_messages(resend.recovered_messages(kept), f"{out}/messages", by="topic")
    return kept


# ---------------------------------------------------------------- streaming jobs


# Running results snapshot themselves every this many micro-batches.
COMPACT_EVERY = 100


def _drain(queries) -> None:
    landing.await_all(queries)


def land_topic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the topic stream as JSON lines per topic and partition; return the landed records."""
    out = work_dir(spark, "land_topic_stream")
    topics = list(S.TOPICS.values())
    _drain(
        landing.land_topics(
            message_stream(spark, root), f"{out}/topics", f"{out}/checkpoints", topics,
            quarantine_path=f"{out}/quarantine", available_now=True,
        )
    )
    keys = envelopes.topic_key_fields()
    parts = []
    for topic in topics:
        # From the path, since a topic without a good record has no partition folders.
        text = spark.read.schema("value string").text(f"{out}/topics/{topic}")
        partition = F.regexp_extract("_metadata.file_path", r"/partition=(\d+)/", 1)
        parts.append(
            text.select(
                F.lit(topic).alias("topic"),
                partition.try_cast("int").alias("partition"),
                F.get_json_object("value", f"$.{keys[topic]}").try_cast("long").alias("ind"),
                "value",
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def land_keyed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land the keyed streams as JSON lines per stream; return the landed records."""
    out = work_dir(spark, "land_keyed_stream")
    streams = list(S.STREAMS.values())
    _drain(
        landing.land_keyed_streams(
            message_stream(spark, root, keyed=True), f"{out}/streams", f"{out}/checkpoints", streams,
            quarantine_path=f"{out}/quarantine", available_now=True,
        )
    )
    keys = envelopes.stream_key_fields()
    parts = [
        spark.read.text(f"{out}/streams/{s}").select(
            F.lit(s).alias("stream_name"),
            F.get_json_object("value", f"$.{keys[s]}").try_cast("long").alias("ind"),
            "value",
        )
        for s in streams
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Land the location topic, then read its JSON-lines folder back with a declared schema."""
    out = work_dir(spark, "json_scan")
    topic = S.TOPICS["geo"]
    _drain(landing.land_topics(message_stream(spark, root), out, f"{out}/_checkpoints", [topic], available_now=True))
    return read_topic(spark, out, topic, S.GEO_RAW).select(
        "ind", "country", "latitude", "longitude", "timestamp", "partition"
    )


def streaming_clean_posts(spark: SparkSession, root: str) -> DataFrame:
    """Decode and clean post records from the topic stream into the clean post table."""
    out = work_dir(spark, "streaming_clean_posts")
    stream = message_stream(spark, root)
    q1 = aggregates.start_append(clean_post_records(stream), f"{out}/pin_clean", f"{out}/cp_clean", available_now=True)
    q2 = landing.quarantine(envelopes.decode_topic(stream), f"{out}/quarantine", f"{out}/cp_quarantine", available_now=True)
    _drain([q1, q2])
    return spark.read.schema(S.PIN_CLEAN).parquet(f"{out}/pin_clean")


def streaming_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running post records per category from the topic stream."""
    out = work_dir(spark, "streaming_category_counts")
    log = UpdateLog(f"{out}/counts", keys=["category"], compact_every=COMPACT_EVERY)
    _drain(log.start(aggregates.category_counts(message_stream(spark, root)), f"{out}/cp", available_now=True))
    return log.current(spark, ["category"])


def hourly_message_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per topic and hour of send time from the stream, late ones included."""
    out = work_dir(spark, "hourly_message_counts")
    log = UpdateLog(f"{out}/counts", keys=["topic", "window_start"], compact_every=COMPACT_EVERY)
    _drain(log.start(messages.hourly_message_counts(message_stream(spark, root)), f"{out}/cp", available_now=True))
    return log.current(spark, ["topic", "window_start"]).select("topic", "window_start", "window_end", "messages")


def watermarked_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly counts per topic written once their window closes under a two-hour watermark."""
    out = work_dir(spark, "watermarked_hourly_counts")
    counts = aggregates.watermarked_hourly_counts(message_stream(spark, root))
    _drain(aggregates.start_append(counts, f"{out}/counts", f"{out}/cp", available_now=True))
    return spark.read.parquet(f"{out}/counts")


def active_posters_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct posters per hour of send time from the post stream, for hours the watermark closed."""
    out = work_dir(spark, "active_posters_by_hour")
    hours = aggregates.active_posters_by_hour(message_stream(spark, root))
    _drain(aggregates.start_append(hours, f"{out}/hours", f"{out}/cp", available_now=True))
    return spark.read.parquet(f"{out}/hours")


def streaming_dedup_records(spark: SparkSession, root: str) -> DataFrame:
    """First delivery time and delivery count of every post record per topic."""
    out = work_dir(spark, "streaming_dedup_records")
    log = UpdateLog(f"{out}/firsts", keys=["topic", "ind"], compact_every=COMPACT_EVERY)
    _drain(log.start(aggregates.first_deliveries(message_stream(spark, root)), f"{out}/cp", available_now=True))
    return log.current(spark, ["topic", "ind"])


def keyed_stream_shard_load(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct partition keys per shard and hour from the keyed stream."""
    out = work_dir(spark, "keyed_stream_shard_load")
    keys = ["stream_name", "shard_id", "hour_start", "partition_key"]
    log = UpdateLog(f"{out}/load", keys=keys, compact_every=COMPACT_EVERY)
    agg = messages.records_per_key(message_stream(spark, root, keyed=True))
    _drain(log.start(agg, f"{out}/cp", available_now=True))
    return messages.shard_load(log.current(spark, keys))


def stream_join_post_geo(spark: SparkSession, root: str) -> DataFrame:
    """Post and location records of one post stored within ten minutes of each other.

    The stream lands both sides exactly once and the join reads all that has
    landed, so a record that arrives days late still finds its partners.
    """
    out = work_dir(spark, "stream_join_post_geo")
    records = joins.post_and_geo_records(message_stream(spark, root))
    _drain(aggregates.start_append(records, f"{out}/records", f"{out}/cp", available_now=True))
    return joins.pairs_within(spark.read.parquet(f"{out}/records"))


def stream_enrich_country(spark: SparkSession, root: str) -> DataFrame:
    """Post records from the stream with their country from the location source table."""
    out = work_dir(spark, "stream_enrich_country")
    enriched = joins.enrich_country(message_stream(spark, root), read_source(spark, root, "geo"))
    _drain(aggregates.start_append(enriched, f"{out}/enriched", f"{out}/cp", available_now=True))
    return spark.read.parquet(f"{out}/enriched")


def poster_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Posting sessions per poster, split by 30-minute gaps in send time.

    The stream lands each good post record's poster and send time exactly
    once; sessions are then cut over everything landed (chunked by hour, so a
    busy poster is spread over many tasks), and a session still open when the
    stream pauses is reported with the records so far.
    """
    out = work_dir(spark, "poster_sessions")
    times = aggregates.poster_send_times(message_stream(spark, root))
    _drain(aggregates.start_append(times, f"{out}/times", f"{out}/cp", available_now=True))
    return aggregates.sessions_by_gap(spark.read.parquet(f"{out}/times"))


def upsert_posts_from_topic(spark: SparkSession, root: str, base: DataFrame | None = None) -> DataFrame:
    """Merge post records from the topic stream into a post table keyed by post number.

    ``base`` is an existing clean post table; its rows give way to any record from the topic.
    """
    out = work_dir(spark, "upsert_posts_from_topic")
    _drain(merge.start_upsert(message_stream(spark, root), f"{out}/posts", f"{out}/cp", available_now=True))
    return merge.current_posts(spark, f"{out}/posts", base)


def current_post_profiles(spark: SparkSession, root: str) -> DataFrame:
    """One current row per post: the source tables, then every record that arrived on the three topics merged in.

    Corrupt messages are set aside beside the table.
    """
    out = work_dir(spark, "current_post_profiles")
    profiles.load_sources(_sources(spark, root), f"{out}/profiles")
    stream = message_stream(spark, root)
    merging = profiles.start_merging(stream, f"{out}/profiles", f"{out}/cp", available_now=True)
    corrupt = landing.quarantine(envelopes.decode_topic(stream), f"{out}/quarantine", f"{out}/cp_quarantine", available_now=True)
    _drain([merging, corrupt])
    return profiles.current_profiles(spark, f"{out}/profiles")


def post_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state each post's profile went through as records of the three topics arrived.

    Corrupt messages are set aside beside the table.
    """
    out = work_dir(spark, "post_profile_history")
    stream = message_stream(spark, root)
    recording = history.start_recording(stream, f"{out}/parts", f"{out}/cp", available_now=True)
    corrupt = landing.quarantine(envelopes.decode_topic(stream), f"{out}/quarantine", f"{out}/cp_quarantine", available_now=True)
    _drain([recording, corrupt])
    return history.profile_history(spark, f"{out}/parts")


def trending_tags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` tags most posts used in each 24 hours from a whole hour on, from the post stream."""
    out = work_dir(spark, "trending_tags")
    uses = trends.tag_uses(message_stream(spark, root))
    _drain(aggregates.start_append(uses, f"{out}/uses", f"{out}/cp", available_now=True))
    return trends.trending_tags(spark.read.schema(uses.schema).parquet(f"{out}/uses"), k)


def keyed_stream_clean_tables(spark: SparkSession, root: str) -> DataFrame:
    """The records of all three keyed streams, cleaned and appended to the three clean tables, read back side by side."""
    out = work_dir(spark, "keyed_stream_clean_tables")
    stream = message_stream(spark, root, keyed=True)
    _drain(landing.clean_keyed_streams(stream, out, f"{out}/_checkpoints", available_now=True))
    return landing.read_clean_keyed_tables(spark, out)


def continuous_publish(spark: SparkSession, root: str) -> DataFrame:
    """Every source row, read as a stream, as a message on its topic and on its keyed stream."""
    out = work_dir(spark, "continuous_publish")
    sent = {feed: publishing.messages_for_both_routes(source_stream(spark, root, feed), feed) for feed in S.FEEDS}
    _drain([
        publishing.start_publishing(messages, f"{out}/cp_{feed}", f"{out}/{feed}", available_now=True)
        for feed, messages in sent.items()
    ])
    parts = [spark.read.schema(messages.schema).parquet(f"{out}/{feed}") for feed, messages in sent.items()]
    return parts[0].union(parts[1]).union(parts[2])
