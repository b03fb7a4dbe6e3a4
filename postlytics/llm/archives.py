"""Crawled pages as WARC records, equal payloads stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.storage import stored


def page_records(pages: DataFrame, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """One record per page, with the columns that the ``warc`` format writes.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    largest id keeps the payload as a response; the others become revisits of it.
    A NULL text is an empty payload. Pages with a NULL id come last in that order. Other
    columns are left out.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    key = [F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size")]
    keys = pages.select("id", *key).where(F.col("size") >= least_bytes)
    groups = stored(keys.groupBy("sha1", "size").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "warc")
    later = keys.join(groups, ["sha1", "size"]).where(~F.col("id").eqNullSafe(F.col("first")))
    later = stored(later.select(F.col("id").alias("_id"), F.col("sha1").alias("_sha1"), "first").distinct(), "warc")
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.sha1(payload) == F.col("_sha1"))
    urn = F.lit("<urn:page:")
    return pages.join(later, same, "left").select(
        F.concat(urn, F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")).alias("record_id"),
        F.when(F.col("first").isNull(), "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"),
        F.concat(urn, F.col("first").cast("string"), F.lit(">")).alias("refers_to"),
        payload.alias("payload"),
    )
