"""Token counts of whole texts from a cache of counts per distinct content.

The cache is a Parquet table of (tokenizer digest, content digest, count). A run
digests every text, encodes only the distinct contents that the cache lacks for
this vocabulary, appends their counts, and looks all rows up. Re-counting a
corpus after new crawls therefore costs one encoding per new text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm import bpe
from postlytics.llm.storage import stored

CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def token_counts(docs: DataFrame, vocabulary_path: str, cache: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``cache`` is the path of the cache, made if it is missing. Contents are
    normalised only where counts cannot change: a NULL text counts as an empty
    one. Repeated rows and ids give one output row each; other columns of
    ``docs`` are left out.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(bpe.read_definition(vocabulary_path).encode()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.unhex(F.sha2(text.cast("binary"), 256))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def known() -> DataFrame:
        # Two runs may have appended the same content; both counted it alike.
        stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
        return stored.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))

    misses = (
        docs.select(content.alias("content"), text.alias("text"))
        .join(known(), "content", "left_anti")
        .dropDuplicates(["content"])
    )
    misses.select(
        F.lit(version).alias("tokenizer"), "content", bpe.count(spark, F.col("text"), vocabulary_path).alias("n_tokens")
    ).write.mode("append").parquet(cache)
    rows = docs.select(F.col(id_col), F.octet_length(text).cast("long").alias("n_bytes"), content.alias("content"))
    # A stored side lets Spark split the rows of a text that a large part of the corpus repeats.
    return rows.join(stored(known(), "token_counts"), "content").select(id_col, "n_bytes", "n_tokens")
