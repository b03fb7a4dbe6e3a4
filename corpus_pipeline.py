"""From crawled documents to token ids: the corpus pipeline, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, sf_dir), where
``sf_dir`` holds the tables, and returns the documents it keeps; its result is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import bpe, decontamination, jobs, simhash, substrings, toxicity
from postlytics.llm.storage import stored
from postlytics.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not hold for toxic."""
    chain = toxicity.fit(docs, jobs.unfit_labels(spark, sf_dir), jobs.UNFIT)
    return toxicity.without_category(docs, chain, "toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each passage of 35 words and more left only where it occurs first."""
    return substrings.with_repeats_removed(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its exact text."""
    rows = docs.select("doc_id", "lang", "source", "text", bpe.encode(spark, F.col("text"), jobs.byte_bpe()).alias("ids"))
    exact = bpe.decode(spark, F.col("ids"), jobs.byte_bpe()) == F.coalesce("text", F.lit(""))
    return rows.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
