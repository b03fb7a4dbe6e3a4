"""The operators of this subpackage applied to whole tables, as functions of (spark, root).

``root`` holds one Parquet table per name. Vocabulary files lie in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlytics.llm import (
    archives, bpe, decontamination, embeddings, licenses, masked_lm, simhash, substrings, token_counts, toxicity, urls, warc,
)
from postlytics.session import work_dir
from postlytics.sources.tables import read_table

#: Tokens that a training context holds.
CONTEXT = 1024
#: What makes a text unfit for training, in the order of the classifier chain.
UNFIT = ["junk", "toxic"]
#: Addresses decided by hand.
URL_RULES = [
    urls.Rule("allow", "org"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"), urls.Rule("block", "com", "/de/"),
]


def byte_bpe() -> str:
    """The path of the byte-level BPE vocabulary."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the text."""
    ids = bpe.encode(spark, F.col("text"), byte_bpe())
    docs = read_table(spark, root, "documents").select("doc_id", ids.alias("ids"))
    text = bpe.decode(spark, F.col("ids"), byte_bpe())
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(text.cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows one training context.

    ``cache`` keeps counts between runs; without it a run starts a new cache.
    """
    cache = cache or work_dir(spark, "token_counts")
    counts = token_counts.token_counts(read_table(spark, root, "documents"), byte_bpe(), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its passages of 35 words and more that occur elsewhere too."""
    cut = substrings.remove_repeated(read_table(spark, root, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that it holds."""
    return decontamination.leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.license_matches(read_table(spark, root, "documents"), licenses.notices(spark))


def unfit_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labelled documents with a 0/1 column for every category of ``UNFIT``."""
    return read_table(spark, root, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The probabilities that each document is junk and that it is toxic, learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    chain = toxicity.fit(docs, unfit_labels(spark, root), UNFIT)
    return chain.score(docs.select("doc_id", "text")).drop("text").withColumn("toxic", F.col("p_toxic") >= 0.5)


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, and whether it stays as its group's representative."""
    return embeddings.near_duplicates(read_table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives and read back: what each record says, payloads verified."""
    path = warc.shared_path(spark, work_dir(spark, "archives"))
    warc.register(spark)
    archives.page_records(read_table(spark, root, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").option("verify", "true").schema(
        "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long"
    ).load(path)

    def page(column: str):
        return F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return records.where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How predictable every document is for a network trained on all of them."""
    return masked_lm.scores(read_table(spark, root, "documents"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page is wanted, judged by its address: by ``URL_RULES``, else by the model of the built-in examples."""
    model = urls.fit(spark.createDataFrame(urls.labelled_urls(), "url string, blocked int"))
    return urls.judged(read_table(spark, root, "pages"), URL_RULES, model)
