"""The operators as jobs over whole tables, and the corpus pipeline, on small made-up tables with odd rows and columns."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from postlytics.llm import bpe, embeddings, jobs, warc

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(chance: random.Random, size: int) -> str:
    """Made-up words."""
    return " ".join("".join(chance.choices(LETTERS, k=chance.randint(2, 7))) for _ in range(size))


def save(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_jobs_return_counts_and_digests(spark, scratch):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(jobs.byte_bpe())
    chance = random.Random(1)
    passage = prose(chance, 40)
    texts = [None, "", " \t", "Ünder 漢字 😀", passage, f"so\n{passage}  end", prose(chance, 1500)]
    save(spark, scratch, "documents", [(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids int, _digest string")
    plain = [t or "" for t in texts]
    ids = [library.encode(t, add_special_tokens=False).ids for t in plain]
    got = {r.doc_id: tuple(r)[1:] for r in jobs.encoded_documents(spark, scratch).collect()}
    assert got == {i: (len(x), sha256(",".join(map(str, x))), sha256(t)) for i, (x, t) in enumerate(zip(ids, plain))}
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in jobs.document_token_counts(spark, scratch).collect()}
    assert counts == {i: (len(t.encode()), len(x), len(x) > 1024) for i, (x, t) in enumerate(zip(ids, plain))}
    kept = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.documents_without_repeats(spark, scratch).collect()}
    words = [t.split(" ") if i == 6 else t.split() for i, t in enumerate(plain)]
    left = [w if i not in (4, 5) else ["so", "end"] if i == 5 else [] for i, w in enumerate(words)]
    assert kept == {i: (len(w), len(w) - len(s), sha256(" ".join(s))) for i, (w, s) in enumerate(zip(words, left))}
    near = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_documents(spark, scratch).collect()}
    assert near[0] == near[1] == near[2] == ("0" * 16, 0) and len(near[6][0]) == 16 and near[6][1] == 6


def test_archived_pages_name_the_page_they_repeat(spark, scratch):
    html = ["<p>a</p>", None, "<p>a</p>", "é", "", "<p>a</p>"]
    rows = [(i, f"http://a.example/{i}", h, 5, "x") for i, h in enumerate(html)]
    save(spark, scratch, "pages", rows, "page_id long, url string, html string, first int, id string")
    got = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, scratch).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, text in enumerate(h or "" for h in html):
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        kind = ("response", None) if last[text] == i else ("revisit", last[text])
        assert got[i] == (len(text.encode()), digest, *kind)


def test_archive_paths_keep_to_the_shared_file_system(spark):
    assert warc.shared_path(spark, "s3a://bucket/x") == "s3a://bucket/x"
    assert warc.shared_path(spark, "/a/b") == "file:/a/b"
    spark.conf.set("spark.hadoop.fs.defaultFS", "hdfs://names:8020/")
    try:
        assert warc.shared_path(spark, "/a/b") == "hdfs://names:8020/a/b"
    finally:
        spark.conf.unset("spark.hadoop.fs.defaultFS")
    store, path = warc.file_system("s3a://bucket/x/y")
    assert store.type_name == "s3" and path == "bucket/x/y"


def test_pipeline_drops_what_each_stage_is_for_and_keeps_the_rest(spark, scratch):
    chance = random.Random(4)
    item, passage = prose(chance, 20), prose(chance, 60)
    texts = {i: prose(chance, 80) for i in range(300)}
    toxic = {i for i in range(300) if i % 5 == 0}
    for i in toxic:
        texts[i] += " badword"
    texts[301] = texts[1]  # a copy
    texts[302] = f"{prose(chance, 200)} {item} {prose(chance, 200)}"  # a leaked benchmark item
    repeats = (303, 304, 305)
    own = {i: prose(chance, 60) for i in repeats}
    texts |= {i: f"{own[i]} {passage}" for i in repeats}
    texts |= {306: "", 307: None}
    rows = [(i, t, "en", "web", len(t or ""), "x", 1) for i, t in texts.items()]
    save(spark, scratch, "documents", rows, "doc_id long, text string, lang string, source string, n_chars long, _id string, first int")
    labels = [(i, int(i % 3 > 0), int(i in toxic)) for i in range(250)]  # the last ones are not labelled
    save(spark, scratch, "labels", labels, "doc_id long, quality int, toxic int")
    save(spark, scratch, "benchmark", [(1, item)], "item_id long, text string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch).columns[:5] == [
            "doc_id", "text", "lang", "source", "n_chars"], name
    done = corpus_pipeline.run(spark, scratch)
    rows = done.withColumn("text", bpe.decode(spark, F.col("ids"), jobs.byte_bpe())).collect()
    got = {r.doc_id: r.text for r in rows}
    want = {i: t or "" for i, t in texts.items() if i not in toxic | {301, 302, 307}}
    want |= {i: own[i] for i in repeats[1:]}  # the first keeps the passage
    assert {i: " ".join(t.split()) for i, t in got.items()} == want
    assert all(r.exact for r in rows) and len(rows) == len(got)
    assert os.path.exists(scratch)


def test_vectors_of_different_lengths_are_compared(spark):
    rows = [(5, [1.0, 2.0]), (3, [2.0, 4.0, 0.0]), (4, [1.0]), (2, [1.0, 0.0, 0.1]), (1, [0.0, 0.0, 7.0]), (0, [])]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {5: (1, 3), 3: (1, 3), 4: (1, 2), 2: (1, 2), 1: (0, 1), 0: (0, 0)}
