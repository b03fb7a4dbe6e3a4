"""Every operator against a brute-force version, an exact round trip or held-out accuracy, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from postlytics.llm import (
    archives, bpe, components, decontamination, embeddings, licenses, masked_lm, simhash, substrings, token_counts, toxicity, warc,
)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def prose(chance: random.Random, size: int) -> str:
    """Made-up words."""
    return " ".join("".join(chance.choices(LETTERS, k=chance.randint(2, 7))) for _ in range(size))


def odd_texts() -> list[str | None]:
    """Made-up texts with awkward white space, scripts, special strings and lengths."""
    parts = ["a", "don't", " 's", "  ", "\n", "\t ", "é", "漢字", "12", "!!", "<|endoftext|>", " ", "\u0085", "\x1c", "😀", "\r\n", " hello"]
    chance = random.Random(3)
    mixed = ["".join(chance.choices(parts, k=chance.randint(1, 12))) for _ in range(300)]
    return [None, "", " ", "x" * 5000, "= " * 3000, *mixed, *mixed[:5]]


@pytest.fixture(scope="module")
def library():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(VOCABULARY)


def test_encoding_equals_the_library_and_decodes_back(spark, library):
    texts = odd_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    df = df.select("id", "text", bpe.encode(spark, F.col("text"), VOCABULARY).alias("ids"))
    rows = df.withColumn("back", bpe.decode(spark, F.col("ids"), VOCABULARY)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids and row.back == library.decode(ids, skip_special_tokens=False) == (row.text or "")


def test_token_counts_encode_only_what_the_cache_lacks(spark, library, scratch):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    for _ in range(2):
        counts = token_counts.token_counts(docs, VOCABULARY, f"{scratch}/cache")
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts.collect()}
        plain = [t or "" for t in texts]
        assert got == {i: (len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in enumerate(plain)}
        assert spark.read.parquet(f"{scratch}/cache").count() == len(set(plain))


def brute_components(n: int, links: list[tuple[int, int]]) -> list[int]:
    low = list(range(n))
    for _ in range(n):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(95, 91), (95, 95), (91, 95)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    low = brute_components(100, links)
    assert {tuple(r) for r in found.collect()} == {(i, c) for i, c in enumerate(low) if c != i}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def brute_fingerprint(text: str | None) -> int:
    raw = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode()
    words = raw.split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("paired", [32, 1])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)  # 1 sends every bucket of three through the finer variants
    chance = random.Random(5)
    texts = [None, "", "ONE", "one", "two Words", "É é"]
    for _ in range(12):
        words = prose(chance, 300).split()
        texts.append(" ".join(words))
        for _ in range(6):
            edited = list(words)
            edited[chance.randrange(300)] = "Edited"
            texts.append("\n".join(edited))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [brute_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    low = brute_components(len(texts), links)
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i].component_id for i in range(len(texts))] == low and len(set(low)) < len(texts) - 20
    kept = simhash.without_near_duplicates(docs.union(docs.limit(1)))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(set(low))


def test_only_the_near_duplicate_among_rows_of_one_id_goes(spark):
    chance = random.Random(11)
    copied, own = prose(chance, 50), prose(chance, 50)
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, own)], "doc_id long, text string")
    assert {tuple(r) for r in simhash.without_near_duplicates(docs).collect()} == {(1, copied), (2, own)}


def test_repeated_passages_equal_brute_force(spark):
    chance = random.Random(9)
    passages = [prose(chance, 60) for _ in range(5)]
    texts = [None, "", "few words", "la " * 80, passages[0]]
    for _ in range(40):
        texts.append("\n".join([prose(chance, chance.randint(0, 50)), chance.choice(passages), prose(chance, 20)]))
    texts += [passages[1].replace(" ", "  ", 3), texts[7], prose(chance, 3000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    counts = Counter()
    for t in texts:
        words = (t or "").split()
        counts.update(tuple(words[i:i + 35]) for i in range(len(words) - 34))
    rows = {r.doc_id: r for r in substrings.remove_repeated(docs.repartition(4)).collect()}
    for i, t in enumerate(texts):
        words = (t or "").split()
        gone = {j for k in range(len(words) - 34) if counts[tuple(words[k:k + 35])] > 1 for j in range(k, k + 35)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone))
        assert (rows[i].text or "").split() == [w for j, w in enumerate(words) if j not in gone]
    assert substrings.with_repeats_removed(docs).columns == docs.columns
    assert substrings.remove_repeated(docs.limit(0)).count() == 0


def test_leaks_are_found_in_long_documents_and_verified(spark):
    chance = random.Random(2)
    items = ["singleword", *(prose(chance, n) for n in (3, 5, 12, 30, 50)), None, ""]
    docs = [None, "", prose(chance, 4000)]
    for item in items[:6]:
        docs.append(prose(chance, 3000) + " " + item.upper() + "! " + prose(chance, 500))
    docs.append(prose(chance, 50) + " " + " ".join(items[5].split()[:46]))  # 42 of 46 shingles
    docs.append(" ".join(items[5].split()[:30]))  # 26 of 46
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(docs)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.leaked_items(frame, bench).collect()}
    assert found == {(i + 3, i) for i in range(6)} | {(9, 5)}
    assert decontamination.leaked_items(frame, bench.limit(0)).count() == 0


def test_leaks_of_items_without_an_id_or_with_a_shared_one_are_found(spark):
    chance = random.Random(12)
    items = [(None, prose(chance, 20)), (1, prose(chance, 20)), (1, prose(chance, 20))]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(items)], "doc_id long, text string")
    found = decontamination.leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(0, None, 1.0), (1, 1, 1.0), (2, 1, 1.0)} and len(found) == 3


def test_only_the_row_that_holds_an_item_is_dropped(spark):
    item = "one two three four five six seven"
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, f"so {item}"), (1, "clean"), (2, None)], "doc_id long, text string")
    kept = decontamination.without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {tuple(r) for r in kept.collect()} == {(None, "clean"), (1, "clean"), (2, None)}


def test_license_notices_are_found_anywhere(spark):
    chance = random.Random(4)
    texts = [None, "", prose(chance, 500)]
    for _, notice in licenses.NOTICES:
        texts.append(prose(chance, chance.randint(0, 900)) + "\n" + notice.lower() + ".\n" + prose(chance, 90))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, license string")
    found = {(r.doc_id, r.license) for r in licenses.license_matches(docs, licenses.notices(spark)).collect()}
    assert found == {(i + 3, name) for i, (name, _) in enumerate(licenses.NOTICES)}


def test_vector_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 40)
    monkeypatch.setattr(embeddings, "CELL", 60)
    chance = np.random.default_rng(1)
    centers = chance.normal(size=(60, 16))
    rows = [(c + chance.normal(size=16) * 0.12).tolist() for c in centers for _ in range(5)]
    rows += [rows[0], rows[0], [2 * x for x in rows[3]], [0.0] * 16, None, [float("nan")] * 16, [None] + [1.0] * 15]
    vectors = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").repartition(3)
    got = {r.vec_id: r for r in embeddings.near_duplicates(vectors).collect()}
    good = np.array(rows[:-4])
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    linked = np.triu(unit @ unit.T >= 0.95, 1)
    found = sum(r.n_links for r in got.values()) / 2
    assert 0.9 * linked.sum() <= found <= linked.sum() and len(got) == len(rows)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(good), len(rows)))
    assert got[len(good) - 2].component_id == got[0].component_id == 0


def test_usual_license_wordings_are_told_apart(spark):
    gnu = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or later."
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that: "
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
           "following disclaimer in the documentation and/or other materials provided with the distribution.\n{}"
           "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS")
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse products.\n"
    texts = {
        "This project is licensed under the MIT License.": {"MIT"},
        gnu.format("General Public License", 3): {"GPL-3.0"}, gnu.format("General Public License", 2): {"GPL-2.0"},
        gnu.format("Lesser General Public License", 3): {"LGPL-3.0"}, gnu.format("Affero General Public License", 3): {"AGPL-3.0"},
        gnu.format("Lesser General Public License", 2.1): {"LGPL-2.1"},
        bsd.format(""): {"LicenseRef-BSD", "BSD-2-Clause"}, bsd.format(third): {"LicenseRef-BSD", "BSD-3-Clause"},
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in licenses.license_matches(docs, licenses.notices(spark)).collect()}
    assert found == {(i, name) for i, names in enumerate(texts.values()) for name in names}


def test_toxic_documents_are_told_apart_on_held_out_rows(spark):
    chance = random.Random(6)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        rows.append((i, f"{prose(chance, 30)} {'badword' if toxic else 'kind'} {prose(chance, 9)}", int(i % 3 == 0), int(toxic)))
    rows += [(600, None, 0, 0), (601, "", 1, None), (None, "badword", 1, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, junk int, toxic int")
    labels = table.where("doc_id < 400").select("doc_id", "junk", "toxic")
    chain = toxicity.fit(table, labels, ["junk", "toxic"])
    kept = toxicity.without_category(table, chain, "toxic")
    held_out = kept.where("doc_id between 400 and 599")
    assert kept.columns == table.columns and held_out.where("toxic = 1").count() == 0 and held_out.count() == 150
    assert toxicity.without_category(table, toxicity.fit(table, labels.limit(0), ["toxic"]), "toxic").count() == len(rows)


def test_rare_toxic_words_count_beside_many_common_ones(spark):
    # Made-up words: 21,000 common ones, and one that only the few toxic texts hold.
    common = " ".join(f"{i:04x}" for i in range(21_000))
    rows = [(i, common, 0) for i in range(40)] + [(i, f"{common} badword", 1) for i in range(40, 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = toxicity.fit(table, table.select("doc_id", "toxic"), ["toxic"])
    unseen = spark.createDataFrame([(1, f"badword {common}"), (2, common), (3, "Badwords"), (4, None)], "p_junk int, text string")
    assert [r.p_toxic >= 0.5 for r in chain.score(unseen).orderBy("p_junk").collect()] == [True, False, False, False]


def test_later_models_of_the_chain_learn_from_earlier_probabilities():
    chance = np.random.default_rng(3)
    rows = [chance.choice(500, 20, replace=False) for _ in range(2000)]
    truth = chance.integers(2, size=2000).astype(float)  # no word tells
    earlier = np.where(truth, 0.9, 0.1)[:, None] + chance.uniform(-0.1, 0.1, (2000, 1))
    weights = toxicity.learn(rows[:1500], earlier[:1500], truth[:1500])
    found = toxicity.probabilities(weights, rows[1500:], earlier[1500:]) >= 0.5
    assert (found == truth[1500:]).mean() > 0.95


def test_likelihood_prefers_texts_like_the_corpus(spark):
    chance = random.Random(8)
    texts = ["the cat sat on the mat and the dog ran to the house " * chance.randint(1, 9) for _ in range(1000)]
    shuffled = texts[0].split()
    chance.shuffle(shuffled)
    rows = [*texts, " ".join(shuffled), None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in masked_lm.scores(docs).collect()}
    assert len(got) == len(rows) and got[0].n_tokens == len(texts[0].split())
    assert got[0].per_token > got[1000].per_token + 0.5
    assert got[1001].per_token is None and got[1002].log_likelihood == 0


def test_likelihood_tells_rare_words_apart_and_uses_all_counts(spark):
    # Made-up words: 400 fill the frequent places; "qqab" and "zzab" end alike but differ in count.
    common = [f"w{i}x" for i in range(400)]
    rows = [" ".join(common)] * 30 + ["w1x qqab w2x"] * 20 + ["w1x zzab w2x", "w1x qqab w2x zzab"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.log_likelihood for r in masked_lm.scores(docs).collect()}
    assert len(got) == len(rows)
    assert got[30] - got[50] == pytest.approx(np.log(21 / 2), abs=1e-4)


def test_likelihoods_keep_large_ids_beside_missing_ones_and_split_words_at_any_space(spark):
    texts = ["One\u00a0two\tthree", " one  two\x1cthree ", None, " "]
    docs = spark.createDataFrame(list(zip([2**53 + 1, None, 5, 6], texts)), "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r for r in masked_lm.scores(docs).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {2**53 + 1: 3, None: 3, 5: 0, 6: 0}
    assert got[None].log_likelihood == pytest.approx(got[2**53 + 1].log_likelihood)


@pytest.mark.parametrize("scale", [1, 300])
def test_texts_scored_together_get_their_own_likelihoods(scale):
    chance = np.random.default_rng(4)
    flat = (masked_lm.first_weights(np.arange(masked_lm.TOKENS)) * scale).astype(np.float32)
    w = masked_lm.unpacked(flat)
    texts = [chance.integers(masked_lm.TOKENS, size=n).astype(np.uint16) for n in (3, 0, 700, 1)]
    inputs = w["inputs"].reshape(len(masked_lm.OFFSETS), -1, masked_lm.WIDTH).astype(float)
    want = []
    for text in texts:
        total = 0.0
        for i, token in enumerate(text):
            near = [text[i + o] if 0 <= i + o < len(text) else masked_lm.OUTSIDE for o in masked_lm.OFFSETS]
            hidden = np.tanh(w["hidden"] + sum(rows[t] for rows, t in zip(inputs, near)))
            scores = np.append(hidden, 1) @ w["outputs"]
            total += scores[token] - np.logaddexp.reduce(scores)
        want.append(total)
    assert masked_lm.log_likelihoods(w, texts) == pytest.approx(want, rel=1e-4)


def test_all_tokens_of_a_place_share_one_probability_and_learning_raises_the_seen_one():
    flat = masked_lm.first_weights(np.arange(masked_lm.TOKENS))
    w = masked_lm.unpacked(flat)

    def chances() -> np.ndarray:
        return np.exp([masked_lm.log_likelihood(w, np.array([t], np.uint16)) for t in range(masked_lm.TOKENS)])

    before = chances()
    around = np.full((8, len(masked_lm.OFFSETS)), masked_lm.OUTSIDE)
    masked_lm.learn(w, around, np.full(8, 5))
    after = chances()
    assert np.isclose(before.sum(), 1, atol=1e-4) and np.isclose(after.sum(), 1, atol=1e-4)
    assert after[5] > 2 * before[5]


def test_rounds_of_training_predict_every_place_once(monkeypatch):
    tokens, targets = np.arange(200, dtype=np.uint16), []
    monkeypatch.setattr(masked_lm, "learn", lambda w, near, target: targets.extend(target.tolist()))
    batch = pd.DataFrame({"tokens": [tokens[:1].tobytes(), tokens[1:80].tobytes(), b"", tokens[80:].tobytes()]})
    for number in range(masked_lm.ROUNDS):
        list(masked_lm._learner(masked_lm.first_weights(np.ones(masked_lm.TOKENS)), number)(iter([batch])))
    assert sorted(targets) == tokens.tolist()


def test_archives_return_every_page_and_store_payloads_once(spark, scratch):
    html = ["<p>a</p>", "é" * 40, "<p>a</p>", None, "", "line\r\n\r\nWARC/1.1\r\n", "<p>a</p>"]
    pages = spark.createDataFrame([(i, f"http://x.test/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.register(spark)
    archives.page_records(pages).repartition(2).write.format("warc").mode("append").save(f"{scratch}/archive")
    read = spark.read.format("warc").option("verify", "true").load(f"{scratch}/archive")
    rows = {int(r.record_id[10:-1]): r for r in read.collect()}
    assert len(rows) == len(html)
    for i, text in enumerate(html):
        raw, first = (text or "").encode(), max(j for j, h in enumerate(html) if (h or "") == (text or ""))
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert rows[i].payload_bytes == len(raw) and rows[i].target_uri == f"http://x.test/{i}"
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == first else ("revisit", f"<urn:page:{first}>"))
        assert rows[i].payload is None if i != first else bytes(rows[i].payload) == raw
    assert read.where("record_type = 'revisit'").count() == 3
