"""Near copies, nearest vectors, web archives and toxicity on rows made up for these tests."""

import hashlib
import random

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from rancor.llm.components import connected_components
from rancor.llm.jaccard_join import (
    bucket_counts,
    keep_one_of_each,
    least_difference,
    ngram_set,
    similar_documents,
    word_hashes,
)
from rancor.llm.topk import nearest_by_product
from rancor.llm.toxicity import fit_toxicity
from rancor.llm.warc import archive_records, deal_to_archives, read_archives, write_archives


def near_copies(seed):
    rng = random.Random(seed)
    texts = [None, "", "  ", "one two", "One TWO", "one"]
    for _ in range(6):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([30, 80, 200]))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10 ** 6)}"
            texts.append(" ".join(copy))
    texts += ["shared passage of ten words that many of them hold " + " ".join(
        f"q{rng.randrange(10 ** 6)}" for _ in range(20)) for _ in range(40)]
    rng.shuffle(texts)
    return texts


def brute_force(texts, n_words, percent):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + n_words]) for i in range(max(1, len(w) - n_words + 1))} if w else set())
    root = list(range(len(texts)))
    for _ in range(len(texts)):
        before = list(root)
        for a in range(len(texts)):
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("n_words,percent,seed", [(3, 90, 1), (5, 80, 2)])
def test_components_match_brute_force(spark, n_words, percent, seed):
    texts = near_copies(seed)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    expected = brute_force(texts, n_words, percent)
    rows = similar_documents(docs, n_words=n_words, percent=percent).collect()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected
    kept = keep_one_of_each(docs, n_words=n_words, percent=percent)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {root for _, root in expected.values()}


def test_equal_words_hash_alike_wherever_they_stand():
    text = " a b\tab ba\x0bé a\r\n" + "long" * 50_000 + " \u00a0 ba " + "a" * 9
    words = text.encode().split()
    hashes = word_hashes(text.encode()).tolist()
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
    assert len(word_hashes(b"")) == len(word_hashes(b" \n")) == 0


def test_bucket_counts_never_exceed_the_real_difference():
    rng = random.Random(5)
    for n, m in [(1, 1), (3, 40), (500, 520), (5000, 70_000)]:
        shared = " ".join(f"s{rng.random()}" for _ in range(n))
        x, y = (ngram_set(shared + " " + " ".join(f"o{rng.random()}" for _ in range(m)), 3) for _ in "xy")
        found = least_difference(bucket_counts(x), bucket_counts(y))
        assert 0 <= found <= len(np.setxor1d(x, y))
        assert least_difference(bucket_counts(x), bucket_counts(x)) == 0


def test_no_documents_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (2, "a b c d e f")], "doc_id long, text string")
    assert {r["id"]: r["component_id"] for r in similar_documents(docs).collect()} == {None: None, 2: 2}
    assert keep_one_of_each(docs).count() == 2
    assert similar_documents(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 40).selectExpr("id a", "id + 1 b").union(spark.createDataFrame([(90, 80)], "a long, b long"))
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {80: 80, 90: 80}


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 4)).round(1).tolist()  # rounded, so that scores tie
    vectors[7] = vectors[8] = vectors[9]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0]), (1002, [float("nan")] * 4), (1003, [float("inf")] * 4),
           (1004, [1e18, 1e18, 0.0, 0.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    ids = [*range(300), 1004]
    scaled = [[int(np.floor(256 * x)) for x in v] for v in [*vectors, odd[4][1]]]
    expected = set()
    for i, v in zip(ids, scaled):
        if i % 20 == 0:
            scores = sorted((-max(-2 ** 63 + 1, min(2 ** 63 - 1, sum(a * b for a, b in zip(v, w)))), j)
                            for j, w in zip(ids, scaled) if j != i)
            expected |= {(i, rank, j, -cost) for rank, (cost, j) in enumerate(scores[:5], 1)}
    for rows_per_block, fan_in in ((8192, 32), (16, 2)):
        found = nearest_by_product(table, F.col("vec_id") % 20 == 0, rows_per_block=rows_per_block, fan_in=fan_in)
        assert {tuple(r) for r in found.filter("query_id < 1000").collect()} == {e for e in expected if e[0] < 1000}
    few = nearest_by_product(table.filter("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    assert nearest_by_product(table.limit(0), F.lit(True)).count() == 0


def test_archives_restore_pages_and_name_repeated_ones(spark, scratch):
    big = "<p>é</p>" * 500
    pages = [(1, "http://a/ b\r\nX: y", big), (2, None, big), (3, "http://c", "small"), (4, "http://d", "small"),
             (5, "http://e", None), (6, "http://f", ""), (7, "http://g", "x\r\n\r\ny" * 100_000), (8, "http://h", big)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    write_archives(table, f"{scratch}/warc")
    rows = {r["page_id"]: r for r in read_archives(spark, f"{scratch}/warc").collect()}
    assert rows.keys() == {p[0] for p in pages}
    for page_id, _, html in pages:
        row, payload = rows[page_id], (html or "").encode()
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        revisit = page_id in (1, 2)
        assert (row["record_type"], row["refers_to"]) == (("revisit", 8) if revisit else ("response", None))
        assert row["payload"] == (None if revisit else payload)
    content = max((bytes(r["content"]) for r in spark.read.format("binaryFile").load(f"{scratch}/warc").collect()),
                  key=len)
    assert content[:4] == bytes.fromhex("5d2a4d18")
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(archive_records(content[:-20]))  # cut off on purpose
    write_archives(table.limit(0), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "ne") for b in ("ra", "st", "vu", "zel", "pon")]
    insults = ["grumfle", "snorbag", "plockhead"]  # made-up insults
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        text = [rng.choice(words) for _ in range(rng.randrange(20, 80))]
        for _ in range(4 * toxic):
            text[rng.randrange(len(text))] = rng.choice(insults)
        rows.append((i, " ".join(text), int(toxic), 0.5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = fit_toxicity(docs.filter("doc_id % 3 != 1"), "doc_id")
    held_out = model.score(docs.filter("doc_id % 3 = 1")).collect()
    assert sum((r["score"] >= 0.7) == bool(r["toxic"]) for r in held_out) >= 0.97 * len(held_out)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 50_000)], "doc_id long, text string")
    assert all(0 <= r["score"] <= 1 for r in model.score(odd).collect())
    nothing = fit_toxicity(docs.limit(0), "doc_id")
    assert {r["score"] for r in nothing.score(odd).collect()} == {0.0}


def test_payloads_are_shuffled_once(spark):
    pages = spark.createDataFrame([(i, bytes([i])) for i in range(9)], "page_id long, payload binary")
    revisits = spark.createDataFrame([(1, 8), (2, 8)], "page_id long, refers_to long")
    dealt = deal_to_archives(pages, revisits, 3)
    assert {row.page_id: row.refers_to for row in dealt.collect()} == {i: 8 if i in (1, 2) else None for i in range(9)}
    assert dealt.rdd.getNumPartitions() == 3
    plan = dealt._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning(page_id") == 1
