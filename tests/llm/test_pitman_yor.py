"""The Pitman-Yor language model: exact figures, sums of probabilities, seatings and held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rancor.llm.jobs import score_document_language
from rancor.llm.pitman_yor import CONTEXTS, Seating, Settings, Totals, log_gamma, predictive, samples_of, score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), word) for word in WORD.findall(text or "")] + ["\n"]


def base_figures(rows):
    """{id: (held out, tokens, known tokens, training tokens, base score)} by plain counting."""
    counts = Counter(word for _, text, held in rows if not held for word in tokens(text))
    n = sum(counts.values())
    return {key: (held, len(tokens(text)), sum(counts[w] > 0 for w in tokens(text)), n,
                  pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in tokens(text))))
            for key, text, held in rows}


def test_whole_table_beats_single_words(spark, sf001):
    rows = [(row.doc_id, row.text, zlib.crc32(str(row.doc_id).encode()) % 7 == 2)
            for row in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    scored = score_document_language(spark, sf001).collect()
    assert {row.doc_id: tuple(row)[1:6] for row in scored} == base_figures(rows)
    held = [row for row in scored if row.held_out]
    n = sum(row.n_tokens for row in held)
    perplexity, single_words = (10 ** (-sum(getattr(row, name) for row in held) / n) for name in ("score", "base_score"))
    assert perplexity < 0.6 * single_words


def test_odd_rows(spark):
    # Texts made up for this test, with repeated rows, a null id and white space outside ASCII.
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "A b\x0bÄ a b"), (4, "A b\x0bÄ a b"), (None, "b"), (5, "word " * 50_000)]
    table = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, words int")
    found = score_texts(table, F.col("doc_id") == 3).collect()
    expected = base_figures([(i, text, key == 3) for i, (key, text) in enumerate(rows)])
    assert sorted((row.id or 0, *tuple(row)[1:4]) for row in found) == sorted(
        (rows[i][0] or 0, *figures[:3]) for i, figures in expected.items())
    assert all(row.score < 0 and math.isfinite(row.score) for row in found)


@pytest.mark.parametrize("n", [0, 5])
def test_no_text_to_learn_from(spark, n):
    table = spark.range(n).selectExpr("id doc_id", "'some words' text")
    found = score_texts(table, F.lit(True)).collect()
    assert [(row.n_known, row.train_tokens, row.base_score) for row in found] == [(0, 0, 0.0)] * n


def test_probabilities_add_up_to_one():
    rng = np.random.default_rng(1)
    # Three contexts and 50 words; every word asks for every context, and a last word was never met.
    counts = np.append((rng.pareto(0.7, 150) * (rng.random(150) < 0.6)).astype(np.int64), [0, 0, 0])
    bucket = {"bucket": 0, "fanout": np.full(51, 3), "contexts": np.tile([0, 1, 2], 51), "counts": counts}
    known = int((counts.reshape(-1, 3).sum(1) > 0).sum())
    settings = Settings(0.7, 0.5, known, 1, 2, 0)
    customers = np.bincount(bucket["contexts"], counts, CONTEXTS)
    start = Totals(customers, np.bincount(bucket["contexts"], counts > 0, CONTEXTS), (counts > 0).sum(), known)
    for sample in samples_of(bucket, start, settings, 0):
        tables, shared, shared_tables = sample
        totals = Totals(customers, np.bincount(bucket["contexts"], tables, CONTEXTS), shared.sum(), shared_tables.sum())
        p = predictive(bucket, sample, totals, settings).reshape(-1, 3)
        seen = counts.reshape(-1, 3).sum(1) > 0
        assert np.allclose(p[seen].sum(0) + p[-1], 1)


def test_seatings_follow_their_exact_law():
    # The number of tables for c customers has weights opening**t * S(c, t), by the recursion of the generalised Stirling numbers.
    c, discount, opening = 9, 0.6, 0.8
    stirling = np.zeros(c + 2)
    stirling[1] = 1
    for n in range(1, c):
        stirling[1:] = stirling[:-1] + (n - discount * np.arange(1, c + 2)) * stirling[1:]
    law = stirling * opening ** np.arange(c + 2)
    seating = Seating(np.full(40_000, c), discount, np.random.default_rng(3))
    for _ in range(25):
        tables = seating.sweep(np.full(40_000, opening))
    assert np.allclose(np.bincount(tables, minlength=c + 2) / 40_000, law / law.sum(), atol=0.012)


def test_log_gamma():
    x = np.array([0.05, 0.9, 1, 2.5, 10, 1e6])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], atol=1e-7)


def test_pairs_of_words_matter(spark):
    """A word that always follows another is likelier there than elsewhere."""
    table = spark.createDataFrame([(i, "salt pepper bread butter") for i in range(50)]
                                  + [(100, "salt pepper bread butter"), (101, "pepper salt butter bread")], "doc_id long, text string")
    scores = {row.id: row.score for row in score_texts(table, F.col("doc_id") >= 100).collect()}
    assert scores[100] > scores[101] + 3
