"""Operators on small rows built here, including odd ones (nulls, repeats, loops)."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from rancor.functions import lexicon as lx
from rancor.functions import text as tx
from rancor.operators import annotations as an
from rancor.operators import metrics as mx
from rancor.operators import sampling
from rancor.operators import text as tops
from rancor.streaming import jobs as streams
from rancor.streaming.first_rows import new_first_rows
from rancor.operators.labeling import class_balance, label_by_lists, lexicon_terms, with_keyword_labels
from rancor.operators.sampling import assign_split, split_sizes
from rancor.operators.threads import reply_depth
from rancor.operators.validation import with_problem
from rancor.operators.versions import latest_versions, merge_into, read_merged
from rancor.plans import review
from rancor.plans import text as text_jobs


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,clean", [
    ("HTTP://x.y/z, hi", " hi"), ("http", "http"), ("xhttpd y", "x y"), ("see [a](http://b.c) ok", "see a ok"),
    ("www.a.com", "wwwacom"), ("don't &gt; café 42", "dont gt caf "), ("idiot,moron", "idiotmoron"),
    ("a\u00a0b", "ab"), ("a\x0bb", "a\x0bb"), ("You IDIOT!", "you idiot"), (None, None),
])
def test_clean_text(spark, raw, clean):
    assert _one(spark, tx.clean_text, raw) == clean


def test_cleaning_laws(spark):
    rnd = random.Random(5)
    alphabet = "aZ é\t\n\x0b\x0c\r,.!h t p:/" + "http"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(200)]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    once = df.select(tx.clean_text("v").alias("c"), tx.clean_text(F.upper("v")).alias("u"))
    twice = once.select("c", "u", tx.clean_text("c").alias("cc"))
    for r in twice.collect():
        assert r.c == r.cc
        assert r.c == r.u
        assert set(r.c) <= set("abcdefghijklmnopqrstuvwxyz \t\n\x0b\x0c\r")


@pytest.mark.parametrize("text,words,space,char", [
    ("a  b ", ["a", "b"], ["a", "", "b", ""], ["a", "", "b"]),
    (" a", ["a"], ["", "a"], ["", "a"]),
    ("", [], [""], [""]),
    ("  ", [], ["", "", ""], []),
    ("a\nb\tc", ["a", "b", "c"], ["a\nb\tc"], ["a", "b", "c"]),
])
def test_tokenizers(spark, text, words, space, char):
    assert _one(spark, tx.tokenize_words, text) == words
    assert _one(spark, tx.tokenize_space, text) == space
    assert _one(spark, tx.tokenize_char, text) == char


def test_stopwords_keep_order_repeats_and_empties(spark):
    df = spark.createDataFrame([(["The", "dont", "don't", "", "not", "cat", "cat", "im", "youre"],)],
                               "tokens array<string>")
    assert tops.remove_stopwords(df).first()["filtered"] == ["dont", "", "cat", "cat", "im", "youre"]


@pytest.mark.parametrize("body,space,words", [
    ("You IDIOT!", 1.0, 1.0), ("I don't hate it", 1.0, 1.0), ("die Katze", 1.0, 1.0),
    ("idiots", 0.0, 0.0), ("skill", 0.0, 0.0), ("idiot,moron", 0.0, 0.0), ("http://x.y/idiot", 0.0, 0.0),
    ("fine\nidiot", 0.0, 1.0),
] + [(w, 1.0, 1.0) for w in lx.TOXIC_WORDS])
def test_keyword_labels(spark, body, space, words):
    df = spark.createDataFrame([(1, body)], "comment_id bigint, body string")
    cleaned = df.select("comment_id", tx.strip_whitespace(tx.clean_text("body")).alias("clean_text"))
    row = with_keyword_labels(cleaned).first()
    assert (row.label_space, row.label_words) == (space, words)


def test_lexicon_lists_clean_terms_and_ignore_blanks(spark):
    lex = spark.createDataFrame(
        [(" Müll ", "de"), ("IDIOT", "en"), ("shut up", "en"), ("", "en"), (None, "en"), ("idiot", "en")],
        "term string, list_name string")
    assert {tuple(r) for r in lexicon_terms(lex).collect()} == {("de", "mll"), ("en", "idiot")}
    # Made-up comments for the test.
    comments = spark.createDataFrame([(1, "so much müll"), (2, "shut up"), (3, "Idiot")],
                                     "comment_id bigint, body string")
    labels = label_by_lists(tops.prepare_comments(comments, keep=("comment_id",)), lex)
    got = {(r.comment_id, r.list_name): r.label for r in labels.collect()}
    assert got == {(1, "de"): 1.0, (1, "en"): 0.0, (2, "de"): 0.0, (2, "en"): 0.0,
                   (3, "de"): 0.0, (3, "en"): 1.0}


def test_class_balance_of_empty_input(spark):
    empty = spark.createDataFrame([], "label_space double")
    assert tuple(class_balance(empty).first()) == (0, 0, 0)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "comment_id")
    a = {r.comment_id: r.split for r in assign_split(df.repartition(1)).collect()}
    b = {r.comment_id: r.split for r in assign_split(df.repartition(13)).collect()}
    assert a == b
    sizes = {r.split: r.rows for r in split_sizes(assign_split(df)).collect()}
    assert sizes["train"] + sizes["test"] == 5000
    assert 0.77 < sizes["train"] / 5000 < 0.83


def _metric_rows(spark):
    pos = [0.9, 0.8, 0.4, 0.1]
    neg = [0.8, 0.5, 0.4, 0.3, 0.2, 0.1]
    rows = [(1.0, s) for s in pos] + [(0.0, s) for s in neg]
    return spark.createDataFrame(rows, "label double, score double").withColumn(
        "prediction", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0))


def test_metrics_fixture(spark):
    df = _metric_rows(spark)
    c = mx.metrics_from_counts(mx.confusion_counts(df)).first()
    assert (c.tn, c.fp, c.fn, c.tp) == (5, 1, 2, 2)
    assert c.accuracy == pytest.approx(0.7)
    assert c.weighted_precision == pytest.approx(0.695238, abs=1e-6)
    assert c.weighted_recall == pytest.approx(0.7)
    assert c.weighted_f1 == pytest.approx(0.690110, abs=1e-6)
    assert mx.exact_auc(df).first()["auc"] == pytest.approx(0.645833, abs=1e-6)


def test_metrics_of_empty_and_one_class(spark):
    empty = spark.createDataFrame([], "label double, score double, prediction double")
    c = mx.metrics_from_counts(mx.confusion_counts(empty)).first()
    assert (c.rows, c.tn, c.fp, c.fn, c.tp, c.accuracy) == (0, 0, 0, 0, 0, None)
    assert [r.rows for r in mx.confusion_matrix(empty).collect()] == [0, 0, 0, 0]
    one = spark.createDataFrame([(1.0, 0.3, 0.0), (1.0, 0.7, 1.0)], "label double, score double, prediction double")
    assert mx.exact_auc(one).first()["auc"] is None
    assert mx.binned_auc(one).first()["auc"] is None


def _brute_auc(rows):
    pos = [s for lab, s in rows if lab == 1.0]
    neg = [s for lab, s in rows if lab == 0.0]
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_and_curves_across_many_score_ranges(spark):
    rnd = random.Random(11)
    rows = [(float(rnd.random() < 0.3), round(rnd.gauss(0, 1), 2)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "label double, score double")
    counts = mx.score_counts(df)
    split = mx.cumulative_below(counts, ["pos", "neg"], rows_per_range=7)
    whole = mx.cumulative_below(counts, ["pos", "neg"])
    assert sorted(split.collect()) == sorted(whole.collect())
    assert mx.exact_auc(df).first()["auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)
    curve = {r.threshold: r for r in mx.roc_curve(df).collect()}
    for t in list(curve)[:20]:
        assert curve[t].tp == sum(1 for lab, s in rows if lab == 1.0 and s >= t)
        assert curve[t].fp == sum(1 for lab, s in rows if lab == 0.0 and s >= t)
    binned = mx.binned_auc(df).first()["auc"]
    assert binned == pytest.approx(_brute_auc(rows), abs=1e-3)


def test_annotation_majority_latest_vote_and_ties(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 10, 1, t), (1, 10, 0, t + dt.timedelta(days=1)),   # annotator changes mind: 0 counts
        (1, 11, 0, t), (1, 11, 0, t),                          # exact repeat counts once
        (2, 10, 1, t), (2, 11, 0, t),                          # tie
        (3, 12, None, t), (3, 13, 7, t),                       # no valid votes
        (4, 12, 1, t),
    ]
    df = spark.createDataFrame(rows, "comment_id bigint, annotator_id bigint, toxic int, annotated_at timestamp")
    got = {r.comment_id: (r.votes, r.toxic_votes, r.truth) for r in an.annotation_majority(df).collect()}
    assert got == {1: (2, 0, 0), 2: (2, 1, None), 4: (1, 1, 1)}
    agree = {r.annotator_id: (r.labels, r.compared, r.agreed) for r in an.annotator_agreement(df).collect()}
    assert agree == {10: (2, 1, 1), 11: (2, 1, 1), 12: (1, 1, 1)}


def test_reply_depth_with_missing_parents_and_loops(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 7), (9, 7)]
    df = spark.createDataFrame(rows, "comment_id bigint, parent_id bigint")
    got = {r.comment_id: (r.depth, r.root_comment_id, r.reaches_top) for r in reply_depth(df).collect()}
    assert got == {1: (0, 1, True), 2: (1, 1, True), 3: (2, 1, True), 4: (3, 1, True),
                   5: (0, 5, False), 6: (1, 5, False),
                   7: (None, None, False), 8: (None, None, False), 9: (None, None, False)}


def test_reply_depth_long_chain(spark):
    n = 300
    rows = [(1, None)] + [(i, i - 1) for i in range(2, n + 1)]
    df = spark.createDataFrame(rows, "comment_id bigint, parent_id bigint")
    got = {r.comment_id: r.depth for r in reply_depth(df).collect()}
    assert got == {i: i - 1 for i in range(1, n + 1)}


def test_head_sample_examines_exactly_n_rows(spark, monkeypatch):
    monkeypatch.setattr(sampling, "KEY_RANKS", 100)
    # Every seventh body is null; ids have gaps, and one is null.
    rows = spark.range(5000).select((F.col("id") * 3).alias("comment_id"), F.when(F.col("id") % 7 != 0, "x").alias("body"))
    rows = rows.union(spark.sql("SELECT CAST(NULL AS BIGINT), 'y'")).repartition(7)
    for n in (1, 8, 700, 5001, 9000):
        got = [r.comment_id for r in sampling.head_sample(rows, n).collect()]
        assert got == [None] + [3 * i for i in range(min(n - 1, 5000)) if i % 7]
    repeated = rows.union(rows).where("comment_id is not null")
    assert [r.comment_id for r in sampling.head_sample(repeated, 6).collect()] == [3, 3, 6, 6]


def test_prepared_rows_can_be_capped(spark):
    rows = spark.createDataFrame([(3, "c"), (1, "a"), (2, " "), (4, "d")], "comment_id bigint, body string")
    capped = tops.prepare_comments(rows, keep=("comment_id",), max_rows=2)
    assert sorted(r.comment_id for r in capped.collect()) == [1, 3]
    latest = tops.prepare_latest(rows.withColumn("retrieved_on", F.lit(0)), keep=("comment_id",), max_rows=2)
    assert sorted(r.comment_id for r in latest.collect()) == [1, 3]


def test_latest_versions_nulls_are_oldest(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, None, "a"), (1, t, "b"), (2, None, "c"), (3, t, "d"), (3, t + dt.timedelta(1), "e")]
    df = spark.createDataFrame(rows, "comment_id bigint, retrieved_on timestamp, body string")
    assert sorted((r.comment_id, r.body) for r in latest_versions(df).collect()) == [(1, "b"), (2, "c"), (3, "e")]


def test_merge_is_idempotent_and_order_free(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    a = spark.createDataFrame([(1, t, "a1"), (2, None, "a2")], "comment_id bigint, retrieved_on timestamp, body string")
    b = spark.createDataFrame([(1, t + dt.timedelta(1), "b1"), (2, t, "b2"), (3, None, "b3")],
                              "comment_id bigint, retrieved_on timestamp, body string")
    results = []
    for order in ((a, b), (b, a), (a, b, b)):
        path = f"{scratch}/m{len(results)}"
        for batch in order:
            merge_into(spark, path, batch)
        results.append(sorted((r.comment_id, r.body) for r in read_merged(spark, path).collect()))
    assert results[0] == results[1] == results[2] == [(1, "b1"), (2, "b2"), (3, "b3")]


def test_a_merge_that_dies_leaves_the_table_as_it_was(spark, scratch):
    path = f"{scratch}/interrupted"
    rows = spark.createDataFrame([(1, 5, "a")], "comment_id bigint, retrieved_on int, body string")
    merge_into(spark, path, rows.limit(0))
    assert read_merged(spark, path).count() == 0
    merge_into(spark, path, rows)
    # Made-up remains of a merge: a snapshot without the mark of a finished write.
    os.makedirs(f"{path}/snapshot-3/_temporary")
    assert [r.body for r in read_merged(spark, path).collect()] == ["a"]
    merge_into(spark, path, rows.withColumn("comment_id", F.lit(2).cast("long")))
    assert read_merged(spark, path).count() == 2


def test_validation_order_of_problems(spark):
    # Made-up rows, one per problem.
    comments = spark.createDataFrame(
        [(1, 1, None), (2, 9, None), (3, 9, "hi"), (4, 1, " 42 !"), (5, 1, "[deleted]"), (6, 1, "ok")],
        "comment_id bigint, forum_id bigint, body string")
    forums = spark.createDataFrame([(1,)], "forum_id bigint")
    got = {r.comment_id: r.problem for r in with_problem(comments, forums).collect()}
    assert got == {1: "null_body", 2: "null_body", 3: "unknown_forum", 4: "blank_body", 5: None, 6: None}


def test_odd_tables_run_through_core_jobs(spark, data_root):
    from rancor.plans import activity, evaluation, text
    odd = os.path.join(data_root, "odd")
    balance = text.class_balance(spark, odd).first()
    assert balance.total == balance.toxic + balance.non_toxic
    cells = evaluation.confusion_matrix(spark, odd).collect()
    assert len(cells) == 4
    assert activity.reply_depth(spark, odd).count() == text.latest_comment_versions(spark, odd).count()
    assert not math.isnan(sum(r.flag_rate for r in activity.flag_rate_by_forum(spark, odd).collect()))


def test_replayed_batches_count_once(spark, scratch):
    path = f"{scratch}/counts"
    b0 = spark.createDataFrame([(1, 2, 1), (2, 1, 0)], "forum_id bigint, comments bigint, flagged bigint")
    b1 = spark.createDataFrame([(1, 3, 0), (3, 1, 1)], "forum_id bigint, comments bigint, flagged bigint")
    for number, batch in ((0, b0), (1, b1), (1, b1), (2, b1.limit(0))):
        streams._append_batch(batch, path, number)
    totals = streams._totals(spark, path, {"forum_id": "bigint"}, ["comments", "flagged"])
    assert sorted(map(tuple, totals.collect())) == [(1, 5, 1), (2, 1, 0), (3, 1, 1)]


def test_first_rows_are_found_whatever_the_clock_says(spark):
    # Made-up updates of a batch whose time lies before that of the batch before it.
    updates = spark.sql("""
        SELECT id AS comment_id,
               named_struct('arrival', named_struct('_batch_time', least(seen, now), 'row', 1), 'flag', 1.0) AS first,
               named_struct('_batch_time', greatest(seen, now), 'row', 2) AS last_arrival
        FROM VALUES (1, 500L, 100L), (2, 100L, 100L) AS t(id, seen, now)""")
    assert [tuple(r) for r in new_first_rows(updates).collect()] == [(2, 1.0)]


def test_tokens_are_counted_within_each_row(spark):
    rows = [(1, ["b", "a", "b", ""]), (1, ["b"]), (2, []), (3, None), (None, ["", ""])]
    df = spark.createDataFrame(rows, "comment_id long, tokens array<string>")
    counted = tops.count_tokens(df)
    assert sorted(map(tuple, counted.collect()), key=repr) == sorted(
        [(1, "", 1), (1, "a", 1), (1, "b", 2), (1, "b", 1), (None, "", 2)], key=repr)
    frequency = tops.token_document_frequency(df)
    assert sorted(map(tuple, frequency.collect())) == [("", 2, 3), ("a", 1, 1), ("b", 2, 3)]


def test_no_task_groups_the_tokens_of_many_comments(spark, sf0001):
    for job in (text_jobs.token_document_frequency, review.explain_toxic_predictions):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Aggregate(keys=[comment_id" not in plan
