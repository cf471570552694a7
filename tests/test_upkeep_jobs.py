"""Stored models, scores and corpora that new dumps replace in one step."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rancor.operators import classifier as clf
from rancor.operators.sampling import assign_split
from rancor.operators.text import prepare_latest
from rancor.plans import corpus, models, upkeep
from rancor.sources import tables
from rancor.sources.models import load_model
from rancor.sources.snapshots import read_snapshot


@pytest.fixture(scope="module")
def saved_model(spark, data_root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "toxicity")
    models.train_toxicity_model(spark, f"{data_root}/sf0.01", path)
    return path


def pairwise_auc(rows):
    """The share of pairs of a positive and a negative row in which the positive one has the greater margin."""
    positive, negative = ([margin for margin, label in rows if label == wanted] for wanted in (1.0, 0.0))
    wins = sum((p > n) + (p == n) / 2 for p in positive for n in negative)
    return wins / (len(positive) * len(negative))


def test_better_model_replaces_the_one_in_service(spark, data_root, scratch):
    folder = f"{data_root}/sf0.1"
    report = {row.model: row for row in upkeep.promote_toxicity_model(spark, folder, scratch).collect()}
    current, candidate = report["current"], report["candidate"]
    judged = models.truth_rows(spark, folder).where("split = 'test'")
    assert (current.test_rows, current.positives) == (judged.count(), judged.where("label = 1").count())
    assert current.serving != candidate.serving and candidate.serving == (candidate.auc > current.auc)
    january = prepare_latest(tables.comments(spark, folder).where("dump_month = '2024-01'"), keep=("comment_id",))
    assert current.train_rows == assign_split(january).where("split = 'train'").count() < candidate.train_rows
    assert min(current.auc, candidate.auc) >= 0.7

    path, train_rows = upkeep.serving_model(spark, scratch)
    winner = candidate if candidate.serving else current
    assert train_rows == winner.train_rows
    scored = clf.score(load_model(path), judged, keep=("label",)).select("margin", "label").collect()
    assert pairwise_auc(scored) == pytest.approx(winner.auc)

    # The same data again can't give a better model, so whichever serves stays, loaded as it was saved.
    again = {row.model: row for row in upkeep.promote_toxicity_model(spark, folder, scratch).collect()}
    assert again["current"].auc == pytest.approx(winner.auc) and again["current"].train_rows == winner.train_rows


def test_failed_training_leaves_the_model_in_service(spark, sf001, scratch, saved_model, monkeypatch):
    upkeep.put_into_service(spark, scratch, saved_model, 7)

    def fail(*_):
        raise RuntimeError("made up for this test")

    monkeypatch.setattr(upkeep, "fit_and_save", fail)
    with pytest.raises(RuntimeError):
        upkeep.promote_toxicity_model(spark, sf001, scratch)
    # Made-up remains of a change that died before it was complete.
    os.makedirs(f"{scratch}/service/snapshot-2/_temporary")
    assert upkeep.serving_model(spark, scratch) == (saved_model, 7)


def test_redacting_twice_changes_nothing(spark, sf001, scratch):
    path = f"{scratch}/corpus"
    once = upkeep.redact_withdrawn_comments(spark, sf001, path)
    twice = upkeep.redact_withdrawn_comments(spark, sf001, path)
    before = tables.comments(spark, sf001)
    assert once.exceptAll(twice).isEmpty() and once.count() == twice.count() == before.count()
    assert read_snapshot(spark, path).count() == before.count() and once.exceptAll(before).count() > 0


@pytest.mark.parametrize("tables_dir", ["sf0.01", "odd"])
def test_refreshed_scores_equal_fresh_ones(spark, data_root, scratch, saved_model, tables_dir):
    folder = f"{data_root}/{tables_dir}"
    rows = {row.comment_id: row for row in upkeep.refresh_toxicity_scores(spark, folder, saved_model, scratch).collect()}
    now = corpus.prepared(spark, folder, ["comment_id", "forum_id"])
    fresh = clf.score(load_model(saved_model), now, keep=("comment_id", "forum_id", "clean_text")).collect()
    january = prepare_latest(tables.comments(spark, folder).where("dump_month = '2024-01'"), keep=("comment_id",))
    old_texts = {row.comment_id: row.clean_text for row in january.collect()}
    assert rows.keys() == {row.comment_id for row in fresh}
    for row in fresh:
        found = rows[row.comment_id]
        month = "2024-01" if old_texts.get(row.comment_id) == row.clean_text else "2024-02"
        assert (found.forum_id, found.prediction, found.scored_month) == (row.forum_id, row.prediction, month)
        assert found.probability == pytest.approx(row.probability, abs=1e-9)


def test_unchanged_texts_are_not_scored_again(spark, scratch, saved_model):
    # Made-up comments: one changes, one disappears, one is new.
    def states(*rows):
        return spark.createDataFrame([(key, 1, body, None) for key, body in rows],
                                     "comment_id bigint, forum_id bigint, body string, retrieved_on timestamp")

    first = upkeep.refresh_scores(spark, states((1, "hello"), (2, "you fool"), (3, "bye")), saved_model, f"{scratch}/t", "a")
    marked = first.withColumn("probability", F.lit(-1.0))
    upkeep.write_snapshot(marked, f"{scratch}/t")
    second = upkeep.refresh_scores(spark, states((1, "Hello!"), (2, "hi"), (3, " "), (4, "new")), saved_model, f"{scratch}/t", "b")
    assert {row.comment_id: (row.probability == -1.0, row.scored_month) for row in second.collect()} == {
        1: (True, "a"), 2: (False, "b"), 4: (False, "b")}
