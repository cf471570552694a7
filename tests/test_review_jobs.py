"""The labelling queue, explanations and calibrated scores against plain Python."""

from __future__ import annotations

import os
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest

from rancor.operators import classifier as clf
from rancor.plans import corpus, models, review
from rancor.plans.text import latest_comment_versions


@pytest.fixture(scope="module", params=["sf0.01", "sf0.001"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def scored(spark, folder):
    model, rows = models.fit_keyword_model(spark, folder)
    return model, clf.score(model, rows, keep=("comment_id", "clean_text")).collect()


def test_annotation_queue_holds_the_least_sure_texts_once(spark, folder):
    labelled = {row.comment_id for row in corpus.truth(spark, folder).collect()}
    latest = {row.comment_id: row for row in latest_comment_versions(spark, folder).collect()}
    texts = {}
    for row in sorted(scored(spark, folder)[1], key=lambda row: row.comment_id):
        if row.comment_id not in labelled and latest[row.comment_id].body not in ("[deleted]", "[removed]"):
            texts.setdefault(row.clean_text, (abs(row.margin), row.comment_id, row.probability))
    expected = sorted(texts.values())[:300]
    queue = review.build_annotation_queue(spark, folder, k=300).collect()
    assert [row["rank"] for row in queue] == list(range(1, len(expected) + 1))
    assert [row.probability for row in queue] == pytest.approx([x[2] for x in expected], abs=1e-6)
    assert len({row.comment_id for row in queue} ^ {x[1] for x in expected}) <= 2
    assert all((row.body, row.forum_id) == (latest[row.comment_id].body, latest[row.comment_id].forum_id) for row in queue)


def test_contributions_and_intercept_add_up_to_the_margin(spark, folder):
    model, rows = scored(spark, folder)
    toxic = {row.comment_id: row for row in rows if row.prediction == 1.0}
    found = defaultdict(list)
    for row in review.explain_toxic_predictions(spark, folder).collect():
        found[row.comment_id].append(row)
    _, intercept = clf.coefficients(model)
    assert found.keys() == toxic.keys()
    for key, terms in found.items():
        assert {row.term: row.occurrences for row in terms} == Counter(toxic[key].clean_text.split(" "))
        assert sum(row.contribution for row in terms) + intercept == pytest.approx(terms[0].margin, abs=1e-6)


def best_rising(points):
    """[(margin, value)] of the least-squares function that never falls, by pooling neighbours that do."""
    groups = defaultdict(list)
    for margin, label in points:
        groups[margin].append(label)
    pools = []
    for margin in sorted(groups):
        pools.append([sum(groups[margin]), len(groups[margin]), [margin]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, margins = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + margins]
    return [(margin, total / n) for total, n, margins in pools for margin in margins]


def test_calibration_is_the_best_rising_function(spark, folder):
    rows = {row.comment_id: row for row in review.calibrate_toxicity_scores(spark, folder).collect()}
    truth = {row.comment_id: row.label for row in models.truth_rows(spark, folder).where("split = 'test'").collect()}
    curve = best_rising([(rows[key].margin, label) for key, label in truth.items()])
    margins = [margin for margin, _ in curve]
    assert len(rows) == corpus.prepared(spark, folder).count()
    for row in rows.values():
        at = bisect_left(margins, row.margin)
        below, above = curve[max(0, at - 1)][1], curve[min(at, len(curve) - 1)][1]
        if at < len(margins) and margins[at] == row.margin:
            below = above
        assert below - 1e-9 <= row.calibrated <= above + 1e-9
