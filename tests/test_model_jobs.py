"""Classifier jobs: quality rules, consistency laws and persistence."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rancor.operators import classifier as clf
from rancor.plans import models


def test_train_classifier_coefficients_cover_every_bucket(spark, sf001):
    coefs = models.train_classifier(spark, sf001)
    assert coefs.count() == 10_001
    assert coefs.where("bucket = -1").count() == 1
    assert coefs.agg(F.min("bucket"), F.max("bucket")).first() == (-1, 9999)


def test_scores_are_consistent(spark, sf001):
    rows = models.score_comments(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.raw_pos == pytest.approx(r.margin, abs=1e-12)
        assert r.raw_neg == pytest.approx(-r.margin, abs=1e-12)
        assert r.probability == pytest.approx(1.0 / (1.0 + math.exp(-r.margin)), rel=1e-12, abs=1e-15)
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_train_report_and_quality(spark, data_root, scratch):
    report = models.train_toxicity_model(spark, f"{data_root}/sf0.1", f"{scratch}/model").first()
    assert report.train_rows > 0 and report.test_rows > 0
    assert report.test_auc >= 0.85


def test_saving_over_a_model_needs_overwrite(spark, sf001, scratch):
    models.train_toxicity_model(spark, sf001, f"{scratch}/m")
    with pytest.raises(Exception):
        models.train_toxicity_model(spark, sf001, f"{scratch}/m")
    models.train_toxicity_model(spark, sf001, f"{scratch}/m", overwrite=True)


def test_evaluation_loads_saved_model_and_obeys_laws(spark, sf001, scratch):
    r = models.evaluate_toxicity_model(spark, sf001, out=scratch).first()
    assert r.tn + r.fp + r.fn + r.tp == r.test_rows
    assert r.weighted_recall == pytest.approx(r.accuracy)


def test_roundtrip_scores_equal_in_memory_scores(spark, sf001):
    model, rows = models.fit_keyword_model(spark, sf001)
    before = {r.comment_id: r.probability for r in
              clf.score(model, rows.where("split = 'test'")).collect()}
    after = {r.comment_id: r.probability for r in models.model_roundtrip(spark, sf001).collect()}
    assert before.keys() == after.keys()
    for k, p in before.items():
        assert after[k] == pytest.approx(p, rel=1e-12)


def test_one_class_training_is_an_error(spark):
    # Made-up rows: every label is 1.0.
    df = spark.createDataFrame([("idiot here", 1.0), ("you idiot", 1.0)], "clean_text string, label double")
    with pytest.raises(clf.OneClassError):
        clf.fit_classifier(df)


def test_fitting_reads_each_text_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    # Made-up texts.
    rows = spark.createDataFrame([("you idiot", 1.0), ("so dumb", 1.0), ("nice day", 0.0), ("nice one", 0.0)],
                                 "clean_text string, label double")
    clf.fit_classifier(rows.withColumn("clean_text", counted("clean_text")), sizes=(2, 2))
    assert read.value == 4


def test_closed_form_logistic_fit(spark):
    # Three positives and one negative at x=1, one positive and three negatives at x=0:
    # the optimum is intercept -ln 3 and coefficient 2 ln 3, so p = 0.75 at x = 1.
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.linalg import Vectors
    rows = [(1.0, Vectors.dense([1.0]))] * 3 + [(0.0, Vectors.dense([1.0]))] + \
           [(1.0, Vectors.dense([0.0]))] + [(0.0, Vectors.dense([0.0]))] * 3
    df = spark.createDataFrame(rows, ["label", "features"])
    m = LogisticRegression(maxIter=10, regParam=0.0).fit(df)
    assert m.intercept == pytest.approx(-math.log(3), abs=1e-4)
    assert m.coefficients[0] == pytest.approx(2 * math.log(3), abs=1e-4)
