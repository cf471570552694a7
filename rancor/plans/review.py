"""Jobs for the people who label and moderate comments, built on the keyword-trained classifier."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.functions.text import tokenize_space
from rancor.operators import classifier as clf
from rancor.operators.features import token_buckets
from rancor.operators.text import count_tokens, prepare_latest
from rancor.operators.versions import latest_versions
from rancor.plans import corpus
from rancor.plans.models import fit_keyword_model, truth_rows
from rancor.sources import tables
from rancor.sources.workspace import job_folder

PLACEHOLDERS = ("[deleted]", "[removed]")
QUEUE_SCHEMA = "rank int, comment_id bigint, forum_id bigint, body string, probability double"


def build_annotation_queue(spark: SparkSession, folder: str, k: int = 1000, out: str | None = None) -> DataFrame:
    """The ``k`` comments to label next: not labelled yet, and the classifier is least sure of them.

    Of comments with equal cleaned text only the first by id is a candidate, and
    deleted or removed ones aren't. Distinct texts are scored, not comments, and
    bodies are read for the chosen ones only. The queue is written as a table to
    ``out`` and read back: ``rank, comment_id, forum_id, body, probability``.
    """
    out = out or f"{job_folder(spark, 'annotation-queue')}/queue"
    model, _ = fit_keyword_model(spark, folder)
    comments = tables.comments(spark, folder).withColumn("withdrawn", F.coalesce(F.col("body").isin(*PLACEHOLDERS), F.lit(False)))
    open_comments = (prepare_latest(comments, keep=("comment_id", "withdrawn")).where("NOT withdrawn")
                     .join(corpus.truth(spark, folder).select("comment_id"), "comment_id", "left_anti"))
    texts = open_comments.groupBy("clean_text").agg(F.min("comment_id").alias("comment_id"))
    unsure = F.abs("margin")
    chosen = clf.score(model, texts).orderBy(unsure, "comment_id").limit(k)
    ranked = [(rank, row["comment_id"], row["probability"]) for rank, row in
              enumerate(chosen.select("comment_id", "probability").collect(), 1)]
    # The queue has k rows at most, so it is sent to the comments and not they to it.
    queue = F.broadcast(spark.createDataFrame(ranked, "rank int, comment_id bigint, probability double"))
    states = comments.select("comment_id", "retrieved_on", "forum_id", "body").join(queue, "comment_id")
    latest_versions(states).select("rank", "comment_id", "forum_id", "body", "probability").write.parquet(out)
    return spark.read.schema(QUEUE_SCHEMA).parquet(out).orderBy("rank")


def explain_toxic_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """How much each word adds to the score of each comment that the classifier calls toxic.

    ``comment_id, term, occurrences, contribution, margin``. A comment's
    contributions and the model's intercept add up to its margin.
    """
    model, rows = fit_keyword_model(spark, folder)
    coefficients, _ = clf.coefficients(model)
    weights = [(bucket, float(idf) * weight) for bucket, (idf, weight) in enumerate(zip(model.stages[2].idf.toArray(), coefficients))]
    toxic = clf.score(model, rows, keep=("comment_id", "clean_text")).where("prediction = 1.0")
    terms = count_tokens(toxic.select("comment_id", "margin", tokenize_space("clean_text").alias("tokens"))).withColumnRenamed("token", "term")
    # One row for each of the model's buckets, whose number is fixed.
    table = F.broadcast(spark.createDataFrame(weights, "bucket int, weight double"))
    return token_buckets(terms, "term").join(table, "bucket").select(
        "comment_id", "term", "occurrences", (F.col("occurrences") * F.col("weight")).alias("contribution"), "margin")


def calibrate_toxicity_scores(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each comment's chance of being called toxic by people: ``comment_id, margin, calibrated``.

    The chance is a function of the classifier's margin that never falls, fitted
    by isotonic regression on human truth for comments that the classifier
    didn't learn from. It is saved under ``out`` for later comments. Without any
    such comment, ``calibrated`` is null.
    """
    out = out or f"{job_folder(spark, 'calibration')}/isotonic"
    model, rows = fit_keyword_model(spark, folder)
    known = clf.score(model, truth_rows(spark, folder).where("split = 'test'"), keep=("comment_id", "label")).select("margin", "label")
    known = known.persist()
    scored = clf.score(model, rows).select("comment_id", "margin")
    try:
        if known.isEmpty():
            return scored.withColumn("calibrated", F.lit(None).cast("double"))
        IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="calibrated").fit(known).save(out)
    finally:
        known.unpersist()
    return IsotonicRegressionModel.load(out).transform(scored).select("comment_id", "margin", "calibrated")
