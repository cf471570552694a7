"""Jobs: fit, save, load, score and evaluate the toxicity classifier.

Training rows are prepared comments on the 'train' side of the key-hash split;
the keyword flag is the label unless a job says otherwise.  AUC ranks by the
predicted probability.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rancor.functions.hashing import md5_draw
from rancor.functions.text import tokenize_space
from rancor.operators import classifier as clf
from rancor.operators import metrics as mx
from rancor.operators.features import token_buckets
from rancor.operators.labeling import class_balance, with_flag, with_keyword_score
from rancor.operators.sampling import assign_split
from rancor.operators.text import prepare_latest
from rancor.plans import corpus
from rancor.plans.features import featurize
from rancor.sources import features_io
from rancor.sources import models as model_io
from rancor.sources import tables
from rancor.sources.workspace import job_folder

REPORT_SCHEMA = T.StructType([
    T.StructField("test_rows", T.LongType()),
    T.StructField("tn", T.LongType()), T.StructField("fp", T.LongType()),
    T.StructField("fn", T.LongType()), T.StructField("tp", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("weighted_precision", T.DoubleType()),
    T.StructField("weighted_recall", T.DoubleType()),
    T.StructField("weighted_f1", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
])


def labelled_comments(comments: DataFrame, keep=("comment_id",)) -> DataFrame:
    """Prepared rows of raw comment rows, with ``label`` (keyword flag) and ``split``."""
    return assign_split(with_flag(prepare_latest(comments, keep=keep), out="label"))


def labelled_rows(spark: SparkSession, folder: str, keep=("comment_id",)) -> DataFrame:
    """The same for a folder's comments."""
    return labelled_comments(tables.comments(spark, folder), keep)


def truth_rows(spark: SparkSession, folder: str, keep=("comment_id",)) -> DataFrame:
    """Prepared rows with a non-null majority truth as ``label``, the keyword
    hit count as ``keyword_score``, and ``split``."""
    return assign_split(with_keyword_score(corpus.labelled(spark, folder, keep), out="keyword_score"))


def _part(df: DataFrame, name: str) -> DataFrame:
    return df.where(F.col("split") == name)


def _split_counts(df: DataFrame) -> tuple[int, int]:
    row = df.agg(F.count_if(F.col("split") == "train").alias("train"),
                 F.count_if(F.col("split") == "test").alias("test")).first()
    return int(row["train"]), int(row["test"])


def fit_keyword_model(spark: SparkSession, folder: str):
    """Fit the classifier on the keyword labels of the 'train' side."""
    rows = labelled_rows(spark, folder)
    return clf.fit_classifier(_part(rows, "train")), rows


def train_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """``bucket, coefficient`` for buckets 0..9999, plus bucket -1 with the intercept."""
    model, _ = fit_keyword_model(spark, folder)
    coefs, intercept = clf.coefficients(model)
    rows = [(-1, intercept)] + list(enumerate(coefs))
    return spark.createDataFrame(rows, "bucket int, coefficient double")


def score_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Margin, raw scores, probability and prediction of every 'test' comment."""
    model, rows = fit_keyword_model(spark, folder)
    return clf.score(model, _part(rows, "test"))


def _auc_value(scored: DataFrame, label: str = "label") -> float | None:
    return mx.exact_auc(scored, score="probability", label=label).first()["auc"]


def fit_and_save(rows: DataFrame, model_path: str, overwrite: bool = False) -> tuple[PipelineModel, int, int]:
    """Fit on the 'train' side of cached labelled rows and save the whole model; also returns both sides' sizes."""
    counts = {(row["split"], row["label"]): row["count"] for row in rows.groupBy("split", "label").count().collect()}
    sizes = counts.get(("train", 1.0), 0), counts.get(("train", 0.0), 0)
    model = clf.fit_classifier(_part(rows, "train"), sizes=sizes)
    model_io.save_model(model, model_path, overwrite=overwrite)
    return model, sum(sizes), sum(counts.values()) - sum(sizes)


def train_toxicity_model(spark: SparkSession, folder: str, model_path: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Fit on 'train' rows, save the whole model, report split sizes and hold-out AUC."""
    model_path = model_path or f"{job_folder(spark, 'model')}/toxicity"
    # Read for the fit, the sizes and the hold-out scores: computed once.
    rows = labelled_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model, train_rows, test_rows = fit_and_save(rows, model_path, overwrite)
        auc = _auc_value(clf.score(model, _part(rows, "test"), keep=("comment_id", "label")))
    finally:
        rows.unpersist()
    return spark.createDataFrame([(train_rows, test_rows, auc)],
                                 "train_rows bigint, test_rows bigint, test_auc double")


def evaluation_report(model, test: DataFrame) -> dict:
    """Counts, accuracy, weighted metrics and AUC of a model on labelled rows."""
    scored = clf.score(model, test, keep=("comment_id", "label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        m = mx.metrics_from_counts(mx.confusion_counts(scored)).first()
        auc = _auc_value(scored)
    finally:
        scored.unpersist()
    return {
        "test_rows": m["rows"], "tn": m["tn"], "fp": m["fp"], "fn": m["fn"], "tp": m["tp"],
        "accuracy": m["accuracy"], "weighted_precision": m["weighted_precision"],
        "weighted_recall": m["weighted_recall"], "weighted_f1": m["weighted_f1"],
        "auc": auc,
    }


def evaluate_toxicity_model(spark: SparkSession, folder: str, model_path: str | None = None,
                            out: str | None = None) -> DataFrame:
    """Load a saved model, score the 'test' rows and write the evaluation report.

    Without ``model_path`` a model is first trained and saved as
    :func:`train_toxicity_model` does; evaluation always loads it from storage.
    """
    work = out or job_folder(spark, "evaluation")
    if model_path is None:
        model_path = f"{work}/model"
        train_toxicity_model(spark, folder, model_path)
    model = model_io.load_model(model_path)
    report = evaluation_report(model, _part(labelled_rows(spark, folder), "test"))
    df = spark.createDataFrame([tuple(report[f.name] for f in REPORT_SCHEMA.fields)], REPORT_SCHEMA)
    df.write.mode("overwrite").parquet(f"{work}/report")
    return spark.read.parquet(f"{work}/report")


def toxicity_end_to_end(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw rows to report: latest versions, cleaned table, labels, features, model, evaluation.

    Writes ``cleaned`` (prepared comments), ``features`` (labelled TF-IDF),
    ``model`` (the whole fitted pipeline) and ``report`` under ``out``.
    """
    out = out or job_folder(spark, "end-to-end")
    corpus.prepared(spark, folder).write.mode("overwrite").parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    features_io.write_features(featurize(cleaned.select("comment_id", "clean_text"), materialize=False),
                               f"{out}/features")
    labelled = assign_split(with_flag(cleaned, out="label"))
    balance = class_balance(labelled, "label").first()
    train_rows, _ = _split_counts(labelled)
    model = clf.fit_classifier(_part(labelled, "train"))
    model_io.save_model(model, f"{out}/model", overwrite=True)
    report = evaluation_report(model_io.load_model(f"{out}/model"), _part(labelled, "test"))
    row = {"total": balance["total"], "toxic": balance["toxic"], "non_toxic": balance["non_toxic"],
           "train_rows": train_rows, **report}
    schema = T.StructType([T.StructField("total", T.LongType()), T.StructField("toxic", T.LongType()),
                           T.StructField("non_toxic", T.LongType()),
                           T.StructField("train_rows", T.LongType())] + REPORT_SCHEMA.fields)
    spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema) \
        .write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def score_new_comments(spark: SparkSession, folder: str, model_path: str | None = None,
                       out: str | None = None, month: str = "2024-02") -> DataFrame:
    """Score prepared comments whose latest row is from ``month`` with a saved model.

    Predictions are appended to ``<out>/predictions``; the rows of this run are
    returned.
    """
    work = out or job_folder(spark, "scoring")
    if model_path is None:
        model_path = f"{work}/model"
        train_toxicity_model(spark, folder, model_path)
    model = model_io.load_model(model_path)
    rows = corpus.prepared(spark, folder, ["comment_id", "forum_id", "dump_month"]).where(
        F.col("dump_month") == month)
    scored = clf.score(model, rows, keep=("comment_id", "forum_id")).select(
        "comment_id", "forum_id", "probability", "prediction")
    run = F.lit(uuid.uuid4().hex)
    scored.withColumn("run_id", run).write.mode("append").partitionBy("run_id").parquet(f"{work}/predictions")
    # Declared, because a month without comments leaves no file to infer it from.
    schema = "comment_id bigint, forum_id bigint, probability double, prediction double, run_id string"
    stored = spark.read.schema(schema).parquet(f"{work}/predictions")
    return stored.where(F.col("run_id") == run).drop("run_id")


def model_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Save a fitted model, check that saving again needs ``overwrite``, load it, score 'test'."""
    work = out or job_folder(spark, "model-roundtrip")
    model, rows = fit_keyword_model(spark, folder)
    path = f"{work}/model"
    model_io.save_model(model, path)
    try:
        model_io.save_model(model, path)
    except Exception:
        pass
    else:
        raise RuntimeError(f"saving over {path} without overwrite should have failed")
    model_io.save_model(model, path, overwrite=True)
    loaded = model_io.load_model(path)
    return clf.score(loaded, _part(rows, "test")).select("comment_id", "probability", "prediction")


def train_on_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """Train on human truth instead of keyword labels; report hold-out quality."""
    rows = truth_rows(spark, folder).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train_rows, test_rows = _split_counts(rows)
        test = _part(rows, "test")
        positives = test.where(F.col("label") == 1.0).count()
        model = clf.fit_classifier(_part(rows, "train"))
        auc = _auc_value(clf.score(model, test, keep=("comment_id", "label")))
    finally:
        rows.unpersist()
    return spark.createDataFrame([(train_rows, test_rows, positives, auc)],
                                 "train_rows bigint, test_rows bigint, test_positives bigint, test_auc double")


def model_vs_annotations(spark: SparkSession, folder: str) -> DataFrame:
    """The keyword-trained model and the keyword score, both measured against human truth."""
    model, _ = fit_keyword_model(spark, folder)
    test = _part(truth_rows(spark, folder), "test")
    scored = clf.score(model, test, keep=("comment_id", "label", "keyword_score"))
    scored = scored.persist()
    cells = mx.confusion_counts(scored).first()
    auc = _auc_value(scored)
    keyword_auc = mx.exact_auc(scored, score="keyword_score", label="label").first()["auc"]
    scored.unpersist()
    return spark.createDataFrame(
        [(cells["rows"], cells["tn"], cells["fp"], cells["fn"], cells["tp"], auc, keyword_auc)],
        "rows bigint, tn bigint, fp bigint, fn bigint, tp bigint, auc double, keyword_auc double")


def tune_regularization(spark: SparkSession, folder: str, folds: int = 3,
                        reg_params=(0.0, 0.01, 0.1), elastic_nets=(0.0, 1.0)) -> DataFrame:
    """Cross-validated AUC of each regularisation setting on the 'train' comments.

    Labels are the human truth.  Folds come from a key hash, so they do not
    depend on partitioning.  Term counts are hashed once up front (hashing is
    stateless); IDF and the classifier are refitted inside every fold so no
    fold sees its own held-out rows.  One row per setting: ``reg_param,
    elastic_net_param, mean_auc, chosen`` (the best setting is chosen).
    """
    rows = truth_rows(spark, folder)
    train = _part(rows, "train").select(
        "clean_text", "label", (md5_draw(F.col("comment_id"), "fold") % folds).cast("int").alias("fold"))
    clf.check_two_classes(train)
    full = clf.classifier_pipeline().getStages()
    hashed = Pipeline(stages=full[:2]).fit(train).transform(train).select("term_counts", "label", "fold")
    idf, lr = full[2], full[3]
    grid = (ParamGridBuilder().addGrid(lr.regParam, list(reg_params))
            .addGrid(lr.elasticNetParam, list(elastic_nets)).build())
    cv = CrossValidator(estimator=Pipeline(stages=[idf, lr]), estimatorParamMaps=grid, numFolds=folds,
                        foldCol="fold", parallelism=4,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0))
    hashed = hashed.persist()
    try:
        fitted = cv.fit(hashed)
    finally:
        hashed.unpersist()
    best = max(range(len(grid)), key=lambda i: fitted.avgMetrics[i])
    out = [(float(p[lr.regParam]), float(p[lr.elasticNetParam]), float(m), i == best)
           for i, (p, m) in enumerate(zip(grid, fitted.avgMetrics))]
    return spark.createDataFrame(out, "reg_param double, elastic_net_param double, mean_auc double, chosen boolean")


def top_weighted_terms(spark: SparkSession, folder: str, k: int = 25) -> DataFrame:
    """The ``k`` buckets with the largest coefficients and the training tokens that hash there.

    ``rank, bucket, coefficient, tokens`` (sorted); the top-k table has ``k``
    rows, so broadcasting it into the vocabulary join is safe.
    """
    model, rows = fit_keyword_model(spark, folder)
    coefs, _ = clf.coefficients(model)
    top = sorted(range(len(coefs)), key=lambda b: (-coefs[b], b))[:k]
    top_df = spark.createDataFrame([(r + 1, b, coefs[b]) for r, b in enumerate(top)],
                                   "rank int, bucket int, coefficient double")
    vocab = (_part(rows, "train").select(F.explode(tokenize_space("clean_text")).alias("token"))
             .distinct())
    mapped = token_buckets(vocab).join(F.broadcast(top_df.select("bucket")), "bucket")
    tokens = mapped.groupBy("bucket").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    return top_df.join(tokens, "bucket", "left").select("rank", "bucket", "coefficient", "tokens")
