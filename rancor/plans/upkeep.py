"""Jobs that keep stored results right when new comment dumps arrive.

Each replaces its result in one step. A run that dies leaves the old one in use.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.operators import classifier as clf
from rancor.operators import metrics as mx
from rancor.operators.text import prepare_latest
from rancor.operators.versions import redact_withdrawn
from rancor.plans.models import fit_and_save, labelled_comments, train_toxicity_model, truth_rows
from rancor.sources import tables
from rancor.sources.models import load_model
from rancor.sources.snapshots import has_snapshot, read_snapshot, write_snapshot
from rancor.sources.workspace import job_folder

SERVICE_SCHEMA = "path string, train_rows bigint"
SCORES_SCHEMA = ("comment_id bigint, forum_id bigint, text_digest string, probability double, prediction double, "
                 "scored_month string")


def _train_for(registry: str, comments: DataFrame) -> tuple[str, int]:
    """Train on the comments, save the model in the registry under a name of its own, and return where, with its rows."""
    path = f"{registry}/models/{uuid.uuid4().hex}"
    rows = labelled_comments(comments).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return path, fit_and_save(rows, path)[1]
    finally:
        rows.unpersist()


def serving_model(spark: SparkSession, registry: str) -> tuple[str, int]:
    """Where the model in service is saved, and how many comments it was trained on."""
    return tuple(read_snapshot(spark, f"{registry}/service", SERVICE_SCHEMA).first())


def put_into_service(spark: SparkSession, registry: str, path: str, train_rows: int) -> None:
    """Let this model serve from now on. Those who look it up get the old or the new one, never neither."""
    write_snapshot(spark.createDataFrame([(path, train_rows)], SERVICE_SCHEMA).coalesce(1), f"{registry}/service")


def promote_toxicity_model(spark: SparkSession, folder: str, registry: str | None = None, month: str = "2024-02") -> DataFrame:
    """Train on all comments, now that the dump of ``month`` is there, and let the better model serve.

    The model in service is loaded from ``registry``; where none serves yet, one
    is trained on the earlier dumps first. Both are judged by the area under the
    ROC curve against human truth, on comments that neither was trained on. The
    new model must beat the old one to replace it. Both stay saved.

    Returns ``model`` ('current' and 'candidate'), ``train_rows``,
    ``test_rows``, ``positives``, ``auc`` and ``serving``. The area is null, and
    the old model stays, if the judged comments lack a class.
    """
    registry = registry or job_folder(spark, "model-registry")
    comments = tables.comments(spark, folder)
    if not has_snapshot(spark, f"{registry}/service"):
        put_into_service(spark, registry, *_train_for(registry, comments.where(F.col("dump_month") < month)))
    models = {"current": serving_model(spark, registry), "candidate": _train_for(registry, comments)}

    judged = truth_rows(spark, folder).where(F.col("split") == "test").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        positives, negatives = clf.class_sizes(judged)
        auc = {name: mx.exact_auc(clf.score(load_model(path), judged, keep=("comment_id", "label")), score="margin", label="label")
               .first()["auc"] for name, (path, _) in models.items()}
    finally:
        judged.unpersist()
    wins = None not in auc.values() and auc["candidate"] > auc["current"]
    if wins:
        put_into_service(spark, registry, *models["candidate"])
    return spark.createDataFrame(
        [(name, train_rows, positives + negatives, positives, auc[name], wins == (name == "candidate"))
         for name, (_, train_rows) in models.items()],
        "model string, train_rows bigint, test_rows bigint, positives bigint, auc double, serving boolean")


def redact_withdrawn_comments(spark: SparkSession, folder: str, corpus: str | None = None) -> DataFrame:
    """Rewrite the stored corpus without the text of comments that were deleted or removed later.

    ``corpus`` is the table to rewrite. Where it doesn't exist yet, it is made
    from the folder's comments. All its rows are returned.
    """
    corpus = corpus or f"{job_folder(spark, 'redacted')}/comments"
    schema = tables.COMMENTS_SCHEMA
    stored = read_snapshot(spark, corpus, schema) if has_snapshot(spark, corpus) else tables.comments(spark, folder)
    write_snapshot(redact_withdrawn(stored), corpus, partition_by=["dump_month"])
    return read_snapshot(spark, corpus, schema)


REDACTED_COMMENTS_SQL = """
WITH latest AS (SELECT comment_id, arg_max(coalesce(body, ''), coalesce(retrieved_on, TIMESTAMP '0001-01-01')) AS last_body
                FROM comments GROUP BY comment_id)
SELECT c.* REPLACE (CASE WHEN last_body IN ('[deleted]', '[removed]') THEN last_body ELSE body END AS body)
FROM comments c JOIN latest l ON c.comment_id = l.comment_id"""


def refresh_scores(spark: SparkSession, comments: DataFrame, model_path: str, table: str, month: str) -> DataFrame:
    """Bring the score table up to date with all ``comments`` seen by ``month``, and return it.

    Comments whose cleaned text is as it was when they were scored keep their
    score. Those whose text is gone leave the table. Texts are compared by their
    digests, which the table keeps, and only texts to be scored are held for it.
    """
    rows = prepare_latest(comments, keep=("comment_id", "forum_id")).withColumn("text_digest", F.sha2("clean_text", 256))
    if has_snapshot(spark, table):
        old = read_snapshot(spark, table, SCORES_SCHEMA).drop("forum_id").withColumnRenamed("text_digest", "old_digest")
    else:
        old = spark.createDataFrame([], SCORES_SCHEMA).drop("forum_id").withColumnRenamed("text_digest", "old_digest")
    same = F.col("old_digest").eqNullSafe(F.col("text_digest"))
    compared = (rows.join(old, "comment_id", "left").withColumn("same", same)
                .withColumn("clean_text", F.when(~F.col("same"), F.col("clean_text")))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        kept = compared.where("same").select("comment_id", "forum_id", "text_digest", "probability", "prediction", "scored_month")
        new = clf.score(load_model(model_path), compared.where("NOT same").select("comment_id", "forum_id", "text_digest", "clean_text"),
                        keep=("comment_id", "forum_id", "text_digest"))
        write_snapshot(kept.unionByName(new.select("comment_id", "forum_id", "text_digest", "probability", "prediction",
                                                   F.lit(month).alias("scored_month"))), table)
    finally:
        compared.unpersist()
    return read_snapshot(spark, table, SCORES_SCHEMA)


def refresh_toxicity_scores(spark: SparkSession, folder: str, model_path: str | None = None, out: str | None = None,
                            months: tuple[str, ...] = ("2024-01", "2024-02")) -> DataFrame:
    """Update the stored scores after each month's dump: ``comment_id, forum_id, probability, prediction, scored_month``.

    Without ``model_path``, a model is trained and saved first.
    """
    out = out or job_folder(spark, "scores")
    if model_path is None:
        model_path = f"{out}/model"
        train_toxicity_model(spark, folder, model_path)
    comments = tables.comments(spark, folder)
    for month in months:
        scores = refresh_scores(spark, comments.where(F.col("dump_month") <= month), model_path, f"{out}/scores", month)
    return scores.drop("text_digest")
