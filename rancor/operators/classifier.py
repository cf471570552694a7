"""The toxicity classifier: space tokens, hashed counts, IDF, logistic regression.

Everything is one ``Pipeline`` of Spark's own stages, so the fitted model
carries its feature stages (IDF weights fitted on training rows only) and a
saved model scores raw cleaned text on its own.  Defaults follow the original
job: 10,000 buckets, at most 10 iterations, no regularisation, an intercept,
standardised features and threshold 0.5.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancor.operators.features import NUM_FEATURES


class OneClassError(ValueError):
    """Training rows hold a single class, so no classifier can be fitted."""


def classifier_pipeline(label_col: str = "label", text_col: str = "clean_text",
                        num_features: int = NUM_FEATURES, max_iter: int = 10,
                        reg_param: float = 0.0, elastic_net: float = 0.0) -> Pipeline:
    tokens = SQLTransformer(
        statement=f"SELECT *, split(`{text_col}`, ' ', -1) AS space_tokens FROM __THIS__")
    return Pipeline(stages=[
        tokens,
        HashingTF(inputCol="space_tokens", outputCol="term_counts", numFeatures=num_features),
        IDF(inputCol="term_counts", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label_col, maxIter=max_iter,
                           regParam=reg_param, elasticNetParam=elastic_net,
                           fitIntercept=True, standardization=True, threshold=0.5),
    ])


def class_sizes(train: DataFrame, label_col: str = "label") -> tuple[int, int]:
    """How many rows are positive and negative."""
    row = train.agg(F.count_if(F.col(label_col) == 1.0).alias("pos"),
                    F.count_if(F.col(label_col) == 0.0).alias("neg")).first()
    return int(row["pos"]), int(row["neg"])


def require_two_classes(positive: int, negative: int) -> None:
    if not positive or not negative:
        raise OneClassError(f"training rows hold one class ({positive} positive, {negative} negative); "
                            "a logistic regression would only learn an infinite intercept")


def check_two_classes(train: DataFrame, label_col: str = "label") -> tuple[int, int]:
    sizes = class_sizes(train, label_col)
    require_two_classes(*sizes)
    return sizes


def fit_classifier(train: DataFrame, label_col: str = "label", text_col: str = "clean_text",
                   sizes: tuple[int, int] | None = None, **params) -> PipelineModel:
    """Fit the pipeline on ``train``; raises :class:`OneClassError` on one class.

    Terms are counted and hashed once: the passes of the IDF and of the
    regression read the cached counts.  Pass the ``sizes`` of both classes when
    they are known; otherwise the cached rows are counted.
    """
    tokens, hashing, *estimators = classifier_pipeline(label_col, text_col, **params).getStages()
    if sizes is not None:
        require_two_classes(*sizes)
    data = train.select(text_col, F.col(label_col).cast("double").alias(label_col))
    counted = (hashing.transform(tokens.transform(data)).select(label_col, hashing.getOutputCol())
               .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        if sizes is None:
            check_two_classes(counted, label_col)
        fitted = Pipeline(stages=estimators).fit(counted)
    finally:
        counted.unpersist()
    return PipelineModel([tokens, hashing, *fitted.stages])


def score(model: PipelineModel, df: DataFrame, keep: tuple[str, ...] = ("comment_id",)) -> DataFrame:
    """``keep`` columns plus ``margin, raw_neg, raw_pos, probability, prediction``.

    ``margin = intercept + w . x``; ``probability = 1 / (1 + e^-margin)``;
    ``prediction`` is 1.0 only when the probability exceeds 0.5.
    """
    scored = model.transform(df)
    raw = vector_to_array(F.col("rawPrediction"))
    prob = vector_to_array(F.col("probability"))
    return scored.select(
        *keep,
        raw[1].alias("margin"),
        raw[0].alias("raw_neg"),
        raw[1].alias("raw_pos"),
        prob[1].alias("probability"),
        F.col("prediction").cast("double").alias("prediction"),
    )


def coefficients(model: PipelineModel) -> tuple[list[float], float]:
    """Per-bucket coefficients (on the TF-IDF value) and the intercept."""
    lr = model.stages[-1]
    return [float(x) for x in lr.coefficients.toArray()], float(lr.intercept)
