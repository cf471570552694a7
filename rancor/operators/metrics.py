"""Binary classification metrics as DataFrames.

Counts come from one aggregate, so accuracy, weighted and per-class metrics
never rescan the predictions.  Ranking metrics (exact AUC, ROC and
precision-recall curves) need, for each distinct score, the counts strictly
below it.  A window over all scores would run in one task, so
:func:`cumulative_below` splits the distinct scores into contiguous ranges at
sampled quantiles, sums inside each range in parallel and adds per-range
offsets from a table with one row per range.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rancor.sources.workspace import checkpoint_root

# Distinct scores handled by one window task before the ranges are split.
ROWS_PER_RANGE = 2_000_000


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0.0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _null_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0."""
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den)


# --- confusion counts --------------------------------------------------------

def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``rows, tn, fp, fn, tp``; every cell present, zero when empty."""
    a, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((a == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if((a == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((a == 1.0) & (p == 0.0)).alias("fn"),
        F.count_if((a == 1.0) & (p == 1.0)).alias("tp"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Long form: ``actual, predicted, rows`` for all four cells."""
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("rows"))
             for a, p, c in ((0.0, 0.0, "tn"), (0.0, 1.0, "fp"), (1.0, 0.0, "fn"), (1.0, 1.0, "tp"))]
    return confusion_counts(df, label, prediction).select(F.inline(F.array(*cells)))


def per_class_from_counts(counts: DataFrame) -> DataFrame:
    """Two rows, class 0.0 and 1.0: support, predicted, tp, precision, recall, f1."""
    c = F.col
    rows = [
        F.struct(F.lit(0.0).alias("class"), (c("tn") + c("fp")).alias("support"),
                 (c("tn") + c("fn")).alias("predicted"), c("tn").alias("tp")),
        F.struct(F.lit(1.0).alias("class"), (c("fn") + c("tp")).alias("support"),
                 (c("fp") + c("tp")).alias("predicted"), c("tp").alias("tp")),
    ]
    per = counts.select(F.inline(F.array(*rows)))
    precision = _ratio(c("tp"), c("predicted"))
    recall = _ratio(c("tp"), c("support"))
    return (per.withColumn("precision", precision)
               .withColumn("recall", recall)
               .withColumn("f1", _ratio(2.0 * c("precision") * c("recall"), c("precision") + c("recall"))))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 from cell counts.

    ``P_c = TP_c / predicted_c``, ``R_c = TP_c / n_c``, ``F_c = 2PR/(P+R)``, each
    0 when its denominator is 0; a weighted metric is ``sum(n_c / N * m_c)``.
    All four are null when there are no rows.
    """
    c = F.col
    n = c("rows")
    p0, r0 = _ratio(c("tn"), c("tn") + c("fn")), _ratio(c("tn"), c("tn") + c("fp"))
    p1, r1 = _ratio(c("tp"), c("tp") + c("fp")), _ratio(c("tp"), c("tp") + c("fn"))
    f0, f1 = _ratio(2.0 * p0 * r0, p0 + r0), _ratio(2.0 * p1 * r1, p1 + r1)
    w0, w1 = (c("tn") + c("fp")).cast("double"), (c("tp") + c("fn")).cast("double")

    def weighted(m0: Column, m1: Column) -> Column:
        return _null_ratio(w0 * m0 + w1 * m1, n)

    return counts.select(
        "*",
        _null_ratio(c("tn") + c("tp"), n).alias("accuracy"),
        weighted(p0, p1).alias("weighted_precision"),
        weighted(r0, r1).alias("weighted_recall"),
        weighted(f0, f1).alias("weighted_f1"),
    )


# --- ranking metrics ---------------------------------------------------------

def score_counts(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """``score, pos, neg``: positives and negatives at each distinct score."""
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"),
        F.count_if(F.col(label) == 0.0).alias("neg"))


def cumulative_below(counts: DataFrame, cols: Sequence[str], score: str = "score",
                     rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Add ``<c>_below``: the sum of ``c`` over all strictly smaller scores.

    ``counts`` must hold one row per distinct score.  It is checkpointed once
    (it is read three times) and split into ranges of at most about
    ``rows_per_range`` scores at sampled quantiles; each range is a separate
    window task, and per-range offsets come from a table of one row per range.
    """
    checkpoint_root(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    n = counts.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    if ranges > 1:
        probs = [i / ranges for i in range(1, ranges)]
        bounds = sorted({b for b in counts.approxQuantile(score, probs, 1.0 / (4 * ranges))
                         if b is not None and not math.isnan(b)})
        splits = [-math.inf] + [b for b in bounds if math.isfinite(b)] + [math.inf]
        ranged = Bucketizer(splits=splits, inputCol=score, outputCol="_range",
                            handleInvalid="keep").transform(counts)
    else:
        ranged = counts.withColumn("_range", F.lit(0.0))
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_{c}_range") for c in cols])
    # One row per range (a few thousand at most), so this window is tiny.
    order = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *[F.coalesce(F.sum(f"_{c}_range").over(order), F.lit(0))
                                        .alias(f"_{c}_offset") for c in cols])
    inside = Window.partitionBy("_range").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_{c}_in")
                                  for c in cols])
    joined = within.join(F.broadcast(offsets), "_range")
    return joined.select(*counts.columns,
                         *[(F.col(f"_{c}_offset") + F.col(f"_{c}_in")).cast("bigint").alias(f"{c}_below")
                           for c in cols])


def _totals(counts: DataFrame) -> tuple[int, int]:
    row = counts.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("p"),
                     F.coalesce(F.sum("neg"), F.lit(0)).alias("q")).first()
    return int(row["p"]), int(row["q"])


def exact_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row ``positives, negatives, auc``; ties count half, auc null for one class.

    ``auc = sum_s p_s * (negatives below s + q_s / 2) / (P * Q)``.
    """
    counts = score_counts(df, score, label)
    cum = cumulative_below(counts, ["neg"])
    agg = cum.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
                  F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
                  F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_num"))
    den = F.col("positives").cast("double") * F.col("negatives")
    return agg.select("positives", "negatives",
                      F.when(den > 0, F.col("_num") / den).cast("double").alias("auc"))


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score t: tp, fp at score >= t, tpr and fpr."""
    counts = score_counts(df, score, label)
    cum = cumulative_below(counts, ["pos", "neg"])
    p, q = _totals(cum)
    tp = (F.lit(p) - F.col("pos_below")).cast("bigint")
    fp = (F.lit(q) - F.col("neg_below")).cast("bigint")
    return cum.select(F.col("score").alias("threshold"), tp.alias("tp"), fp.alias("fp"),
                      _null_ratio(tp, F.lit(p)).alias("tpr"), _null_ratio(fp, F.lit(q)).alias("fpr"))


def precision_recall_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row per distinct score t: predicted and tp at score >= t, precision, recall."""
    counts = score_counts(df, score, label)
    cum = cumulative_below(counts, ["pos", "neg"])
    p, q = _totals(cum)
    tp = (F.lit(p) - F.col("pos_below")).cast("bigint")
    predicted = (F.lit(p + q) - F.col("pos_below") - F.col("neg_below")).cast("bigint")
    return cum.select(F.col("score").alias("threshold"), predicted.alias("predicted"), tp.alias("tp"),
                      _null_ratio(tp, predicted).alias("precision"),
                      _null_ratio(tp, F.lit(p)).alias("recall"))


def binned_auc(df: DataFrame, score: str = "score", label: str = "label",
               num_bins: int = 1000) -> DataFrame:
    """AUC from Spark's evaluator with at most ``num_bins`` score bins.

    Exact when there are at most ``num_bins`` distinct scores; null, not 0 or
    1, when a class is absent.
    """
    spark = df.sparkSession
    data = df.select(F.col(score).cast("double").alias("score"),
                     F.col(label).cast("double").alias("label"))
    row = data.agg(F.count_if(F.col("label") == 1.0).alias("p"),
                   F.count_if(F.col("label") == 0.0).alias("q")).first()
    p, q = int(row["p"]), int(row["q"])
    auc = None
    if p > 0 and q > 0:
        auc = float(BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="label", metricName="areaUnderROC",
            numBins=num_bins).evaluate(data))
    return spark.createDataFrame([(p, q, auc)], "positives bigint, negatives bigint, auc double")
