"""Jobs: human truth from annotations and keyword predictions measured against it.

Evaluation rows are prepared comments whose majority truth is known; the
keyword hit count of their space tokens is the score, and a positive score
is the prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.functions.lexicon import TOXIC_WORDS
from rancor.functions.text import tokenize_space, tokenize_words
from rancor.operators import activity as act
from rancor.operators import annotations as an
from rancor.operators import metrics as mx
from rancor.plans import corpus
from rancor.plans.sql_common import EVAL_CTE, LEXICON_LIST, PREPARED_CTE, TRUTH_CTE
from rancor.sources import tables


def annotation_majority(spark: SparkSession, folder: str) -> DataFrame:
    """``comment_id, votes, toxic_votes, truth`` from valid, latest-per-annotator votes."""
    return an.annotation_majority(tables.annotations(spark, folder))


ANNOTATION_MAJORITY_SQL = "WITH " + TRUTH_CTE + "\nSELECT comment_id, votes, toxic_votes, truth FROM truth"


def annotator_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Per annotator: how often their labels agree with the majority truth."""
    return an.annotator_agreement(tables.annotations(spark, folder))


ANNOTATOR_AGREEMENT_SQL = "WITH " + TRUTH_CTE + """
SELECT v.annotator_id, count(*) AS labels,
       count(*) FILTER (WHERE t.truth IS NOT NULL) AS compared,
       count(*) FILTER (WHERE t.truth IS NOT NULL AND v.toxic = t.truth) AS agreed,
       CASE WHEN count(*) FILTER (WHERE t.truth IS NOT NULL) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE t.truth IS NOT NULL AND v.toxic = t.truth)::DOUBLE
                 / count(*) FILTER (WHERE t.truth IS NOT NULL) END AS agreement
FROM votes v LEFT JOIN truth t ON v.comment_id = t.comment_id
GROUP BY v.annotator_id"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Four rows ``actual, predicted, rows`` of keyword predictions against truth."""
    return mx.confusion_matrix(corpus.eval_rows(spark, folder))


CONFUSION_MATRIX_SQL = "WITH " + EVAL_CTE + """,
cells AS (SELECT a AS actual, p AS predicted FROM (VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) v(a, p))
SELECT c.actual, c.predicted, count(s.comment_id) AS rows
FROM cells c LEFT JOIN scored s ON s.label = c.actual AND s.prediction = c.predicted
GROUP BY c.actual, c.predicted"""


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 against truth."""
    m = mx.metrics_from_counts(mx.confusion_counts(corpus.eval_rows(spark, folder)))
    return m.select("rows", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1",
                    F.lit("truth").alias("label_column"))


_CELLS_SQL = """cells AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp FROM scored),
per AS (
  SELECT *,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1 FROM cells),
f AS (
  SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
            CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM per)"""

CLASSIFICATION_METRICS_SQL = "WITH " + EVAL_CTE + ",\n" + _CELLS_SQL + """
SELECT n AS rows,
       CASE WHEN n = 0 THEN NULL ELSE (tn + tp) / n END AS accuracy,
       CASE WHEN n = 0 THEN NULL ELSE ((tn + fp) * p0 + (tp + fn) * p1) / n END AS weighted_precision,
       CASE WHEN n = 0 THEN NULL ELSE ((tn + fp) * r0 + (tp + fn) * r1) / n END AS weighted_recall,
       CASE WHEN n = 0 THEN NULL ELSE ((tn + fp) * f0 + (tp + fn) * f1) / n END AS weighted_f1,
       'truth' AS label_column
FROM f"""


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall and F1 of each class separately."""
    return mx.per_class_from_counts(mx.confusion_counts(corpus.eval_rows(spark, folder)))


PER_CLASS_METRICS_SQL = "WITH " + EVAL_CTE + ",\n" + _CELLS_SQL + """
SELECT 0.0 AS class, tn + fp AS support, tn + fn AS predicted, tn AS tp, p0 AS precision,
       r0 AS recall, f0 AS f1 FROM f
UNION ALL
SELECT 1.0, tp + fn, tp + fp, tp, p1, r1, f1 FROM f"""


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of the keyword hit count against truth; ties count half."""
    return mx.exact_auc(corpus.eval_rows(spark, folder))


_SCORE_COUNTS_SQL = """sc AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM scored GROUP BY score),
cum AS (
  SELECT *, coalesce(sum(pos) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS pos_below,
            coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS neg_below FROM sc),
tot AS (SELECT coalesce(sum(pos), 0) AS p, coalesce(sum(neg), 0) AS q FROM sc)"""

ROC_AUC_SQL = "WITH " + EVAL_CTE + ",\n" + _SCORE_COUNTS_SQL + """
SELECT CAST(p AS BIGINT) AS positives, CAST(q AS BIGINT) AS negatives,
       CASE WHEN p > 0 AND q > 0
            THEN (SELECT sum(pos * (neg_below + neg / 2.0)) FROM cum) / (p * q) END AS auc
FROM tot"""


def roc_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    """AUC from at most 1,000 score bins, as Spark's evaluator computes by default."""
    return mx.binned_auc(corpus.eval_rows(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One ROC point per distinct keyword score threshold."""
    return mx.roc_curve(corpus.eval_rows(spark, folder))


ROC_CURVE_SQL = "WITH " + EVAL_CTE + ",\n" + _SCORE_COUNTS_SQL + """
SELECT score AS threshold, CAST(p - pos_below AS BIGINT) AS tp, CAST(q - neg_below AS BIGINT) AS fp,
       CASE WHEN p = 0 THEN NULL ELSE (p - pos_below) / p END AS tpr,
       CASE WHEN q = 0 THEN NULL ELSE (q - neg_below) / q END AS fpr
FROM cum, tot"""


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the keyword score at every distinct threshold."""
    return mx.precision_recall_curve(corpus.eval_rows(spark, folder))


PR_CURVE_SQL = "WITH " + EVAL_CTE + ",\n" + _SCORE_COUNTS_SQL + """
SELECT score AS threshold, CAST(p + q - pos_below - neg_below AS BIGINT) AS predicted,
       CAST(p - pos_below AS BIGINT) AS tp,
       CASE WHEN p + q - pos_below - neg_below = 0 THEN NULL
            ELSE (p - pos_below) / (p + q - pos_below - neg_below) END AS precision,
       CASE WHEN p = 0 THEN NULL ELSE (p - pos_below) / p END AS recall
FROM cum, tot"""


def weak_vs_annotation_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion cells of keyword flags against truth per forum language."""
    rows = corpus.eval_rows(spark, folder)
    a, p = F.col("label"), F.col("prediction")
    per_forum = rows.groupBy("forum_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((a == 0.0) & (p == 0.0)).alias("tn"), F.count_if((a == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((a == 1.0) & (p == 0.0)).alias("fn"), F.count_if((a == 1.0) & (p == 1.0)).alias("tp"))
    return act.forum_language_cells(per_forum, tables.forums(spark, folder),
                                    ["rows", "tn", "fp", "fn", "tp"])


WEAK_VS_TRUTH_BY_LANGUAGE_SQL = "WITH " + EVAL_CTE + """
SELECT f.lang, count(*) AS rows,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
FROM scored s LEFT JOIN forums f ON s.forum_id = f.forum_id
GROUP BY f.lang"""


def lexicon_term_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Per keyword: evaluation rows containing it, how many are truly toxic, and the ratio.

    One pass with one conditional count per keyword, then unpivoted to 19
    rows, so unmatched keywords are present with zero counts.
    """
    rows = corpus.eval_rows(spark, folder).withColumn("_tokens", tokenize_space("clean_text"))
    aggs = []
    for w in TOXIC_WORDS:
        has = F.array_contains("_tokens", w)
        aggs += [F.count_if(has).alias(f"m_{w}"), F.count_if(has & (F.col("label") == 1.0)).alias(f"t_{w}")]
    wide = rows.agg(*aggs)
    long = wide.select(F.inline(F.array(*[
        F.struct(F.lit(w).alias("term"), F.col(f"m_{w}").alias("matched"), F.col(f"t_{w}").alias("toxic"))
        for w in TOXIC_WORDS])))
    return long.withColumn("precision", F.when(F.col("matched") == 0, F.lit(None).cast("double"))
                           .otherwise(F.col("toxic") / F.col("matched")))


LEXICON_TERM_PRECISION_SQL = "WITH " + EVAL_CTE + """,
words AS (SELECT unnest(""" + LEXICON_LIST + """) AS term)
SELECT w.term, count(s.comment_id) AS matched, count(s.comment_id) FILTER (WHERE s.label = 1) AS toxic,
       CASE WHEN count(s.comment_id) = 0 THEN NULL
            ELSE (count(s.comment_id) FILTER (WHERE s.label = 1))::DOUBLE / count(s.comment_id) END AS precision
FROM words w LEFT JOIN scored s ON list_contains(string_split(s.clean_text, ' '), w.term)
GROUP BY w.term"""


def annotation_coverage_by_forum(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum: prepared comments, those with a human truth, and the covered share.

    Tells where the keyword labels can be checked against people and where
    more annotation is needed.  Truth is one row per comment, so the join is
    keyed and balanced; the forum aggregate combines map-side.
    """
    known = corpus.truth(spark, folder).where(F.col("truth").isNotNull()).select(
        "comment_id", F.lit(True).alias("_known"))
    rows = corpus.usable(spark, folder, ["comment_id", "forum_id"]).join(known, "comment_id", "left")
    return (rows.groupBy("forum_id")
            .agg(F.count(F.lit(1)).alias("comments"), F.count("_known").alias("annotated"))
            .withColumn("coverage", F.col("annotated") / F.col("comments")))


ANNOTATION_COVERAGE_SQL = "WITH " + PREPARED_CTE + ",\n" + TRUTH_CTE + """
SELECT p.forum_id, count(*) AS comments, count(t.comment_id) AS annotated,
       count(t.comment_id)::DOUBLE / count(*) AS coverage
FROM prepared p LEFT JOIN (SELECT comment_id FROM truth WHERE truth IS NOT NULL) t
  ON p.comment_id = t.comment_id
GROUP BY p.forum_id"""


def suggest_lexicon_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of truly toxic comments that the keyword list lacks, and how much likelier they are in those.

    ``term, toxic_comments, other_comments, lift``. A comment counts once for
    each of its words. The lift adds one comment with and one without the word
    to either class, so that it is defined for words that other comments lack.
    """
    rows = corpus.labelled(spark, folder, ["comment_id"]).select(
        "label", F.array_distinct(tokenize_words("clean_text")).alias("terms"))
    toxic, other = F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0)
    sizes = rows.agg(toxic.alias("p"), other.alias("q"))
    terms = (rows.select("label", F.explode("terms").alias("term")).where(~F.col("term").isin(*TOXIC_WORDS))
             .groupBy("term").agg(toxic.alias("toxic_comments"), other.alias("other_comments"))
             .where(F.col("toxic_comments") > 0))
    lift = (((F.col("toxic_comments") + 1) / (F.col("p") + 2)) / ((F.col("other_comments") + 1) / (F.col("q") + 2)))
    # The other side is the one row of both classes' sizes.
    return terms.join(F.broadcast(sizes)).select("term", "toxic_comments", "other_comments", lift.alias("lift"))


LEXICON_SUGGESTIONS_SQL = "WITH " + EVAL_CTE + """,
words AS (SELECT DISTINCT comment_id, label, unnest(regexp_extract_all(clean_text, '[a-z]+')) AS term FROM eval),
sizes AS (SELECT count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS q FROM eval),
terms AS (SELECT term, count(*) FILTER (WHERE label = 1) AS a, count(*) FILTER (WHERE label = 0) AS b FROM words GROUP BY term)
SELECT term, a AS toxic_comments, b AS other_comments,
       ((a + 1) / (p + 2)::DOUBLE) / ((b + 1) / (q + 2)::DOUBLE) AS lift
FROM terms, sizes WHERE a > 0 AND NOT list_contains(""" + LEXICON_LIST + """, term)"""
