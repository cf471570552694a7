"""Split, evaluation and activity jobs against their reference SQL (sf0.01 and odd tables)."""

from __future__ import annotations

import os

import pytest

from rancor.plans import activity, evaluation, splits, upkeep
from tests.conftest import assert_same_rows, duck

CASES = [
    (splits.train_test_split, splits.SPLIT_SQL),
    (splits.split_sizes, splits.SPLIT_SIZES_SQL),
    (splits.split_by_clean_text, splits.SPLIT_BY_TEXT_SQL),
    (splits.sample_per_forum, splits.SAMPLE_PER_FORUM_SQL),
    (evaluation.annotation_majority, evaluation.ANNOTATION_MAJORITY_SQL),
    (evaluation.annotator_agreement, evaluation.ANNOTATOR_AGREEMENT_SQL),
    (evaluation.confusion_matrix, evaluation.CONFUSION_MATRIX_SQL),
    (evaluation.classification_metrics, evaluation.CLASSIFICATION_METRICS_SQL),
    (evaluation.per_class_metrics, evaluation.PER_CLASS_METRICS_SQL),
    (evaluation.roc_auc, evaluation.ROC_AUC_SQL),
    (evaluation.roc_curve, evaluation.ROC_CURVE_SQL),
    (evaluation.precision_recall_curve, evaluation.PR_CURVE_SQL),
    (evaluation.weak_vs_annotation_by_language, evaluation.WEAK_VS_TRUTH_BY_LANGUAGE_SQL),
    (evaluation.lexicon_term_precision, evaluation.LEXICON_TERM_PRECISION_SQL),
    (activity.flag_rate_by_forum, activity.FLAG_RATE_BY_FORUM_SQL),
    (activity.flag_rate_by_language, activity.FLAG_RATE_BY_LANGUAGE_SQL),
    (activity.daily_flag_counts, activity.DAILY_FLAG_COUNTS_SQL),
    (activity.top_flagged_authors, activity.TOP_FLAGGED_AUTHORS_SQL),
    (activity.thread_toxicity, activity.THREAD_TOXICITY_SQL),
    (activity.reply_to_flagged, activity.REPLY_TO_FLAGGED_SQL),
    (activity.reply_depth, activity.REPLY_DEPTH_SQL),
    (activity.repeated_bodies, activity.REPEATED_BODIES_SQL),
    (activity.late_arrivals, activity.LATE_ARRIVALS_SQL),
    (activity.validate_comments, activity.VALIDATE_COMMENTS_SQL),
    (activity.weekly_flag_rate_by_forum, activity.WEEKLY_FLAG_RATE_SQL),
    (evaluation.annotation_coverage_by_forum, evaluation.ANNOTATION_COVERAGE_SQL),
    (evaluation.suggest_lexicon_terms, evaluation.LEXICON_SUGGESTIONS_SQL),
    (activity.hostile_reply_pairs, activity.HOSTILE_REPLY_PAIRS_SQL),
    (upkeep.redact_withdrawn_comments, upkeep.REDACTED_COMMENTS_SQL),
]


@pytest.mark.parametrize("tables_dir", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, tables_dir, job, sql):
    folder = os.path.join(data_root, tables_dir)
    assert_same_rows(job(spark, folder), duck(sql, folder))


def test_binned_auc_equals_exact_auc_for_few_scores(spark, sf001):
    exact = evaluation.roc_auc(spark, sf001).first()
    binned = evaluation.roc_auc_binned(spark, sf001).first()
    assert (binned["positives"], binned["negatives"]) == (exact["positives"], exact["negatives"])
    assert binned["auc"] == pytest.approx(exact["auc"], abs=1e-9)
