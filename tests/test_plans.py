"""Physical plan checks: no Python in the plans, no single task over raw rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from rancor.plans import activity, evaluation, features, splits, text

JOBS = [
    text.clean_text, text.prepare_comments, text.tokenize_words, text.tokenize_space, text.tokenize_char,
    text.remove_stopwords, text.keyword_label, text.toxic_comments, text.class_balance,
    text.token_document_frequency, text.approx_top_tokens, text.dedupe_comments, text.sample_comments,
    features.hashed_tf, features.tfidf, features.bucket_collisions, features.score_fixed_model,
    splits.train_test_split, splits.split_sizes, splits.split_by_clean_text, splits.sample_per_forum,
    evaluation.annotation_majority, evaluation.annotator_agreement, evaluation.confusion_matrix,
    evaluation.classification_metrics, evaluation.per_class_metrics, evaluation.roc_auc,
    evaluation.weak_vs_annotation_by_language, evaluation.lexicon_term_precision,
    evaluation.annotation_coverage_by_forum,
    activity.flag_rate_by_forum, activity.flag_rate_by_language, activity.daily_flag_counts,
    activity.top_flagged_authors, activity.thread_toxicity, activity.reply_to_flagged,
    activity.repeated_bodies, activity.late_arrivals, activity.approx_distinct_authors_per_forum,
    activity.comment_length_quantiles, activity.weekly_flag_rate_by_forum,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapGroupsInPandasWithState", "PythonUDF")
# Operators whose output is already reduced.  "Scan ExistingRDD" is a checkpoint;
# the only one under a single-partition exchange holds distinct-score counts of
# the ranking metrics, at most one range (a bounded number of scores) per task.
REDUCED = ("HashAggregate", "ObjectHashAggregate", "SortAggregate", "TakeOrderedAndProject", "Limit",
           "Scan ExistingRDD")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_children(plan: str) -> list[str]:
    """The operator right under each single-partition exchange."""
    lines = plan.splitlines()
    children = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            for nxt in lines[i + 1:]:
                if len(nxt) - len(nxt.lstrip(" :+-")) > depth:
                    children.append(nxt.strip(" :+-*()0123456789"))
                    break
    return children


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_stays_in_the_jvm_and_never_funnels_raw_rows(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in PYTHON_NODES:
        assert node not in plan, f"{job.__name__} runs Python: {node}"
    for child in _single_partition_children(plan):
        assert child.startswith(REDUCED), f"{job.__name__}: single partition over {child!r}"


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _formatted(text.class_balance(spark, sf0001))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert read == ["comment_id:bigint,body:string,retrieved_on:timestamp"]


@pytest.mark.parametrize("job", [
    text.class_balance, text.keyword_label, splits.train_test_split, splits.split_sizes, splits.split_by_clean_text,
    evaluation.annotation_coverage_by_forum, activity.flag_rate_by_forum, activity.flag_rate_by_language,
    activity.daily_flag_counts, activity.weekly_flag_rate_by_forum, activity.top_flagged_authors,
    activity.thread_toxicity, activity.reply_to_flagged, activity.comment_length_quantiles,
], ids=lambda job: job.__name__)
def test_no_text_is_shuffled_where_none_is_returned(spark, sf0001, job):
    exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", _formatted(job(spark, sf0001)))
    assert exchanges
    for columns in exchanges:
        assert not re.search(r"\b(body|clean_text)#", columns), columns


def test_only_labelled_comments_are_cleaned(spark, sf0001):
    tree = _formatted(evaluation.confusion_matrix(spark, sf0001)).split("\n\n")[0]
    # In the tree, the latest-version window sits above (earlier than) the join with the labels.
    assert tree.index("Window") < tree.index("Join")


def test_forum_report_aggregates_before_joining_forums(spark, sf0001):
    plan = _formatted(activity.flag_rate_by_forum(spark, sf0001))
    joins = [m.start() for m in re.finditer(r"Join", plan.split("\n\n")[0])]
    aggregates = [m.start() for m in re.finditer(r"HashAggregate", plan.split("\n\n")[0])]
    # In the tree, the join sits above (earlier in the text than) the comment aggregates.
    assert joins and aggregates and min(joins) < max(aggregates)
