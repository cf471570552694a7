"""Feature and model jobs where no comment has arrived yet."""

from __future__ import annotations

import os

import pytest

from rancor.operators.classifier import OneClassError
from rancor.plans import features, models
from rancor.sources.tables import COMMENTS_SCHEMA
from rancor.streaming import jobs as streams


@pytest.fixture()
def no_comments(spark, scratch):
    spark.createDataFrame([], COMMENTS_SCHEMA).write.parquet(f"{scratch}/comments.parquet")
    return scratch


def test_feature_jobs_return_empty_tables(spark, no_comments):
    assert features.tfidf(spark, no_comments).isEmpty()
    assert features.build_features(spark, no_comments).columns == [
        "comment_id", "clean_text", "label", "feature_buckets", "feature_values"]
    assert features.features_roundtrip(spark, no_comments).isEmpty()


def test_training_says_that_classes_are_missing(spark, no_comments):
    with pytest.raises(OneClassError):
        models.toxicity_end_to_end(spark, no_comments)


@pytest.mark.parametrize("job", [streams.ingest_distinct, streams.forum_totals, streams.hourly_flag_counts,
                                 streams.hourly_flag_counts_watermarked, streams.keyword_alerts, streams.hostile_sprees],
                         ids=lambda job: job.__name__)
def test_streams_are_empty_before_the_first_file(spark, scratch, job):
    os.makedirs(f"{scratch}/arriving")
    assert job(spark, f"{scratch}/arriving", f"{scratch}/out", f"{scratch}/checkpoint").isEmpty()
