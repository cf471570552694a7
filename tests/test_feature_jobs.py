"""Hashed term counts, IDF, TF-IDF, collisions, feature tables and the fixed model
against reference SQL that computes the hash buckets itself (sf0.01)."""

from __future__ import annotations

import pytest

from rancor.plans import features
from tests.conftest import assert_same_rows, duck

CASES = [
    (features.hashed_tf, features.HASHED_TF_SQL),
    (features.idf_weights, features.IDF_WEIGHTS_SQL),
    (features.tfidf, features.TFIDF_SQL),
    (features.bucket_collisions, features.BUCKET_COLLISIONS_SQL),
    (features.build_features, features.FEATURE_TABLE_SQL),
    (features.features_roundtrip, features.FEATURE_TABLE_SQL),
    (features.score_fixed_model, features.FIXED_MODEL_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sql, sf001))
