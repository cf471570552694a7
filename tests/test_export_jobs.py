"""CSV hand-offs, exports, features and their round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import functions as F

from rancor.functions.lexicon import TOXIC_WORDS
from rancor.operators import features as fx
from rancor.plans import exports, features, text
from rancor.sources.csv_io import read_text_csv, write_text_csv
from tests.conftest import assert_same_rows, duck

CASES = [
    (exports.csv_roundtrip, exports.LATEST_BODIES_SQL),
    (exports.clean_csv_roundtrip, exports.PREPARED_TEXT_SQL),
    (exports.export_comment_sample, text.HEAD_SAMPLE_SQL),
    (exports.preprocess_comments, exports.SAMPLE_PREPARED_SQL),
    (exports.export_flagged_by_forum, exports.FLAGGED_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sql, sf001))


def test_csv_keeps_every_text_byte_for_byte(spark, scratch):
    # Made-up bodies covering every character class the CSV dialect must survive.
    bodies = ["one\ntwo", " pad ", "", "   ", None, 'say "hi", ok', "a\\b", "a\r\nb", "a\rb",
              "x\x0by", "tab\there", "café ☃", '"', "\\N", "\r", "trail\n", "a b", ",", '""', "?", "??"]
    df = spark.createDataFrame(list(enumerate(bodies)), "comment_id bigint, body string")
    write_text_csv(df, f"{scratch}/c")
    back = {r.comment_id: r.body for r in read_text_csv(spark, f"{scratch}/c", exports.BODY_SCHEMA).collect()}
    assert back == dict(enumerate(bodies))


def test_sample_examines_exactly_n_rows(spark, sf001):
    latest = duck("WITH " + text.LATEST_CTE + " SELECT comment_id, body FROM latest ORDER BY comment_id LIMIT 100",
                  sf001)
    got = exports.export_comment_sample(spark, sf001, n=100)
    assert got.count() == int(latest["body"].notna().sum())


def test_flagged_export_partitions_hold_their_rows(spark, sf001, scratch):
    out = f"{scratch}/flagged"
    all_rows = exports.export_flagged_by_forum(spark, sf001, out)
    first = all_rows.select("forum_id", "dump_month").first()
    part = spark.read.parquet(f"{out}/forum_id={first.forum_id}/dump_month={first.dump_month}")
    expected = all_rows.where((F.col("forum_id") == first.forum_id) & (F.col("dump_month") == first.dump_month))
    assert sorted(r.comment_id for r in part.collect()) == sorted(r.comment_id for r in expected.collect())
    n = all_rows.count()
    again = exports.export_flagged_by_forum(spark, sf001, out)
    assert again.count() == n


def test_hashing_matches_known_buckets(spark):
    words = ["", "a", "you", "hate", "idiot", "stupid", "pathetic", "café"]
    expected = [3372, 6467, 4338, 2069, 5096, 4000, 1480, 8061]
    got = {r.token: r.bucket for r in fx.token_buckets(
        spark.createDataFrame([(w,) for w in words], "token string")).collect()}
    assert [got[w] for w in words] == expected


def test_idf_weights_small_example(spark):
    df = spark.createDataFrame([(1, "a a you"), (2, "a hate"), (3, "a you")], "comment_id bigint, clean_text string")
    w = fx.idf_weights(fx.hashed_tf(df), 3)
    by = {r.bucket: r.idf for r in w.collect()}
    assert by[6467] == pytest.approx(0.0)
    assert by[4338] == pytest.approx(0.287682, abs=1e-6)
    assert by[2069] == pytest.approx(0.693147, abs=1e-6)
    assert by[0] == pytest.approx(1.386294, abs=1e-6)
    vec = fx.tfidf_entries(fx.apply_tfidf(fx.fit_tfidf(df), df)).where("comment_id = 1")
    assert {r.bucket: round(r.value, 6) for r in vec.collect()} == {4338: 0.287682, 6467: 0.0}


def test_tfidf_is_tf_times_idf(spark, sf001):
    tf = features.hashed_tf(spark, sf001)
    idf = features.idf_weights(spark, sf001)
    tfidf = features.tfidf(spark, sf001)
    joined = tf.join(idf, "bucket").join(tfidf, ["comment_id", "bucket"], "full")
    assert joined.where(F.col("value").isNull() | F.col("tf").isNull()).count() == 0
    bad = joined.where(F.abs(F.col("value") - F.col("tf") * F.col("idf")) > 1e-9 * F.abs(F.col("value")) + 1e-12)
    assert bad.count() == 0


def test_tf_sums_to_token_count(spark, sf001):
    tf = features.hashed_tf(spark, sf001).groupBy("comment_id").agg(F.sum("tf").alias("s"))
    toks = text.tokenize_space(spark, sf001).select("comment_id", F.size("tokens").alias("n"))
    assert tf.join(toks, "comment_id").where(F.col("s") != F.col("n")).count() == 0


def test_features_roundtrip_equals_build_features(spark, sf001, scratch):
    built = features.build_features(spark, sf001, f"{scratch}/b")
    assert os.path.isdir(f"{scratch}/b/class_balance")
    back = features.features_roundtrip(spark, sf001, f"{scratch}/r")
    assert sorted(built.collect()) == sorted(back.collect())
    stored = spark.read.parquet(f"{scratch}/b/features")
    assert isinstance(stored.schema["features"].dataType, VectorUDT)
    assert stored.first()["features"].size == 10_000


def test_fixed_model_predicts_on_two_lexicon_counts(spark, sf001):
    scored = features.score_fixed_model(spark, sf001)
    tf = features.hashed_tf(spark, sf001)
    lex = fx.lexicon_buckets(spark, TOXIC_WORDS)
    hits = tf.where(F.col("bucket").isin(lex)).groupBy("comment_id").agg(F.sum("tf").alias("h"))
    joined = scored.join(hits, "comment_id", "left").fillna(0.0, ["h"])
    assert joined.where((F.col("prediction") == 1.0) != (F.col("h") >= 2)).count() == 0
    assert scored.count() == text.prepare_comments(spark, sf001).count()
