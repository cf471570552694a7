"""Jobs: hashed term counts, IDF weights, TF-IDF entries, collisions, features."""

from __future__ import annotations

from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.functions.lexicon import TOXIC_WORDS
from rancor.operators import features as fx
from rancor.operators import labeling as lb
from rancor.plans import corpus
from rancor.plans.sql_common import LEXICON_LIST, TERM_COUNTS_CTE, hash_bucket_ctes
from rancor.sources import features_io
from rancor.sources.features_io import explode_vector
from rancor.sources.workspace import job_folder


def _term_counts(prepared: DataFrame) -> DataFrame:
    """Prepared rows with ``term_counts``, written once as a Parquet table.

    Fitting IDF and applying it read the counts twice.  Writing them to the
    shared work folder makes that one computation of the prepared rows
    instead of two, cuts the lineage and survives the loss of an executor;
    Parquet stores the sparse vectors column-wise.
    """
    spark = prepared.sparkSession
    path = f"{job_folder(spark, 'term-counts')}/counts"
    fx.hashing_tf().transform(fx.with_space_tokens(prepared)).drop("tokens").write.parquet(path)
    return spark.read.parquet(path)


def _with_tfidf(counts: DataFrame) -> DataFrame:
    """Add ``features``: the term counts times IDF weights fitted on these rows, if there are any."""
    if counts.isEmpty():
        return counts.withColumn("features", F.col("term_counts"))
    return IDF(inputCol="term_counts", outputCol="features").fit(counts).transform(counts)


def hashed_tf(spark: SparkSession, folder: str) -> DataFrame:
    """``comment_id, bucket, tf``: space tokens counted into 10,000 hash buckets."""
    return fx.hashed_tf(corpus.prepared(spark, folder, ["comment_id"]))


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """``bucket, doc_freq, idf`` for all 10,000 buckets, fitted on every prepared comment."""
    counts = _term_counts(corpus.prepared(spark, folder, ["comment_id"]))
    entries = explode_vector(counts, "term_counts", ["comment_id"], "bucket", "tf")
    return fx.idf_weights(entries, counts.count())


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """``comment_id, bucket, value``: term counts times IDF, zero weights kept."""
    counts = _term_counts(corpus.prepared(spark, folder, ["comment_id"]))
    return fx.tfidf_entries(_with_tfidf(counts))


def bucket_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Hash buckets shared by two or more distinct space tokens."""
    return fx.bucket_collisions(corpus.prepared(spark, folder, ["comment_id"]))


def featurize(prepared: DataFrame, materialize: bool = True) -> DataFrame:
    """Labelled TF-IDF rows: ``comment_id, clean_text, label, features`` (sparse vector).

    The label is the keyword flag; IDF is fitted on all the given rows.  Pass
    ``materialize=False`` when ``prepared`` is already a stored table, so the
    term counts are not written once more.
    """
    labelled = lb.with_flag(prepared, out="label")
    counts = (_term_counts(labelled) if materialize
              else fx.hashing_tf().transform(fx.with_space_tokens(labelled)).drop("tokens"))
    return _with_tfidf(counts).select("comment_id", "clean_text", "label", "features")


def build_features(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Weakly label, report the class balance and write the TF-IDF feature table.

    Writes ``<out>/features`` (Parquet, overwritten) and ``<out>/class_balance``
    and returns the feature table read back, its vector shown as
    ``feature_buckets`` and ``feature_values``.
    """
    out = out or job_folder(spark, "features")
    feats = featurize(corpus.prepared(spark, folder, ["comment_id"]))
    features_io.write_features(feats, f"{out}/features")
    stored = features_io.read_features(spark, f"{out}/features")
    lb.class_balance(stored, label="label").write.mode("overwrite").parquet(f"{out}/class_balance")
    return fx.with_feature_arrays(stored)


def features_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the labelled feature table as Parquet, overwriting, and read it back."""
    out = out or job_folder(spark, "features-roundtrip")
    features_io.write_features(featurize(corpus.prepared(spark, folder, ["comment_id"])), out)
    return fx.with_feature_arrays(features_io.read_features(spark, out))


FIXED_INTERCEPT = -2.0
FIXED_WEIGHT = 1.5


def score_fixed_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every prepared comment with a fixed logistic model over hashed counts.

    ``margin = -2.0 + 1.5 * (tf summed over the buckets of the 19 keywords)``;
    collisions count.  The keyword buckets are hashed by the same ``HashingTF``.
    """
    buckets = fx.lexicon_buckets(spark, TOXIC_WORDS)
    lex = F.array(*[F.lit(b) for b in buckets])
    counts = fx.hashing_tf().transform(fx.with_space_tokens(corpus.prepared(spark, folder, ["comment_id"])))
    u = F.unwrap_udt(F.col("term_counts"))
    hits = F.aggregate(F.arrays_zip(u.getField("indices").alias("i"), u.getField("values").alias("v")),
                       F.lit(0.0),
                       lambda acc, e: acc + F.when(F.array_contains(lex, e["i"]), e["v"]).otherwise(0.0))
    margin = F.lit(FIXED_INTERCEPT) + F.lit(FIXED_WEIGHT) * hits
    return counts.select(
        "comment_id", margin.alias("margin")
    ).withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("margin")))).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))


HASHED_TF_SQL = "WITH " + TERM_COUNTS_CTE + "\nSELECT comment_id, bucket, tf FROM term_counts"

IDF_WEIGHTS_SQL = "WITH " + TERM_COUNTS_CTE + "\nSELECT bucket, doc_freq, idf FROM idf"

TFIDF_SQL = "WITH " + TERM_COUNTS_CTE + """
SELECT t.comment_id, t.bucket, t.tf * i.idf AS value FROM term_counts t JOIN idf i ON t.bucket = i.bucket"""

BUCKET_COLLISIONS_SQL = "WITH " + TERM_COUNTS_CTE + """
SELECT bucket, count(*) AS distinct_tokens, list(token ORDER BY token) AS tokens
FROM tok_bucketed GROUP BY bucket HAVING count(*) >= 2"""

FEATURE_TABLE_SQL = "WITH " + TERM_COUNTS_CTE + """
SELECT p.comment_id, p.clean_text,
       CASE WHEN list_has_any(string_split(p.clean_text, ' '), """ + LEXICON_LIST + """) THEN 1.0 ELSE 0.0 END AS label,
       list(t.bucket ORDER BY t.bucket) AS feature_buckets,
       list(t.tf * i.idf ORDER BY t.bucket) AS feature_values
FROM prepared p JOIN term_counts t ON p.comment_id = t.comment_id JOIN idf i ON t.bucket = i.bucket
GROUP BY p.comment_id, p.clean_text"""

FIXED_MODEL_SCORES_SQL = "WITH " + TERM_COUNTS_CTE + """,
lexicon_words AS (SELECT unnest(""" + LEXICON_LIST + """) AS token),
""" + hash_bucket_ctes("lexicon_words", "lex") + """,
hits AS (
  SELECT comment_id, sum(tf) AS h FROM term_counts
  WHERE bucket IN (SELECT bucket FROM lex_bucketed) GROUP BY comment_id),
m AS (SELECT p.comment_id, -2.0 + 1.5 * coalesce(h.h, 0.0) AS margin
      FROM prepared p LEFT JOIN hits h ON p.comment_id = h.comment_id)
SELECT comment_id, margin, 1.0 / (1.0 + exp(-margin)) AS probability,
       CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM m"""
