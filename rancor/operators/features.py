"""Hashed term counts and TF-IDF features.

Buckets come from Spark's ``HashingTF`` (MurmurHash3 x86 32-bit, seed 42, over
the token's UTF-8 bytes, non-negative remainder): SQL's ``hash()`` treats
trailing bytes differently and would give other buckets.  Vectors stay sparse
end to end; results that need plain columns read the stored entries with
``unwrap_udt`` instead of making 10,000-wide dense arrays.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.functions import text as tx
from rancor.sources.features_io import explode_vector, vector_buckets, vector_values

NUM_FEATURES = 10_000


def hashing_tf(input_col: str = "tokens", output_col: str = "term_counts",
               num_features: int = NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def with_space_tokens(prepared: DataFrame, text: str = "clean_text", out: str = "tokens") -> DataFrame:
    return prepared.withColumn(out, tx.tokenize_space(text))


def hashed_tf(prepared: DataFrame, key: str = "comment_id", text: str = "clean_text",
              num_features: int = NUM_FEATURES) -> DataFrame:
    """``key, bucket, tf``: counts of the space tokens per hash bucket, collisions added."""
    counts = hashing_tf(num_features=num_features).transform(with_space_tokens(prepared, text))
    return explode_vector(counts, "term_counts", [key], "bucket", "tf")


def idf_weights(tf_entries: DataFrame, n_docs: int, key: str = "comment_id",
                num_features: int = NUM_FEATURES) -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket, unseen ones included.

    ``idf = ln((N + 1) / (doc_freq + 1))``.  Document frequencies are a
    per-bucket count with map-side combining; the full bucket range is a
    ``num_features``-row table, so the final join is small by construction.
    """
    # One entry per (comment, bucket), so a row count is the document frequency.
    doc_freq = tf_entries.where(F.col("tf") > 0).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("doc_freq"))
    spark = tf_entries.sparkSession
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    return (buckets.join(doc_freq, "bucket", "left")
            .select("bucket", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"))
            .withColumn("idf", F.log((F.lit(float(n_docs)) + 1.0) / (F.col("doc_freq") + 1.0))))


def tfidf_pipeline(num_features: int = NUM_FEATURES) -> Pipeline:
    """Hashed counts then IDF, fitted and applied as one unit."""
    return Pipeline(stages=[
        hashing_tf("tokens", "term_counts", num_features),
        IDF(inputCol="term_counts", outputCol="features"),
    ])


def fit_tfidf(prepared: DataFrame, text: str = "clean_text",
              num_features: int = NUM_FEATURES) -> PipelineModel:
    return tfidf_pipeline(num_features).fit(with_space_tokens(prepared, text))


def apply_tfidf(model: PipelineModel, prepared: DataFrame, text: str = "clean_text") -> DataFrame:
    return model.transform(with_space_tokens(prepared, text))


def tfidf_entries(featurized: DataFrame, key: str = "comment_id") -> DataFrame:
    """``key, bucket, value`` for every stored entry, zero weights included."""
    return explode_vector(featurized, "features", [key], "bucket", "value")


def with_feature_arrays(df: DataFrame, vec: str = "features") -> DataFrame:
    """Replace a vector column by ``feature_buckets`` and ``feature_values``."""
    return (df.withColumn("feature_buckets", vector_buckets(F.col(vec)))
              .withColumn("feature_values", vector_values(F.col(vec)))
              .drop(vec))


def token_buckets(tokens: DataFrame, token: str = "token",
                  num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``bucket``: the hash bucket of each single token."""
    one = tokens.withColumn("_one", F.array(F.col(token)))
    hashed = hashing_tf("_one", "_v", num_features).transform(one)
    return hashed.withColumn("bucket", vector_buckets(F.col("_v"))[0]).drop("_one", "_v")


def bucket_collisions(prepared: DataFrame, text: str = "clean_text",
                      num_features: int = NUM_FEATURES) -> DataFrame:
    """Buckets holding two or more distinct space tokens, with those tokens sorted."""
    vocab = prepared.select(F.explode(tx.tokenize_space(text)).alias("token")).distinct()
    return (token_buckets(vocab, "token", num_features)
            .groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("distinct_tokens"),
                 F.array_sort(F.collect_list("token")).alias("tokens"))
            .where(F.col("distinct_tokens") >= 2))


def lexicon_buckets(spark: SparkSession, words, num_features: int = NUM_FEATURES) -> list[int]:
    """Hash buckets of a short word list (computed by the same ``HashingTF``)."""
    h = HashingTF(numFeatures=num_features)
    return sorted({int(h.indexOf(w)) for w in words})
