"""Spark-native toxicity analytics over comment corpora.

The package is a library of ``DataFrame -> DataFrame`` operators plus a set of
jobs that compose them over a folder of Parquet tables:

* ``rancor.functions``  column expressions (cleaning, tokenizing, lexicon
  predicates, key hashing) that stay inside Spark's code generation;
* ``rancor.sources``    declared table schemas, lossless CSV, feature and model
  persistence, and the shared work folder;
* ``rancor.operators``  relational operators: latest comment versions, text
  preparation, weak labels, hashed TF-IDF, splits, metrics, thread analytics,
  validation and the classifier;
* ``rancor.plans``      jobs of ``(spark, folder)`` that read the tables and
  return one result DataFrame each;
* ``rancor.streaming``  Structured Streaming jobs over arriving comment files.
"""

__version__ = "0.1.0"
