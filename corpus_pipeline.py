"""Turn raw documents into packed training sequences, one written stage after another.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. A lost executor
therefore costs at most the running stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.llm.common import stored
from rancor.llm.jaccard_join import keep_one_of_each
from rancor.llm.jobs import TOXIC_FROM, toxicity_model, word_tokenizer_file
from rancor.llm.line_dedup import drop_repeated_lines
from rancor.llm.line_quality import keep_good_documents
from rancor.llm.packing import pack_documents
from rancor.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the model learned from the folder's labels takes for toxic."""
    scored = toxicity_model(spark, folder, docs).score(docs, output="toxicity_score")
    return scored.filter(F.col("toxicity_score") < TOXIC_FROM).select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and their hosts' boilerplate lines from the others."""
    return keep_good_documents(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur in three or more documents, but for one document that keeps them."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return keep_one_of_each(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, word_tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near copies", without_near_copies),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
