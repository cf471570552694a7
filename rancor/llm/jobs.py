"""Jobs of ``(spark, folder)``: each applies one operator to a whole table of the folder.

The tables are ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``toxic``), ``pages`` (``page_id``,
``url``, ``html``) and ``embeddings`` (``vec_id``, ``embedding``), stored as
``<folder>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.llm.common import stored
from rancor.llm.jaccard_join import similar_documents
from rancor.llm.line_dedup import drop_repeated_lines
from rancor.llm.line_quality import judge_quality
from rancor.llm.packing import pack_documents
from rancor.llm.pieces import decode_ids, encode_texts
from rancor.llm.pitman_yor import score_texts
from rancor.llm.token_alignment import align_tokens, rate_links
from rancor.llm.token_shards import describe_token_shards, write_token_shards
from rancor.llm.topk import nearest_by_product
from rancor.llm.toxicity import ToxicityModel, fit_toxicity, labelled_texts
from rancor.llm.url_filter import Rule, judge_urls
from rancor.llm.warc import read_archives, write_archives
from rancor.sources.tables import read_table
from rancor.sources.workspace import job_folder

#: The longest rule that covers a URL decides.
SITE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
#: Documents that score at least this are taken for toxic.
TOXIC_FROM = 0.7


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which rule covers each page's URL, and whether the page may be used."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word figures of each document and whether it is worth keeping."""
    documents = read_table(spark, folder, "documents")
    return judge_quality(documents).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "own_share")


def drop_repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document without the lines that recur in three or more documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def held_out_from_training(doc_id: Column) -> Column:
    """A third of the ids, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str, documents: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").filter(~held_out_from_training(F.col("doc_id")))
    return fit_toxicity(labelled_texts(documents.select("doc_id", "text"), labels, "doc_id"), "doc_id")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, and whether that reaches the limit."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return toxicity_model(spark, folder, documents).score(documents).select(
        "doc_id", held_out_from_training(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def word_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document's tokens in training sequences of 2048 tokens."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack_documents(documents, word_tokenizer_file()).withColumnRenamed("id", "doc_id")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    embeddings = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_by_product(embeddings, F.col("vec_id") % 50 == 0)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and describe the records read back from them."""
    path = job_folder(spark, "page-archives")
    write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    records = read_archives(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("own_bytes"), "payload_digest", "record_type", "refers_to")
    records = stored(records, "page-records")
    originals = (records.filter("own_bytes is not null")
                 .select(F.col("page_id").alias("refers_to"), F.col("own_bytes").alias("original_bytes")))
    return records.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("own_bytes", "original_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return similar_documents(documents, n_words=3, percent=90).withColumnRenamed("id", "doc_id")


def encode_documents_to_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether decoding them restores the text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(documents, model), model, output="decoded")
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def write_documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to binary shards and describe the sequences read back from them."""
    path = job_folder(spark, "token-shards")
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    if not write_token_shards(documents, path, word_tokenizer_file()):
        return spark.createDataFrame([], "slot long, documents_ended long, ids_hash long")
    return describe_token_shards(spark, path)


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    texts = stored(aligned.withColumns({"groups_sha256": digest, "row": F.monotonically_increasing_id()}).drop("groups"),
                   "aligned-tokens")
    rated = texts.select("row", F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "groups_sha256").join(
        rate_links(texts), "row", "left")
    return rated.select("doc_id", "n_a", "n_b", "n_groups",
                        *[F.coalesce(name, F.lit(0)).alias(name) for name in ("n_links", "n_best", "count_sum")], "groups_sha256")


def score_document_language(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a language model that learned from six sevenths of them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents, held_out).withColumnRenamed("id", "doc_id")
