"""Comment streams: a file source with the declared schema and arrival order.

Files are taken oldest first (by modification time), ``max_files`` per
micro-batch.  Each row carries its arrival position as three columns read
from the file metadata (modification time in microseconds, path, row index),
which order rows exactly as they arrived, also within one micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.functions import lexicon as lx
from rancor.functions import text as tx
from rancor.sources.tables import COMMENTS_SCHEMA

ARRIVAL_COLUMNS = ("_arrival_time", "_arrival_file", "_arrival_row")


def comment_stream(spark: SparkSession, source: str, max_files: int | None = None,
                   with_arrival: bool = True) -> DataFrame:
    reader = (spark.readStream.schema(COMMENTS_SCHEMA)
              .option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source)
    if with_arrival:
        stream = stream.select(
            "*",
            F.unix_micros(F.col("_metadata.file_modification_time")).alias("_arrival_time"),
            F.col("_metadata.file_path").alias("_arrival_file"),
            F.col("_metadata.row_index").alias("_arrival_row"))
    return stream


def body_flag(body: str = "body") -> F.Column:
    """1.0 when the cleaned, trimmed body is non-blank and has a keyword space token."""
    text = tx.strip_whitespace(tx.clean_text(body))
    return lx.keyword_label(tx.tokenize_space(text))
