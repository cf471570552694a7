"""What several operators of this subpackage share: ASCII text rules, byte-level vocabularies and written tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.sources.workspace import job_folder

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\f\r"
#: The same as a Java regular expression class.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text takes Spark's fast path; the rest is translated."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def strip_ascii(text: Column) -> Column:
    """Strip ASCII white space at both ends."""
    return F.btrim(text, F.lit(ASCII_SPACE))


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


def row_key(docs: DataFrame, doc_id: str, text: str) -> Column:
    """A key of one document row that holds up when ids are null or repeated.

    Structs compare null fields as equal, so it can be joined on directly.
    """
    return F.struct(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("hash"))


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and return the written table.

    This cuts the lineage, so later steps survive lost executors without
    recomputing it, and everything that reads it sees the same rows.
    """
    spark: SparkSession = df.sparkSession
    path = job_folder(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
