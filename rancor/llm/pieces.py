"""Encode texts with a SentencePiece model and decode ids back to text.

Very long texts are split where a word begins and their chunks encoded on
different machines. No piece spans such a place, so the joined ids are those of
the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: A single blank between two characters that are no white space.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
#: How many rows of a batch are turned into Python objects at a time.
SLICE_ROWS = 64


@lru_cache(maxsize=1)
def processor(model_file: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_file)


def slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """The same values in short arrays, so that few are held as Python objects at a time."""
    for batch in batches:
        for at in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def piece_ids(texts: Iterable[str], model_file: str) -> list[np.ndarray]:
    """Each text's ids as a packed array, as lists of numbers take several times the memory."""
    return [np.array(processor(model_file).encode(text), dtype=np.int32) for text in texts]


def split_text(text: str, chunk_chars: int) -> list[str]:
    """Chunks of at least ``chunk_chars``, each up to the next word start, without the blank there."""
    chunks, start = [], 0
    while found := WORD_START.search(text, start + chunk_chars):
        chunks.append(text[start:found.start()])
        start = found.end()
    return [*chunks, text[start:]]


def encode_texts(docs: DataFrame, model_file: str, output: str = "ids", text: str = "text",
                 chunk_chars: int = 1_000_000) -> DataFrame:
    """Add ``output``, the text's piece ids. Null and empty texts have none.

    Only texts longer than ``chunk_chars`` are split and moved. Repeated rows
    are encoded alike; a column named ``output`` is replaced.
    """
    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices(batches):
            yield pa.array(piece_ids(texts.to_pylist(), model_file), pa.list_(pa.int32()))

    @F.pandas_udf("array<string>")
    def split(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: split_text(t, chunk_chars))

    docs = docs.drop(output)
    content = F.coalesce(F.col(text), F.lit(""))
    is_long = F.char_length(content) > chunk_chars
    short = docs.filter(~is_long).withColumn(output, encode(content))
    numbered = docs.filter(is_long).withColumn("__row", F.struct(F.xxhash64(text), F.monotonically_increasing_id()))
    chunks = numbered.select("__row", F.struct(*docs.columns).alias("__doc"), F.posexplode(split(content)).alias("at", "chunk"))
    encoded = (chunks.withColumn("__doc", F.when(F.col("at") == 0, F.col("__doc")))
               .repartition("__row", "at").withColumn("ids", encode("chunk")))
    joined = encoded.groupBy("__row").agg(
        F.max_by("__doc", -F.col("at")).alias("__doc"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("at", "ids"))), lambda x: x["ids"])).alias("__ids"))
    return short.union(joined.select("__doc.*", F.col("__ids").alias(output)))


def decode_ids(docs: DataFrame, model_file: str, ids: str = "ids", output: str = "text") -> DataFrame:
    """Add ``output``, the text that the piece ids stand for; null ids give an empty text."""
    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in slices(batches):
            arrays = lists.to_numpy(zero_copy_only=False)
            yield pa.array([processor(model_file).decode(ids.tolist()) for ids in arrays], pa.string())

    return docs.withColumn(output, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))
