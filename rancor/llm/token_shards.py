"""Write token sequences as binary shards in training order, so that training reads them front to back.

All texts are joined to a stream of token ids, cut into sequences of one length.
A keyed Feistel network permutes the numbers 0 to N-1 without storing a
permutation. It works on a range that is a power of four, so numbers that land at
N or above are sent through it again until they fall inside (cycle walking).

Each sequence's place in the shards is then plain arithmetic: slot ``s`` lies in
shard ``s // per_shard``, at ``s % per_shard`` times a fixed stride. A training
run resumes by seeking there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rancor.llm.common import stored
from rancor.llm.word_ids import word_encoder

ROUNDS = 4
#: The ids that end documents and fill up unfinished sequences. No token may have them.
DOCUMENT_END, FILLER = 65_534, 65_535
GROUP_DOCS = 10_000


def permuted(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Where a keyed permutation of 0 to ``n`` - 1 sends each of ``numbers``."""
    half = np.uint64(max(1, -(-max(1, n - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.SeedSequence(key).generate_state(ROUNDS, np.uint64)
    result = numbers.astype(np.uint64)
    outside = np.ones(len(result), dtype=bool)
    while outside.any():
        left, right = result[outside] >> half, result[outside] & mask
        for round_key in keys:
            mixed = (right ^ round_key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        result[outside] = (left << half) | right
        outside = result >= n
    return result.astype(np.int64)


def encode_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    """``group``, ``key`` and each text's compressed ids. Only one text at a time is a Python object."""
    encoder, end = word_encoder(tokenizer_file), DOCUMENT_END.to_bytes(2, "little")
    if encoder.tokenizer.get_vocab_size() > DOCUMENT_END:
        raise ValueError(f"{tokenizer_file} has ids that don't fit in 16 bits")
    compress = zstandard.ZstdCompressor(1).compress
    for batch in batches:
        ids = [compress(np.frombuffer(encoder.encode(text.as_py()), "<u4").astype("<u2").tobytes() + end) for text in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["group"], batch["key"], pa.array(ids, pa.binary())], ["group", "key", "ids"])


def _sequences(docs: DataFrame, tokenizer_file: str, length: int) -> DataFrame:
    """``group``, ``nth`` and ``ids``: sequences of ``length`` - 1 ids, as the shards' separator is the last.

    Documents are dealt to groups and ordered in them by a hash of their own, so
    the sequences don't depend on how the table is stored or split. A group's
    last sequence is filled up.
    """
    size = 2 * (length - 1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decompress = zstandard.ZstdDecompressor().decompress
        rows = (row for batch in batches for row in zip(batch["group"], map(decompress, batch["ids"])))
        for group, members in groupby(rows, key=itemgetter(0)):
            nth, rest, more = 0, b"", True
            while more:
                # A part of the group at a time, so that its size doesn't matter.
                part = [ids for _, ids in islice(members, 1000)]
                more = bool(part)
                stream = rest + b"".join(part)
                if not more:
                    stream += FILLER.to_bytes(2, "little") * (-len(stream) % size // 2)
                whole = len(stream) // size
                rest = stream[whole * size:]
                yield pd.DataFrame({"group": group, "nth": range(nth, nth + whole),
                                    "ids": [stream[i * size:(i + 1) * size] for i in range(whole)]})
                nth += whole

    n_groups = -(-docs.count() // GROUP_DOCS)
    dealt = docs.withColumn("group", F.pmod(F.shiftright("key", 32), F.lit(max(1, n_groups))))
    return (dealt.mapInArrow(lambda batches: encode_batches(batches, tokenizer_file), "group long, key long, ids binary")
            .repartition("group").sortWithinPartitions("group", "key").mapInPandas(cut, "group long, nth long, ids binary"))


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, length: int = 2048, per_shard: int = 4096,
                       key: int = 0, doc_id: str = "doc_id", text: str = "text") -> int:
    """Write all texts to new shards in ``path`` and return the number of sequences.

    Ids are little-endian unsigned 16-bit; a larger vocabulary is an error. Id
    65,534 ends each document, 65,535 fills up unfinished sequences, and a 0
    follows each sequence. Null texts count as empty, and repeated rows as documents of
    their own. The same documents, key and settings give the same shards,
    however the table is stored or split. An empty table writes no shard.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(F.xxhash64(F.col(doc_id).cast("string"), content).alias("key"), content.alias("text"))
    sequences = stored(_sequences(keyed, tokenizer_file, length), "token-sequences", compression="zstd")
    made = sequences.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    n = made.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    before = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = made.select("group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), n, key))

    # The broadcast side has two numbers for each ten thousand documents.
    placed = (sequences.join(F.broadcast(firsts), "group")
              .select(slot(F.col("first") + F.col("nth")).alias("slot"), F.col("ids").cast("string").alias("value"))
              .withColumn("shard", F.floor(F.col("slot") / per_shard)))
    (placed.repartitionByRange(max(1, -(-n // per_shard)), "shard").sortWithinPartitions("shard", "slot")
     .select("value", "shard").write.partitionBy("shard").option("lineSep", "\0\0").text(path))
    return n


def _read_shards(spark: SparkSession, path: str, length: int, per_shard: int, from_slot: int,
                 describe: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
    """``slot`` and what ``describe`` makes of up to 512 sequences at a time."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, content in zip(batch["shard"], batch["content"]):
                rows = np.frombuffer(content, "<u2").reshape(-1, length)
                first = max(0, from_slot - shard * per_shard)
                for at in range(first, len(rows), 512):
                    part = rows[at:at + 512]
                    yield pd.DataFrame({"slot": shard * per_shard + np.arange(at, at + len(part)), **describe(part)})

    return (spark.read.format("binaryFile").load(path).filter(F.col("shard") >= from_slot // per_shard)
            .select(F.col("shard").cast("long").alias("shard"), "content").mapInPandas(cut, f"slot long, {schema}"))


def read_token_shards(spark: SparkSession, path: str, length: int = 2048, per_shard: int = 4096,
                      from_slot: int = 0) -> DataFrame:
    """The sequences from ``from_slot`` on, as ``slot`` and ``ids``. Earlier shards are not opened."""
    return _read_shards(spark, path, length, per_shard, from_slot, lambda part: {"ids": list(part.astype(np.int32))}, "ids array<int>")


def describe_token_shards(spark: SparkSession, path: str, length: int = 2048, per_shard: int = 4096) -> DataFrame:
    """``slot``, ``documents_ended`` and ``ids_hash`` (64-bit xxHash) of each sequence, without moving its ids."""
    def describe(part: np.ndarray) -> dict:
        return {"documents_ended": (part == DOCUMENT_END).sum(axis=1),
                "ids_hash": np.array([xxh64_intdigest(row.tobytes()) for row in part], np.uint64).view(np.int64)}

    return _read_shards(spark, path, length, per_shard, 0, describe, "documents_ended long, ids_hash long")
