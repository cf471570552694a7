"""Pack tokenised documents into as few fixed-length training sequences as possible.

How many pieces there are of each length decides how they can be packed, and
there are only as many lengths as a sequence has tokens. So Spark counts pieces
by length, the driver plans on that small histogram, and Spark then gives each
piece its place. The plan's size doesn't depend on the number of documents.

Planning first applies Martello and Toth's dominance reduction: when some small
set with the longest piece beats every other way to fill up its sequence, that
set is fixed for good and the instance shrinks. The rest is packed by best fit,
longest first.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rancor.llm.common import stored
from rancor.llm.word_ids import word_encoder

#: So many sequences are filled alike, with (length, how many) in order.
Filling = tuple[int, tuple[tuple[int, int], ...]]

PIECES = "id long, piece int, start long, length long, ids_crc32 long, task int, nth long"


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each text, append ``end_id``, and cut what is longer than ``capacity``.

    ``nth`` numbers the pieces of equal length that one task made.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for row_id, content in zip(batch["id"], batch["text"]):
                ids = encoder.encode(content) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((row_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "task", "nth"]).astype(
                {"id": "Int64"})

    return docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")
                       ).mapInPandas(cut, PIECES)


def reduce_by_dominance(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Fix sets that dominate every other filling around a piece, longest pieces first; lowers ``counts``."""
    fixed: list[Filling] = []
    for long in range(capacity, 0, -1):
        while counts[long]:
            room = capacity - long
            counts[long] -= 1
            fitting = np.flatnonzero(counts[:room + 1])
            counts[long] += 1
            if not len(fitting):  # nothing fits beside it
                fixed.append((int(counts[long]), ((long, 1),)))
                counts[long] = 0
                break
            best, least = int(fitting[-1]), int(fitting[0])
            second = least if counts[least] - (least == long) > 1 else int(fitting[1]) if len(fitting) > 1 else capacity
            # The largest partner dominates if it fills the sequence, or if no two pieces fit in its stead.
            if best < room and least + second <= room:
                break
            times = int(counts[long]) // 2 if best == long else int(min(counts[long], counts[best]))
            fixed.append((times, ((long, 2),) if best == long else ((long, 1), (best, 1))))
            counts[long] -= times
            counts[best] -= times
    return fixed


def best_fit(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Longest pieces first, each into the open sequence with the least room that it fits."""
    by_room: dict[int, list[Filling]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = next((r for r in range(length, capacity) if by_room.get(r)), capacity)
            alike, pieces = by_room[room].pop() if room < capacity else (left, ())
            each = min(room // length, left)
            used = min(alike, left // each)
            if alike > used and room < capacity:
                by_room[room].append((alike - used, pieces))
            by_room[room - each * length].append((used, (*pieces, (length, each))))
            left -= used * each
    return [filling for fillings in by_room.values() for filling in fillings]


def plan_sequences(counts: np.ndarray, capacity: int) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, first sequence, pieces in each sequence, offset there)."""
    counts = counts.copy()
    places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for alike, pieces in reduce_by_dominance(counts, capacity) + best_fit(counts, capacity):
        offset = 0
        for length, each in pieces:
            places[length].append((ranks[length], sequence, each, offset))
            ranks[length] += alike * each
            offset += length * each
        sequence += alike
    return {length: np.array(rows, dtype=np.int64) for length, rows in places.items()}


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every piece of every document a place in a sequence of at most ``capacity`` tokens.

    Returns ``id``, ``piece`` (from 0), ``start`` and ``length`` in the
    document's ids, ``ids_crc32``, ``sequence_id`` and ``offset``. Each document
    ends with ``end_id``; only documents longer than ``capacity`` are cut. Null
    and empty texts are one token long. Repeated rows are packed each. Other
    columns are not read; an empty table gives no rows.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, capacity, end_id, doc_id, text), "packing-pieces")
    made = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first_ranks = made.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in made.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = plan_sequences(counts, capacity)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for length, rows in batch.groupby("length"):
                plan = places[length]
                rank = rows["rank"].to_numpy()
                first, sequence, each, offset = plan[np.searchsorted(plan[:, 0], rank, side="right") - 1].T
                parts.append(rows.drop(columns="rank").assign(
                    sequence_id=sequence + (rank - first) // each, offset=offset + (rank - first) % each * length))
            if parts:
                yield pd.concat(parts)

    ranked = pieces.join(first_ranks, ["length", "task"]).select(
        "id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank"))
    return ranked.mapInPandas(place, "id long, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")
