"""Exact nearest neighbours by inner product, as tiled matrix products.

Vectors are packed into blocks of bounded size. Each block of queries meets each
block of candidates in one tile, which is one matrix product, and keeps only the
best few candidates of every query. Those lists are then merged in a tree, a
bounded number of lists at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancor.llm.common import stored

BLOCK = "block int, width int, ids binary, vectors binary"
TOP = "query_id long, tile int, top array<struct<cost: long, vec_id: long>>"
LARGEST = 2 ** 63 - 1


def _blocks(vectors: DataFrame, n_rows: int, rows_per_block: int) -> tuple[DataFrame, int]:
    """Deal vectors into blocks by a hash of their id, each block one row; and the number of blocks."""
    n_blocks = max(1, -(-n_rows // rows_per_block))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        return pd.DataFrame([(*key, rows["id"].to_numpy(np.int64).tobytes(),
                              np.stack(rows["vector"].to_numpy()).astype(np.float64).tobytes())],
                            columns=["block", "width", "ids", "vectors"])

    blocks = (vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"))
              .groupBy("block", F.size("vector").alias("width")).applyInPandas(pack, BLOCK))
    return stored(blocks, "topk-blocks"), n_blocks


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 64 bits are cut off at the largest long."""
    largest = max(np.abs(queries).max(initial=0), 1) * max(np.abs(candidates).max(initial=0), 1)
    if largest * max(1, queries.shape[1]) < 2 ** 53:
        return (queries @ candidates.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(queries) @ exact(candidates).T, -LARGEST, LARGEST).astype(np.int64)


def _tile(k: int):
    def best(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(left) and len(right):
            width = int(left["width"].iat[0])
            query_ids, ids = (np.frombuffer(side["ids"].iat[0], np.int64) for side in (left, right))
            queries, candidates = (np.frombuffer(side["vectors"].iat[0]).reshape(-1, width) for side in (left, right))
            step = max(1, 4_000_000 // len(ids))
            for at in range(0, len(query_ids), step):
                costs = -_products(queries[at:at + step], candidates)
                for query_id, cost in zip(query_ids[at:at + step], costs):
                    # One more than k, as the query itself may be among them; all ties of the last stay in.
                    limit = np.partition(cost, k)[k] if len(cost) > k + 1 else LARGEST
                    near = np.flatnonzero((cost <= limit) & (ids != query_id))
                    near = near[np.lexsort((ids[near], cost[near]))][:k]
                    rows.append((query_id, key[1], [{"cost": c, "vec_id": i} for c, i in zip(
                        cost[near].tolist(), ids[near].tolist())]))
        return pd.DataFrame(rows, columns=["query_id", "tile", "top"])
    return best


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id",
                       embedding: str = "embedding", scale: int = 256, rows_per_block: int = 8192,
                       fan_in: int = 32) -> DataFrame:
    """The ``k`` candidates with the highest score for each vector that ``is_query`` selects.

    Components count as ``floor(scale * x)``; the score is their integer inner
    product. Every other vector of the same length is a candidate. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and there are fewer rows where there are fewer candidates.

    Null vectors and those with null or non-finite components take no part, nor
    do null ids. Of rows that repeat an id, the one with the greatest vector
    counts.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = stored(vectors.filter(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & finite)
                  .select(F.col(vec_id).cast("long").alias("id"), scaled.alias("vector"), is_query.alias("is_query"))
                  .groupBy("id").agg(F.max("vector").alias("vector"), F.max("is_query").alias("is_query")),
                  "topk-vectors")
    queries = rows.filter("is_query").drop("is_query")
    query_blocks, n_query_blocks = _blocks(queries, queries.count(), rows_per_block)
    blocks, n_blocks = _blocks(rows.drop("is_query"), rows.count(), rows_per_block)

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = query_blocks.withColumnRenamed("block", "query_block").withColumn("tile", numbers(n_blocks))
    right = blocks.withColumnRenamed("block", "tile").withColumn("query_block", numbers(n_query_blocks))
    keys = ["query_block", "tile", "width"]
    tops = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(_tile(k), TOP)
    while True:
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k)
        tops = tops.groupBy("query_id", (F.col("tile") / fan_in).cast("int").alias("tile")).agg(merged.alias("top"))
        if n_blocks <= fan_in:
            break
        n_blocks = -(-n_blocks // fan_in)
    return tops.select("query_id", F.posexplode("top").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.cost")).alias("score"))
