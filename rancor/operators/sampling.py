"""Head samples, reproducible key-hash splits and per-group samples."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancor.functions.hashing import md5_unit, split_label

DEFAULT_SAMPLE = 50_000
#: How finely keys are ranked to find where the first rows end.
KEY_RANKS = 10_000


def first_rows(rows: DataFrame, n: int, key: str = "comment_id") -> DataFrame:
    """The first ``n`` rows by ``key``, nulls first.

    One task merges the first rows of all others. So a pass over the keys alone
    finds one that few more than ``n`` rows stay below, and only those rows are
    sorted.
    """
    shares = F.expr(f"array({', '.join(f'{i / KEY_RANKS}D' for i in range(KEY_RANKS + 1))})")
    ranked = rows.agg(F.count(F.lit(1)).alias("total"), F.percentile_approx(key, shares, 10 * KEY_RANKS).alias("keys")).first()
    if ranked["total"] > n and ranked["keys"]:
        # The estimate is off by a tenth of a rank at most.
        rank = min(KEY_RANKS, math.ceil(n / ranked["total"] * KEY_RANKS) + 1)
        rows = rows.where(F.col(key).isNull() | (F.col(key) <= ranked["keys"][rank]))
    return rows.orderBy(key).limit(n)


def head_sample(latest: DataFrame, n: int = DEFAULT_SAMPLE, key: str = "comment_id",
                body: str = "body") -> DataFrame:
    """Examine exactly the first ``n`` rows by ``key`` and keep those with a body.

    The limit is the feature here. Pass ``n + 1`` to reproduce the original
    job's off-by-one sample.
    """
    return first_rows(latest.select(key, body), n, key).where(F.col(body).isNotNull())


def assign_split(df: DataFrame, key: str = "comment_id", seed: int = 42,
                 train_fraction: float = 0.8, out: str = "split") -> DataFrame:
    """Add ``split`` ('train'/'test') from the MD5 of ``'<seed>:<key>'``.

    A row's side depends only on its key, never on partitioning or other rows.
    Hash the cleaned text instead of the id to keep copies on one side.
    """
    return df.withColumn(out, split_label(F.col(key), seed, train_fraction))


def split_sizes(split_df: DataFrame, split: str = "split") -> DataFrame:
    """Two rows, 'train' and 'test', with their counts (0 when empty)."""
    counts = split_df.agg(F.count_if(F.col(split) == "train").alias("train"),
                          F.count_if(F.col(split) == "test").alias("test"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("train").alias("split"), F.col("train").alias("rows")),
        F.struct(F.lit("test").alias("split"), F.col("test").alias("rows")))))


def sample_per_group(df: DataFrame, group: str = "forum_id", key: str = "comment_id",
                     per_group: int = 1000, seed: int = 7) -> DataFrame:
    """About ``per_group`` rows of each group; groups at most that size stay whole.

    A row is kept when its key's MD5 draw is below ``min(1, per_group / n_g)``.
    Group sizes come from a grouped count (combined map-side) joined back on
    the group key.  The count table has one row per group, so Spark broadcasts
    it when its measured size allows; otherwise adaptive execution splits the
    partition of a group that holds a large share of the rows.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    frac = F.least(F.lit(1.0), F.lit(float(per_group)) / F.col("_n"))
    return (df.join(sizes, group)
              .where(md5_unit(F.col(key), seed) < frac)
              .drop("_n"))
