"""Reproducible key hashing for splits and samples.

A row's draw is the first 8 hex digits of ``md5("<seed>:<key>")`` read as an
unsigned 32-bit integer, so it depends on the key alone: not on partitioning,
the other rows or the run.  DuckDB and most SQL engines can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def md5_draw(key: Column, seed: int | str) -> Column:
    """Unsigned 32-bit integer from the MD5 of ``'<seed>:<key>'`` (as bigint)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def md5_unit(key: Column, seed: int | str) -> Column:
    """The draw scaled to [0, 1)."""
    return md5_draw(key, seed) / F.lit(TWO_POW_32)


def split_label(key: Column, seed: int | str = 42, train_fraction: float = 0.8) -> Column:
    """'train' when the draw is below ``train_fraction * 2^32``, else 'test'."""
    return (F.when(md5_draw(key, seed) < F.lit(train_fraction * TWO_POW_32), F.lit("train"))
            .otherwise(F.lit("test")))
