"""Jobs: reproducible train/test splits and per-forum samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.functions.hashing import split_label
from rancor.operators import sampling as sp
from rancor.plans import corpus
from rancor.plans.sql_common import PREPARED_CTE, split_draw


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """``comment_id, split``: 'train' when the MD5 draw of '42:<id>' is below 0.8 * 2^32."""
    return sp.assign_split(corpus.usable(spark, folder, ["comment_id"]))


SPLIT_SQL = "WITH " + PREPARED_CTE + f"""
SELECT comment_id,
       CASE WHEN {split_draw('comment_id', 42)} < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM prepared"""


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Two rows: the number of prepared comments in 'train' and in 'test'."""
    return sp.split_sizes(train_test_split(spark, folder))


SPLIT_SIZES_SQL = "WITH s AS (" + SPLIT_SQL.replace("\n", "\n  ") + """)
SELECT 'train' AS split, count(*) FILTER (WHERE split = 'train') AS rows FROM s
UNION ALL
SELECT 'test' AS split, count(*) FILTER (WHERE split = 'test') AS rows FROM s"""


def split_by_clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """80/20 split keyed by the cleaned text, so copies always share a side."""
    return corpus.usable(spark, folder, ["comment_id"], split=split_label(F.col("clean_text"), 42, 0.8))


SPLIT_BY_TEXT_SQL = "WITH " + PREPARED_CTE + f"""
SELECT comment_id,
       CASE WHEN {split_draw('clean_text', 42)} < 0.8 * 4294967296 THEN 'train' ELSE 'test' END AS split
FROM prepared"""


def sample_per_forum(spark: SparkSession, folder: str, per_forum: int = 1000) -> DataFrame:
    """About ``per_forum`` prepared comments of each forum; small forums kept whole."""
    prepared = corpus.prepared(spark, folder, ["comment_id", "forum_id"])
    return sp.sample_per_group(prepared, "forum_id", "comment_id", per_forum, seed=7).select(
        "comment_id", "forum_id", "clean_text")


SAMPLE_PER_FORUM_SQL = "WITH " + PREPARED_CTE + f""",
sized AS (SELECT *, count(*) OVER (PARTITION BY forum_id) AS n FROM prepared)
SELECT comment_id, forum_id, clean_text FROM sized
WHERE {split_draw('comment_id', 7)} / 4294967296.0 < least(1.0, 1000.0 / n)"""
