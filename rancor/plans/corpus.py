"""Row sets that most jobs start from.

* latest    one row per comment: its most recently crawled state;
* prepared  latest rows with usable text and their cleaned, trimmed text;
* flagged   prepared rows with the keyword flag (space tokens, fixed lexicon);
* truth     the majority human label of each annotated comment;
* eval      prepared rows with a known truth, scored by keyword hit count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.functions.lexicon import keyword_label
from rancor.functions.text import tokenize_space
from rancor.operators import annotations as an
from rancor.operators import labeling as lb
from rancor.operators.text import latest_values, prepare_latest
from rancor.operators.versions import latest_versions
from rancor.sources import tables


def latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_versions(tables.comments(spark, folder))


def prepared(spark: SparkSession, folder: str,
             keep: Sequence[str] = ("comment_id", "forum_id", "created_utc")) -> DataFrame:
    return prepare_latest(tables.comments(spark, folder), keep=tuple(keep))


def usable(spark: SparkSession, folder: str, keep: Sequence[str], **values: Column) -> DataFrame:
    """Prepared rows without their text, but with ``values`` computed from ``clean_text``."""
    return latest_values(tables.comments(spark, folder), values, tuple(keep))


def flagged(spark: SparkSession, folder: str,
            keep: Sequence[str] = ("comment_id", "forum_id", "created_utc")) -> DataFrame:
    """Prepared rows with ``flag`` (the space-token keyword label) in place of their text."""
    return usable(spark, folder, keep, flag=keyword_label(tokenize_space("clean_text")))


def truth(spark: SparkSession, folder: str) -> DataFrame:
    return an.annotation_majority(tables.annotations(spark, folder))


def labelled(spark: SparkSession, folder: str, keep: Sequence[str]) -> DataFrame:
    """Prepared comments with a non-null truth as ``label``.

    Only a few percent of comments are labelled, so the others are left out
    before any text is cleaned. Truth is known by comment, which keeps or drops
    all versions of a comment together.
    """
    known = truth(spark, folder).where(F.col("truth").isNotNull()).select(
        "comment_id", F.col("truth").cast("double").alias("label"))
    return prepare_latest(tables.comments(spark, folder).join(known, "comment_id"), keep=(*keep, "label"))


def eval_rows(spark: SparkSession, folder: str,
              keep: Sequence[str] = ("comment_id", "forum_id")) -> DataFrame:
    """Labelled comments with their keyword ``score`` and ``prediction`` (1.0
    when the score is positive), plus ``clean_text``."""
    scored = lb.with_keyword_score(labelled(spark, folder, keep))
    return scored.withColumn("prediction", F.when(F.col("score") > 0, 1.0).otherwise(0.0))
