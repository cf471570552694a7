"""Comment versions: latest crawled state, exact dedupe, and merging new dumps.

A crawl can fetch one comment several times; the latest state is the row with
the greatest ``retrieved_on`` (a null time counts as oldest).  Picking it is a
``row_number() = 1`` filter, which Spark runs as a partial group limit before
the shuffle, so every map task reduces each comment to one row before any
data moves and a hot key cannot swamp one reducer.

A merged table is replaced as a whole (:mod:`rancor.sources.snapshots`), so a
merge that dies changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rancor.sources.snapshots import has_snapshot, read_snapshot, write_snapshot

def latest_versions(df: DataFrame, key: str = "comment_id",
                    order: str = "retrieved_on") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, nulls oldest."""
    w = Window.partitionBy(key).orderBy(F.col(order).desc_nulls_last())
    return (df.withColumn("_version_rank", F.row_number().over(w))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Distinct rows over every column (nulls equal); re-crawls that differ all stay."""
    return df.distinct()


def merge_into(spark: SparkSession, table_path: str, updates: DataFrame,
               key: str = "comment_id", order: str = "retrieved_on") -> None:
    """Merge ``updates`` into the table at ``table_path``, which is created if absent.

    Each ``key`` keeps the row with the greatest ``order`` (nulls oldest), so
    merging the same rows again changes nothing.  Of two merges at the same
    time, one fails.
    """
    if has_snapshot(spark, table_path):
        updates = read_merged(spark, table_path).unionByName(updates)
    write_snapshot(latest_versions(updates, key, order), table_path)


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete snapshot of a merged table."""
    return read_snapshot(spark, table_path)


def redact_withdrawn(comments: DataFrame, placeholders: tuple[str, ...] = ("[deleted]", "[removed]")) -> DataFrame:
    """All rows, with the text of comments that were withdrawn after a crawl had captured it taken out.

    A comment is withdrawn if its latest row's body is one of ``placeholders``;
    every row of it then gets that body, also where it was null. Comments whose
    text came back, and others that quote a withdrawn one, stay as they are.
    Only ids, times and placeholders are shuffled to find withdrawn comments.
    """
    states = comments.select("comment_id", "retrieved_on", F.when(F.col("body").isin(*placeholders), F.col("body")).alias("_placeholder"))
    withdrawn = latest_versions(states).where(F.col("_placeholder").isNotNull()).select("comment_id", "_placeholder")
    return (comments.join(withdrawn, "comment_id", "left")
            .withColumn("body", F.coalesce("_placeholder", "body")).select(*comments.columns))
