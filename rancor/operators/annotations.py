"""Human toxicity labels: majority truth per comment and annotator agreement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_votes(annotations: DataFrame) -> DataFrame:
    """Valid votes (toxic 0 or 1), the latest per (comment, annotator).

    ``max_by`` over a fixed-width pair keeps this a hash aggregate with
    map-side combining; rows tying on ``annotated_at`` are copies.  Votes are
    shuffled by (comment, annotator) and then, already combined, by comment:
    one more shuffle of a small table than strictly needed, but a comment that
    drew a huge number of votes is spread over tasks instead of landing in one.
    """
    valid = annotations.where(F.col("toxic").isin(0, 1))
    return (valid.groupBy("comment_id", "annotator_id")
            .agg(F.max_by("toxic", "annotated_at").alias("toxic")))


def majority_truth(votes: DataFrame) -> DataFrame:
    """``comment_id, votes, toxic_votes, truth``; truth null on a tie."""
    agg = votes.groupBy("comment_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_if(F.col("toxic") == 1).alias("toxic_votes"))
    twice = 2 * F.col("toxic_votes")
    truth = (F.when(twice > F.col("votes"), F.lit(1))
             .when(twice < F.col("votes"), F.lit(0))
             .otherwise(F.lit(None)).cast("int"))
    return agg.withColumn("truth", truth)


def annotation_majority(annotations: DataFrame) -> DataFrame:
    return majority_truth(latest_votes(annotations))


def annotator_agreement(annotations: DataFrame) -> DataFrame:
    """Per annotator: labels, compared (truth known), agreed and their ratio.

    Both sides of the join are keyed by comment and hold at most a few rows per
    comment, so the shuffle join is balanced; the per-annotator aggregate
    combines map-side however many labels one annotator gave.
    """
    votes = latest_votes(annotations)
    truth = majority_truth(votes).select("comment_id", "truth")
    joined = votes.join(truth, "comment_id", "left")
    agg = joined.groupBy("annotator_id").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_if(F.col("truth").isNotNull()).alias("compared"),
        F.count_if(F.col("truth").isNotNull() & (F.col("toxic") == F.col("truth"))).alias("agreed"))
    agreement = (F.when(F.col("compared") == 0, F.lit(None).cast("double"))
                 .otherwise(F.col("agreed") / F.col("compared")))
    return agg.withColumn("agreement", agreement)
