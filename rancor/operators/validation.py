"""Row validation before text processing: tag, quarantine, keep the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rancor.functions import text as tx

PROBLEMS = ("null_body", "unknown_forum", "blank_body")


def with_problem(comments: DataFrame, forums: DataFrame, out: str = "problem") -> DataFrame:
    """Add the first problem of each row, or null.

    'null_body' when body is null; 'unknown_forum' when forum_id matches no
    forum; 'blank_body' when the cleaned body holds only whitespace.
    Placeholders such as '[deleted]' are not problems.  The forum lookup is a
    left join against the distinct forum ids, which Spark broadcasts when
    their measured size allows.
    """
    known = forums.select("forum_id").distinct().withColumn("_forum_known", F.lit(True))
    joined = comments.join(known, "forum_id", "left")
    problem = (F.when(F.col("body").isNull(), F.lit("null_body"))
               .when(F.col("_forum_known").isNull(), F.lit("unknown_forum"))
               .when(~tx.has_text(tx.clean_text("body")), F.lit("blank_body")))
    return joined.withColumn(out, problem).select(*comments.columns, out)
