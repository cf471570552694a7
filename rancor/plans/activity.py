"""Jobs: where and when the keyword flag fires, thread structure, dump health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rancor.operators import activity as act
from rancor.operators import threads
from rancor.operators.text import latest_values
from rancor.operators.validation import with_problem
from rancor.operators.versions import latest_versions
from rancor.plans import corpus
from rancor.plans.sql_common import FLAGGED_CTE, LATEST_CTE
from rancor.sources import tables
from rancor.sources.workspace import checkpoint_root, job_folder


def flag_rate_by_forum(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum: prepared comments, flagged comments and their share."""
    return act.flag_rate_by_forum(corpus.flagged(spark, folder, ["comment_id", "forum_id"]),
                                  tables.forums(spark, folder))


FLAG_RATE_BY_FORUM_SQL = "WITH " + FLAGGED_CTE + """
SELECT g.forum_id, f.name, g.comments, g.flagged, g.flagged / g.comments AS flag_rate
FROM (SELECT forum_id, count(*) AS comments, count(*) FILTER (WHERE flag = 1.0) AS flagged
      FROM flagged GROUP BY forum_id) g
LEFT JOIN forums f ON g.forum_id = f.forum_id"""


def flag_rate_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum language: prepared comments, flagged comments and their share."""
    return act.flag_rate_by_language(corpus.flagged(spark, folder, ["comment_id", "forum_id"]),
                                     tables.forums(spark, folder))


FLAG_RATE_BY_LANGUAGE_SQL = "WITH " + FLAGGED_CTE + """
SELECT f.lang, count(*) AS comments, count(*) FILTER (WHERE flag = 1.0) AS flagged,
       (count(*) FILTER (WHERE flag = 1.0))::DOUBLE / count(*) AS flag_rate
FROM flagged g LEFT JOIN forums f ON g.forum_id = f.forum_id
GROUP BY f.lang"""


def daily_flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC posting day: prepared comments and flagged comments."""
    return act.daily_flag_counts(corpus.flagged(spark, folder, ["comment_id", "created_utc"]))


DAILY_FLAG_COUNTS_SQL = "WITH " + FLAGGED_CTE + """
SELECT CAST(timezone('UTC', created_utc) AS DATE) AS day, count(*) AS comments,
       count(*) FILTER (WHERE flag = 1.0) AS flagged
FROM flagged GROUP BY 1"""


def top_flagged_authors(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` authors (not '[deleted]') with the most flagged comments."""
    return act.top_flagged_authors(corpus.flagged(spark, folder, ["comment_id", "author"]), k)


TOP_FLAGGED_AUTHORS_SQL = "WITH " + FLAGGED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY flagged DESC, comments DESC, author) AS INTEGER) AS rank,
       author, flagged, comments
FROM (SELECT author, count(*) FILTER (WHERE flag = 1.0) AS flagged, count(*) AS comments
      FROM flagged WHERE author <> '[deleted]' GROUP BY author)
ORDER BY flagged DESC, comments DESC, author LIMIT 100"""


def thread_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per thread: prepared comments, flagged comments and their share."""
    return act.thread_toxicity(corpus.flagged(spark, folder, ["comment_id", "link_id"]))


THREAD_TOXICITY_SQL = "WITH " + FLAGGED_CTE + """
SELECT link_id, count(*) AS comments, count(*) FILTER (WHERE flag = 1.0) AS flagged,
       (count(*) FILTER (WHERE flag = 1.0))::DOUBLE / count(*) AS flagged_share
FROM flagged GROUP BY link_id"""


def weekly_flag_rate_by_forum(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum and posting week (Monday, UTC): comments, flagged comments, flag rate.

    Shows how the keyword flag moves over time in each community; one
    aggregate with map-side combining, then the ratio.
    """
    flagged = corpus.flagged(spark, folder, ["comment_id", "forum_id", "created_utc"])
    day = act.utc_day(F.col("created_utc"))
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return (flagged.groupBy("forum_id", week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("comments"), F.count_if(F.col("flag") == 1.0).alias("flagged"))
            .withColumn("flag_rate", F.col("flagged") / F.col("comments")))


WEEKLY_FLAG_RATE_SQL = "WITH " + FLAGGED_CTE + """
SELECT forum_id, CAST(date_trunc('week', CAST(timezone('UTC', created_utc) AS DATE)) AS DATE) AS week_start,
       count(*) AS comments, count(*) FILTER (WHERE flag = 1.0) AS flagged,
       (count(*) FILTER (WHERE flag = 1.0))::DOUBLE / count(*) AS flag_rate
FROM flagged GROUP BY 1, 2"""


def reply_to_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """How often replies are flagged, by whether the comment they answer is flagged."""
    return act.reply_to_flagged(corpus.flagged(spark, folder, ["comment_id", "parent_id"]))


REPLY_TO_FLAGGED_SQL = "WITH " + FLAGGED_CTE + """
SELECT p.flag AS parent_flag, count(*) AS replies, count(*) FILTER (WHERE r.flag = 1.0) AS flagged_replies,
       (count(*) FILTER (WHERE r.flag = 1.0))::DOUBLE / count(*) AS share
FROM flagged r JOIN flagged p ON r.parent_id = p.comment_id
GROUP BY p.flag"""


def reply_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Depth of every comment in its reply chain and the comment the chain stops at."""
    return threads.reply_depth(corpus.latest(spark, folder))


REPLY_DEPTH_SQL = "WITH RECURSIVE " + LATEST_CTE + """,
walk AS (
  SELECT comment_id, comment_id AS cur, parent_id AS next, 0 AS depth FROM latest
  UNION ALL
  SELECT w.comment_id, l.comment_id, l.parent_id, w.depth + 1
  FROM walk w JOIN latest l ON w.next = l.comment_id
  WHERE w.depth < (SELECT count(*) FROM latest)),
ends AS (
  SELECT comment_id, arg_max(cur, depth) AS root, max(depth) AS depth,
         arg_max_null(next, depth) AS last_next FROM walk GROUP BY comment_id)
SELECT comment_id,
       CASE WHEN depth >= (SELECT count(*) FROM latest) THEN NULL ELSE CAST(depth AS INTEGER) END AS depth,
       CASE WHEN depth >= (SELECT count(*) FROM latest) THEN NULL ELSE root END AS root_comment_id,
       depth < (SELECT count(*) FROM latest) AND last_next IS NULL AS reaches_top
FROM ends"""


def repeated_bodies(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """The ``k`` bodies posted verbatim by the most comments (at least two)."""
    return act.repeated_bodies(tables.comments(spark, folder), k)


REPEATED_BODIES_SQL = "WITH " + LATEST_CTE + """
SELECT body, count(*) AS comments, count(DISTINCT author) AS authors
FROM latest WHERE body IS NOT NULL AND body NOT IN ('[deleted]', '[removed]')
GROUP BY body HAVING count(*) >= 2
ORDER BY comments DESC, body LIMIT 50"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump month: rows, rows posted before the month began, and the latest lateness."""
    return act.late_arrivals(tables.comments(spark, folder))


LATE_ARRIVALS_SQL = """
SELECT dump_month, count(*) AS rows,
       count(*) FILTER (WHERE created_utc < CAST(dump_month || '-01 00:00:00+00' AS TIMESTAMPTZ)) AS late_rows,
       max(epoch_us(CAST(dump_month || '-01 00:00:00+00' AS TIMESTAMPTZ)) - epoch_us(created_utc))
         FILTER (WHERE created_utc < CAST(dump_month || '-01 00:00:00+00' AS TIMESTAMPTZ)) / 86400000000.0
         AS max_late_days
FROM comments GROUP BY dump_month"""


def approx_distinct_authors_per_forum(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum: exact rows and an estimate of distinct authors over all rows."""
    return act.approx_distinct_authors(tables.comments(spark, folder))


def comment_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per forum: prepared comments and approximate 50th/90th/99th percentile lengths."""
    # The length is taken map-side, so the shuffle carries a number, not the body.
    comments = tables.comments(spark, folder).withColumn("body_length", F.char_length("body"))
    rows = latest_values(comments, {}, keep=("comment_id", "forum_id", "body_length"))
    return act.length_quantiles(rows, F.col("body_length"))


def validate_comments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tag every raw row with its first problem; write quarantine and clean tables.

    One pass writes ``<out>/table=quarantine`` (rows with a problem) and
    ``<out>/table=clean`` (the other rows). Returns the tags of all rows:
    ``comment_id, retrieved_on, dump_month, problem``.
    """
    out = out or job_folder(spark, "validated")
    tagged = with_problem(tables.comments(spark, folder), tables.forums(spark, folder)).withColumn(
        "table", F.when(F.col("problem").isNull(), "clean").otherwise("quarantine"))
    tagged.write.mode("overwrite").partitionBy("table").parquet(out)
    return spark.read.schema(tagged.schema).parquet(out).select(
        "comment_id", "retrieved_on", "dump_month", "problem")


VALIDATE_COMMENTS_SQL = """
SELECT c.comment_id, c.retrieved_on, c.dump_month,
       CASE WHEN c.body IS NULL THEN 'null_body'
            WHEN f.forum_id IS NULL THEN 'unknown_forum'
            WHEN NOT regexp_matches(regexp_replace(regexp_replace(lower(c.body), 'http[^ \\t\\n\\v\\f\\r]+', '', 'g'),
                                                   '[^a-z \\t\\n\\v\\f\\r]', '', 'g'), '[^ \\t\\n\\v\\f\\r]')
              THEN 'blank_body' END AS problem
FROM comments c LEFT JOIN (SELECT DISTINCT forum_id FROM forums) f ON c.forum_id = f.forum_id"""


def hostile_reply_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Who attacks whom: ``author, target, replies, flagged_replies`` where at least one reply is flagged."""
    checkpoint_root(spark)
    authors = latest_versions(tables.comments(spark, folder).select("comment_id", "retrieved_on", "author"))
    return act.hostile_reply_pairs(corpus.flagged(spark, folder, ["comment_id", "author", "parent_id"]), authors)


HOSTILE_REPLY_PAIRS_SQL = "WITH " + FLAGGED_CTE + """
SELECT r.author, p.author AS target, count(*) AS replies, count(*) FILTER (WHERE r.flag = 1.0) AS flagged_replies
FROM flagged r JOIN latest p ON r.parent_id = p.comment_id
WHERE r.author <> '[deleted]' AND p.author <> '[deleted]' AND r.author <> p.author
GROUP BY r.author, p.author HAVING count(*) FILTER (WHERE r.flag = 1.0) > 0"""
