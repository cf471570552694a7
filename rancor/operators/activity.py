"""Forum, author, thread and time analytics over flagged comments.

Every report aggregates before it joins: comments are first reduced to one
row per forum (or parent, or body) with map-side combining, and only those
small tables meet the dimension tables.  A forum, author or thread holding a
third of all rows therefore costs one row per map task, never one hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rancor.operators.versions import latest_versions

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    micros = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)
    return F.timestamp_micros(micros.cast("bigint"))


def month_start_micros(month: Column) -> Column:
    """Microseconds since the epoch of the first instant (UTC) of a 'YYYY-MM' month."""
    days = F.unix_date(F.to_date(F.concat(month, F.lit("-01")), "yyyy-MM-dd"))
    return days.cast("bigint") * F.lit(MICROS_PER_DAY)


def _counts(flag: str) -> list[Column]:
    return [F.count(F.lit(1)).alias("comments"), F.count_if(F.col(flag) == 1.0).alias("flagged")]


def flag_rate_by_forum(flagged: DataFrame, forums: DataFrame, flag: str = "flag") -> DataFrame:
    """``forum_id, name, comments, flagged, flag_rate``; name null for unknown forums."""
    per_forum = flagged.groupBy("forum_id").agg(*_counts(flag))
    names = forums.select("forum_id", "name")
    return (per_forum.join(names, "forum_id", "left")
            .select("forum_id", "name", "comments", "flagged",
                    (F.col("flagged") / F.col("comments")).alias("flag_rate")))


def forum_language_cells(per_forum: DataFrame, forums: DataFrame, sums: list[str]) -> DataFrame:
    """Sum per-forum counts by forum language (null for unknown forums or langs)."""
    langs = forums.select("forum_id", "lang")
    return (per_forum.join(langs, "forum_id", "left")
            .groupBy("lang").agg(*[F.sum(c).cast("bigint").alias(c) for c in sums]))


def flag_rate_by_language(flagged: DataFrame, forums: DataFrame, flag: str = "flag") -> DataFrame:
    per_forum = flagged.groupBy("forum_id").agg(*_counts(flag))
    by_lang = forum_language_cells(per_forum, forums, ["comments", "flagged"])
    return by_lang.withColumn("flag_rate", F.col("flagged") / F.col("comments"))


def daily_flag_counts(flagged: DataFrame, flag: str = "flag") -> DataFrame:
    """Per UTC posting date: comments and flagged comments."""
    return flagged.groupBy(utc_day(F.col("created_utc")).alias("day")).agg(*_counts(flag))


def top_flagged_authors(flagged: DataFrame, k: int = 100, flag: str = "flag",
                        exclude: tuple[str, ...] = ("[deleted]",)) -> DataFrame:
    """The ``k`` authors with the most flagged comments, ranked from 1.

    Ties break on comments (descending) then author (ascending); the top-k is
    a per-partition heap, and the rank is numbered over at most ``k`` rows.
    """
    per_author = (flagged.where(~F.col("author").isin(*exclude))
                  .groupBy("author")
                  .agg(F.count_if(F.col(flag) == 1.0).alias("flagged"),
                       F.count(F.lit(1)).alias("comments")))
    top = per_author.orderBy(F.col("flagged").desc(), F.col("comments").desc(), F.col("author")).limit(k)
    # The window sees at most k rows: the ranked slice of the top-k.
    w = Window.orderBy(F.col("flagged").desc(), F.col("comments").desc(), F.col("author"))
    return top.select(F.row_number().over(w).alias("rank"), "author", "flagged", "comments")


def thread_toxicity(flagged: DataFrame, flag: str = "flag") -> DataFrame:
    return (flagged.groupBy("link_id").agg(*_counts(flag))
            .withColumn("flagged_share", F.col("flagged") / F.col("comments")))


def reply_to_flagged(flagged: DataFrame, flag: str = "flag") -> DataFrame:
    """Share of flagged replies by whether their parent is flagged.

    Replies are first reduced to one row per parent (reply and flagged-reply
    counts), so a parent with a huge number of replies is one row in the join.
    """
    replies = (flagged.where(F.col("parent_id").isNotNull())
               .groupBy("parent_id")
               .agg(F.count(F.lit(1)).alias("replies"),
                    F.count_if(F.col(flag) == 1.0).alias("flagged_replies")))
    parents = flagged.select(F.col("comment_id").alias("parent_id"), F.col(flag).alias("parent_flag"))
    return (replies.join(parents, "parent_id")
            .groupBy("parent_flag")
            .agg(F.sum("replies").cast("bigint").alias("replies"),
                 F.sum("flagged_replies").cast("bigint").alias("flagged_replies"))
            .withColumn("share", F.col("flagged_replies") / F.col("replies")))


def repeated_bodies(comments: DataFrame, k: int = 50, min_comments: int = 2,
                    placeholders: tuple[str, ...] = ("[deleted]", "[removed]")) -> DataFrame:
    """Bodies posted verbatim by at least ``min_comments`` latest comments, top ``k``.

    Bodies are compared by their SHA-256, computed map-side, so neither the
    latest-version shuffle nor the counting shuffles carry comment text.
    Distinct authors are counted per (body, author) first and then per body,
    so spam posted by many accounts is spread over tasks.  Only the text of
    bodies that repeat as often as the ``k``-th is fetched, by a second scan
    semi-joined on their hashes.
    """
    usable = F.col("body").isNotNull() & ~F.col("body").isin(*placeholders)
    digest = F.sha2(F.col("body"), 256)
    hashed = comments.select("comment_id", "retrieved_on", "author",
                             F.when(usable, digest).alias("body_hash"))
    latest = latest_versions(hashed).where(F.col("body_hash").isNotNull())
    per_author = latest.groupBy("body_hash", "author").agg(F.count(F.lit(1)).alias("n"))
    repeated = (per_author.groupBy("body_hash")
                .agg(F.sum("n").cast("bigint").alias("comments"), F.count("author").alias("authors"))
                .where(F.col("comments") >= min_comments))
    least = repeated.orderBy(F.desc("comments")).limit(k).agg(F.min("comments")).scalar()
    repeated = repeated.where(F.col("comments") >= least)
    texts = (comments.where(usable).select(digest.alias("body_hash"), "body")
             .join(repeated.select("body_hash"), "body_hash", "left_semi")
             .groupBy("body_hash").agg(F.min("body").alias("body")))
    return (repeated.join(texts, "body_hash")
            .select("body", "comments", "authors")
            .orderBy(F.col("comments").desc(), F.col("body")).limit(k))


def late_arrivals(comments: DataFrame) -> DataFrame:
    """Per dump month: rows, rows posted before the month began, and the largest lateness in days."""
    start = month_start_micros(F.col("dump_month"))
    late_micros = start - F.unix_micros("created_utc")
    is_late = late_micros > 0
    return comments.groupBy("dump_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_late).alias("late_rows"),
        F.max(F.when(is_late, late_micros / F.lit(float(MICROS_PER_DAY)))).alias("max_late_days"))


def approx_distinct_authors(comments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per forum: exact rows and a HyperLogLog++ estimate of distinct authors."""
    return comments.groupBy("forum_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("author", rsd).alias("authors"))


def length_quantiles(df: DataFrame, length: Column, group: str = "forum_id",
                     accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count and approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group and task, so a
    huge group is summarised map-side instead of being gathered in one task.
    """
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], accuracy)
    agg = df.groupBy(group).agg(F.count(F.lit(1)).alias("comments"), q.alias("_q"))
    return agg.select(group, "comments", F.col("_q")[0].cast("bigint").alias("p50"),
                      F.col("_q")[1].cast("bigint").alias("p90"),
                      F.col("_q")[2].cast("bigint").alias("p99"))


def hostile_reply_pairs(replies: DataFrame, latest: DataFrame, flag: str = "flag", nobody: str = "[deleted]") -> DataFrame:
    """Per author and the ``target`` they answer: all replies and the flagged ones, where there are any.

    ``replies`` have ``author``, ``parent_id`` and the flag; ``latest`` has
    every comment's ``comment_id`` and ``author``. Replies of one author to one
    comment are counted before they meet its author. The authors are
    checkpointed, so that Spark can split the replies to a very busy comment
    over several tasks.
    """
    counted = (replies.where(F.col("parent_id").isNotNull() & (F.col("author") != nobody)).groupBy("author", "parent_id")
               .agg(F.count(F.lit(1)).alias("replies"), F.count_if(F.col(flag) == 1.0).alias("flagged_replies")))
    targets = (latest.where(F.col("author") != nobody)
               .select(F.col("comment_id").alias("parent_id"), F.col("author").alias("target")).checkpoint())
    return (counted.join(targets, "parent_id").where(F.col("author") != F.col("target")).groupBy("author", "target")
            .agg(*[F.sum(name).cast("bigint").alias(name) for name in ("replies", "flagged_replies")])
            .where(F.col("flagged_replies") > 0))


def join_runs(runs: DataFrame, gap_hours: int) -> DataFrame:
    """Join an author's runs of comments wherever one starts at most ``gap_hours`` after another's end.

    ``author, started, ended, comments``, where ``comments`` lists structs of
    posting time and id, in that order. A single comment is a run of its own.
    Runs are first joined within each day, so that the task that joins an
    author's days gets few of them however much the author posts.
    """
    def joined(parts: DataFrame, *keys: Column) -> DataFrame:
        length = F.unix_micros("ended") - F.unix_micros("started")
        lasting = F.make_interval(hours=F.lit(gap_hours), secs=length.cast("decimal(18,0)") / 1_000_000)
        return parts.groupBy("author", *keys, F.session_window("started", lasting)).agg(
            F.min("started").alias("started"), F.max("ended").alias("ended"),
            F.array_sort(F.flatten(F.collect_list("comments"))).alias("comments"))

    days = joined(runs, F.date_trunc("day", "started").alias("day"))
    return joined(days.drop("day", "session_window")).drop("session_window")
