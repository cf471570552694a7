"""Streaming jobs over a folder of arriving comment files.

Every job takes a source folder, an output folder and a checkpoint folder,
processes what has arrived (``availableNow``: all available files, in
micro-batches, then stop) and returns its output table read back.  Running it
again with the same checkpoint resumes where it stopped; offsets, state and
sink commits are in the checkpoint and the output, so a restart loses and
repeats nothing.

State lives in the session's state store; for large state (one entry per
comment) configure ``spark.sql.streaming.stateStore.providerClass`` to
Spark's RocksDB provider, which keeps state on local disk instead of the
executor heap.

Sinks, all safe to replay:

* Spark's file sink: exactly-once appends recorded in the sink's own log;
* per-batch partitions (``batch_id=N``) overwritten when a batch is replayed.
  Counts are stored for each batch and added up by readers, so they need no
  state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rancor.functions import text as tx
from rancor.operators import classifier as clf
from rancor.operators.activity import join_runs, utc_hour_start
from rancor.sources import models as model_io
from rancor.sources.tables import COMMENTS_SCHEMA
from rancor.sources.workspace import path_exists
from rancor.streaming.first_rows import first_row_updates, new_first_rows
from rancor.streaming.sources import body_flag, comment_stream


def _append_files(df: DataFrame, out: str, checkpoint: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _read_output(spark: SparkSession, out: str, schema: StructType | str) -> DataFrame:
    """The output table; empty while no file has arrived and nothing has been written."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out)


def _totals(spark: SparkSession, out: str, keys: dict[str, str], counts: list[str]) -> DataFrame:
    """The stored ``counts`` of all batches, added up by ``keys`` (names and types)."""
    columns = [f"{name} {kind}" for name, kind in keys.items()] + [f"{name} bigint" for name in counts]
    return (_read_output(spark, out, ", ".join(columns)).groupBy(*keys)
            .agg(*[F.sum(name).alias(name) for name in counts]))


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_distinct(spark: SparkSession, source: str, out: str, checkpoint: str,
                    max_files: int | None = None) -> DataFrame:
    """Append each distinct comment row once: exact repeats dropped however far apart.

    The comments table guarantees that rows equal in ``comment_id,
    retrieved_on`` are copies, so the dedupe state holds only those two
    columns per row.
    """
    stream = comment_stream(spark, source, max_files, with_arrival=False)
    _drain(_append_files(stream.dropDuplicates(["comment_id", "retrieved_on"]), out, checkpoint))
    return _read_output(spark, out, COMMENTS_SCHEMA)


def forum_totals(spark: SparkSession, source: str, out: str, checkpoint: str,
                 max_files: int | None = None) -> DataFrame:
    """Running per-forum totals of rows, null bodies and flagged rows."""
    def count(batch: DataFrame, batch_id: int) -> None:
        _append_batch(batch.groupBy("forum_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("body").isNull()).alias("null_bodies"),
            F.count_if(body_flag() == 1.0).alias("flagged")), out, batch_id)

    _drain(comment_stream(spark, source, max_files, with_arrival=False).writeStream.foreachBatch(count)
           .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return _totals(spark, out, {"forum_id": "bigint"}, ["rows", "null_bodies", "flagged"])


FIRST_ROW_VALUES = ["forum_id", "author", "created_utc"]


def _first_row_job(spark: SparkSession, stream: DataFrame, keys: list[str], values: list,
                   checkpoint: str, handle) -> StreamingQuery:
    """Run ``handle(new_first_rows, batch_id)`` on the keys first seen in each micro-batch."""
    updates = first_row_updates(stream, keys, values)

    def each(batch: DataFrame, batch_id: int) -> None:
        handle(new_first_rows(batch), batch_id)

    return (updates.writeStream.outputMode("update").foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _append_batch(rows: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``; a replay replaces it."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))


def _hourly_handler(out: str):
    def handle(fresh: DataFrame, batch_id: int) -> None:
        counts = fresh.groupBy("forum_id", utc_hour_start(F.col("created_utc")).alias("window_start")).agg(
            F.count(F.lit(1)).alias("comments"), F.count_if(F.col("flag") == 1.0).alias("flagged"))
        _append_batch(counts, out, batch_id)
    return handle


def _hourly_totals(spark: SparkSession, out: str) -> DataFrame:
    return _totals(spark, out, {"forum_id": "bigint", "window_start": "timestamp"}, ["comments", "flagged"])


def hourly_flag_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Hourly comments and flagged comments per forum, each comment counted by its first row."""
    stream = comment_stream(spark, source, max_files).withColumn("flag", body_flag())
    query = _first_row_job(spark, stream, ["comment_id"], ["forum_id", "created_utc", "flag"],
                           checkpoint, _hourly_handler(out))
    _drain(query)
    return _hourly_totals(spark, out)


def hourly_flag_counts_watermarked(spark: SparkSession, source: str, out: str, checkpoint: str,
                                   max_files: int | None = None, delay: str = "24 hours") -> DataFrame:
    """As :func:`hourly_flag_counts` with bounded state.

    The first-row state is keyed by comment and posting time with a watermark
    ``delay`` behind the latest posting time seen: rows later than that are
    dropped and a comment's state is released once the watermark passes its
    posting time.  Hourly counts live in the result table, not in state.
    """
    stream = (comment_stream(spark, source, max_files).withColumn("flag", body_flag())
              .withWatermark("created_utc", delay))
    query = _first_row_job(spark, stream, ["comment_id", "created_utc"], ["forum_id", "flag"],
                           checkpoint, _hourly_handler(out))
    _drain(query)
    return _hourly_totals(spark, out)


def keyword_alerts(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files: int | None = None) -> DataFrame:
    """One alert per comment whose first row the lexicon flags."""
    stream = comment_stream(spark, source, max_files).withColumn("flag", body_flag())

    def handle(fresh: DataFrame, batch_id: int) -> None:
        alerts = fresh.where(F.col("flag") == 1.0).select("comment_id", "forum_id", "author", "created_utc")
        _append_batch(alerts, out, batch_id)

    _drain(_first_row_job(spark, stream, ["comment_id"], [*FIRST_ROW_VALUES, "flag"], checkpoint, handle))
    # Declared, because a run without alerts leaves no file to infer it from.
    alerts = _read_output(spark, out, "comment_id bigint, forum_id bigint, author string, created_utc timestamp")
    return alerts.drop("batch_id")


RUN_SCHEMA = "author string, started timestamp, ended timestamp, comments array<struct<created_utc: timestamp, comment_id: bigint>>"
SPREE_SCHEMA = "author string, started timestamp, ended timestamp, flagged bigint, comment_ids array<bigint>, batch_id int"


def hostile_sprees(spark: SparkSession, source: str, out: str, checkpoint: str, max_files: int | None = None,
                   gap_hours: int = 6, at_least: int = 3) -> DataFrame:
    """Authors who post ``at_least`` flagged comments, each at most ``gap_hours`` after the one before.

    ``<out>/runs`` keeps each batch's flagged comments, joined into runs.
    ``<out>/sprees`` gets, with each batch, all sprees of the authors flagged in
    it, so that moderators see a spree as soon as it is one. A late comment may
    extend or join sprees; those of an author's latest batch count.
    """
    stream = comment_stream(spark, source, max_files).withColumn("flag", body_flag())

    def handle(fresh: DataFrame, batch_id: int) -> None:
        flagged = fresh.where((F.col("flag") == 1.0) & (F.col("author") != "[deleted]")).select(
            "author", F.col("created_utc").alias("started"), F.col("created_utc").alias("ended"),
            F.array(F.struct("created_utc", "comment_id")).alias("comments"))
        _append_batch(join_runs(flagged, gap_hours), f"{out}/runs", batch_id)
        runs = _read_output(spark, f"{out}/runs", f"{RUN_SCHEMA}, batch_id int").where(F.col("batch_id") <= batch_id)
        authors = runs.where(F.col("batch_id") == batch_id).select("author").distinct()
        sprees = join_runs(runs.join(authors, "author", "left_semi"), gap_hours).where(F.size("comments") >= at_least)
        _append_batch(sprees.select(
            "author", "started", "ended", F.size("comments").cast("bigint").alias("flagged"),
            F.col("comments.comment_id").alias("comment_ids")), f"{out}/sprees", batch_id)

    _drain(_first_row_job(spark, stream, ["comment_id"], ["author", "created_utc", "flag"], checkpoint, handle))
    sprees = _read_output(spark, f"{out}/sprees", SPREE_SCHEMA)
    latest = sprees.groupBy("author").agg(F.max("batch_id").alias("batch_id"))
    return sprees.join(latest, ["author", "batch_id"]).drop("batch_id")


def score_stream(spark: SparkSession, source: str, model_path: str, out: str, checkpoint: str,
                 max_files: int | None = None) -> DataFrame:
    """Score each comment's first row with a saved model (loaded once) as it arrives.

    Every arriving row is scored before the first-row state, so the state
    holds two numbers per comment instead of its text; comments whose first
    row is blank after cleaning are not scored.
    """
    model = model_io.load_model(model_path)
    stream = comment_stream(spark, source, max_files).withColumn(
        "clean_text", tx.strip_whitespace(tx.clean_text("body")))
    arrival = ["_arrival_time", "_arrival_file", "_arrival_row"]
    scored = clf.score(model, stream.withColumn("clean_text", F.coalesce("clean_text", F.lit(""))),
                       keep=("comment_id", *arrival, (F.length("clean_text") > 0).alias("usable")))

    def handle(fresh: DataFrame, batch_id: int) -> None:
        _append_batch(fresh.where("usable").select("comment_id", "probability", "prediction"), out, batch_id)

    query = _first_row_job(spark, scored, ["comment_id"], ["usable", "probability", "prediction"],
                           checkpoint, handle)
    _drain(query)
    return _read_output(spark, out, "comment_id bigint, probability double, prediction double").drop("batch_id")
