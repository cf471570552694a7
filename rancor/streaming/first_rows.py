"""First row per key of a stream, in arrival order, kept in the JVM state store.

A streaming aggregate keyed by comment keeps, per key, the minimum of
``struct(arrival, values...)``: the first-arriving row's values, because the
arrival position leads the struct.  Arrival is ordered by the micro-batch's
time first (Spark fixes it per batch and restores it on replay), then by the
file's modification time, path and row index, so files sharing a
modification time cannot reorder rows across batches.  It also keeps the largest arrival seen.
In update mode every micro-batch emits the keys it touched. A key is new in the
batch when its first and its latest row arrived in the same micro-batch.

Only the values a job needs (a flag, a score, a few columns) are kept in
state, never comment text.  With an event-time column among the keys and a
watermark on it, Spark drops late rows and evicts the state of keys older
than the watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rancor.streaming.sources import ARRIVAL_COLUMNS

# Order of arrival: the micro-batch's own time (fixed per batch and restored
# from the offset log on replay), then the file's time, path and row index.
ORDER_COLUMNS = ("_batch_time", *ARRIVAL_COLUMNS)


def _arrival() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def first_row_updates(stream: DataFrame, keys: Sequence[str], values: Sequence[Column | str]) -> DataFrame:
    """Streaming aggregate: per key, ``first`` (struct of arrival and values) and ``last_arrival``.

    ``stream`` must carry the arrival columns of :func:`comment_stream`.
    Run it in update output mode.
    """
    cols = [F.col(v) if isinstance(v, str) else v for v in values]
    # The batch time is taken in a projection: aggregate arguments must be
    # deterministic, and within one micro-batch it is a constant.
    stream = stream.withColumn("_batch_time", F.unix_micros(F.current_timestamp()))
    return stream.groupBy(*keys).agg(
        F.min(F.struct(_arrival().alias("arrival"), *cols)).alias("first"),
        F.max(_arrival()).alias("last_arrival"))


def new_first_rows(batch: DataFrame) -> DataFrame:
    """Of a micro-batch's updates, the keys first seen in it, with ``first`` flattened to columns."""
    fresh = batch.where(F.col("first.arrival._batch_time") == F.col("last_arrival._batch_time"))
    return fresh.select(*[c for c in batch.columns if c not in ("first", "last_arrival")], "first.*").drop("arrival")
