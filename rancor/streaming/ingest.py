"""Restartable ingest of dump files into an append-only table.

The ingest is a file-source to file-sink stream run until the available files
are consumed.  Progress (which files each micro-batch took) and sink commits
are recorded durably in the checkpoint and in the sink's log; files of a
micro-batch that never committed are not listed by readers.  Stopping the job
at any point and starting it again with the same arguments therefore ends
with every input row exactly once: none lost, none written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rancor.sources.tables import COMMENTS_SCHEMA
from rancor.streaming.sources import comment_stream


def start_file_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files: int = 1) -> StreamingQuery:
    """Start (or resume) the ingest; returns the running query."""
    stream = comment_stream(spark, source, max_files, with_arrival=False)
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("path", out).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def file_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                max_files: int = 1) -> DataFrame:
    """Run (or resume) the ingest to the end and return the output table."""
    query = start_file_ingest(spark, source, out, checkpoint, max_files)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.schema(COMMENTS_SCHEMA).parquet(out)
