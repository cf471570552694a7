"""Tables that are replaced as a whole, in one step.

A table is a folder of numbered snapshots. Every change writes a new one, and
readers take the newest that Spark has marked as complete. A job that dies
therefore changes nothing. Old snapshots stay until their owner deletes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _numbers(spark: SparkSession, path: str) -> dict[int, bool]:
    """The numbers of the table's snapshots, each with whether it is complete."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = new_path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(root):
        return {}
    folders = [status.getPath() for status in files.listStatus(root)]
    return {int(folder.getName().removeprefix("snapshot-")): files.exists(new_path(folder, "_SUCCESS"))
            for folder in folders if folder.getName().startswith("snapshot-")}


def has_snapshot(spark: SparkSession, path: str) -> bool:
    return any(_numbers(spark, path).values())


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Make ``df``, which may read the table itself, its new content. Of two writers at the same time, one fails."""
    number = 1 + max(_numbers(df.sparkSession, path), default=0)
    df.write.partitionBy(*partition_by).parquet(f"{path}/snapshot-{number}")


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The newest complete snapshot, with its own schema unless one is declared."""
    complete = [number for number, done in _numbers(spark, path).items() if done]
    if not complete:
        raise FileNotFoundError(f"no complete snapshot in {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{path}/snapshot-{max(complete)}")
