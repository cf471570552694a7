"""Declared schemas of the comment tables and readers that apply them.

Schemas are declared, never inferred: a file whose columns do not fit the
declaration fails the read instead of silently changing the job's types.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rancor.sources.workspace import path_exists

COMMENTS_SCHEMA = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("link_id", T.LongType()),
    T.StructField("parent_id", T.LongType()),
    T.StructField("forum_id", T.LongType()),
    T.StructField("forum", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("retrieved_on", T.TimestampType()),
    T.StructField("edited", T.TimestampType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("controversiality", T.IntegerType()),
    T.StructField("gilded", T.IntegerType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("dump_month", T.StringType()),
])

FORUMS_SCHEMA = T.StructType([
    T.StructField("forum_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("description", T.StringType()),
])

ANNOTATIONS_SCHEMA = T.StructType([
    T.StructField("comment_id", T.LongType()),
    T.StructField("annotator_id", T.LongType()),
    T.StructField("toxic", T.IntegerType()),
    T.StructField("annotated_at", T.TimestampType()),
    T.StructField("label_source", T.StringType()),
    T.StructField("note", T.StringType()),
])

LEXICON_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("added_at", T.TimestampType()),
])

SCHEMAS = {
    "comments": COMMENTS_SCHEMA,
    "forums": FORUMS_SCHEMA,
    "annotations": ANNOTATIONS_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
}

#: Files known to fit a declared schema.
LEDGER_SCHEMA = "path string, length long, modificationTime timestamp, declared string"

COMMENT_COLUMNS: tuple[str, ...] = tuple(COMMENTS_SCHEMA.fieldNames())


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _unchecked_files(spark: SparkSession, paths: Sequence[str], schema: T.StructType, ledger: str | None) -> DataFrame:
    """``path``, ``length`` and ``modificationTime`` of the files that the ledger doesn't list for this schema."""
    # Spark lists the files for this and opens none, as their content isn't asked for.
    files = spark.read.format("binaryFile").load(list(paths)).select("path", "length", "modificationTime")
    if ledger is None or not path_exists(spark, ledger):
        return files
    checked = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("declared") == schema.simpleString())
    return files.join(checked, ["path", "length", "modificationTime"], "left_anti")


def check_files_fit(spark: SparkSession, paths: Sequence[str], schema: T.StructType, ledger: str | None = None) -> int:
    """Fail when any file lacks a declared column or stores it with another type.

    Each file's own footer is read, sixteen at a time, and no data. Columns that
    stand in the names of a file's folders count as present. Files that fit are
    noted in the folder ``ledger``, if given, and not opened again unless they
    or the declaration change. Returns the number of files opened.
    """
    new = _unchecked_files(spark, paths, schema, ledger).collect()
    with ThreadPoolExecutor(16) as pool:
        footers = list(pool.map(lambda file: spark.read.parquet(file.path).schema, new))
    problems = []
    for file, footer in zip((file.path for file in new), footers):
        have = {f.name: f.dataType for f in footer.fields}
        in_path = re.findall(r"/([^/=]+)=", file)
        for field in schema.fields:
            if field.name in have and have[field.name] != field.dataType:
                problems.append(f"{file}: column {field.name} is {have[field.name].simpleString()}, "
                                f"declared {field.dataType.simpleString()}")
            elif field.name not in have and field.name not in in_path:
                problems.append(f"{file}: missing column {field.name}")
    if problems:
        raise ValueError("input files do not fit the declared schema: " + "; ".join(problems))
    if ledger is not None and new:
        noted = [(*file, schema.simpleString()) for file in new]
        spark.createDataFrame(noted, LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(ledger)
    return len(new)


def read_parquet(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                 check: bool = False, ledger: str | None = None) -> DataFrame:
    """Read Parquet with a declared schema; optionally verify the footers of files not in ``ledger`` first."""
    if isinstance(paths, str):
        paths = [paths]
    if check:
        check_files_fit(spark, paths, schema, ledger)
    return spark.read.schema(schema).parquet(*paths)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; the project's tables get their declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "comments")


def forums(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forums")


def annotations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "annotations")


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lexicon")
