"""Batch ingest of monthly comment dumps and merging of newer dumps.

* :func:`scan_corpus` reads dump files as one table with the declared schema;
  files whose columns do not fit fail the read.
* :func:`ingest_dumps` validates every row and writes, in one pass, the valid
  rows to one folder and the quarantined rows (with their problem) to another,
  partitioned by dump month.  Writes use dynamic partition overwrite, so re-ingesting a month
  replaces that month only, and all of it.
* :func:`merge_dump` merges a newer dump into a table keyed by comment, each
  comment keeping its most recently crawled state.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rancor.operators.validation import with_problem
from rancor.operators.versions import merge_into, read_merged
from rancor.sources.tables import COMMENT_COLUMNS, COMMENTS_SCHEMA, read_parquet

TABLES = ("comments", "quarantine")
#: Stored rows also tell their problem, the run that ingested them and which table they are in.
INGEST_SCHEMA = T.StructType([*COMMENTS_SCHEMA.fields, *[T.StructField(name, T.StringType()) for name in ("problem", "run", "table")]])


def scan_corpus(spark: SparkSession, paths: Sequence[str], ledger: str | None = None) -> DataFrame:
    """All rows of the given dump files, with the 16 declared columns.

    With a ``ledger`` folder, files that were found to fit before aren't opened
    to check them again.
    """
    return read_parquet(spark, list(paths), COMMENTS_SCHEMA, check=True, ledger=ledger)


def ingest_dumps(spark: SparkSession, paths: Sequence[str], forums: DataFrame, root: str) -> DataFrame:
    """Validate dump files and write their rows to ``root``, partitioned by ``dump_month``.

    Valid rows go to the folder ``table=comments`` and the others, with their
    ``problem``, to ``table=quarantine``. A month that is ingested again is
    replaced in both, even when its new files have no problem left. ``root``
    also keeps the ledger of checked files, so a monthly ingest opens only its
    own. Returns the valid rows read back (16 columns).
    """
    run = uuid.uuid4().hex
    dumps = scan_corpus(spark, paths, f"{root}/_checked_files")
    in_table = F.when(F.col("problem").isNull(), TABLES[0]).otherwise(TABLES[1])
    (with_problem(dumps, forums).withColumns({"run": F.lit(run), "table": in_table})
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table", "dump_month").parquet(root))

    # Where a month has no rows for one of the tables now, those of an earlier run are still there.
    months = [row["dump_month"] for row in dumps.select("dump_month").distinct().collect()]
    stored = spark.read.schema(INGEST_SCHEMA).parquet(root).where(F.col("dump_month").isin(months))
    nothing = spark.createDataFrame([], T.StructType([f for f in INGEST_SCHEMA if f.name not in ("table", "dump_month")]))
    for old in stored.where(F.col("run") != run).select("table", "dump_month").distinct().collect():
        nothing.write.mode("overwrite").parquet(f"{root}/table={old['table']}/dump_month={old['dump_month']}")
    return read_ingested(spark, root)


def read_ingested(spark: SparkSession, root: str, table: str = "comments") -> DataFrame:
    """The valid rows, or with ``table`` 'quarantine' the others and their ``problem``."""
    rows = spark.read.schema(INGEST_SCHEMA).parquet(root).where(F.col("table") == table)
    return rows.select(*COMMENT_COLUMNS, *(["problem"] if table == "quarantine" else []))


def merge_dump(spark: SparkSession, table_path: str, dump: DataFrame) -> DataFrame:
    """Merge ``dump`` into the comment table at ``table_path`` (created if absent).

    Each comment keeps the row with the greatest ``retrieved_on`` (null
    oldest); merging the same dump again changes nothing, and the order in
    which dumps are merged does not matter.
    """
    merge_into(spark, table_path, dump.select(*COMMENT_COLUMNS))
    return read_merged(spark, table_path).select(*COMMENT_COLUMNS)
