"""Lossless CSV for free text.

Comment text holds newlines, lone carriage returns, quotes, commas,
backslashes and outer blanks, and the empty string must stay distinct from
null.  Writer and reader therefore share one dialect:

* fields are quoted with ``"`` and quotes inside are doubled;
* outer whitespace is never trimmed on either side;
* the reader runs in multi-line mode, so a quoted newline stays in its field;
* null is an unquoted empty field, the empty string a quoted one (``""``).

Spark's reader maps both kinds of empty field to its null marker. So each read
names a quoted empty field with a fresh random UUID, which no written text can
hold, and turns it back into ``''``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_text_csv(df: DataFrame, path: str, mode: str = "overwrite",
                   single_file: bool = False) -> None:
    """Write ``df`` as CSV part files with a header row.

    ``single_file`` gathers the rows into one file; use it only for bounded
    inputs such as a head sample.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_text_csv` back with a declared schema."""
    mark = uuid.uuid4().hex
    df = (spark.read.schema(schema).options(**WRITE_OPTIONS)
          .options(multiLine="true", mode="FAILFAST", nullValue="", emptyValue=mark).csv(path))
    return df.select(*[
        F.when(F.col(f.name) == mark, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields])
