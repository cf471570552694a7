"""Jobs: lossless CSV hand-offs, the sample export, preprocessing and review exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rancor.operators import text as tops
from rancor.operators.labeling import with_flag
from rancor.operators.sampling import DEFAULT_SAMPLE, head_sample
from rancor.plans import corpus
from rancor.plans.sql_common import LATEST_CTE, PREPARED_CTE
from rancor.sources.csv_io import read_text_csv, write_text_csv
from rancor.sources.workspace import job_folder

BODY_SCHEMA = T.StructType([T.StructField("comment_id", T.LongType()),
                            T.StructField("body", T.StringType())])
CLEAN_SCHEMA = T.StructType([T.StructField("comment_id", T.LongType()),
                             T.StructField("clean_text", T.StringType())])


def csv_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write latest ``comment_id, body`` as CSV with a header and read it back unchanged."""
    out = out or job_folder(spark, "bodies-csv")
    write_text_csv(corpus.latest(spark, folder).select("comment_id", "body"), out)
    return read_text_csv(spark, out, BODY_SCHEMA)


LATEST_BODIES_SQL = "WITH " + LATEST_CTE + "\nSELECT comment_id, body FROM latest"


def clean_csv_roundtrip(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write prepared ``comment_id, clean_text`` as a CSV folder, overwriting, and read it back."""
    out = out or job_folder(spark, "clean-csv")
    write_text_csv(corpus.prepared(spark, folder, ["comment_id"]), out, mode="overwrite")
    return read_text_csv(spark, out, CLEAN_SCHEMA)


PREPARED_TEXT_SQL = "WITH " + PREPARED_CTE + "\nSELECT comment_id, clean_text FROM prepared"


def export_sample(spark: SparkSession, latest: DataFrame, path: str, n: int = DEFAULT_SAMPLE) -> None:
    """Write the head sample (first ``n`` rows by id, null bodies dropped) as one CSV file."""
    write_text_csv(head_sample(latest, n), path, mode="overwrite", single_file=True)


def export_comment_sample(spark: SparkSession, folder: str, n: int = DEFAULT_SAMPLE,
                          out: str | None = None) -> DataFrame:
    """Export the head sample as a CSV file with a header and read it back losslessly."""
    out = out or job_folder(spark, "sample-csv")
    export_sample(spark, corpus.latest(spark, folder), out, n)
    return read_text_csv(spark, out, BODY_SCHEMA)


def preprocess_sample(spark: SparkSession, sample_path: str, out: str) -> DataFrame:
    """Clean an exported sample and write the cleaned table, one row per comment.

    Reads the CSV losslessly (multi-line text stays one row), drops null
    bodies and blank-after-cleaning rows, cleans and trims, computes word
    tokens and stop-word-free tokens, and writes ``comment_id, clean_text`` as
    Parquet, replacing earlier output.
    """
    sample = read_text_csv(spark, sample_path, BODY_SCHEMA)
    prepared = tops.prepare_comments(sample, keep=("comment_id",))
    tokens = tops.remove_stopwords(tops.tokenize(prepared, "words"))
    tokens.select("comment_id", "clean_text").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def preprocess_comments(spark: SparkSession, folder: str, n: int = DEFAULT_SAMPLE,
                        out: str | None = None) -> DataFrame:
    """Export the head sample, then clean it into the table that feature building reads."""
    out = out or job_folder(spark, "preprocess")
    export_sample(spark, corpus.latest(spark, folder), f"{out}/sample", n)
    return preprocess_sample(spark, f"{out}/sample", f"{out}/cleaned")


SAMPLE_PREPARED_SQL = "WITH " + PREPARED_CTE + """
SELECT comment_id, clean_text FROM prepared
WHERE comment_id IN (SELECT comment_id FROM latest ORDER BY comment_id LIMIT 50000)"""


FLAGGED_EXPORT_SCHEMA = T.StructType([
    T.StructField("comment_id", T.LongType()), T.StructField("clean_text", T.StringType()),
    T.StructField("forum_id", T.LongType()), T.StructField("dump_month", T.StringType())])


def export_flagged_by_forum(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write flagged comments partitioned by forum and month, replacing earlier exports."""
    out = out or job_folder(spark, "flagged-export")
    flagged = with_flag(corpus.prepared(spark, folder, ["comment_id", "forum_id", "dump_month"]))
    rows = flagged.where(F.col("flag") == 1.0).select("comment_id", "clean_text", "forum_id", "dump_month")
    # Rebalance lets adaptive execution split a hot forum over several writers
    # and merge small ones, instead of one task per directory.
    (rows.hint("rebalance", "forum_id", "dump_month").write.mode("overwrite")
         .partitionBy("forum_id", "dump_month").parquet(out))
    return spark.read.schema(FLAGGED_EXPORT_SCHEMA).parquet(out).select(
        "comment_id", "clean_text", "forum_id", "dump_month")


FLAGGED_EXPORT_SQL = "WITH " + PREPARED_CTE + """
SELECT comment_id, clean_text, forum_id, dump_month FROM prepared
WHERE list_has_any(string_split(clean_text, ' '),
      ['idiot', 'stupid', 'hate', 'kill', 'die', 'racist', 'moron', 'dumb', 'loser', 'trash', 'scum',
       'fool', 'jerk', 'bastard', 'terrible', 'awful', 'disgusting', 'pathetic', 'worthless'])"""
