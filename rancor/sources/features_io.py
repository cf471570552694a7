"""Feature tables: Parquet with a sparse ML vector column, and its entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_features(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a feature table; the vector column keeps its ML vector type."""
    df.write.mode(mode).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature table back; Parquet metadata restores the vector type."""
    return spark.read.parquet(path)


def vector_buckets(vec: Column) -> Column:
    """Stored indices of a sparse vector, ascending."""
    return F.unwrap_udt(vec).getField("indices")


def vector_values(vec: Column) -> Column:
    """Stored values of a sparse vector, in index order."""
    return F.unwrap_udt(vec).getField("values")


def explode_vector(df: DataFrame, vec: str, keep: list[str],
                   index_name: str = "bucket", value_name: str = "value") -> DataFrame:
    """One row per stored vector entry: ``keep`` columns, index and value.

    Works on the stored entries only, so a 10,000-wide sparse vector with a
    handful of entries yields a handful of rows; nothing is made dense.
    """
    u = F.unwrap_udt(F.col(vec))
    return (df.select(*keep, F.arrays_zip(u.getField("indices").alias("i"),
                                          u.getField("values").alias("v")).alias("_e"))
              .select(*keep, F.inline("_e"))
              .withColumnRenamed("i", index_name)
              .withColumnRenamed("v", value_name))
