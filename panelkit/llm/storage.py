"""Intermediate results that several later steps read, kept on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelkit.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return it read back.

    Later steps then read columns from Parquet instead of repeating the work, and
    a lost executor costs only its own tasks.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "corpus", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
