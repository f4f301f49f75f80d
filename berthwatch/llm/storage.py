"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table below the shared folder and read it back.

    This cuts the lineage: what reads the table later does not depend on the
    executors that made it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
