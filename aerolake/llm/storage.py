"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aerolake.session import shared_dir


def stored(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Later jobs read the files, so lost executors cost no recomputation of
    earlier stages and the lineage starts anew.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
