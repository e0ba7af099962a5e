"""Reading the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read one stored table. With ``schema``, the stored columns are checked against it
    and cast to it, so a drifted file fails loudly instead of mis-typing columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if schema is None:
        return df
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    for f in schema.fields:
        src = stored[f.name]
        if src != f.dataType and not (isinstance(src, T.NumericType) and isinstance(f.dataType, T.NumericType)):
            raise ValueError(f"table {name}: column {f.name} is {src.simpleString()}, "
                             f"expected {f.dataType.simpleString()}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def in_table_order(df: DataFrame) -> DataFrame:
    """``df`` with a column ``_order`` that sorts its rows as they are stored: by file, then row.

    Scan partitions follow the files' sizes, not their order. A table that isn't
    read from files is ordered by its partitions. Works for streams of files too.
    """
    if df.isStreaming or df.inputFiles():
        return df.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_order"))
    return df.withColumn("_order", F.monotonically_increasing_id())


def streamable_path(path: str) -> str:
    """A path a file stream source can watch. Stream sources watch folders or
    globs; a table stored as a single local file is watched through a glob
    that matches only that file."""
    if "://" not in path and os.path.isfile(path):
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def read_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of the table at ``path`` (schema taken from it),
    optionally at most ``files_per_batch`` new files per micro-batch."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(streamable_path(path))
