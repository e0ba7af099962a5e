"""Removing exact repeated rows and NaN values from raw readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import hour_of, nans_to_nulls, row_fingerprint


def with_fingerprint(readings: DataFrame) -> DataFrame:
    """Add ``_fp1``/``_fp2`` row hashes over every stored column."""
    fp1, fp2 = row_fingerprint(readings)
    return readings.withColumn("_fp1", fp1).withColumn("_fp2", fp2)


def distinct_by_hour(rows: DataFrame, keep_cols, key: str = "range_id",
                     ts: str = "timestamp", id_col: str = "id") -> DataFrame:
    """Exact repeated rows once, hash-partitioned by (key, UTC hour), NaN as null.

    ``rows`` must carry ``_fp1``/``_fp2`` from :func:`with_fingerprint`. The
    one shuffle on (key, hour) also serves every later step that groups or
    windows within an hour of a range, so hourly means and in-hour orderings
    need no further exchange; a device that sends a third of all rows still
    spreads over its hours. Text columns describe the range, not the row: they
    join the key, for only rows of fixed width are compared by hash instead of sorted.
    """
    keep = [c for c in keep_cols if c not in (key, ts, id_col, "_hour")]
    out = (rows.select(key, id_col, ts, hour_of(F.col(ts)).alias("_hour"), "_fp1", "_fp2",
                       *[F.col(f"`{c}`") for c in keep])
               .repartition(key, "_hour"))
    texts = [c for c in keep if out.schema[c].dataType.simpleString() == "string"]
    out = out.dropDuplicates([key, "_hour", id_col, ts, "_fp1", "_fp2", *texts])
    doubles = [c for c, t in out.dtypes if t == "double"]
    return nans_to_nulls(out, doubles)
