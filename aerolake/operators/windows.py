"""Trailing time windows per series that stay spread over many tasks.

A range frame over a whole device (``Window.partitionBy(id)``) puts every
row of that device in one task. Here each row is also copied into the next
hour's bucket as context, and the window runs per (series, hour bucket): a
bucket holds at most two hours of one series, whatever the device's share of
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def trailing_mean(rows: DataFrame, series_cols, ts_col: str, value_col: str, out_col: str,
                  span_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Add ``out_col``: mean of non-null ``value_col`` of the same series over
    ``(t - span, t]``, the row itself and rows sharing ``t`` included.

    ``span_micros`` must not exceed one hour (the bucket width).
    """
    if span_micros > MICROS_PER_HOUR:
        raise ValueError("trailing_mean covers at most one hour")
    t = F.unix_micros(F.col(ts_col))
    own = F.floor(t / F.lit(MICROS_PER_HOUR))
    staged = rows.select("*", t.alias("_t"), F.explode(F.array(own, own + 1)).alias("_bucket"),
                         own.alias("_own"))
    w = (Window.partitionBy(*series_cols, "_bucket").orderBy("_t")
         .rangeBetween(-(span_micros - 1), 0))
    out = staged.select("*", F.avg(F.col(f"`{value_col}`")).over(w).alias(out_col))
    return out.filter(F.col("_bucket") == F.col("_own")).drop("_t", "_bucket", "_own")


