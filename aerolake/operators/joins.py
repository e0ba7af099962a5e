"""Join helpers that keep broadcasts behind a size check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables (ranges, models, sites, rules) are broadcast when they hold
# at most this many rows; larger ones go through a shuffled join.
BROADCAST_ROW_LIMIT = 200_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the table turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it provably holds at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``broadcast(df)`` when ``small``: used for tables with at most one row per
    range (statistics, labels, models) once the range table passed
    :func:`fits_broadcast`; otherwise the join is left to the planner."""
    return F.broadcast(df) if small else df


def range_scan_filter(ranges: DataFrame, id_col: str = "id", ts_col: str = "timestamp") -> Column:
    """A filter on the readings implied by a small range table, for the scan.

    The join keeps only rows of the ranges' devices inside their bounds; the
    same facts as literals (the device ids, and the overall window when every
    range is bounded on that side) reach the Parquet reader as pushed filters,
    so files and row groups of other devices and times are skipped. One small
    aggregate over the range table, already checked to be small.
    """
    s = ranges.agg(F.collect_set("device_id").alias("devices"), F.min("start_ts").alias("lo"),
                   F.max("end_ts").alias("hi"), F.count_if(F.col("start_ts").isNull()).alias("open_lo"),
                   F.count_if(F.col("end_ts").isNull()).alias("open_hi")).first()
    cond = F.col(id_col).isin(list(s["devices"]))
    if s["open_lo"] == 0 and s["lo"] is not None:
        cond = cond & (F.col(ts_col) > F.lit(s["lo"]))
    if s["open_hi"] == 0 and s["hi"] is not None:
        cond = cond & (F.col(ts_col) < F.lit(s["hi"]))
    return cond


def assign_ranges(readings: DataFrame, ranges: DataFrame, id_col: str = "id",
                  ts_col: str = "timestamp", range_cols=("range_id",), small: bool | None = None) -> DataFrame:
    """Interval join: each reading of a range's device strictly inside its bounds.

    Bounds are exclusive at both ends and a null bound is open. A reading in
    several overlapping ranges appears once per range. The range side is a
    small dimension and is broadcast after a size check; the device equality
    keeps the fallback a hash join that adaptive execution can split on a
    hot device.
    """
    r = ranges.select(F.col("device_id").alias("_rdev"), F.col("start_ts").alias("_rstart"),
                      F.col("end_ts").alias("_rend"), *range_cols)
    small = fits_broadcast(r) if small is None else small
    if small:
        readings = readings.filter(range_scan_filter(ranges, id_col, ts_col))
    r = broadcast_if(r, small)
    ts = readings[ts_col]
    cond = ((readings[id_col] == r["_rdev"])
            & (r["_rstart"].isNull() | (ts > r["_rstart"]))
            & (r["_rend"].isNull() | (ts < r["_rend"])))
    return readings.join(r, cond, "inner").drop("_rdev", "_rstart", "_rend")
