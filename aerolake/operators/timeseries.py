"""Hourly series building blocks: rollup, caps, stationary positions, melt,
gap markers and per-range overrides.

The steps are written as a few wide ``select``s rather than long chains of
single-column calls, so the logical plan stays small to analyse even when a
job unions several loaders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.functions.columns import hour_of, q
from aerolake.operators.joins import broadcast_if


def _hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))


def hourly_rollup(rows: DataFrame, value_cols, lat: str, lon: str, fix: str,
                  key: str = "range_id", ts: str = "timestamp") -> DataFrame:
    """Mean of every channel and of the fix-masked position per (key, UTC hour).

    Nulls are skipped. Besides the hourly mean position, the sum and count of
    the masked raw positions are kept (``_lat_sum``, ``_lat_n``, ...) so the
    mean over all raw rows of a range can be derived later without another
    pass over the rows. The wide aggregate runs before any unpivot, so the
    partial aggregation on the map side shrinks the shuffle to one row per
    hour and partition.
    """
    mlat = f"CASE WHEN {q(fix)} = 1 THEN {q(lat)} END"
    mlon = f"CASE WHEN {q(fix)} = 1 THEN {q(lon)} END"
    aggs = [f"avg({q(c)}) AS {q(c)}" for c in value_cols]
    aggs += [f"avg({mlat}) AS latitude", f"avg({mlon}) AS longitude", f"sum({mlat}) AS _lat_sum",
             f"count({mlat}) AS _lat_n", f"sum({mlon}) AS _lon_sum", f"count({mlon}) AS _lon_n"]
    hour = F.col("_hour") if "_hour" in rows.columns else hour_of(F.col(ts))
    return rows.groupBy(F.col(key), hour.alias("hour")).agg(*[F.expr(a) for a in aggs])


def melt(wide: DataFrame, species_cols, id_cols) -> DataFrame:
    """Wide to long: one row per channel with the channel name as ``species``.
    Null values stay."""
    return wide.unpivot(list(id_cols), [F.expr(f"CAST({q(c)} AS DOUBLE) AS {q(c)}") for c in species_cols],
                        "species", "value")


def gap_markers(long_rows: DataFrame, key: str = "range_id") -> DataFrame:
    """Thin each (range, species) series to its values and the edges of its gaps.

    Over the grid of hours from the range's first to last kept hour, an hour is
    emitted when its mean is non-null, when it is a null or empty hour next to
    such an hour, or when it is an end of the grid. Empty hours come out with
    null value and position. No dense grid is built: the empty neighbours are
    derived from each valued hour and its stored neighbours, so the work
    follows the stored hours, not the length of the gaps.

    The window is partitioned by range only (ordered by species, then hour)
    so it reuses the range partitioning of the steps before it; neighbours
    of another species are ignored.

    Input columns: key, species, hour, value, latitude, longitude, grid_first,
    grid_last; other columns are carried through.
    """
    w = Window.partitionBy(key).orderBy("species", "hour")
    nn = F.col("value").isNotNull()
    h = F.col("hour")
    same_prev = F.lag("species").over(w) == F.col("species")
    same_next = F.lead("species").over(w) == F.col("species")
    staged = long_rows.select(
        "*", F.when(same_prev, F.lag("hour").over(w)).alias("_ph"),
        F.when(same_next, F.lead("hour").over(w)).alias("_nh"),
        F.when(same_prev, F.lag(nn).over(w)).alias("_pnn"), F.when(same_next, F.lead(nn).over(w)).alias("_nnn"))
    h1, hm1 = h + _hours(1), h - _hours(1)
    pnn, nnn = F.coalesce(F.col("_pnn"), F.lit(False)), F.coalesce(F.col("_nnn"), F.lit(False))
    keep_self = (nn | (h == F.col("grid_first")) | (h == F.col("grid_last"))
                 | (pnn & (F.col("_ph") == hm1)) | (nnn & (F.col("_nh") == h1)))
    emit_after = nn & F.col("_nh").isNotNull() & (F.col("_nh") > h1)
    prev_covers = pnn & (F.col("_ph") == h - _hours(2))
    emit_before = nn & F.col("_ph").isNotNull() & (F.col("_ph") < hm1) & ~prev_covers
    null_d = F.lit(None).cast("double")

    def point(cond: Column, hour: Column, value: Column, lat: Column, lon: Column) -> Column:
        return F.when(cond, F.struct(hour.alias("hour"), value.alias("value"),
                                     lat.alias("latitude"), lon.alias("longitude")))

    points = F.filter(F.array(
        point(keep_self, h, F.col("value"), F.col("latitude"), F.col("longitude")),
        point(emit_after, h1, null_d, null_d, null_d),
        point(emit_before, hm1, null_d, null_d, null_d)), lambda p: p.isNotNull())
    other = [c for c in long_rows.columns
             if c not in ("hour", "value", "latitude", "longitude", "grid_first", "grid_last")]
    return staged.select(*other, F.inline(points))


def range_labels(ranges: DataFrame, key: str = "range_id") -> DataFrame:
    """Per range: the device label (``device_name`` or the device id as text),
    the fixed location if complete, and whether positions are stationary."""
    has_loc = F.col("location_latitude").isNotNull() & F.col("location_longitude").isNotNull()
    return ranges.select(
        key, F.coalesce(F.col("device_name"), F.col("device_id").cast("string")).alias("_label"),
        F.when(has_loc, F.col("location_latitude")).alias("_loc_lat"),
        F.when(has_loc, F.col("location_longitude")).alias("_loc_lon"),
        F.coalesce(~F.col("mobile"), F.lit(False)).alias("_stationary"))


def series_from_hourly(hourly: DataFrame, ranges: DataFrame, species, max_hours: int | None = None,
                       raw_positions: bool = False, unit: str = "", small: bool = True) -> DataFrame:
    """Wide hourly means (from :func:`hourly_rollup`) to the result form.

    Steps: keep the newest ``max_hours`` hours, set stationary positions (the
    mean of the kept hourly positions, or with ``raw_positions`` the mean over
    the raw rows behind them), melt, gap markers, then the range's device
    label and fixed location. After one shuffle by range every step is a
    window over that same partitioning (a range's hourly rows are bounded by
    its length in hours); the per-range labels are broadcast when ``small``.
    """
    labelled = hourly.join(broadcast_if(range_labels(ranges), small), "range_id")
    if max_hours is not None:
        newest = Window.partitionBy("range_id").orderBy(F.col("hour").desc())
        labelled = labelled.select("*", F.row_number().over(newest).alias("_rn")).filter(F.col("_rn") <= max_hours)
    whole = Window.partitionBy("range_id")
    if raw_positions:
        mlat = F.try_divide(F.sum("_lat_sum").over(whole), F.sum("_lat_n").over(whole))
        mlon = F.try_divide(F.sum("_lon_sum").over(whole), F.sum("_lon_n").over(whole))
    else:
        mlat, mlon = F.avg("latitude").over(whole), F.avg("longitude").over(whole)
    st = F.col("_stationary")
    wide = labelled.select(
        "range_id", "hour", F.min("hour").over(whole).alias("grid_first"),
        F.max("hour").over(whole).alias("grid_last"), "_label", "_loc_lat", "_loc_lon",
        F.when(st, mlat).otherwise(F.col("latitude")).alias("latitude"),
        F.when(st, mlon).otherwise(F.col("longitude")).alias("longitude"),
        *[F.col(f"`{c}`") for c in species])
    long_rows = melt(wide, species, ["range_id", "hour", "grid_first", "grid_last", "_label", "_loc_lat",
                                     "_loc_lon", "latitude", "longitude"])
    thin = gap_markers(long_rows)
    fixed = F.col("_loc_lat").isNotNull()
    return thin.select(
        "range_id", F.col("hour").alias("timestamp"),
        F.when(fixed, F.col("_loc_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(fixed, F.col("_loc_lon")).otherwise(F.col("longitude")).alias("longitude"),
        "species", "value", F.col("_label").alias("device_id"), F.lit(unit).alias("unit"))


def apply_overrides(rows: DataFrame, ranges: DataFrame, key: str = "range_id",
                    device_col: str = "device_id") -> DataFrame:
    """A range's ``device_name`` replaces the device label and its fixed
    ``location`` replaces every position.

    Rows without a device label column take the range's device id as text.
    """
    r = ranges.select(key, F.col("device_name").alias("_name"),
                      F.col("location_latitude").alias("_llat"), F.col("location_longitude").alias("_llon"),
                      F.col("device_id").cast("string").alias("_range_device"))
    has_loc = F.col("_llat").isNotNull() & F.col("_llon").isNotNull()
    label = F.col(device_col) if device_col in rows.columns else F.col("_range_device")
    keep = [c for c in rows.columns if c not in (device_col, "latitude", "longitude")]
    return rows.join(r, key, "left").select(
        *keep, F.coalesce(F.col("_name"), label).alias(device_col),
        F.when(has_loc, F.col("_llat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(has_loc, F.col("_llon")).otherwise(F.col("longitude")).alias("longitude"))
