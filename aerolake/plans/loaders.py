"""The loaders a stored range can select, each producing the result form.

Every loader takes the typed ranges (see ``aerolake.sources.ranges``) and
handles all of its ranges in one plan. Output columns are ``range_id`` plus
the result form: timestamp, latitude, longitude, species, value,
device_id, unit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import nans_to_nulls
from aerolake.operators.cleaning import distinct_by_hour, with_fingerprint
from aerolake.operators.joins import assign_ranges, bounded_broadcast, broadcast_if, fits_broadcast
from aerolake.operators.models import distinct_models, model_weights, models_for_ranges, weighted_value
from aerolake.operators.quality import complete, flag_outliers
from aerolake.operators.sequence import next_values
from aerolake.operators.timeseries import apply_overrides, hourly_rollup, melt, series_from_hourly
from aerolake.session import checkpoints_ready
from aerolake.schemas import (NO2_FEATURES, NO2_FILTER_COLUMNS, PM10_FEATURES, PM10_FILTER_COLUMNS,
                              RANGE_RESULT_COLUMNS, V3_HOURLY_SPECIES, V4_FILTER_COLUMNS,
                              V4_HOURLY_SPECIES)
from aerolake.sources.ranges import (CALIBRATED_V4_LOADERS, DEMO_LOADERS, FILTERED_V4_LOADERS,
                                     HOURLY_V3_LOADERS, HOURLY_V4_LOADERS, STATION_LOADERS,
                                     STATUS_V4_LOADERS, ranges_of_kind)

# Newest hours an unfiltered hourly series keeps.
DEFAULT_MAX_HOURS = 10_000
CALIBRATED_UNIT = "μg/m³"
NO2_SPECIES = "NO₂"
PM10_SPECIES = "PM10"
CALIBRATED_SPECIES = (NO2_SPECIES, PM10_SPECIES)


def _range_rows(readings: DataFrame, ranges: DataFrame, keep_cols, small: bool | None = None):
    """Deduplicated rows of each range, and whether the range table is small
    enough for its per-range tables to be broadcast (checked unless given)."""
    small = fits_broadcast(ranges) if small is None else small
    rows = assign_ranges(with_fingerprint(readings), ranges, range_cols=("range_id", "kind"), small=small)
    return distinct_by_hour(rows, list(keep_cols) + ["kind"]), small


V4_SERIES_LOADERS = HOURLY_V4_LOADERS + FILTERED_V4_LOADERS + CALIBRATED_V4_LOADERS


def v4_range_rows(readings_v4: DataFrame, ranges: DataFrame, small: bool | None = None):
    """Deduplicated rows of every hourly, filtered and calibrated v4 range in
    one scan and one shuffle, tagged with the range's ``kind``; the three
    loaders then take their own ranges' rows from it."""
    return _range_rows(readings_v4, ranges_of_kind(ranges, V4_SERIES_LOADERS), V4_HOURLY_SPECIES, small)


def _of_kind(rows: DataFrame, kinds) -> DataFrame:
    return rows.filter(F.col("kind").isin(list(kinds)))


def hourly_v3(readings_v3: DataFrame, ranges: DataFrame,
              max_hours: int | None = DEFAULT_MAX_HOURS, small: bool | None = None) -> DataFrame:
    """Hourly means of six v3 channels per HourlyV3 / HourlyDemo range, with gap markers."""
    r = ranges_of_kind(ranges, HOURLY_V3_LOADERS)
    rows, small = _range_rows(readings_v3, r, V3_HOURLY_SPECIES + ["latitude", "longitude", "gps_fix"], small)
    hourly = hourly_rollup(rows, V3_HOURLY_SPECIES, "latitude", "longitude", "gps_fix")
    return series_from_hourly(hourly, r, V3_HOURLY_SPECIES, max_hours, small=small)


def hourly_v4(readings_v4: DataFrame, ranges: DataFrame,
              max_hours: int | None = DEFAULT_MAX_HOURS, small: bool | None = None) -> DataFrame:
    """Hourly means of the 44 v4 channels per HourlyV4 range, with gap markers.
    Species lat and long are unmasked means; row positions are fix-masked."""
    r = ranges_of_kind(ranges, HOURLY_V4_LOADERS)
    rows, small = _range_rows(readings_v4, r, V4_HOURLY_SPECIES, small)
    return hourly_v4_from_rows(rows, r, max_hours, small)


def hourly_v4_from_rows(rows: DataFrame, ranges: DataFrame, max_hours: int | None = DEFAULT_MAX_HOURS,
                        small: bool = True) -> DataFrame:
    """:func:`hourly_v4` over rows from :func:`v4_range_rows`."""
    r = ranges_of_kind(ranges, HOURLY_V4_LOADERS)
    hourly = hourly_rollup(_of_kind(rows, HOURLY_V4_LOADERS), V4_HOURLY_SPECIES, "lat", "long", "fix")
    return series_from_hourly(hourly, r, V4_HOURLY_SPECIES, max_hours, small=small)


def hourly_v4_filtered(readings_v4: DataFrame, ranges: DataFrame, small: bool | None = None) -> DataFrame:
    """Hourly v4 means after dropping incomplete and MAD-outlier raw rows per range.
    Stationary positions average the kept raw rows; no cap on hours."""
    r = ranges_of_kind(ranges, FILTERED_V4_LOADERS)
    rows, small = _range_rows(readings_v4, r, V4_HOURLY_SPECIES, small)
    return hourly_v4_filtered_from_rows(rows, r, small)


def hourly_v4_filtered_from_rows(rows: DataFrame, ranges: DataFrame, small: bool = True) -> DataFrame:
    """:func:`hourly_v4_filtered` over rows from :func:`v4_range_rows`."""
    r = ranges_of_kind(ranges, FILTERED_V4_LOADERS)
    mine = _of_kind(rows, FILTERED_V4_LOADERS)
    kept = flag_outliers(mine, {"f": V4_FILTER_COLUMNS}, small=small).filter(F.col("_keep_f"))
    hourly = hourly_rollup(kept, V4_HOURLY_SPECIES, "lat", "long", "fix")
    return series_from_hourly(hourly, r, V4_HOURLY_SPECIES, None, raw_positions=True, small=small)


# Series order of kept rows: time, then the model inputs. Rows that tie on
# all of these give the same prediction whichever order they take, so the
# result does not depend on how ties are broken.
NO2_ORDER = ["timestamp"] + NO2_FILTER_COLUMNS
PM10_ORDER = ["timestamp"] + PM10_FILTER_COLUMNS


def _predictions(kept: DataFrame, per_range_models: DataFrame, prefix: str, feature_cols,
                 small: bool, others=()) -> DataFrame:
    """(range_id, _hour, _pred) and the columns ``others`` for kept rows whose range has a model."""
    m = broadcast_if(per_range_models.filter(F.col(f"{prefix}_features").isNotNull()).select(
        "range_id", f"{prefix}_intercept", f"{prefix}_log",
        model_weights(F.col(f"{prefix}_features"), F.col(f"{prefix}_coefficients"), feature_cols).alias("_weights")), small)
    pred = weighted_value("_weights", f"{prefix}_intercept", f"{prefix}_log", feature_cols)
    return kept.join(m, "range_id").select("range_id", "_hour", pred.alias("_pred"), *others)


def calibrated_predictions(rows: DataFrame, ranges: DataFrame, calib_models: DataFrame, small: bool = True, others=(),
                           species=CALIBRATED_SPECIES):
    """Per raw row of a calibrated range, predictions of the pollutants in ``species``.

    Returns a DataFrame of (range_id, _hour, _pred) and ``others`` by pollutant,
    and all rows as stored on the way, for later steps to read.
    Each pollutant is filtered on its own inputs (one shared pass of range
    statistics); rows failing a filter get no prediction. The lag features
    are the next later kept rows of the range (the stored models look one and
    two readings ahead), found per (range, hour) plus a small hand-over
    between hours, so a long range never lands in a single task. Needs the
    session's checkpoint folder (see ``aerolake.session``).
    """
    models = distinct_models(calib_models)
    # Both pollutant branches and the lag hand-overs read the flagged rows; a
    # reliable checkpoint (in the shared checkpoint folder) computes them once
    # and cuts the lineage a lost executor would otherwise replay.
    checkpoints_ready(rows.sparkSession)
    inputs = {NO2_SPECIES: ("no2", NO2_FILTER_COLUMNS), PM10_SPECIES: ("pm10", PM10_FILTER_COLUMNS)}
    flagged = flag_outliers(rows, dict(inputs[s] for s in species), small=small).checkpoint()
    found = {}
    if NO2_SPECIES in species:
        no2_rows = flagged.filter(F.col("_keep_no2") & complete(NO2_FILTER_COLUMNS))
        no2_rows = next_values(no2_rows, ["range_id"], "_hour", NO2_ORDER, ["afewrk3"], 1, "_nx")
        no2_rows = no2_rows.withColumnRenamed("_nx1_afewrk3", "lag_afewrk3_1")
        no2_models = models_for_ranges(ranges, models, "no2_models", "NO2", "no2")
        found[NO2_SPECIES] = _predictions(no2_rows, no2_models, "no2", NO2_FEATURES, small, others)
    if PM10_SPECIES in species:
        pm_rows = flagged.filter(F.col("_keep_pm10") & complete(PM10_FILTER_COLUMNS)
                                 & (F.col("pm110a") > 0) & (F.col("pm210a") > 0))
        pm_rows = pm_rows.select("*", F.log(F.col("pm110a")).alias("log_pm110a"),
                                 F.log(F.col("pm210a")).alias("log_pm210a"))
        pm_rows = next_values(pm_rows, ["range_id"], "_hour", PM10_ORDER, ["log_pm110a", "log_pm210a"], 2, "_px")
        pm_rows = pm_rows.select("*", *[F.col(f"_px{k}_{c}").alias(f"lag_{c}_{k}")
                                        for k in (1, 2) for c in ("log_pm110a", "log_pm210a")])
        pm10_models = models_for_ranges(ranges, models, "pm10_models", "PM10", "pm10")
        found[PM10_SPECIES] = _predictions(pm_rows, pm10_models, "pm10", PM10_FEATURES, small, others)
    return found, flagged


def calibrated_readings(readings_v4: DataFrame, ranges: DataFrame, calib_models: DataFrame) -> DataFrame:
    """Every single NO₂ and PM10 prediction of calibrated ranges: range_id, species, value, lat, long and fix."""
    r = ranges_of_kind(ranges, CALIBRATED_V4_LOADERS)
    needed, place = sorted({*NO2_FILTER_COLUMNS, *PM10_FILTER_COLUMNS, "lat", "long", "fix"}), ["lat", "long", "fix"]
    rows, small = _range_rows(readings_v4, r, needed)
    found, _ = calibrated_predictions(rows, r, calib_models, small, place)
    return reduce(DataFrame.unionByName, [p.withColumn("species", F.lit(s)) for s, p in found.items()]).select(
        "range_id", "species", F.col("_pred").alias("value"), *place)


def hourly_v4_calibrated(readings_v4: DataFrame, ranges: DataFrame, calib_models: DataFrame,
                         small: bool | None = None, species=CALIBRATED_SPECIES) -> DataFrame:
    """Hourly calibrated NO₂ and PM10 in μg/m³ per HourlyV4Calibrated range, or only those in ``species``.

    Predictions are made per raw row and then averaged per hour; rows
    without a prediction still count for positions and the hour grid, and
    stationary positions average every raw row of the range.
    """
    r = ranges_of_kind(ranges, CALIBRATED_V4_LOADERS)
    needed = sorted(set(NO2_FILTER_COLUMNS + PM10_FILTER_COLUMNS + ["lat", "long", "fix"]))
    rows, small = _range_rows(readings_v4, r, needed, small)
    return hourly_v4_calibrated_from_rows(rows, r, calib_models, small, species)


def hourly_v4_calibrated_from_rows(rows: DataFrame, ranges: DataFrame, calib_models: DataFrame,
                                   small: bool = True, species=CALIBRATED_SPECIES) -> DataFrame:
    """:func:`hourly_v4_calibrated` over rows from :func:`v4_range_rows`."""
    r = ranges_of_kind(ranges, CALIBRATED_V4_LOADERS)
    needed = sorted(set(NO2_FILTER_COLUMNS + PM10_FILTER_COLUMNS + ["lat", "long", "fix"]))
    rows = _of_kind(rows, CALIBRATED_V4_LOADERS).select("range_id", "id", "timestamp", "_hour", "_fp1", "_fp2",
                                                         *needed)
    predicted, stored_rows = calibrated_predictions(rows, r, calib_models, small, species=species)
    null_d = F.lit(None).cast("double")
    null_i = F.lit(None).cast("int")
    parts = stored_rows.select("range_id", "_hour", *[null_d.alias(s) for s in species], "lat", "long", "fix")
    for own, found in predicted.items():
        parts = parts.unionByName(found.select(
            "range_id", "_hour", *[(F.col("_pred") if s == own else null_d).alias(s) for s in species],
            null_d.alias("lat"), null_d.alias("long"), null_i.alias("fix")))
    hourly = hourly_rollup(parts, species, "lat", "long", "fix")
    return series_from_hourly(hourly, r, species, None, raw_positions=True,
                              unit=CALIBRATED_UNIT, small=small)


def demo_raw_v3(readings_v3: DataFrame, ranges: DataFrame, small: bool | None = None) -> DataFrame:
    """Raw v3 rows of each Demo range melted to one row per channel, positions as stored."""
    r = ranges_of_kind(ranges, DEMO_LOADERS)
    rows = assign_ranges(with_fingerprint(readings_v3), r, small=small)
    rows = rows.dropDuplicates(["range_id", "id", "timestamp", "_fp1", "_fp2"])
    rows = nans_to_nulls(rows.select("range_id", "id", "timestamp", "latitude", "longitude",
                                     *V3_HOURLY_SPECIES))
    long_rows = melt(rows, V3_HOURLY_SPECIES, ["range_id", "id", "timestamp", "latitude", "longitude"])
    return long_rows.select("range_id", "timestamp", "latitude", "longitude", "species", "value",
                            F.col("id").cast("string").alias("device_id"), F.lit("").alias("unit"))


def station_series(station_readings: DataFrame, station_sites: DataFrame, ranges: DataFrame,
                   small: bool | None = None) -> DataFrame:
    """Stored station values of each Station range's site and species, with the site position."""
    r = ranges_of_kind(ranges, STATION_LOADERS).select(
        "range_id", F.col("site_code").alias("_site"), F.upper("range_species").alias("_sp"),
        F.col("start_ts").alias("_start"), F.col("end_ts").alias("_end"))
    r = broadcast_if(r, fits_broadcast(r) if small is None else small)
    sr = station_readings
    ts = sr["timestamp"]
    cond = ((sr["site_code"] == r["_site"]) & (F.upper(sr["species_code"]) == r["_sp"])
            & (r["_start"].isNull() | (ts > r["_start"])) & (r["_end"].isNull() | (ts < r["_end"])))
    rows = sr.join(r, cond, "inner")
    sites = bounded_broadcast(station_sites.select("site_code", F.col("latitude").alias("_slat"),
                                                   F.col("longitude").alias("_slon")))
    rows = rows.join(sites, "site_code", "inner")
    return rows.select("range_id", "timestamp", F.col("_slat").alias("latitude"),
                       F.col("_slon").alias("longitude"), F.lower("species_code").alias("species"),
                       F.nanvl(F.col("value"), F.lit(None).cast("double")).alias("value"),
                       F.col("site_code").alias("device_id"), F.lit("").alias("unit"))


# Rows of the whole fleet a status range shows.
STATUS_ROWS = 300


def fleet_positions(readings_v4: DataFrame, ranges: DataFrame, n: int = STATUS_ROWS,
                    small: bool | None = None) -> DataFrame:
    """Per V4Status range, the fleet's newest ``n`` v4 rows as positions with the id as value.

    The top-n is a distributed take-ordered (each partition keeps its n
    newest, then one merge of at most n x partitions rows), so the status
    view never sorts the table.
    """
    r = ranges_of_kind(ranges, STATUS_V4_LOADERS).select("range_id", F.lit(1).alias("_k"))
    top = (readings_v4.select("id", "timestamp", "lat", "long")
           .orderBy(F.col("timestamp").desc()).limit(n)
           .select(F.col("timestamp"), F.col("lat").alias("latitude"), F.col("long").alias("longitude"),
                   F.lit("device_id").alias("species"), F.col("id").cast("double").alias("value"),
                   F.col("id").cast("string").alias("device_id"), F.lit("").alias("unit"),
                   F.lit(1).alias("_k")))
    # Every status range receives the same n rows: at most n x status ranges.
    rows = broadcast_if(r, fits_broadcast(r) if small is None else small).join(top, "_k").drop("_k")
    return apply_overrides(rows, ranges).select(*RANGE_RESULT_COLUMNS)
