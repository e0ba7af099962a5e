"""The live view of v3 boxes: implausible humidity and temperature replaced,
linear NO₂ calibration, a trailing one-hour mean, and readings snapped to
local hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.functions.columns import nan_to_null, row_fingerprint
from aerolake.functions.time import LONDON, local_wall_clock, round_half_even_hour, wall_clock_to_instant
from aerolake.operators.joins import bounded_broadcast
from aerolake.operators.models import distinct_models, model_value
from aerolake.operators.windows import trailing_mean

DEFAULT_V3_MODEL_SET = "v3-linear"
# Plausible ranges (exclusive) of v3 humidity (%) and temperature (°C).
HUMIDITY_RANGE = (30.0, 95.0)
TEMP_RANGE = (-30.0, 80.0)
# Inputs a v3 linear NO₂ model may name.
V3_LINEAR_FEATURES = ["no2_w", "no2_a", "m_no2", "humidity", "temp"]


def _valid(c: Column, bounds) -> Column:
    v = nan_to_null(c)
    return v.isNotNull() & (v > bounds[0]) & (v < bounds[1])


def newest_valid_values(readings_v3: DataFrame) -> DataFrame:
    """Per device, the humidity and temperature at the latest time each was valid.

    A grouped ``max_by`` ordered by the time of valid values only, with
    map-side partial aggregation; one row per device.
    """
    h_ok, t_ok = _valid(F.col("humidity"), HUMIDITY_RANGE), _valid(F.col("temp"), TEMP_RANGE)
    return readings_v3.groupBy("id").agg(
        F.max_by(F.col("humidity"), F.when(h_ok, F.col("timestamp"))).alias("_h_fill"),
        F.max_by(F.col("temp"), F.when(t_ok, F.col("timestamp"))).alias("_t_fill"))


def with_imputed(readings_v3: DataFrame) -> DataFrame:
    """All columns of the rows, with ``humidity`` and ``temp`` replaced by the
    device's newest valid value where they are missing or implausible (the
    newest in the whole table, even later than the row)."""
    fills = newest_valid_values(readings_v3)
    h_ok, t_ok = _valid(F.col("humidity"), HUMIDITY_RANGE), _valid(F.col("temp"), TEMP_RANGE)
    others = [c for c in readings_v3.columns if c not in ("humidity", "temp")]
    return readings_v3.join(fills, "id", "left").select(
        *others, F.when(h_ok, F.col("humidity")).otherwise(F.col("_h_fill")).alias("humidity"),
        F.when(t_ok, F.col("temp")).otherwise(F.col("_t_fill")).alias("temp"))


def impute_out_of_range(readings_v3: DataFrame) -> DataFrame:
    """One row per stored v3 row: id, timestamp and the imputed humidity and temp."""
    return with_imputed(readings_v3).select("id", "timestamp", "humidity", "temp")


def score_linear(rows: DataFrame, calib_models: DataFrame, model_set: str, species: str = "NO2",
                 out_col: str = "no2") -> DataFrame:
    """Rows of devices with a (model_set, id, species) model, with ``out_col`` the
    model's value over the named features (null when any is null or NaN)."""
    models = bounded_broadcast(distinct_models(calib_models)
                               .filter((F.col("model_set") == model_set) & (F.col("species") == species))
                               .select(F.col("device_id").alias("id"), "features", "coefficients", "intercept",
                                       "log_target"))
    feats = rows.select("*", *[nan_to_null(F.col(c)).alias(f"_feat_{c}") for c in V3_LINEAR_FEATURES])
    value = model_value(F.col("features"), F.col("coefficients"), F.col("intercept"), F.col("log_target"),
                        V3_LINEAR_FEATURES, prefix="_feat_")
    return feats.join(models, "id").select(*rows.columns, value.alias(out_col))


def calibrate_linear_v3(readings_v3: DataFrame, calib_models: DataFrame,
                        model_set: str = DEFAULT_V3_MODEL_SET) -> DataFrame:
    """Linear NO₂ of each distinct v3 row after imputing humidity and temperature."""
    fp1, fp2 = row_fingerprint(readings_v3)
    distinct_rows = (readings_v3.select("id", "timestamp", "no2_w", "no2_a", "m_no2", "humidity", "temp",
                                        fp1.alias("_f1"), fp2.alias("_f2"))
                     .dropDuplicates(["id", "timestamp", "_f1", "_f2"]))
    fills = newest_valid_values(readings_v3)
    h_ok, t_ok = _valid(F.col("humidity"), HUMIDITY_RANGE), _valid(F.col("temp"), TEMP_RANGE)
    imputed = distinct_rows.join(fills, "id", "left").select(
        "id", "timestamp", "no2_w", "no2_a", "m_no2",
        F.when(h_ok, F.col("humidity")).otherwise(F.col("_h_fill")).alias("humidity"),
        F.when(t_ok, F.col("temp")).otherwise(F.col("_t_fill")).alias("temp"))
    return score_linear(imputed, calib_models, model_set).select("id", "timestamp", "no2")


def rolling_mean_no2(calibrated: DataFrame) -> DataFrame:
    """Add ``no2_mean_1h``: the mean non-null NO₂ of the device over (t - 1 hour, t]."""
    return trailing_mean(calibrated, ["id"], "timestamp", "no2", "no2_mean_1h").select(
        "id", "timestamp", "no2", "no2_mean_1h")


def snap_to_hour(readings_v3: DataFrame, zone: str = LONDON) -> DataFrame:
    """Each reading's local wall-clock time and the nearest local hour as a UTC instant."""
    local = local_wall_clock(F.col("timestamp"), zone)
    staged = readings_v3.select("id", "timestamp", local.alias("local_time"))
    hour = round_half_even_hour(F.col("local_time"))
    return staged.select("id", "timestamp", "local_time",
                         wall_clock_to_instant(hour, F.col("local_time"), zone).alias("snapped"))
