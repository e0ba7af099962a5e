"""Stored device time ranges: the queries users save in experiments.

A range names a device, optional exclusive time bounds, a loader (which
pipeline produces its series) and JSON arguments. ``parse_ranges`` turns the
JSON into typed columns once, so the loaders work on plain columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Loader names and the pipeline kind each one selects.
HOURLY_V3_LOADERS = ("HourlyV3", "HourlyDemo")
DEMO_LOADERS = ("Demo",)
HOURLY_V4_LOADERS = ("HourlyV4",)
FILTERED_V4_LOADERS = ("HourlyV4Filtered",)
CALIBRATED_V4_LOADERS = ("HourlyV4Calibrated",)
STATUS_V4_LOADERS = ("V4Status",)
STATION_LOADERS = ("Station",)
PRECOMPUTED_LOADER = "Precomputed"
PROXY_LOADER = "Proxy"


def _kw(kwargs_json: Column, name: str) -> Column:
    return F.get_json_object(kwargs_json, f"$.{name}")


def parse_ranges(device_ranges: DataFrame) -> DataFrame:
    """Typed view of ``device_ranges``.

    ``kind`` is the loader that produces the range's rows: a Precomputed
    range runs the loader named in its arguments with the nested keyword
    arguments, on the same device and bounds.
    """
    args = F.col("loader_args")
    is_pre = F.col("loader") == F.lit(PRECOMPUTED_LOADER)
    kwargs = F.when(is_pre, F.get_json_object(args, "$.kwargs.kwargs")).otherwise(
        F.get_json_object(args, "$.kwargs"))
    location = F.from_json(_kw(kwargs, "location"), "array<double>")
    mobile_text = F.lower(_kw(kwargs, "mobile"))
    return device_ranges.select(
        F.col("range_id").cast("bigint").alias("range_id"),
        F.col("experiment_id").cast("bigint").alias("experiment_id"),
        F.col("device_id").cast("int").alias("device_id"),
        F.col("start_timestamp").alias("start_ts"),
        F.col("end_timestamp").alias("end_ts"),
        F.col("loader"),
        F.when(is_pre, F.get_json_object(args, "$.kwargs.loader")).otherwise(F.col("loader")).alias("kind"),
        F.col("species").alias("range_species"),
        # Positions are mobile unless the arguments say otherwise.
        (~F.coalesce(mobile_text.isin("false", "0"), F.lit(False))).alias("mobile"),
        _kw(kwargs, "device_name").alias("device_name"),
        F.when(F.size(location) == 2, location[0]).alias("location_latitude"),
        F.when(F.size(location) == 2, location[1]).alias("location_longitude"),
        _kw(kwargs, "site_code").alias("site_code"),
        F.from_json(F.get_json_object(args, "$.kwargs.experiment_ids"), "array<bigint>").alias("experiment_ids"),
        _kw(kwargs, "no2_models").alias("no2_models"),
        _kw(kwargs, "pm10_models").alias("pm10_models"),
    )


def ranges_of_kind(ranges: DataFrame, kinds) -> DataFrame:
    return ranges.filter(F.col("kind").isin(list(kinds)))
