"""Experiments: named sets of ranges whose data is the union of their ranges.

A Proxy range stands for the ranges of the experiments it lists, to any
depth. ``expand_proxy_ranges`` resolves that graph, ``experiment_results``
runs every loader once over all concrete ranges and tags the rows with each
root experiment that reaches them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.columns import sorted_distinct
from aerolake.operators.joins import bounded_broadcast, fits_broadcast
from aerolake.plans import loaders
from aerolake.schemas import RESULT_COLUMNS, RESULT_SCHEMA, V3_HOURLY_SPECIES, V4_HOURLY_SPECIES
from aerolake.sources.ranges import (CALIBRATED_V4_LOADERS, DEMO_LOADERS, FILTERED_V4_LOADERS,
                                     HOURLY_V3_LOADERS, HOURLY_V4_LOADERS,
                                     PROXY_LOADER, STATION_LOADERS, STATUS_V4_LOADERS)
from aerolake.session import checkpoints_ready

LOADERS = (HOURLY_V3_LOADERS + DEMO_LOADERS + HOURLY_V4_LOADERS + FILTERED_V4_LOADERS + CALIBRATED_V4_LOADERS
           + STATUS_V4_LOADERS + STATION_LOADERS)


@dataclass
class FleetTables:
    """The stored tables the loaders read."""
    readings_v3: DataFrame
    readings_v4: DataFrame
    station_readings: DataFrame
    station_sites: DataFrame
    calib_models: DataFrame


def expand_proxy_ranges(ranges: DataFrame) -> DataFrame:
    """(root_experiment_id, path, range_id) for every concrete range reachable from each root.

    Every experiment is a root. The walk follows Proxy ranges level by level
    and never re-enters an experiment already on the path, so cycles end. Each
    level is stored before the next starts, and the walk ends at the first
    empty one: the plan holds one stored table for each level of nesting,
    however many proxies there are.
    """
    checkpoints_ready(ranges.sparkSession)
    edges = (ranges.filter(F.col("loader") == PROXY_LOADER)
             .select(F.col("experiment_id").alias("_from"), F.explode("experiment_ids").alias("_to"))
             .filter(F.col("_to").isNotNull()).distinct().checkpoint())
    edges = bounded_broadcast(edges)
    level = ranges.select(F.col("experiment_id").alias("root_experiment_id")).distinct().select(
        "root_experiment_id", F.array(F.col("root_experiment_id")).alias("path"),
        F.col("root_experiment_id").alias("_exp"))
    walk = level
    while True:
        level = (level.join(edges, level["_exp"] == edges["_from"])
                 .filter(~F.array_contains(F.col("path"), F.col("_to")))
                 .select("root_experiment_id", F.concat(F.col("path"), F.array(F.col("_to"))).alias("path"),
                         F.col("_to").alias("_exp"))).checkpoint()
        if level.isEmpty():
            break
        walk = walk.unionByName(level)
    concrete = ranges.filter(F.col("loader") != PROXY_LOADER).select(
        F.col("experiment_id").alias("_exp"), "range_id")
    return walk.join(concrete, "_exp").select("root_experiment_id", "path", "range_id")


def concrete_results(tables: FleetTables, ranges: DataFrame, small: bool | None = None) -> DataFrame:
    """Every loader over the ranges of its kind: (range_id + result form).

    Precomputed ranges run the loader they name; Proxy ranges yield nothing
    here (they are resolved by ``expand_proxy_ranges``). The range table's
    size is checked once and shared by every loader. Loaders that no range
    names are left out of the plan.
    """
    small = fits_broadcast(ranges) if small is None else small
    named = {r[0] for r in ranges.select("kind").filter(F.col("kind").isin(*LOADERS)).distinct().collect()}  # a dozen at most
    parts = []
    if named & set(loaders.V4_SERIES_LOADERS):
        # One scan and one deduplicating shuffle of the v4 table serve all three v4 series loaders.
        v4_rows, _ = loaders.v4_range_rows(tables.readings_v4, ranges, small)
    if named & set(HOURLY_V3_LOADERS):
        parts.append(loaders.hourly_v3(tables.readings_v3, ranges, small=small))
    if named & set(DEMO_LOADERS):
        parts.append(loaders.demo_raw_v3(tables.readings_v3, ranges, small=small))
    if named & set(HOURLY_V4_LOADERS):
        parts.append(loaders.hourly_v4_from_rows(v4_rows, ranges, small=small))
    if named & set(FILTERED_V4_LOADERS):
        parts.append(loaders.hourly_v4_filtered_from_rows(v4_rows, ranges, small=small))
    if named & set(CALIBRATED_V4_LOADERS):
        parts.append(loaders.hourly_v4_calibrated_from_rows(v4_rows, ranges, tables.calib_models, small=small))
    if named & set(STATUS_V4_LOADERS):
        parts.append(loaders.fleet_positions(tables.readings_v4, ranges, small=small))
    if named & set(STATION_LOADERS):
        parts.append(loaders.station_series(tables.station_readings, tables.station_sites, ranges, small=small))
    if not parts:
        return ranges.sparkSession.createDataFrame([], T.StructType([T.StructField("range_id", T.LongType()), *RESULT_SCHEMA.fields]))
    return reduce(DataFrame.unionByName, parts)


def by_experiment(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Range results tagged with every experiment that reaches their range, directly or through proxies.

    A range reached from a root by two paths appears twice under that root.
    The expansion has one row per (root, path, range) and is broadcast when it
    is small itself.
    """
    expansion = bounded_broadcast(expand_proxy_ranges(ranges).select(
        F.col("root_experiment_id").alias("experiment_id"), "range_id"))
    return rows.join(expansion, "range_id").select("experiment_id", "range_id", *RESULT_COLUMNS)


def experiment_results(tables: FleetTables, ranges: DataFrame) -> DataFrame:
    """Union of every experiment's range outputs, proxies expanded, no dedupe. Each concrete range is computed once."""
    return by_experiment(concrete_results(tables, ranges), ranges)


def experiment_summary(results: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per experiment: first and last result time, sorted distinct devices and species."""
    exps = ranges.select("experiment_id").distinct()
    agg = results.groupBy("experiment_id").agg(
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
        sorted_distinct(F.col("device_id")).alias("devices"),
        sorted_distinct(F.col("species")).alias("species"))
    empty = F.array().cast("array<string>")
    return exps.join(agg, "experiment_id", "left").select(
        "experiment_id", "first_timestamp", "last_timestamp",
        F.coalesce("devices", empty).alias("devices"), F.coalesce("species", empty).alias("species"))


def filter_results(results: DataFrame, device_ids=None, species=None, start=None, end=None) -> DataFrame:
    """Optional IN-lists and ``start <= timestamp < end``; absent or empty means no filter.
    Apply only after all series work: medians, lags and markers use whole ranges."""
    out = results
    if device_ids:
        out = out.filter(F.col("device_id").isin(list(device_ids)))
    if species:
        out = out.filter(F.col("species").isin(list(species)))
    if start is not None:
        out = out.filter(F.col("timestamp") >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.filter(F.col("timestamp") < F.lit(end).cast("timestamp"))
    return out


def nest_series(results: DataFrame) -> DataFrame:
    """One row per (experiment, device, species) with time-ordered parallel arrays.

    Points sort by timestamp, then value, latitude and longitude, nulls
    first; nulls and repeats stay in place.
    """
    pts = F.array_sort(F.collect_list(F.struct("timestamp", "value", "latitude", "longitude")))
    grouped = results.groupBy("experiment_id", "device_id", "species").agg(pts.alias("_pts"))
    return grouped.select(
        "experiment_id", "device_id", "species",
        F.transform("_pts", lambda p: p["timestamp"]).alias("timestamps"),
        F.transform("_pts", lambda p: p["value"]).alias("values"),
        F.transform("_pts", lambda p: p["latitude"]).alias("latitudes"),
        F.transform("_pts", lambda p: p["longitude"]).alias("longitudes"))


def series_catalog(ranges: DataFrame) -> DataFrame:
    """Every (device label, species) series each experiment's ranges can produce."""
    expansion = expand_proxy_ranges(ranges).select(
        F.col("root_experiment_id").alias("experiment_id"), "range_id")
    kind = F.col("kind")
    species = (F.when(kind.isin(*HOURLY_V3_LOADERS, *DEMO_LOADERS), F.array(*[F.lit(s) for s in V3_HOURLY_SPECIES]))
               .when(kind.isin(*HOURLY_V4_LOADERS, *FILTERED_V4_LOADERS),
                     F.array(*[F.lit(s) for s in V4_HOURLY_SPECIES]))
               .when(kind.isin(*CALIBRATED_V4_LOADERS),
                     F.array(F.lit(loaders.NO2_SPECIES), F.lit(loaders.PM10_SPECIES)))
               .when(kind.isin(*STATION_LOADERS), F.array(F.lower("range_species"))))
    device = F.coalesce(F.col("device_name"),
                        F.when(kind.isin(*STATION_LOADERS), F.col("site_code"))
                        .otherwise(F.col("device_id").cast("string")))
    per_range = (ranges.filter(~kind.isin(*STATUS_V4_LOADERS) & (F.col("loader") != PROXY_LOADER))
                 .select("range_id", device.alias("device"), F.explode(species).alias("species"),
                         "location_latitude", "location_longitude"))
    return expansion.join(per_range, "range_id").select(
        "experiment_id", "range_id", "device", "species", "location_latitude",
        "location_longitude").distinct()


def all_device_ranges(readings_v3: DataFrame, readings_v4: DataFrame) -> DataFrame:
    """An 'all data' experiment per reading table: one unbounded range per device."""
    v3 = readings_v3.select(F.col("id").alias("device_id")).distinct().select(
        F.lit("All data").alias("experiment_name"), "device_id", F.lit("HourlyV3").alias("loader"),
        F.lit(True).alias("mobile"))
    v4 = readings_v4.select(F.col("id").alias("device_id")).distinct().select(
        F.lit("All data v4").alias("experiment_name"), "device_id", F.lit("HourlyV4").alias("loader"),
        F.lit(False).alias("mobile"))
    return v3.unionByName(v4)


def uncalibrated_ranges(ranges: DataFrame, calib_models: DataFrame) -> DataFrame:
    """Calibrated ranges whose device lacks the NO2 or PM10 model their arguments name."""
    m = calib_models.select("model_set", "device_id", "species").distinct()
    r = ranges.filter(F.col("kind").isin(*CALIBRATED_V4_LOADERS)).select(
        "range_id", "device_id", "no2_models", "pm10_models")
    no2 = m.filter(F.col("species") == "NO2").select(F.col("model_set").alias("no2_models"), "device_id",
                                                     F.lit(True).alias("has_no2_model"))
    pm10 = m.filter(F.col("species") == "PM10").select(F.col("model_set").alias("pm10_models"), "device_id",
                                                       F.lit(True).alias("has_pm10_model"))
    out = (r.join(no2, ["no2_models", "device_id"], "left").join(pm10, ["pm10_models", "device_id"], "left")
           .select("range_id", "device_id", F.coalesce("has_no2_model", F.lit(False)).alias("has_no2_model"),
                   F.coalesce("has_pm10_model", F.lit(False)).alias("has_pm10_model")))
    return out.filter(~F.col("has_no2_model") | ~F.col("has_pm10_model"))


def visible_experiments(principals: DataFrame, client_users: DataFrame, api_keys: DataFrame,
                        client_experiments: DataFrame) -> DataFrame:
    """(principal_id, experiment_id) pairs each principal may see.

    ``principals`` holds (principal_id, user_id, api_key). A non-empty API key
    selects the clients that hold that key (keys need not be unique);
    otherwise the user's clients. A principal sees every experiment of its
    clients. Grants are bridge tables joined on their keys; the result is
    used with :func:`restrict_to_visible` to limit any experiment query.
    """
    has_key = F.coalesce(F.col("api_key") != "", F.lit(False))
    by_key = (principals.filter(has_key).join(api_keys.select(F.col("key").alias("api_key"), "client_id"), "api_key")
              .select("principal_id", "client_id"))
    by_user = principals.filter(~has_key).join(client_users.select("user_id", "client_id"), "user_id").select(
        "principal_id", "client_id")
    return (by_key.unionByName(by_user).join(client_experiments.select("client_id", "experiment_id"), "client_id")
            .select("principal_id", "experiment_id").distinct())


def restrict_to_visible(rows: DataFrame, visible: DataFrame, principal_id) -> DataFrame:
    """Rows of experiments the principal may see (a semi join on experiment_id)."""
    mine = visible.filter(F.col("principal_id") == principal_id).select("experiment_id")
    return rows.join(mine, "experiment_id", "left_semi")
