"""Ready-to-run jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<name>.parquet``) and returns the job's result DataFrame with its
default parameters. Parameters that name a moment ("now", "at") default to
a moment derived from the data itself (the newest stored reading), so a job
is meaningful on any snapshot; the library functions they call take every
parameter explicitly. Jobs that store a table write it under a fresh folder
of the session's shared checkpoint directory and return what they wrote.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.plans import (calibration, experiments, feeds, fleet, fleet_maps, ingest, loaders, quality_reports,
                            result_store, results, v3_live, weather)
from aerolake.session import shared_dir
from aerolake.sources.ranges import CALIBRATED_V4_LOADERS, PRECOMPUTED_LOADER, parse_ranges
from aerolake.sources.tables import in_table_order, read_stream, read_table, table_path
from aerolake.streaming import jobs as streams


# The model set that calibrated ranges and fleet reports use.
FLEET_MODEL_SET = "fleet-2024"
# When scheduled refreshes run unless told otherwise: the end of the stored data.
REFRESH_TIME = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)


def latest_time(*tables: DataFrame, col: str = "timestamp"):
    """The greatest ``col`` over the given tables: the default "now" of the jobs.
    One scalar aggregate per table."""
    vals = [t.agg(F.max(col)).first()[0] for t in tables]
    vals = [v for v in vals if v is not None]
    return max(vals) if vals else None


def _ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_ranges(_t(spark, tables_dir, "device_ranges"))


def _direct(ranges: DataFrame) -> DataFrame:
    """Ranges whose own loader runs (not wrapped in a stored result)."""
    return ranges.filter(F.col("loader") != PRECOMPUTED_LOADER)


# The JVM never compiles a method of more bytes. Steps over dozens of columns exceed it when Spark fuses them into one.
COMPILED_METHOD_BYTES = 8000


def _session_ready(spark: SparkSession) -> None:
    """Hours and days are UTC hours and days: the jobs run with the session in UTC.
    Steps whose fused code would stay interpreted run as several compiled methods."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", COMPILED_METHOD_BYTES)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    _session_ready(spark)
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------------ loaders

def hourly_v3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.hourly_v3(_t(spark, tables_dir, "readings_v3"), _direct(_ranges(spark, tables_dir)))


def demo_raw_v3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.demo_raw_v3(_t(spark, tables_dir, "readings_v3"), _direct(_ranges(spark, tables_dir)))


def hourly_v4(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.hourly_v4(_t(spark, tables_dir, "readings_v4"), _direct(_ranges(spark, tables_dir)))


def hourly_v4_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.hourly_v4_filtered(_t(spark, tables_dir, "readings_v4"), _direct(_ranges(spark, tables_dir)))


def hourly_v4_calibrated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.hourly_v4_calibrated(_t(spark, tables_dir, "readings_v4"), _direct(_ranges(spark, tables_dir)),
                                        _t(spark, tables_dir, "calib_models"))


def station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.station_series(_t(spark, tables_dir, "station_readings"), _t(spark, tables_dir, "station_sites"),
                                  _direct(_ranges(spark, tables_dir)))


def fleet_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaders.fleet_positions(_t(spark, tables_dir, "readings_v4"), _direct(_ranges(spark, tables_dir)))


# -------------------------------------------------------------- experiments

def _fleet(spark: SparkSession, tables_dir: str) -> experiments.FleetTables:
    return experiments.FleetTables(*[_t(spark, tables_dir, n) for n in
                                     ("readings_v3", "readings_v4", "station_readings", "station_sites",
                                      "calib_models")])


def expand_proxy_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.expand_proxy_ranges(_ranges(spark, tables_dir))


def experiment_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.experiment_results(_fleet(spark, tables_dir), _ranges(spark, tables_dir))


def experiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.experiment_summary(_results(spark, tables_dir), _ranges(spark, tables_dir))


def experiment_series_api(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.nest_series(experiments.filter_results(_results(spark, tables_dir)))


def series_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.series_catalog(_ranges(spark, tables_dir))


def all_device_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.all_device_ranges(_t(spark, tables_dir, "readings_v3"), _t(spark, tables_dir, "readings_v4"))


def uncalibrated_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return experiments.uncalibrated_ranges(_ranges(spark, tables_dir), _t(spark, tables_dir, "calib_models"))


def refresh_precomputed_results(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Refresh into ``store``, or into a new one under the session's shared checkpoint folder."""
    now = latest_time(_t(spark, tables_dir, "readings_v4"), _t(spark, tables_dir, "readings_v3"))
    return result_store.refresh_precomputed_results(_fleet(spark, tables_dir), _ranges(spark, tables_dir), now,
                                                    store or shared_dir(spark, "precomputed"))


def incremental_experiment_results(spark: SparkSession, tables_dir: str, store: str | None = None,
                                   now=REFRESH_TIME) -> DataFrame:
    """Refresh the ranges that have other source rows than the stored manifest says, in ``store`` or a new one."""
    return result_store.refresh_changed_results(_fleet(spark, tables_dir), _ranges(spark, tables_dir),
                                                _t(spark, tables_dir, "result_manifest"), now, store or shared_dir(spark, "results"))


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiment results stored once under the shared folder: the jobs built
    on them read the stored rows instead of re-running every loader in each
    branch of their plans."""
    return _write_back(experiments.experiment_results(_fleet(spark, tables_dir), _ranges(spark, tables_dir)),
                       "experiment_results")


# ------------------------------------------------------------------- alerts

def alert_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.alert_flags(_results(spark, tables_dir), _t(spark, tables_dir, "alert_rules"))


def alert_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.alert_transitions(alert_flags(spark, tables_dir))


def refresh_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    now = latest_time(_t(spark, tables_dir, "readings_v4"), _t(spark, tables_dir, "readings_v3"))
    return results.refresh_alerts(_t(spark, tables_dir, "alert_rules"), _results(spark, tables_dir), now,
                                  shared_dir(spark, "alerts"))


def limit_exceedances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.limit_exceedances(_results(spark, tables_dir))


def classify_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.classify_levels(_results(spark, tables_dir))


def to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.to_local_time(_results(spark, tables_dir))


def typical_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_maps.typical_week(experiments.experiment_results(_fleet(spark, tables_dir), _ranges(spark, tables_dir)))


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map snapshot of NO₂ at the newest hour with a calibrated NO₂ result."""
    res = _results(spark, tables_dir)
    at = latest_time(res.filter(F.col("species") == loaders.NO2_SPECIES))
    return results.map_snapshot(res, at, loaders.NO2_SPECIES)


def map_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot(spark, tables_dir)


def position_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.position_spread(_snapshot(spark, tables_dir))


# ---------------------------------------------------------------- fleet ops

def device_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.device_status(_t(spark, tables_dir, "readings_v3"))


def device_liveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    v3, v4 = _t(spark, tables_dir, "readings_v3"), _t(spark, tables_dir, "readings_v4")
    return fleet.device_liveness(v3, v4, latest_time(v3, v4))


def latest_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.latest_per_device(_t(spark, tables_dir, "readings_v4"))


def latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.latest_readings(_t(spark, tables_dir, "readings_v3"))


def readings_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.readings_per_day(_t(spark, tables_dir, "readings_v3"))


def recent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    v3 = _t(spark, tables_dir, "readings_v3")
    return fleet.recent_readings(v3, latest_time(v3))


def recent_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    v3 = _t(spark, tables_dir, "readings_v3")
    return fleet.recent_matrix(v3, latest_time(v3))


def recent_hourly_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    v3 = _t(spark, tables_dir, "readings_v3")
    return fleet.recent_hourly_matrix(v3, latest_time(v3))


def first_last_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.first_last_values(_t(spark, tables_dir, "readings_v4"))


def duplicate_readings_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.duplicate_readings_report(_t(spark, tables_dir, "readings_v3"), _t(spark, tables_dir, "readings_v4"))


def fleet_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    v4 = _t(spark, tables_dir, "readings_v4")
    return fleet.fleet_health_report(v4, _t(spark, tables_dir, "calib_models"), latest_time(v4))


def active_calibrated_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    v3 = _t(spark, tables_dir, "readings_v3")
    return fleet.active_calibrated_devices(v3, _t(spark, tables_dir, "calib_models"), latest_time(v3))


def compact_v4_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet.compact_v4_readings(_t(spark, tables_dir, "readings_v4"), shared_dir(spark, "readings_v4_compact"))


def outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.outlier_report(_t(spark, tables_dir, "readings_v4"), _direct(_ranges(spark, tables_dir)))


def approx_range_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_reports.approx_range_medians(_t(spark, tables_dir, "readings_v4"),
                                                _direct(_ranges(spark, tables_dir)))


# ------------------------------------------------------------------ v3 live

def impute_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v3_live.impute_out_of_range(_t(spark, tables_dir, "readings_v3"))


def calibrate_linear_v3(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v3_live.calibrate_linear_v3(_t(spark, tables_dir, "readings_v3"), _t(spark, tables_dir, "calib_models"))


def rolling_mean_no2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v3_live.rolling_mean_no2(calibrate_linear_v3(spark, tables_dir))


def snap_to_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return v3_live.snap_to_hour(_t(spark, tables_dir, "readings_v3"))


# ------------------------------------------------------------------- ingest

def _ingest(posts: DataFrame, fmt: ingest.PostFormat, stored: DataFrame | None, judged_path: str, table: str) -> DataFrame:
    """Parse and judge the posts once and store them under ``judged_path``, split by verdict (the
    quarantine keeps the reasons); then append the accepted readings, in the
    readings table's columns, to the table at ``table``. Returns the accepted
    rows with their request ids."""
    spark = posts.sparkSession
    judged = ingest.judge_posts(ingest.parse_posts(posts, fmt), stored)
    verdict = F.when(F.size("reasons") == 0, "accepted").otherwise("rejected")
    judged.withColumn("verdict", verdict).write.mode("errorifexists").partitionBy("verdict").parquet(judged_path)
    accepted = spark.read.schema(T.StructType([*judged.schema, T.StructField("verdict", T.StringType())])).parquet(judged_path).filter(
        F.col("verdict") == "accepted").select("request_id", "id", "timestamp", *fmt.value_cols)
    accepted.drop("request_id").write.mode("append").parquet(table)
    return accepted


def _ingest_table(spark: SparkSession, tables_dir: str, fmt: ingest.PostFormat, name: str, stored: bool = True) -> DataFrame:
    out = shared_dir(spark, f"ingest-{name}")
    return _ingest(_t(spark, tables_dir, "form_posts"), fmt, _t(spark, tables_dir, name) if stored else None, f"{out}/posts", f"{out}/{name}")


def ingest_v4_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_table(spark, tables_dir, ingest.V4_FORMAT, "readings_v4")


def ingest_v3_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_table(spark, tables_dir, ingest.V3_FORMAT, "readings_v3")


def ingest_v1_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest_table(spark, tables_dir, ingest.V1_FORMAT, "readings_v1", stored=False)


def refresh_after_ingest(spark: SparkSession, tables_dir: str, state: str | None = None, now=REFRESH_TIME) -> DataFrame:
    """The whole scheduled run: new posts and fetched documents in, then results and alerts of the updated tables.

    ``state`` is the folder that keeps what runs add; by default a new one.
    Readings tables only grow, so a run appends the accepted readings to
    ``{state}/readings_v4`` and ``readings_v3``, and a table is its stored
    files together with these. A later run with the same state takes no post
    twice. Each run writes the station and weather tables, the judged posts with
    reasons, and the alert rules under ``{state}/runs``; results per range and their
    manifest lie in ``{state}/results`` and ``{state}/manifests``.
    Returns every experiment's results.
    """
    state = state or shared_dir(spark, "refresh")
    run, posts, docs = f"{state}/runs/{uuid.uuid4().hex}", _t(spark, tables_dir, "form_posts"), _t(spark, tables_dir, "feed_docs")
    tables = _fleet(spark, tables_dir)

    def grown(name: str, fmt: ingest.PostFormat) -> DataFrame:
        added, stored = f"{state}/{name}", getattr(tables, name)
        columns = stored.select("id", "timestamp", *fmt.value_cols)
        columns.limit(0).write.mode("ignore").parquet(added)
        every = stored.unionByName(spark.read.schema(columns.schema).parquet(added), allowMissingColumns=True)
        _ingest(posts, fmt, every, f"{run}/posts-{name}", added)
        return stored.unionByName(spark.read.schema(columns.schema).parquet(added), allowMissingColumns=True)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    _ingest(posts, ingest.V1_FORMAT, None, f"{run}/posts-readings_v1", f"{run}/readings_v1")
    updated = replace(tables, readings_v4=grown("readings_v4", ingest.V4_FORMAT), readings_v3=grown("readings_v3", ingest.V3_FORMAT),
                      station_sites=written(feeds.import_station_sites(docs, tables.station_sites), "station_sites"),
                      station_readings=written(feeds.import_station_readings(docs, tables.station_readings), "station_readings"))
    written(feeds.import_weather_sites(docs), "weather_sites")
    written(feeds.weather_observations(docs), "weather_observations")
    ranges = _ranges(spark, tables_dir)
    result_store.refresh_all_results(updated, ranges, now, state)
    found = written(experiments.by_experiment(result_store.read_results(spark, state), ranges), "experiment_results")
    results.refresh_alerts(_t(spark, tables_dir, "alert_rules"), found, now, f"{run}/alerts")
    return found


def quarantine_bad_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    bad = ingest.quarantine_bad_posts(_t(spark, tables_dir, "form_posts"), _t(spark, tables_dir, "readings_v3"),
                                      _t(spark, tables_dir, "readings_v4"))
    out = shared_dir(spark, "quarantine")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def decode_uplinks(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings, rejected = ingest.decode_uplinks(_t(spark, tables_dir, "uplinks"))
    out = shared_dir(spark, "radio")
    readings.write.mode("errorifexists").parquet(f"{out}/readings_radio")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/readings_radio")


# Default experimenter and experiment the asset export publishes under.
EXPORT_EXPERIMENTER = "fleet"
EXPORT_EXPERIMENT = "sensors"


def export_assets(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _ = ingest.ingest_posts(_t(spark, tables_dir, "form_posts"), ingest.V1_FORMAT, None)
    docs = ingest.export_assets(accepted, EXPORT_EXPERIMENTER, EXPORT_EXPERIMENT)
    out = shared_dir(spark, "assets")
    docs.write.mode("errorifexists").parquet(f"{out}/table")
    docs.select("body").write.mode("errorifexists").text(f"{out}/json")
    return spark.read.parquet(f"{out}/table")


# -------------------------------------------------------------------- feeds

def _write_back(df: DataFrame, purpose: str) -> DataFrame:
    out = shared_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(out)
    return df.sparkSession.read.parquet(out)


def import_station_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_back(feeds.import_station_groups(_t(spark, tables_dir, "feed_docs")), "station_groups")


def import_station_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_back(feeds.import_station_sites(_t(spark, tables_dir, "feed_docs"),
                                                  _t(spark, tables_dir, "station_sites")), "station_sites")


def import_station_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_back(feeds.import_station_readings(_t(spark, tables_dir, "feed_docs"),
                                                     _t(spark, tables_dir, "station_readings")), "station_readings")


def import_weather_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = feeds.import_weather_sites(_t(spark, tables_dir, "feed_docs"))
    out = shared_dir(spark, "weather_sites")
    feeds.with_site_surrogate(sites).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).select("site_id", "mode", "name", "latitude", "longitude")


def import_weather_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = feeds.weather_observations(_t(spark, tables_dir, "feed_docs"))
    out = shared_dir(spark, "weather")
    obs.write.mode("errorifexists").parquet(f"{out}/observations")
    stored = spark.read.parquet(f"{out}/observations")
    for name, table in feeds.weather_star_additions(stored).items():
        table.write.mode("append").parquet(f"{out}/{name}")
    return stored


def visible_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored experiments that each user and each API key may see, as (principal_id, experiment_id);
    principals are named user:<user id> and key:<id of the key>."""
    users, keys = _t(spark, tables_dir, "client_users"), _t(spark, tables_dir, "api_keys")
    principals = users.select(F.concat(F.lit("user:"), "user_id").alias("principal_id"), "user_id",
                              F.lit(None).cast("string").alias("api_key")).distinct().unionByName(
        keys.select(F.concat(F.lit("key:"), "api_key_id").alias("principal_id"), F.lit(None).cast("long").alias("user_id"),
                    F.col("key").alias("api_key")))
    seen = experiments.visible_experiments(principals, users, keys, _t(spark, tables_dir, "client_experiments"))
    return seen.join(_t(spark, tables_dir, "device_ranges").select("experiment_id").distinct(), "experiment_id", "left_semi").select(
        "principal_id", "experiment_id")


def station_backfill_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """"Today" is the day the newest stored hourly value was complete (its
    hour ends one hour after its time stamp)."""
    readings = _t(spark, tables_dir, "station_readings")
    today = readings.agg(F.to_date(F.max("timestamp") + F.expr("INTERVAL 1 HOUR"))).first()[0]
    return feeds.backfill_windows(_t(spark, tables_dir, "station_sites"), readings, today)


def _weather(spark: SparkSession, tables_dir: str):
    docs = _t(spark, tables_dir, "feed_docs")
    obs = feeds.weather_observations(docs)
    return obs, feeds.import_weather_sites(docs)


def _weather_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, sites = _weather(spark, tables_dir)
    return feeds.weather_long(feeds.normalize_weather(obs), sites)


def weather_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _weather_long(spark, tables_dir)


def weather_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_wide(_weather_long(spark, tables_dir))


def weather_hourly_wind(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.weather_hourly_wind(_weather_long(spark, tables_dir))


def weather_sites_with_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs, sites = _weather(spark, tables_dir)
    return weather.weather_sites_with_data(sites, obs)


def sites_within_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, sites = _weather(spark, tables_dir)
    centres = spark.createDataFrame(weather.DEFAULT_CENTRES, "centre_latitude double, centre_longitude double")
    return weather.sites_within_radius(sites, centres)


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.wind_rose(weather_hourly_wind(spark, tables_dir))


def _rose_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results beside the wind of the site with the most observations, over the
    week before the end of its observations."""
    wind = _write_back(weather.decode_wind(_weather_long(spark, tables_dir)), "wind")
    site = wind.groupBy("site_id").count().orderBy(F.col("count").desc(), "site_id").first()
    if site is None:
        return weather.join_weather_pollution(_results(spark, tables_dir), wind, "1970-01-01", -1)
    at = wind.filter(F.col("site_id") == site["site_id"]).agg(F.max("timestamp")).first()[0]
    at_next_hour = F.lit(at).cast("timestamp") + F.make_dt_interval(F.lit(0), F.lit(1))
    at_value = spark.range(1).select(at_next_hour).first()[0]
    return weather.join_weather_pollution(_results(spark, tables_dir), wind, at_value, site["site_id"])


def pollution_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.pollution_rose(_rose_rows(spark, tables_dir))


def rose_with_calm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather.rose_with_calm(_rose_rows(spark, tables_dir))


# -------------------------------------------------------------- calibration

def colocated_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration.colocated_training_set(_t(spark, tables_dir, "readings_v4"),
                                              _t(spark, tables_dir, "station_readings"),
                                              _t(spark, tables_dir, "station_sites"))


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows, stored once under the shared folder so the fits that
    follow read a short plan."""
    return _write_back(colocated_training_set(spark, tables_dir), "training")


def fit_pls_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    models = calibration.fit_pls_models(_training(spark, tables_dir))
    return _write_back(models, "calib_models_fitted")


def evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration.evaluate_models(_training(spark, tables_dir))


def vip_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration.vip_importance(_training(spark, tables_dir))


def sweep_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calibration.sweep_components(_training(spark, tables_dir))


def _no2_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station sites with any stored NO2 value."""
    measured = _t(spark, tables_dir, "station_readings").filter("species_code = 'NO2' AND value IS NOT NULL").select("site_code").distinct()
    return _t(spark, tables_dir, "station_sites").join(measured, "site_code", "left_semi")


def refit_calibration(spark: SparkSession, tables_dir: str, model_set: str = FLEET_MODEL_SET) -> DataFrame:
    """Refit the fleet's NO₂ models on clean readings beside stations that measure NO2, and store the model table anew."""
    training = _write_back(calibration.colocated_training_set(
        compact_v4_readings(spark, tables_dir), _t(spark, tables_dir, "station_readings"), _no2_sites(spark, tables_dir)), "training")
    compared, models = calibration.refit_calibration(training, _t(spark, tables_dir, "calib_models"), model_set)
    _write_back(models, "calib_models")
    return compared


def _modelled_devices(models: DataFrame, model_set: str) -> DataFrame:
    """One calibrated range without bounds for each device that has a model in the set; its id is the device's."""
    args = F.to_json(F.struct(F.struct(F.lit(model_set).alias("no2_models"), F.lit(model_set).alias("pm10_models")).alias("kwargs")))
    return parse_ranges(models.filter(F.col("model_set") == model_set).select("device_id").distinct().select(
        F.col("device_id").alias("range_id"), F.lit(0).alias("experiment_id"), "device_id", F.lit(None).cast("timestamp").alias("start_timestamp"),
        F.lit(None).cast("timestamp").alias("end_timestamp"), F.lit(CALIBRATED_V4_LOADERS[0]).alias("loader"), args.alias("loader_args"), F.lit("all").alias("species")))


def calibration_drift(spark: SparkSession, tables_dir: str, model_set: str = FLEET_MODEL_SET) -> DataFrame:
    """Weekly error of the fleet's stored NO₂ models against the nearest stations that measure NO2."""
    readings, models = compact_v4_readings(spark, tables_dir), _t(spark, tables_dir, "calib_models")
    series = loaders.hourly_v4_calibrated(readings.drop("day"), _modelled_devices(models.filter("species = 'NO2'"), model_set), models,
                                          species=[loaders.NO2_SPECIES])
    predictions = series.select(
        F.col("range_id").cast("int").alias("device_id"), "timestamp", F.col("value").alias("predicted"))
    pairs = calibration.nearest_sites(calibration.device_positions(calibration.hourly_channels(readings)), _no2_sites(spark, tables_dir))
    return calibration.calibration_drift(predictions, pairs, _t(spark, tables_dir, "station_readings"))


def street_pollution_map(spark: SparkSession, tables_dir: str, model_set: str = FLEET_MODEL_SET) -> DataFrame:
    """Mean calibrated NO₂ and PM10 by street, from every single reading of the fleet."""
    readings, models = compact_v4_readings(spark, tables_dir), _t(spark, tables_dir, "calib_models")
    return fleet_maps.street_pollution_map(loaders.calibrated_readings(readings.drop("day"), _modelled_devices(models, model_set), models)
                                           .withColumnRenamed("range_id", "device"))


def particle_sensor_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fleet_maps.particle_sensor_check(compact_v4_readings(spark, tables_dir))


# ---------------------------------------------------------------- streaming

def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    _session_ready(spark)
    return read_stream(spark, table_path(tables_dir, name))


def stream_radio_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = shared_dir(spark, "radio-stream")
    uplinks = in_table_order(_stream(spark, tables_dir, "uplinks"))
    streams.run_to_table(streams.radio_rejects(uplinks), f"{base}/rejected", f"{base}/rejected-checkpoint")
    return streams.run_to_end(spark, lambda clock: streams.radio_readings(uplinks, clock), base)


def stream_tail_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live tail from two days before the newest stored reading."""
    v3 = _t(spark, tables_dir, "readings_v3")
    start = spark.range(1).select(F.lit(latest_time(v3)).cast("timestamp")
                                  - F.make_dt_interval(F.lit(2))).first()[0]
    base = shared_dir(spark, "tail-stream")
    streams.run_to_table(streams.tail_readings(_stream(spark, tables_dir, "readings_v3"), start),
                         f"{base}/stream", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/stream")


def stream_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranges, readings = _direct(_ranges(spark, tables_dir)), _stream(spark, tables_dir, "readings_v4")
    return streams.run_to_end(spark, lambda clock: streams.hourly_means(readings, ranges, clock), shared_dir(spark, "hourly-stream"))


def stream_liveness_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = _stream(spark, tables_dir, "readings_v4")
    return streams.run_to_end(spark, lambda clock: streams.liveness_sessions(readings, clock), shared_dir(spark, "sessions-stream"))


def stream_rolling_no2(spark: SparkSession, tables_dir: str) -> DataFrame:
    base, readings = shared_dir(spark, "rolling-stream"), _stream(spark, tables_dir, "readings_v3")
    streams.run_to_end(spark, lambda clock: streams.readings_by_hour(readings, clock), f"{base}/hours")
    scored = streams.rolling_no2(read_stream(spark, f"{base}/hours/stream"), _t(spark, tables_dir, "calib_models"))
    streams.run_to_table(scored, f"{base}/stream", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/stream")


def stream_alert_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert flips over the experiment results, stored first and then read as a stream."""
    base, rules = shared_dir(spark, "alert-stream"), _t(spark, tables_dir, "alert_rules")
    experiments.experiment_results(_fleet(spark, tables_dir), _ranges(spark, tables_dir)).write.parquet(f"{base}/results")
    streams.run_to_end(spark, lambda clock: streams.flags_by_day(read_stream(spark, f"{base}/results"), rules, clock), f"{base}/days")
    streams.run_to_table(streams.alert_flips(read_stream(spark, f"{base}/days/stream")), f"{base}/stream", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/stream")
