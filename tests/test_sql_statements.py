"""Jobs compared with DuckDB statements of what they return, on the sf0.01
tables and on the small tables with nulls, repeats and repeated keys. Where
these give a job no rows, on the latter with a few more ranges and models."""

import pytest

from aerolake import jobs
from aerolake.plans import experiment_statements, feed_statements, hourly_v4_statements, v3_statements

from compare import assert_same, duck

# Jobs that return nothing on the stored tables.
NEED_MORE = {"hourly_v4", "demo_raw_v3", "station_series", "active_calibrated_devices", "calibrate_linear_v3", "uncalibrated_ranges",
             "sites_within_radius"}


def on_scales(pairs):
    return [(job, statement, scale) for job, statement in pairs for scale in (["more"] if job in NEED_MORE else ["sf0.01", "odd"])]


# (job, statement) pairs.
STATEMENTS = [
    ("hourly_v3", "hourly_v3_series"),
    ("device_status", "device_status"),
    ("device_liveness", "device_liveness"),
    ("readings_per_day", "readings_per_day"),
    ("recent_readings", "recent_readings"),
    ("recent_matrix", "recent_matrix"),
    ("duplicate_readings_report", "duplicate_readings_report"),
    ("fleet_health_report", "fleet_health_report"),
    ("impute_out_of_range", "impute_out_of_range"),
    ("uncalibrated_ranges", "uncalibrated_ranges"),
    ("station_backfill_windows", "station_backfill_windows"),
    ("expand_proxy_ranges", "expand_proxy_ranges"),
    ("station_series", "station_series"),
    ("demo_raw_v3", "demo_raw_v3"),
    ("all_device_ranges", "all_device_ranges"),
    ("active_calibrated_devices", "active_calibrated_devices"),
    ("import_station_groups", "import_station_groups"),
    ("import_station_readings", "import_station_readings"),
    ("import_weather_observations", "import_weather_observations"),
    ("calibrate_linear_v3", "calibrate_linear_v3"),
    ("snap_to_hour", "snap_to_hour"),
]


@pytest.mark.parametrize("job,statement,scale", on_scales([("hourly_v4", "HOURLY_V4_SERIES_SQL"),
                                                           ("hourly_v4_filtered", "HOURLY_V4_FILTERED_SERIES_SQL"),
                                                           ("hourly_v4_calibrated", "HOURLY_V4_CALIBRATED_SERIES_SQL"),
                                                           ("outlier_report", "OUTLIER_REPORT_SQL")]))
def test_v4_series_match_dense_grid_statements(spark, tables, job, statement, scale):
    folder = tables(scale)
    assert_same(getattr(jobs, job)(spark, folder), duck(folder), getattr(hourly_v4_statements, statement))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_catalog_matches_statement(spark, tables, scale):
    folder = tables(scale)
    assert_same(jobs.series_catalog(spark, folder), duck(folder), experiment_statements.SERIES_CATALOG_SQL)


@pytest.mark.parametrize("job,statement,scale", on_scales([("import_station_sites", "IMPORT_STATION_SITES_SQL"),
                                                           ("import_weather_sites", "IMPORT_WEATHER_SITES_SQL"),
                                                           ("weather_long", "WEATHER_LONG_SQL"),
                                                           ("weather_wide", "WEATHER_WIDE_SQL"),
                                                           ("weather_sites_with_data", "WEATHER_SITES_WITH_DATA_SQL"),
                                                           ("weather_hourly_wind", "WEATHER_HOURLY_WIND_SQL"),
                                                           ("wind_rose", "WIND_ROSE_SQL"),
                                                           ("sites_within_radius", "SITES_WITHIN_RADIUS_SQL")]))
def test_site_imports_match_statements(spark, tables, job, statement, scale):
    folder = tables(scale)
    assert_same(getattr(jobs, job)(spark, folder), duck(folder), getattr(feed_statements, statement))


@pytest.mark.parametrize("scale", ["more"])
def test_rolling_mean_matches_statement(spark, tables, scale):
    folder = tables(scale)
    assert_same(jobs.rolling_mean_no2(spark, folder), duck(folder), v3_statements.ROLLING_MEAN_NO2_SQL)
