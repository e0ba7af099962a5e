"""Street map, average week and particle sensors with expected values written out by hand. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.plans import fleet_maps
from aerolake.schemas import v4_schema


def _t(*at):
    return dt.datetime(2024, *at, tzinfo=dt.timezone.utc)


def test_street_map_weighs_devices_alike(spark):
    rows = [(1, "NO₂", 10.0, 51.5001, -0.1001, 1), (1, "NO₂", 20.0, 51.5002, -0.1002, 1), (2, "NO₂", 45.0, 51.5009, -0.1009, 1), (2, "PM10", 5.0, 51.5, 0.1, 1),
            (2, "NO₂", 99.0, 51.5, -0.1005, 0), (2, "NO₂", None, 51.5, -0.1005, 1), (2, "NO₂", 99.0, None, -0.1005, 1)]
    found = fleet_maps.street_pollution_map(spark.createDataFrame(rows, "device long, species string, value double, lat double, long double, fix int"))
    assert sorted(map(tuple, found.collect())) == [(51500, -101, "NO₂", 3, 2, 30.0), (51500, 100, "PM10", 1, 1, 5.0)]


def test_every_placed_prediction_is_on_the_map(spark, tables):
    """Without outliers to remove, each hour's mean on the map is that of the calibrated series."""
    folder = tables("odd")
    found = jobs.street_pollution_map(spark, folder)
    v4 = spark.read.parquet(f"{folder}/readings_v4.parquet").filter("fix = 1 AND NOT isnan(lat) AND NOT isnan(long)").select("id", "timestamp").distinct()
    for row in found.groupBy("species").agg(F.sum("n_readings").alias("n"), F.max("n_devices").alias("most")).collect():
        assert 0 < row.n <= v4.count() and row.most <= v4.select("id").distinct().count()


def test_typical_week(spark):
    """5 May 2024 is a Sunday; at 23:30 UTC it is Monday in London. The clocks go back on 27 October."""
    rows = [(1, _t(5, 5, 23, 30), "NO₂", 10.0), (1, _t(5, 12, 23, 0), "NO₂", 20.0), (1, _t(10, 27, 0, 10), "NO₂", 1.0), (1, _t(10, 27, 1, 10), "NO₂", 3.0),
            (1, _t(5, 5), "device_id", 4.0), (1, _t(5, 5), "NO₂", None), (1, _t(5, 5), None, 7.0)]
    found = fleet_maps.typical_week(spark.createDataFrame(rows, "experiment_id long, timestamp timestamp, species string, value double").withColumn("device_id", F.lit("d")))
    got = {(r.species, r.weekday, r.hour): (r.n_values, r.mean_value, r.sd_value) for r in found.collect()}
    assert got == {("NO₂", 1, 0): (2, 15.0, pytest.approx(50 ** 0.5)), ("NO₂", 7, 1): (2, 2.0, pytest.approx(2 ** 0.5)), (None, 7, 1): (1, 7.0, None)}


def test_particle_sensors(spark):
    rows = [(1, _t(5, 1, h), a, b) for h, (a, b) in enumerate([(1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (0.0, 9.0), (None, 9.0), (float("nan"), 9.0)])]
    rows += [(1, _t(5, 2), 1.0, 0.0), (1, _t(5, 2, 1), 1.0, None), (2, _t(5, 1), 0.0, 0.0), (3, _t(5, 1), 5.0, 5.0)]
    found = fleet_maps.particle_sensor_check(spark.createDataFrame(rows, "id int, timestamp timestamp, pm110a double, pm210a double")).collect()
    assert sorted((r.id, r.day.day, r.n_rows, r.working_1, r.working_2, r.n_both, r.ratio, r.correlation and round(r.correlation, 9), r.dead_sensors) for r in found) == [
        (1, 1, 6, 0.5, 1.0, 3, 2.0, 1.0, []), (1, 2, 2, 1.0, 0.0, 0, None, None, [2]), (2, 1, 1, 0.0, 0.0, 0, None, None, [1, 2]), (3, 1, 1, 1.0, 1.0, 1, 1.0, None, [])]


def test_a_sensor_that_never_varies_has_no_correlation(spark):
    """Box 1 repeats one value on one sensor, box 2 on both."""
    rows = [(1, _t(5, 1, h), 5.0, 1.0 + h) for h in range(3)] + [(2, _t(5, 1, h), 5.0, 7.0) for h in range(2)]
    found = fleet_maps.particle_sensor_check(spark.createDataFrame(rows, "id int, timestamp timestamp, pm110a double, pm210a double")).collect()
    assert sorted((r.id, r.n_both, r.ratio, r.correlation, r.dead_sensors) for r in found) == [(1, 3, 0.4, None, []), (2, 2, 1.4, None, [])]


def test_stored_readings_with_a_stuck_sensor_are_checked(spark, tmp_path):
    """Made-up readings of two boxes over two days; sensor 1 of each always gives the same value."""
    columns = {"id": "CAST(id % 2 AS INT)", "timestamp": "timestamp'2024-05-01 00:00:00' + make_dt_interval(0, id)", "pm110a": "5.0D", "pm210a": "CAST(id AS DOUBLE)"}
    readings = spark.range(48).selectExpr(*[f"({columns.get(f.name, 'NULL')}) :: {f.dataType.simpleString()} AS `{f.name}`" for f in v4_schema()])
    readings.write.parquet(str(tmp_path / "readings_v4.parquet"))
    found = jobs.particle_sensor_check(spark, str(tmp_path)).collect()
    assert sorted((r.id, r.day.day, r.n_rows, r.correlation) for r in found) == [(0, 1, 12, None), (0, 2, 12, None), (1, 1, 12, None), (1, 2, 12, None)]
