"""Jobs over experiments with expected values written out by hand. All rows are made up."""

import datetime as dt

import pytest

from aerolake.plans import experiments, loaders, weather
from aerolake.schemas import v4_schema
from aerolake.sources.ranges import parse_ranges

RESULT = ("experiment_id long, range_id long, timestamp timestamp, latitude double, longitude double, "
          "species string, value double, device_id string, unit string")
RANGES = ("range_id long, experiment_id long, device_id int, start_timestamp timestamp, end_timestamp timestamp, "
          "loader string, loader_args string, species string")


def _t(hour, minute=0, day=1):
    return dt.datetime(2024, 5, day, hour, minute, tzinfo=dt.timezone.utc)


def _ranges(spark, rows):
    """Ranges from (range_id, experiment_id, device_id, start, end, loader, keyword arguments, species)."""
    return parse_ranges(spark.createDataFrame([(*r[:6], f'{{"args": [], "kwargs": {r[6]}}}', r[7]) for r in rows], RANGES))


@pytest.fixture(scope="module")
def fleet(spark):
    """One v4 device with readings in hours 0, 1 and 4, and one station with two values."""
    names = v4_schema().fieldNames()
    v4 = [{"id": 7, "timestamp": _t(h, m), "vol": v, "lat": 51.0 + h, "long": 0.5, "fix": fix}
          for h, m, v, fix in ((0, 0, 1.0, 1), (0, 30, 3.0, 1), (1, 0, 5.0, 0), (4, 59, 7.0, 1))]
    stations = [("AB1", "NO2", _t(0), 40.0, None), ("AB1", "NO2", _t(2), float("nan"), None), ("AB1", "PM10", _t(0), 9.0, None)]
    return experiments.FleetTables(
        spark.createDataFrame([], "id int, timestamp timestamp, latitude double, longitude double, gps_fix int"),
        spark.createDataFrame([tuple(r.get(n) for n in names) for r in v4], v4_schema()),
        spark.createDataFrame(stations, "site_code string, species_code string, timestamp timestamp, value double, last_laqn_sync timestamp"),
        spark.createDataFrame([("AB1", 51.5, -0.1)], "site_code string, latitude double, longitude double"),
        spark.createDataFrame([], "model_set string, device_id int, species string, features array<string>, coefficients array<double>, "
                                  "intercept double, log_target boolean, lag_direction string"))


def test_experiment_results(spark, fleet):
    """Experiment 3 reaches experiment 1 directly and by way of 2, and points back at itself."""
    ranges = _ranges(spark, [
        (10, 1, 7, None, None, "HourlyV4", '{"device_name": "box"}', "all"), (11, 1, 0, None, _t(3), "Station", '{"site_code": "AB1"}', "no2"),
        (12, 2, 0, None, None, "Proxy", '{"experiment_ids": [1]}', "all"), (13, 3, 0, None, None, "Proxy", '{"experiment_ids": [1, 2, 3, 99]}', "all")])
    found = experiments.experiment_results(fleet, ranges).filter("species IN ('vol', 'no2')").collect()
    # Hour 2 and 3 are the edges of the gap; hour 1 had no fix.
    box = [(_t(0), 51.0, 2.0), (_t(1), None, 5.0), (_t(2), None, None), (_t(3), None, None), (_t(4), 55.0, 7.0)]
    one = [(10, t, lat, "vol", v, "box") for t, lat, v in box] + [(11, _t(0), 51.5, "no2", 40.0, "AB1"), (11, _t(2), 51.5, "no2", None, "AB1")]
    want = [(e, i, t.replace(tzinfo=None), *rest) for e in (1, 2, 3, 3) for i, t, *rest in one]
    assert sorted(((r.experiment_id, r.range_id, r.timestamp, r.latitude, r.species, r.value, r.device_id) for r in found), key=str) == sorted(want, key=str)


def test_fleet_positions(spark, fleet):
    ranges = _ranges(spark, [(1, 1, 5, _t(3), _t(3), "V4Status", "{}", "all"), (2, 1, 7, None, None, "V4Status", '{"device_name": "n", "location": [1.5, 2.5]}', "all")])
    found = loaders.fleet_positions(fleet.readings_v4, ranges, n=2).collect()
    assert sorted((r.range_id, r.timestamp.hour, r.latitude, r.longitude, r.species, r.value, r.device_id, r.unit) for r in found) == [
        (1, 1, 52.0, 0.5, "device_id", 7.0, "7", ""), (1, 4, 55.0, 0.5, "device_id", 7.0, "7", ""),
        (2, 1, 1.5, 2.5, "device_id", 7.0, "n", ""), (2, 4, 1.5, 2.5, "device_id", 7.0, "n", "")]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([
        (1, 1, _t(2), 5.0, 6.0, "NO₂", 20.0, "b", ""), (1, 1, _t(1), 1.0, None, "NO₂", None, "b", ""), (1, 2, _t(1), 1.0, 2.0, "NO₂", 10.0, "b", ""),
        (1, 2, _t(1), 1.0, 2.0, "PM10", 10.0, "a", ""), (2, 3, _t(0, day=2), None, None, "PM10", 1.0, None, "")], RESULT)


def test_summary_and_series(spark, rows):
    summary = experiments.experiment_summary(rows, _ranges(spark, [(i, e, 0, None, None, "Demo", "{}", "all") for i, e in ((1, 1), (3, 2), (4, 3))]))
    hour = {e: dt.datetime(2024, 5, d, h) for e, d, h in (("one", 1, 1), ("two", 1, 2), ("next", 2, 0))}
    assert sorted(map(tuple, summary.collect())) == [
        (1, hour["one"], hour["two"], ["a", "b"], ["NO₂", "PM10"]), (2, hour["next"], hour["next"], [], ["PM10"]), (3, None, None, [], [])]
    series = {(r.experiment_id, r.device_id, r.species): tuple(r)[3:] for r in experiments.nest_series(rows).collect()}
    assert len(series) == 3 and series[1, "b", "NO₂"] == ([hour["one"], hour["one"], hour["two"]], [None, 10.0, 20.0], [1.0, 1.0, 5.0], [None, 2.0, 6.0])


def test_filters(rows):
    assert experiments.filter_results(rows, [], [], None, None).count() == 5
    found = experiments.filter_results(rows, ["b"], ["NO₂"], _t(1), _t(2)).collect()
    assert sorted((r.range_id, r.value) for r in found) == [(1, None), (2, 10.0)]


def test_results_beside_the_wind(spark, rows):
    """The missing hour 1 takes the wind of hour 0; the window ends before hour 3; other sites don't count."""
    wind = spark.createDataFrame([(5, _t(0), 3.0, 90.0), (5, _t(2), 9.0, 180.0), (5, _t(3), 9.0, 180.0), (6, _t(1), 1.0, 0.0)],
                                 "site_id int, timestamp timestamp, wind_speed double, wind_dir double")
    found = weather.join_weather_pollution(rows, wind, _t(3), 5).collect()
    assert sorted((r.timestamp.hour, r.species, r.value or 0.0, r.wind_speed, r.wind_dir) for r in found) == [
        (1, "NO₂", 0.0, 3.0, 90.0), (1, "NO₂", 10.0, 3.0, 90.0), (1, "PM10", 10.0, 3.0, 90.0), (2, "NO₂", 20.0, 9.0, 180.0)]
