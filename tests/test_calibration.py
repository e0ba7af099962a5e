"""Training rows beside stations, refitted models, and the newest rows of devices. All rows are made up."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from aerolake.plans import calibration, fleet
from aerolake.schemas import v4_schema

T0 = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
RANDOM = random.Random(3)


def distance(a, b):
    (p, x), (q, y) = [(math.radians(u), math.radians(v)) for u, v in (a, b)]
    return 2 * math.asin(min(1, math.sqrt(math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2)))


@pytest.mark.parametrize("where", ["city", "world"])
def test_grid_finds_the_nearest_site(spark, where):
    def place():
        return (RANDOM.uniform(51.3, 51.7), RANDOM.uniform(-0.5, 0.3)) if where == "city" else (math.degrees(math.asin(RANDOM.uniform(-1, 1))), RANDOM.uniform(-180, 180))

    sites = {f"S{i:03}": place() for i in range(150)}
    sites |= {"S150": sites["S000"], "A000": sites["S001"], "P": (89.9, 179.9)}
    devices = {i: place() for i in range(300)} | {900: sites["S000"], 901: sites["S001"], 902: (51.5, 179.99), 903: (-90.0, 0.0), 904: (90.0, 12.0)}
    table = spark.createDataFrame([(c, *p) for c, p in sites.items()] + [("none", None, 1.0)], "site_code string, latitude double, longitude double")
    positions = spark.createDataFrame([(i, *p) for i, p in devices.items()], "device_id int, _dlat double, _dlon double")
    want = {i: min(sites, key=lambda c: (distance(p, sites[c]), c)) for i, p in devices.items()}
    for scan in (5000, 10):
        found = {r.device_id: r.site_code for r in calibration.nearest_sites(positions, table, scan).collect()}
        assert found.keys() == want.keys()
        for i in found:  # the two may round the last digit of a distance differently
            assert found[i] == want[i] or abs(distance(devices[i], sites[found[i]]) - distance(devices[i], sites[want[i]])) < 1e-12
    assert calibration.nearest_sites(positions, table.limit(0), 10).count() == 0


def v4_rows(spark, rows):
    schema = v4_schema()
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_training_rows(spark):
    """Ten hours of one device beside a station; hour 3 lacks a channel, hour 5 has no station value, hour 7 a negative one."""
    channel = {c: 1.0 for c in calibration.TRAINING_CHANNELS}
    rows = []
    for h in range(10):
        for minute, shift in ((0, 0.0), (30, 2.0), (30, 2.0)):  # the last row is an exact repeat
            rows.append({"id": 5, "timestamp": T0 + dt.timedelta(hours=h, minutes=minute), **channel, "afewrk3": h + shift, "lat": 51.5, "long": 0.0, "fix": 1,
                         **({"pm1hum": float("nan")} if h == 3 else {})})
    rows.append({"id": 5, "timestamp": T0, **channel, "afewrk3": None, "lat": 10.0, "long": 90.0, "fix": 0})
    sites = spark.createDataFrame([("FAR", 10.0, 90.0), ("NEAR", 51.6, 0.0)], "site_code string, latitude double, longitude double")
    values = spark.createDataFrame([("NEAR", "NO2", T0 + dt.timedelta(hours=h), -1.0 if h == 7 else math.exp(h)) for h in range(10) if h != 5]
                                   + [("FAR", "NO2", T0, 9.0), ("NEAR", "PM10", T0 + dt.timedelta(hours=5), 9.0)],
                                   "site_code string, species_code string, timestamp timestamp, value double")
    found = calibration.colocated_training_set(v4_rows(spark, rows), values, sites).orderBy("timestamp").collect()
    hours = [0, 1, 2, 4, 6, 8, 9]
    assert [(r.site_code, r.timestamp.hour, r.afewrk3, round(r.y, 9), r.lag_afewrk3_1, r.split) for r in found] == [
        ("NEAR", h, h + 1.0, h, later + 1.0, "test" if h in (6, 8) else "train") for h, later in zip(hours, hours[1:])]


def test_refit_keeps_the_better_model(spark):
    """y is twice afewrk1 and a little noise. Device 1 has a poor model, 2 a perfect one, 3 none, 4 one of another scale, 5 few rows."""
    features = calibration.MODEL_FEATURES
    rows = []
    for device in range(1, 6):
        for h in range(20 if device == 5 else 60):
            x = {f: RANDOM.random() for f in features}
            noise = 0.0 if device == 2 and h >= 48 else RANDOM.gauss(0, 0.05)
            rows.append((device, "S", T0 + dt.timedelta(hours=h), *x.values(), 2 * x["afewrk1"] + noise, "test" if h >= (16 if device == 5 else 48) else "train"))
    training = spark.createDataFrame(rows, "device_id int, site_code string, timestamp timestamp, " + ", ".join(f"{f} double" for f in features) + ", y double, split string")
    good, bad = [2.0 * (f == "afewrk1") for f in features], [0.0] * len(features)
    stored = [("fleet", 1, "NO2", features, bad, 0.0, True, "later"), ("fleet", 2, "NO2", features[::-1], good[::-1], 0.0, True, "later"),
              ("fleet", 4, "NO2", features, bad, 0.0, False, "later"), ("fleet", 5, "NO2", features, bad, 0.0, True, "later"),
              ("fleet", 1, "PM10", features, bad, 7.0, True, "later"), ("other", 1, "NO2", features, bad, 8.0, True, "later")]
    models = spark.createDataFrame(stored + stored[:1], "model_set string, device_id int, species string, features array<string>, "
                                                        "coefficients array<double>, intercept double, log_target boolean, lag_direction string")
    compared, table = calibration.refit_calibration(training, models, "fleet")
    found = {r.device_id: r for r in compared.collect()}
    assert {i: (r.n_train, r.n_test, r.replaced) for i, r in found.items()} == {1: (48, 12, True), 2: (48, 12, False), 3: (48, 12, True)}
    assert found[2].stored_rmse == pytest.approx(0, abs=1e-9) and found[3].stored_rmse is None and found[1].new_rmse < found[1].stored_rmse
    after = {(r.model_set, r.device_id, r.species): r for r in table.collect()}
    assert table.count() == len(after) == 7
    assert {k for k, r in after.items() if [r.model_set, list(r.coefficients), r.intercept] not in [[s[0], s[4], s[5]] for s in stored]} == {
        ("fleet", 1, "NO2"), ("fleet", 3, "NO2")}


def test_drift_by_week(spark):
    """2024-05-06 is a Monday. Device 1 is always 2 too high; device 2's station never changes; hours without a positive value don't count."""
    def at(day, hour):
        return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)

    predictions = [(1, at(5, 23), 12.0), (1, at(6, 0), 22.0), (1, at(6, 1), 32.0), (1, at(6, 2), None), (1, at(6, 3), 9.0), (2, at(7, 0), 50.0), (2, at(7, 1), 52.0), (3, at(7, 0), 1.0)]
    values = [("A", at(5, 23), 10.0), ("A", at(6, 0), 20.0), ("A", at(6, 1), 30.0), ("A", at(6, 2), 30.0), ("A", at(6, 3), -1.0), ("B", at(7, 0), 51.0), ("B", at(7, 1), 51.0)]
    found = calibration.calibration_drift(
        spark.createDataFrame(predictions, "device_id int, timestamp timestamp, predicted double"), spark.createDataFrame([(1, "A"), (2, "B")], "device_id int, site_code string"),
        spark.createDataFrame([(s, "NO2", t, v) for s, t, v in values], "site_code string, species_code string, timestamp timestamp, value double")).collect()
    assert sorted((r.device_id, r.week.isoformat(), r.site_code, r.n_hours, r.bias, r.rmse, r.r2 and round(r.r2, 9), r.needs_refit) for r in found) == [
        (1, "2024-04-29", "A", 1, 2.0, 2.0, None, False), (1, "2024-05-06", "A", 2, 2.0, 2.0, 0.84, False), (2, "2024-05-06", "B", 2, 0.0, 1.0, None, False)]


def test_newest_rows_are_found_without_sorting_the_table(spark, tables):
    """Rows may only be sorted once a join has cut them down to those of the newest times."""
    v4 = spark.read.parquet(f"{tables('odd')}/readings_v4.parquet")
    for found in (fleet.latest_per_device(v4), fleet.first_last_values(v4)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "HashJoin" in plan and "Sort" not in plan[plan.rindex("HashJoin"):]


def test_recent_hourly_matrix(spark):
    at = T0 + dt.timedelta(hours=30, minutes=20)
    rows = [(1, T0, 5.0), (1, at, 4.0), (1, at, 6.0), (1, at - dt.timedelta(hours=24, minutes=-1), 7.0), (2, at - dt.timedelta(hours=3), float("nan"))]
    found = fleet.recent_hourly_matrix(spark.createDataFrame(rows, "id int, timestamp timestamp, m_no2 double"), at).collect()
    assert len(found) == 2 * 25
    assert {(r.id, r.hour.day, r.hour.hour, r.n_rows, r.value) for r in found if r.n_rows} == {(1, 2, 6, 2, 5.0), (1, 1, 6, 1, 7.0), (2, 2, 3, 1, None)}
