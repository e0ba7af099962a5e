"""Jobs that store tables: reruns, replacement of earlier results, and the
result jobs on built experiment rows."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from aerolake import jobs
from aerolake.plans import experiments, fleet, loaders
from aerolake.schemas import v4_schema
from aerolake.sources.ranges import parse_ranges

UTC = dt.timezone.utc
RESULT = ("experiment_id long, range_id long, timestamp timestamp, latitude double, longitude double, "
          "species string, value double, device_id string, unit string")


def _t(day, hour=0):
    return dt.datetime(2024, 5, day, hour, tzinfo=UTC)


def test_compact_v4_is_stable_on_its_own_output(spark, tables):
    folder = tables("odd")
    base = tempfile.mkdtemp(prefix="compact-")
    first = fleet.compact_v4_readings(spark.read.parquet(f"{folder}/readings_v4.parquet"), f"{base}/one")
    assert first.groupBy("id", "timestamp").count().filter("count > 1").count() == 0
    second = fleet.compact_v4_readings(first.drop("day"), f"{base}/two")
    cols = [c for c in first.columns]
    assert first.select(*cols).exceptAll(second.select(*cols)).count() == 0
    assert second.select(*cols).exceptAll(first.select(*cols)).count() == 0
    assert any(name.startswith("day=") for name in os.listdir(f"{base}/one"))


def test_visible_experiments_by_key_or_user(spark):
    # Made-up grants for the test.
    principals = spark.createDataFrame([(1, 10, None), (2, 10, "k1"), (3, 11, ""), (4, 12, "nope")],
                                       "principal_id long, user_id long, api_key string")
    client_users = spark.createDataFrame([(10, 100), (11, 101)], "user_id long, client_id long")
    api_keys = spark.createDataFrame([("k1", 101), ("k1", 102)], "key string, client_id long")
    client_experiments = spark.createDataFrame([(100, 1), (101, 2), (102, 3), (102, 2)],
                                               "client_id long, experiment_id long")
    vis = experiments.visible_experiments(principals, client_users, api_keys, client_experiments)
    got = sorted((r.principal_id, r.experiment_id) for r in vis.collect())
    assert got == [(1, 1), (2, 2), (2, 3), (3, 2)]
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "experiment_id long, x string")
    assert sorted(r.x for r in experiments.restrict_to_visible(rows, vis, 2).collect()) == ["b", "c"]


def test_every_loader_returns_the_result_form_on_empty_input(spark, tables):
    folder = tables("odd")
    empty = jobs._fleet(spark, folder)
    empty = empty.__class__(*[t.limit(0) for t in (empty.readings_v3, empty.readings_v4, empty.station_readings,
                                                   empty.station_sites, empty.calib_models)])
    ranges = parse_ranges(spark.read.parquet(f"{folder}/device_ranges.parquet"))
    for rs in (ranges, ranges.limit(0)):
        out = experiments.experiment_results(empty, rs)
        assert out.columns == ["experiment_id", "range_id", "timestamp", "latitude", "longitude", "species",
                               "value", "device_id", "unit"]
        assert [f.dataType.simpleString() for f in out.schema.fields] == [
            "bigint", "bigint", "timestamp", "double", "double", "string", "double", "string", "string"]
        # Only status ranges yield rows without readings (they show the fleet's newest rows: none here).
        assert out.count() == 0


def test_first_last_values_match_brute_force(spark, tables):
    folder = tables("odd")
    v4 = spark.read.parquet(f"{folder}/readings_v4.parquet")
    got = {(r.id, r.column): r for r in fleet.first_last_values(v4).collect()}
    pdf = v4.select("id", "timestamp", "afewrk3", "pm110a", "lat", "long").toPandas()
    for (dev, col), r in got.items():
        rows = pdf[(pdf.id == dev) & pdf[col].notna()]
        if rows.empty:
            assert r.first_value is None and r.last_value is None
            continue
        first_t, last_t = rows.timestamp.min(), rows.timestamp.max()
        assert r.first_timestamp == first_t.to_pydatetime().replace(tzinfo=None)
        assert r.last_timestamp == last_t.to_pydatetime().replace(tzinfo=None)
        # Rows tied on the time may supply either value.
        assert r.first_value in set(rows[rows.timestamp == first_t][col])
        assert r.last_value in set(rows[rows.timestamp == last_t][col])
    assert len(got) == 4 * pdf.id.nunique()


def test_latest_per_device_and_latest_readings_brute_force(spark, tables):
    folder = tables("odd")
    v4 = spark.read.parquet(f"{folder}/readings_v4.parquet")
    newest = v4.groupBy("id").agg(F.max("timestamp").alias("t"))
    got = fleet.latest_per_device(v4)
    assert got.count() == newest.count()
    # Each returned row is a stored row holding its device's newest time.
    assert got.join(newest, "id").filter(F.col("timestamp") != F.col("t")).count() == 0
    assert got.exceptAll(v4.select(*got.columns)).count() == 0
    v3 = spark.read.parquet(f"{folder}/readings_v3.parquet")
    top = fleet.latest_readings(v3).collect()
    cut = sorted((r.timestamp for r in v3.select("timestamp").collect()), reverse=True)[9]
    assert len(top) == 10 and all(r.timestamp >= cut for r in top)
    assert all(r.time_text == r.timestamp.strftime("%Y-%m-%d %H:%M:%S.%f") for r in top)


def test_one_pollutant_can_be_calibrated_alone(spark):
    """Readings and models are made up: 90 readings, one a minute, of one box."""
    def value(i, field):
        kind = field.dataType.simpleString()
        return F.lit("t") if kind == "string" else F.lit(1) if kind == "int" else 5 + F.sin(F.col("id") * (i + 1))
    readings = spark.range(90).select(*[
        F.timestamp_seconds(1714557600 + 60 * F.col("id")).alias(f.name) if f.name == "timestamp" else value(i, f).cast(f.dataType).alias(f.name)
        for i, f in enumerate(v4_schema().fields)])
    models = spark.createDataFrame(
        [("m", 1, "NO2", ["afewrk1", "lag_afewrk3_1"], [0.5, 0.25], 1.0, False), ("m", 1, "PM10", ["pm110a"], [2.0], 0.0, False)],
        "model_set string, device_id int, species string, features array<string>, coefficients array<double>, intercept double, log_target boolean")
    ranges = jobs._modelled_devices(models, "m")
    both = loaders.hourly_v4_calibrated(readings, ranges, models).filter(F.col("species") == loaders.NO2_SPECIES).orderBy("timestamp").collect()
    no2 = loaders.hourly_v4_calibrated(readings, ranges, models, species=[loaders.NO2_SPECIES]).orderBy("timestamp").collect()
    assert len(both) == 2 and all(r.value is not None for r in both) and no2 == both


def test_wide_steps_are_compiled(spark, tmp_path):
    """The JVM interprets methods of more than 8,000 bytes."""
    spark.range(1).write.parquet(str(tmp_path / "numbers.parquet"))
    jobs._t(spark, str(tmp_path), "numbers")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
