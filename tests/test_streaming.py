"""Streams against their batch twins: several micro-batches, late rows and
a restart from the checkpoint."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from aerolake.sources.ranges import parse_ranges
from aerolake.sources.tables import read_stream
from aerolake.streaming import jobs as streams

from compare import _close, _rows

V3_SCHEMA = ("id int, timestamp timestamp, no2_w double, no2_a double, m_no2 double, humidity double, temp double")


def _t(h: float) -> dt.datetime:
    return dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=h)


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _same(a, b):
    cols = a.columns
    got = sorted(_rows(a.toPandas(), cols), key=str)
    want = sorted(_rows(b.select(*cols).toPandas(), cols), key=str)
    assert len(got) == len(want) > 0 and [(x, y) for x, y in zip(got, want) if not _close(x, y)] == []


def test_rolling_no2_stream_equals_batch_across_restart(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src = f"{base}/src"
    # Made-up v3 rows: three files in arrival order; the third holds a late row and one that comes too late (99).
    first = [(1, _t(0), 10.0, 1.0, 5.0, 50.0, 10.0), (1, _t(0.5), 11.0, 1.0, 5.0, 99.0, 11.0),
             (2, _t(0.2), 9.0, 2.0, 4.0, 40.0, -40.0)]
    second = [(1, _t(0.9), 12.0, 1.0, 5.0, 60.0, 12.0), (1, _t(0.9), 12.0, 1.0, 5.0, 60.0, 12.0),
              (1, _t(2.0), 13.0, 1.0, float("nan"), 61.0, 13.0), (3, _t(1.0), 1.0, 1.0, 1.0, 50.0, 9.0)]
    third = [(1, _t(0.7), 99.0, 1.0, 5.0, 20.0, 14.0), (1, _t(2.5), 14.0, 1.0, 5.0, 20.0, 14.0), (2, _t(100), 9.0, 2.0, 4.0, 41.0, 5.0),
             *[(1, _t(101 + i / 7), 10.0 + i, 1.0, 5.0, 20.0 + i * 3, 14.0) for i in range(40)]]
    models = spark.createDataFrame(
        [("v3-linear", 1, "NO2", ["no2_w", "humidity", "temp"], [1.0, 0.1, 0.01], 2.0, False, "later"),
         ("v3-linear", 2, "NO2", ["no2_w", "no2_a", "m_no2"], [1.0, 1.0, 1.0], 0.0, True, "later"),
         ("v3-linear", 3, "NO2", ["no2_w", "unknown"], [1.0, 1.0], 0.0, False, "later")],
        "model_set string, device_id int, species string, features array<string>, coefficients array<double>, "
        "intercept double, log_target boolean, lag_direction string")

    def build(clock):
        return streams.readings_by_hour(read_stream(spark, src, 1), clock, "10 hours")

    def score():
        streams.run_to_table(streams.rolling_no2(read_stream(spark, f"{base}/stream"), models), f"{base}/scored", f"{base}/scored-ck")
        return spark.read.parquet(f"{base}/scored")

    _write(spark, first, V3_SCHEMA, src)
    _write(spark, second, V3_SCHEMA, src)
    streams.tick(spark, f"{base}/clock", _t(12))  # closes the first two hours but for late readings
    streams.run_to_table(build(f"{base}/clock"), f"{base}/stream", f"{base}/checkpoint")
    assert 0 < score().count() < 6
    _write(spark, third, V3_SCHEMA, src)
    streams.run_to_end(spark, build, base, "10 hours")
    on_time = spark.read.parquet(src).filter(F.col("no2_w") != 99.0)
    _same(score(), streams.rolling_no2_batch(on_time, models))


def _in_parts(spark, df, path, n, order):
    """Write ``df`` as ``n`` files, one after another, in order of ``order``."""
    ranked = df.withColumn("_part", F.ntile(n).over(Window.orderBy(order))).persist()
    for part in range(1, n + 1):
        ranked.filter(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(path)
    ranked.unpersist()


def test_hourly_means_stream_equals_batch_across_restart(spark, tables):
    """Readings come in order of time but for some that are up to two days late."""
    base, folder = tempfile.mkdtemp(prefix="stream-test-"), tables("odd")
    ranges = parse_ranges(spark.read.parquet(f"{folder}/device_ranges.parquet")).filter("kind = 'HourlyV4'").select(
        "*").withColumn("start_ts", F.lit(None).cast("timestamp")).withColumn("end_ts", F.lit(None).cast("timestamp"))
    v4 = spark.read.parquet(f"{folder}/readings_v4.parquet")
    late = F.expr("timestamp + make_dt_interval(if(crc32(cast(unix_micros(timestamp) as string)) % 9 = 0, 2, 0))")
    _in_parts(spark, v4, f"{base}/all", 3, late)

    def build(clock):
        return streams.hourly_means(read_stream(spark, f"{base}/src", 1), ranges, clock)

    files = sorted(glob.glob(f"{base}/all/*.parquet"), key=os.path.getmtime)
    os.makedirs(f"{base}/src")
    shutil.copy(files[0], f"{base}/src")
    streams.tick(spark, f"{base}/clock", _t(-9999))
    streams.run_to_table(build(f"{base}/clock"), f"{base}/stream", f"{base}/checkpoint")
    for name in files[1:]:
        shutil.copy(name, f"{base}/src")
    want = streams.hourly_means_batch(v4, ranges)
    assert want.count() > 100
    _same(streams.run_to_end(spark, build, base), want)


def test_liveness_sessions_stream_equals_batch(spark, tables):
    path = f"{tables('odd')}/readings_v4.parquet"
    got = streams.run_to_end(spark, lambda clock: streams.liveness_sessions(read_stream(spark, path), clock),
                             tempfile.mkdtemp(prefix="stream-test-"))
    _same(got, streams.liveness_sessions_batch(spark.read.parquet(path)))


def test_tail_emits_new_rows_once(spark):
    """A restarted tail goes on where it stopped. All rows are made up."""
    base = tempfile.mkdtemp(prefix="stream-test-")
    schema = "id int, timestamp timestamp, m_no2 double, humidity double, temp double, bat_v double, other string"

    def run():
        streams.run_to_table(streams.tail_readings(read_stream(spark, f"{base}/src"), _t(1)), f"{base}/out", f"{base}/ck")
        return sorted((r.id, r.timestamp.hour) for r in spark.read.parquet(f"{base}/out").collect())

    _write(spark, [(1, _t(0), 1.0, 1.0, 1.0, 1.0, ""), (1, _t(1), 1.0, 1.0, 1.0, 1.0, ""), (1, _t(2), 1.0, None, 1.0, 1.0, "")], schema, f"{base}/src")
    assert run() == run() == [(1, 2)]
    _write(spark, [(2, _t(3), 1.0, 1.0, 1.0, 1.0, "")] * 2, schema, f"{base}/src")
    assert run() == [(1, 2), (2, 3), (2, 3)]
