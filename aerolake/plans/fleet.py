"""Fleet operations: device status, liveness, latest rows, daily volumes,
duplicates, and a compacted copy of the raw v4 table.

Every job here reads the raw reading tables directly. Per-device tables
(one row per device) are joined back to the rows with plain joins, so
adaptive execution can broadcast them when small and split a device that
holds a large share of the rows when they are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.columns import nans_to_nulls, row_fingerprint
from aerolake.operators.joins import bounded_broadcast
from aerolake.schemas import v4_schema
from aerolake.sources.tables import in_table_order

LIVENESS_SECONDS = 80


def _micros(ts) -> Column:
    return F.unix_micros(ts if isinstance(ts, Column) else F.lit(ts).cast("timestamp"))


def _newer_than(ts: Column, reference: Column, seconds: int) -> Column:
    """``ts > reference - seconds``, in exact microseconds."""
    return F.unix_micros(ts) > F.unix_micros(reference) - F.lit(seconds * 1_000_000)


def device_status(readings_v3: DataFrame) -> DataFrame:
    """Per v3 device: last report, battery, fix and position at that time, and
    the rows and retries in the hour and day before its own last report.

    Counts include every stored row. A device gets one row per distinct
    (lonet_bat, bat_v, gps_fix, longitude, latitude) among its rows at the
    last report. Newest first.
    """
    r = readings_v3.select("id", "timestamp", "retries", "lonet_bat", "bat_v", "gps_fix", "longitude", "latitude")
    last = r.groupBy("id").agg(F.max("timestamp").alias("last_reading"))
    joined = r.join(last, "id")
    in_hour = _newer_than(F.col("timestamp"), F.col("last_reading"), 3600)
    in_day = _newer_than(F.col("timestamp"), F.col("last_reading"), 86400)
    counts = joined.groupBy("id").agg(
        F.sum(F.when(in_hour, F.col("retries"))).cast("bigint").alias("retries_last_hour"),
        F.sum(F.when(in_day, F.col("retries"))).cast("bigint").alias("retries_last_day"),
        F.count_if(in_hour).alias("total_last_hour"),
        F.count_if(in_day).alias("total_last_day"))
    at_last = (joined.filter(F.col("timestamp") == F.col("last_reading"))
               .select("id", "last_reading", "lonet_bat", "bat_v", "gps_fix", "longitude", "latitude").distinct())
    return (at_last.join(counts, "id")
            .select("id", "last_reading", "lonet_bat", "bat_v", "gps_fix", "retries_last_hour", "retries_last_day",
                    "total_last_hour", "total_last_day", "longitude", "latitude")
            .orderBy(F.col("last_reading").desc(), "id"))


def device_liveness(readings_v3: DataFrame, readings_v4: DataFrame, now,
                    seconds: int = LIVENESS_SECONDS) -> DataFrame:
    """Per (version, id): last reading and whether it is less than ``seconds``
    before ``now`` (a last reading after ``now`` counts as alive)."""
    def one(df: DataFrame, version: str) -> DataFrame:
        return df.groupBy("id").agg(F.max("timestamp").alias("last_reading")).select(
            F.lit(version).alias("version"), "id", "last_reading",
            (_micros(now) - F.unix_micros("last_reading") < F.lit(seconds * 1_000_000)).alias("alive"))
    return one(readings_v3, "v3").unionByName(one(readings_v4, "v4"))


def latest_per_device(readings_v4: DataFrame) -> DataFrame:
    """The whole newest row of each v4 device (any one of rows tied on time).

    The newest times come from a hash aggregate over two columns; whole rows
    are read only to pick those that have them, so the table is never sorted.
    """
    newest = readings_v4.groupBy("id").agg(F.max("timestamp").alias("timestamp"))
    rows = readings_v4.join(bounded_broadcast(newest), ["id", "timestamp"], "left_semi")
    one = rows.groupBy("id").agg(F.any_value(F.struct(*[F.col(f"`{c}`") for c in rows.columns])).alias("_row"))
    return one.select(*[F.col("_row")[c].alias(c) for c in readings_v4.columns])


def latest_readings(readings_v3: DataFrame, n: int = 10) -> DataFrame:
    """The fleet's newest ``n`` v3 rows with the time written to the microsecond.
    A take-ordered: each partition keeps its n newest before one merge."""
    return (readings_v3.orderBy(F.col("timestamp").desc()).limit(n)
            .select("id", "timestamp", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("time_text"),
                    "m_no2", "bat_v", "retries"))


def readings_per_day(readings_v3: DataFrame) -> DataFrame:
    """Rows per UTC day from the first to the last day with data, zero-filled.
    The calendar is generated from the two end dates, so it grows with the
    span in days, never with the rows."""
    per_day = readings_v3.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    days = per_day.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter(F.col("a").isNotNull()).select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return days.join(per_day, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def recent_readings(readings_v3: DataFrame, now, span_seconds: int = 86400) -> DataFrame:
    """Every v3 row newer than ``now - span`` (rows after ``now`` included)."""
    return readings_v3.filter(F.unix_micros("timestamp") > _micros(now) - F.lit(span_seconds * 1_000_000))


def recent_matrix(readings_v3: DataFrame, now, span_seconds: int = 86400) -> DataFrame:
    """Device by time matrix of the last day's ``m_no2`` in long form.

    Cells are every device seen in the window times every distinct time in
    the window, so the output size is that product by definition. Both sides
    are first reduced to their distinct values; the cell values come from one
    grouped mean, and empty cells are 0.
    """
    win = recent_readings(readings_v3, now, span_seconds).select(
        "id", "timestamp", F.nanvl("m_no2", F.lit(None).cast("double")).alias("m_no2"))
    devices = win.select("id").distinct()
    times = win.select("timestamp").distinct()
    values = win.groupBy("id", "timestamp").agg(F.avg("m_no2").alias("_v"))
    cells = devices.crossJoin(times)
    return cells.join(values, ["id", "timestamp"], "left").select(
        "id", "timestamp", F.coalesce("_v", F.lit(0.0)).alias("value"))


def recent_hourly_matrix(readings_v3: DataFrame, now, hours: int = 24) -> DataFrame:
    """Device by hour matrix of the last hours' ``m_no2`` in long form: id, hour, n_rows and value.

    Every device seen in the window has a row for each UTC hour that the
    window touches, with the hour's mean, or null where it has no value. So
    the matrix grows with the devices only, however often they report.
    """
    window = recent_readings(readings_v3, now, hours * 3600)
    hour = F.date_trunc("hour", "timestamp")
    means = window.groupBy("id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.nanvl("m_no2", F.lit(None).cast("double"))).alias("value"))
    until = F.date_trunc("hour", F.lit(now).cast("timestamp"))
    grid = means.groupBy("id").agg(F.greatest(F.max("hour"), until).alias("_last")).select(
        "id", F.explode(F.sequence(until - F.make_dt_interval(F.lit(0), F.lit(hours)), F.col("_last"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(means, ["id", "hour"], "left").select("id", "hour", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "value")


DEFAULT_FIRST_LAST_COLUMNS = ["afewrk3", "pm110a", "lat", "long"]


def first_last_values(readings_v4: DataFrame, columns=None) -> DataFrame:
    """First and last non-null value of each chosen column per device, by time.

    Two hash aggregates: the first and last time of each column's values, then
    the values at those times. Both keep only numbers and times, so the table
    is never sorted. Of rows tied on a time, the largest value counts.
    """
    columns = list(columns or DEFAULT_FIRST_LAST_COLUMNS)
    values = {c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in columns}
    rows = readings_v4.select("id", "timestamp", *[v.alias(f"_{i}") for i, v in enumerate(values.values())])
    valued = [F.when(F.col(f"_{i}").isNotNull(), F.col("timestamp")) for i in range(len(columns))]
    times = rows.groupBy("id").agg(*[F.min(t).alias(f"_ft{i}") for i, t in enumerate(valued)], *[F.max(t).alias(f"_lt{i}") for i, t in enumerate(valued)])
    at_ends = rows.join(bounded_broadcast(times), "id").groupBy("id").agg(*[
        F.max(F.when(F.col("timestamp") == F.col(f"_{end}t{i}"), F.col(f"_{i}"))).alias(f"_{end}v{i}") for i in range(len(columns)) for end in "fl"])
    per_column = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_ft{i}").alias("first_timestamp"), F.col(f"_fv{i}").alias("first_value"),
                                    F.col(f"_lt{i}").alias("last_timestamp"), F.col(f"_lv{i}").alias("last_value")) for i, c in enumerate(columns)])
    return times.join(at_ends, "id").select("id", F.inline(per_column))


def duplicate_readings_report(readings_v3: DataFrame, readings_v4: DataFrame) -> DataFrame:
    """Reading keys (id, timestamp) stored more than once: rows and distinct versions.

    Versions are told apart by two independent whole-row hashes (nulls and
    NaN compare equal), so the shuffle carries four small columns per row
    instead of every stored column.
    """
    def one(df: DataFrame, version: str) -> DataFrame:
        fp1, fp2 = row_fingerprint(df)
        versions = (df.select("id", "timestamp", fp1.alias("_f1"), fp2.alias("_f2"))
                    .groupBy("id", "timestamp", "_f1", "_f2").agg(F.count(F.lit(1)).alias("_n")))
        return (versions.groupBy("id", "timestamp")
                .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_variants"))
                .filter(F.col("n_rows") > 1)
                .select(F.lit(version).alias("version"), "id", "timestamp", "n_rows", "n_variants"))
    return one(readings_v3, "v3").unionByName(one(readings_v4, "v4"))


def fleet_health_report(readings_v4: DataFrame, calib_models: DataFrame, now,
                        model_set: str = "fleet-2024") -> DataFrame:
    """One health line per v4 device, exact repeated rows counted once.

    Rows are first reduced to distinct (id, timestamp, row hash) with their
    fix flag, then joined to the device's last report.
    """
    fp1, fp2 = row_fingerprint(readings_v4)
    rows = (readings_v4.select("id", "timestamp", (F.col("fix") == 1).alias("_fix1"), fp1.alias("_f1"),
                               fp2.alias("_f2"))
            .dropDuplicates(["id", "timestamp", "_f1", "_f2"]))
    last = rows.groupBy("id").agg(F.max("timestamp").alias("last_reading"))
    per_device = rows.join(last, "id").groupBy("id", "last_reading").agg(
        F.count_if(_newer_than(F.col("timestamp"), F.col("last_reading"), 86400)).alias("rows_last_day"),
        (F.count_if(F.coalesce(F.col("_fix1"), F.lit(False))) / F.count(F.lit(1))).alias("fix_share"))
    models = bounded_broadcast(
        calib_models.filter(F.col("model_set") == model_set)
        .groupBy(F.col("device_id").alias("id"))
        .agg(F.bool_or(F.col("species") == "NO2").alias("has_no2_model"),
             F.bool_or(F.col("species") == "PM10").alias("has_pm10_model")))
    return per_device.join(models, "id", "left").select(
        "id", "last_reading",
        (_micros(now) - F.unix_micros("last_reading") < F.lit(LIVENESS_SECONDS * 1_000_000)).alias("alive"),
        "rows_last_day", "fix_share",
        F.coalesce("has_no2_model", F.lit(False)).alias("has_no2_model"),
        F.coalesce("has_pm10_model", F.lit(False)).alias("has_pm10_model"))


def active_calibrated_devices(readings_v3: DataFrame, calib_models: DataFrame, now,
                              model_set: str = "v3-linear") -> DataFrame:
    """v3 devices seen in the two days before ``now`` that have a model in ``model_set``."""
    seen = recent_readings(readings_v3, now, 2 * 86400).select("id")
    modelled = calib_models.filter(F.col("model_set") == model_set).select(F.col("device_id").alias("id"))
    return seen.intersect(modelled)


def compact_v4_readings(readings_v4: DataFrame, out_path: str) -> DataFrame:
    """Write v4 readings as a clean table and return what was written.

    One row per (id, timestamp), the first in table order winning; NaN
    becomes null; a ``day`` column (UTC date) partitions the files, and rows
    are range-partitioned on (day, id, timestamp) and sorted within files, so
    one busy device or day spreads over many evenly sized tasks. The written
    table is read back against the expected schema.
    """
    cols = readings_v4.columns
    ordered = in_table_order(readings_v4)
    first = F.min_by(F.struct(*[F.col(f"`{c}`") for c in cols if c not in ("id", "timestamp")]), F.col("_order"))
    deduped = ordered.groupBy("id", "timestamp").agg(first.alias("_row")).select(
        "id", "timestamp", *[F.col("_row")[c].alias(c) for c in cols if c not in ("id", "timestamp")])
    clean = nans_to_nulls(deduped).withColumn("day", F.to_date("timestamp"))
    (clean.repartitionByRange("day", "id", "timestamp")
     .sortWithinPartitions("day", "id", "timestamp")
     .write.mode("errorifexists").partitionBy("day").parquet(out_path))
    return read_compact_v4(readings_v4.sparkSession, out_path)


def compact_v4_schema() -> T.StructType:
    base = v4_schema()
    return T.StructType(base.fields[:2] + [T.StructField("day", T.DateType())] + base.fields[2:])


def read_compact_v4(spark, path: str) -> DataFrame:
    """Read a compacted v4 table, checking the stored columns against the schema."""
    expected = compact_v4_schema()
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    for f in expected.fields:
        if f.name not in stored:
            raise ValueError(f"compacted table lacks column {f.name}")
        if stored[f.name] != f.dataType:
            raise ValueError(f"compacted column {f.name} is {stored[f.name].simpleString()}, "
                             f"expected {f.dataType.simpleString()}")
    return df.select(*[f.name for f in expected.fields])

