"""Structured Streaming versions of the live jobs.

Each builder takes streaming DataFrames (and static dimensions) and returns
streaming DataFrames; :func:`run_to_table` runs one to a checkpointed
parquet sink. Event time is the reading time; a watermark ``delay`` bounds
how late a row may arrive. Stateful steps keep per-key state only: dedupe
keys until the watermark passes them, and windows until they close. The
order-dependent jobs (rolling NO₂, alert flips) are two streams: one gathers
rows by hour or day and stores what is closed, the next takes that in time order.

When a run ends, rows and windows that the watermark has not reached are still
open. :func:`run_to_end` closes them from the stream's own state: a clock, a
small table of ticks that every stream reads beside its input, moves the
watermark past them. The ``_batch`` functions state the same results over a
whole table, for backfills.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from aerolake.functions.columns import nans_to_nulls, row_fingerprint
from aerolake.operators.cleaning import with_fingerprint
from aerolake.operators.joins import assign_ranges, bounded_broadcast
from aerolake.operators.models import distinct_models
from aerolake.plans.ingest import RADIO_COLUMNS, decoded_messages
from aerolake.operators.sequence import previous_values
from aerolake.operators.windows import trailing_mean
from aerolake.plans.results import alert_flags, alert_transitions
from aerolake.plans.v3_live import (DEFAULT_V3_MODEL_SET, HUMIDITY_RANGE, TEMP_RANGE, V3_LINEAR_FEATURES,
                                   score_linear)
from aerolake.schemas import V4_HOURLY_SPECIES
from aerolake.sources.ranges import HOURLY_V4_LOADERS, ranges_of_kind

DEFAULT_DELAY = "3 days"
# Readings less than this far apart belong to one uptime session (80 s, exclusive).
SESSION_GAP = "79999999 microseconds"
SESSION_GAP_MICROS = 79_999_999
HOUR_MICROS = 3_600_000_000


def run_to_table(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "append"):
    """Run a stream over all input available now into a parquet table.

    The checkpoint makes a restart resume where the last run stopped, and
    the file sink's log makes each micro-batch land exactly once. Returns the
    final event-time watermark (a timestamp string) or None.
    """
    q = (stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).trigger(availableNow=True).start())
    q.awaitTermination()
    marks = [p.get("eventTime", {}).get("watermark") for p in q.recentProgress if p.get("eventTime")]
    marks = [m for m in marks if m]
    return max(marks) if marks else None


def tick(spark: SparkSession, clock: str, at) -> None:
    """Tell the streams that read ``clock`` that it is ``at`` (a timestamp, its text or a column)."""
    at = at if isinstance(at, Column) else F.lit(at)
    spark.range(1).select(at.cast("timestamp").alias("timestamp")).write.mode("append").parquet(clock)


def with_clock(rows: DataFrame, clock: str | None) -> DataFrame:
    """A stream's rows together with the ticks of ``clock``, if one is given.

    Ticks have id -1, which no device has, and nulls elsewhere. Only their time counts, which moves the watermark.
    """
    if clock is None:
        return rows
    ticks = rows.sparkSession.readStream.schema("timestamp timestamp").parquet(clock)
    return rows.unionByName(ticks.select(*[
        F.col("timestamp") if f.name == "timestamp" else F.lit(-1 if f.name == "id" else None).cast(f.dataType).alias(f.name)
        for f in rows.schema.fields]))


def run_to_end(spark: SparkSession, build: Callable[[str], DataFrame], base: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Run a stream over a finished input and return its whole result, stored in ``{base}/stream``.

    ``build`` makes the stream, given the folder of its clock. After all input,
    a tick closes what is still open; readings older than that tick less
    ``delay`` would then come too late.
    """
    clock, out, checkpoint = f"{base}/clock", f"{base}/stream", f"{base}/checkpoint"
    tick(spark, clock, "1970-01-01")
    watermark = run_to_table(build(clock), out, checkpoint)
    if watermark:
        tick(spark, clock, F.lit(watermark).cast("timestamp") + F.expr(f"INTERVAL {delay}") * 2 + F.expr("INTERVAL 2 days"))
        run_to_table(build(clock), out, checkpoint)
    return spark.read.parquet(out)


# ------------------------------------------------------------------- radio

def radio_readings(uplinks: DataFrame, clock: str | None = None, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Readings of a stream of radio messages, one per device and time: the first message by file and row.

    ``uplinks`` has a column ``_order`` that says so (see :func:`in_table_order`).
    A reading waits until messages of its time would come too late, so it
    doesn't matter in which batch a repeated message arrives.
    """
    rows = decoded_messages(uplinks).filter(F.col("reason").isNull()).select(*RADIO_COLUMNS, "_order")
    values = [c for c in RADIO_COLUMNS if c not in ("id", "timestamp")]
    first = (with_clock(rows, clock).withWatermark("timestamp", delay).groupBy("id", "timestamp")
             .agg(F.min_by(F.struct(*values), "_order").alias("_first"), F.count("_order").alias("_n")))
    return first.filter(F.col("_n") > 0).select("id", "timestamp", "_first.*")


def radio_rejects(uplinks: DataFrame) -> DataFrame:
    """Messages that don't decode, with the reason; they never stop the stream."""
    return decoded_messages(uplinks).filter(F.col("reason").isNotNull()).select(
        "dev_id", "payload_raw", F.col("metadata.time").alias("time"), "reason")


# -------------------------------------------------------------------- tail

TAIL_COLUMNS = ["id", "timestamp", "m_no2", "humidity", "temp", "bat_v"]


def tail_readings(readings_v3: DataFrame, start) -> DataFrame:
    """Every v3 row newer than ``start``, emitted once as it arrives."""
    return readings_v3.filter(F.col("timestamp") > F.lit(start).cast("timestamp")).select(*TAIL_COLUMNS)


# ------------------------------------------------------------ hourly means

def hourly_means(readings_v4: DataFrame, ranges: DataFrame, clock: str | None = None, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Tumbling hourly means per (range, hour, species) of HourlyV4 ranges,
    finalised once the watermark passes the hour's end."""
    r = ranges_of_kind(ranges, HOURLY_V4_LOADERS)
    rows = assign_ranges(with_fingerprint(readings_v4), r, small=True).select(
        "range_id", "id", "timestamp", "_fp1", "_fp2", *V4_HOURLY_SPECIES)
    rows = nans_to_nulls(rows, [c for c in V4_HOURLY_SPECIES if c not in ("rtys", "fix")])
    rows = (with_clock(rows, clock).withWatermark("timestamp", delay)
            .dropDuplicates(["range_id", "id", "timestamp", "_fp1", "_fp2"]))
    agg = rows.groupBy("range_id", F.window("timestamp", "1 hour").alias("_w")).agg(
        *[F.expr(f"avg(`{c}`) AS `{c}`") for c in V4_HOURLY_SPECIES],
        F.expr("avg(CASE WHEN fix = 1 THEN lat END) AS latitude"), F.expr("avg(CASE WHEN fix = 1 THEN long END) AS longitude"),
        F.count("_fp1").alias("_n"))
    long_rows = agg.filter(F.col("_n") > 0).select(
        "range_id", F.col("_w.start").alias("timestamp"), "latitude", "longitude",
        *[F.expr(f"CAST(`{c}` AS DOUBLE) AS `{c}`") for c in V4_HOURLY_SPECIES]) \
        .unpivot(["range_id", "timestamp", "latitude", "longitude"], V4_HOURLY_SPECIES, "species", "value")
    return long_rows.select("range_id", "timestamp", "species", "value", "latitude", "longitude")


def hourly_means_batch(readings_v4: DataFrame, ranges: DataFrame) -> DataFrame:
    """The batch definition of :func:`hourly_means` (its twin)."""
    r = ranges_of_kind(ranges, HOURLY_V4_LOADERS)
    rows = assign_ranges(with_fingerprint(readings_v4), r).dropDuplicates(
        ["range_id", "id", "timestamp", "_fp1", "_fp2"])
    rows = nans_to_nulls(rows.select("range_id", "timestamp", *V4_HOURLY_SPECIES),
                         [c for c in V4_HOURLY_SPECIES if c not in ("rtys", "fix")])
    agg = rows.groupBy("range_id", F.date_trunc("hour", "timestamp").alias("timestamp")).agg(
        *[F.expr(f"avg(`{c}`) AS `{c}`") for c in V4_HOURLY_SPECIES],
        F.expr("avg(CASE WHEN fix = 1 THEN lat END) AS latitude"),
        F.expr("avg(CASE WHEN fix = 1 THEN long END) AS longitude"))
    return agg.select("range_id", "timestamp", "latitude", "longitude",
                      *[F.expr(f"CAST(`{c}` AS DOUBLE) AS `{c}`") for c in V4_HOURLY_SPECIES]) \
        .unpivot(["range_id", "timestamp", "latitude", "longitude"], V4_HOURLY_SPECIES, "species", "value") \
        .select("range_id", "timestamp", "species", "value", "latitude", "longitude")


# --------------------------------------------------------- liveness sessions

def liveness_sessions(readings_v4: DataFrame, clock: str | None = None, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Uptime sessions per device: distinct readings less than 80 s apart."""
    fp1, fp2 = row_fingerprint(readings_v4)
    rows = with_clock(readings_v4.select("id", "timestamp", fp1.alias("_f1"), fp2.alias("_f2")), clock)
    rows = rows.withWatermark("timestamp", delay).dropDuplicates(["id", "timestamp", "_f1", "_f2"])
    return rows.groupBy("id", F.session_window("timestamp", SESSION_GAP).alias("_s")).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count("_f1").alias("n_rows")).filter(F.col("n_rows") > 0).select("id", "session_start", "session_end", "n_rows")


def liveness_sessions_batch(readings_v4: DataFrame) -> DataFrame:
    """Batch twin of :func:`liveness_sessions`: a new session starts where the
    gap to the previous distinct time is 80 s or more. Gaps are found per
    (device, day) with a hand-over of each day's last time, so a busy device
    is never ordered in one task."""
    fp1, fp2 = row_fingerprint(readings_v4)
    rows = (readings_v4.select("id", "timestamp", fp1.alias("_f1"), fp2.alias("_f2"))
            .dropDuplicates(["id", "timestamp", "_f1", "_f2"]))
    times = rows.groupBy("id", "timestamp").agg(F.count(F.lit(1)).alias("_n")).select(
        "*", F.date_trunc("day", "timestamp").alias("_day"), F.unix_micros("timestamp").alias("_t"))
    prev = previous_values(times, ["id"], "_day", ["timestamp"], ["_t"], 1, "_p")
    starts = prev.select("*", (F.col("_p1__t").isNull()
                               | (F.col("_t") - F.col("_p1__t") > SESSION_GAP_MICROS)).alias("_new"))
    # Session number = running count of starts; a running sum per device over
    # (day, time) is again split by day with a per-day carry.
    per_day = starts.groupBy("id", "_day").agg(F.count_if("_new").alias("_starts"))
    carry = per_day.select("id", "_day", F.coalesce(F.sum("_starts").over(
        Window.partitionBy("id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before"))
    numbered = starts.join(carry, ["id", "_day"]).select(
        "id", "timestamp", "_n", (F.col("_before") + F.sum(F.col("_new").cast("long")).over(
            Window.partitionBy("id", "_day").orderBy("timestamp")
            .rowsBetween(Window.unboundedPreceding, 0))).alias("_session"))
    return numbered.groupBy("id", "_session").agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.sum("_n").alias("n_rows")).select("id", "session_start", "session_end", "n_rows")


# -------------------------------------------------------------- rolling NO₂

ROLLING_OUTPUT = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("_t", T.LongType()),
                               T.StructField("no2", T.DoubleType()), T.StructField("no2_mean_1h", T.DoubleType())])
ROLLING_STATE = T.StructType([
    T.StructField("hour_t", T.ArrayType(T.LongType())), T.StructField("hour_no2", T.ArrayType(T.DoubleType())),
    T.StructField("humidity", T.DoubleType()), T.StructField("temp", T.DoubleType())])


def _latest_valid(values: np.ndarray, bounds: tuple[float, float], before: float, last_of_time: np.ndarray) -> tuple[np.ndarray, float]:
    """Each value, or where it is outside ``bounds`` the latest valid one at or before its time; and the last of all."""
    valid = (values > bounds[0]) & (values < bounds[1])
    latest = np.maximum.accumulate(np.where(valid, np.arange(len(values)), -1))
    known = np.append(values, before)[latest]  # -1 takes the value from before
    return np.where(valid, values, known[last_of_time]), float(known[-1])


def _scores(model: pd.Series, features: dict[str, np.ndarray]) -> np.ndarray:
    """The linear model over all readings; NaN where a feature is missing."""
    missing = np.full(len(features["temp"]), np.nan)
    total = np.full(len(missing), float(model["intercept"]))
    for feature, coefficient in zip(model["features"], model["coefficients"]):
        total += coefficient * features.get(feature, missing)
    return np.exp(total) if model["log_target"] else total


def _rolling_step(key, pdfs, state):
    """Score a device's closed hours in order of time. The state holds its last hour of scores
    and the last valid humidity and temperature, never readings that wait."""
    hours = pd.concat(list(pdfs), ignore_index=True)
    hour_t, hour_no2, humidity, temp = state.get if state.exists else ([], [], None, None)
    readings = sorted(((r["t"], *(r[c] for c in V3_LINEAR_FEATURES)) for hour in hours["readings"] for r in hour), key=lambda r: r[0])
    t = np.array([r[0] for r in readings], dtype=np.int64)
    columns = dict(zip(V3_LINEAR_FEATURES, np.array([r[1:] for r in readings], dtype=np.float64).T))
    last_of_time = np.searchsorted(t, t, side="right") - 1
    nan = float("nan")
    columns["humidity"], humidity = _latest_valid(columns["humidity"], HUMIDITY_RANGE, nan if humidity is None else humidity, last_of_time)
    columns["temp"], temp = _latest_valid(columns["temp"], TEMP_RANGE, nan if temp is None else temp, last_of_time)
    no2 = _scores(hours.iloc[0], columns)

    every_t = np.concatenate([np.array(hour_t, dtype=np.int64), t])
    every = np.concatenate([np.array([nan if v is None else v for v in hour_no2], dtype=np.float64), no2])
    known = ~np.isnan(every)
    spans = np.column_stack([np.searchsorted(every_t, t - HOUR_MICROS, side="right"), np.searchsorted(every_t, t, side="right")]).ravel()
    sums = np.add.reduceat(np.append(np.where(known, every, 0.0), 0.0), spans)[::2]
    counts = np.add.reduceat(np.append(known, False).astype(np.int64), spans)[::2]
    mean = np.where(counts > 0, sums / np.maximum(counts, 1), np.nan)
    recent = every_t > t[-1] - HOUR_MICROS
    state.update((every_t[recent].tolist(), [None if np.isnan(v) else v for v in every[recent].tolist()],
                  None if np.isnan(humidity) else humidity, None if np.isnan(temp) else temp))
    yield pd.DataFrame({"id": np.full(len(t), key[0], dtype=np.int32), "_t": t, "no2": no2, "no2_mean_1h": mean})


def readings_by_hour(readings_v3: DataFrame, clock: str | None = None, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Distinct v3 readings gathered by device and hour, once the hour is over: id and readings (t and the
    model's channels). Each hour waits in a state row of its own, which then goes."""
    fp1, fp2 = row_fingerprint(readings_v3)
    rows = readings_v3.select("id", "timestamp", *V3_LINEAR_FEATURES, fp1.alias("_f1"), fp2.alias("_f2"))
    rows = with_clock(rows, clock).withWatermark("timestamp", delay).dropDuplicates(["id", "timestamp", "_f1", "_f2"])
    hours = rows.groupBy("id", F.window("timestamp", "1 hour")).agg(F.collect_list(F.when(F.col("_f1").isNotNull(), F.struct(
        F.unix_micros("timestamp").alias("t"), *[F.col(c).cast("double").alias(c) for c in V3_LINEAR_FEATURES]))).alias("readings"))
    return hours.select("id", "readings").filter(F.size("readings") > 0)


def rolling_no2(hours: DataFrame, calib_models: DataFrame, model_set: str = DEFAULT_V3_MODEL_SET) -> DataFrame:
    """Live calibrated NO₂ with a trailing one-hour mean, imputing humidity
    and temperature only from the past; one row per distinct reading.

    ``hours`` is a stream of what :func:`readings_by_hour` has stored. Hours that
    it closes later are later ones, so its batches must be read whole, without
    a limit of files.
    """
    models = bounded_broadcast(distinct_models(calib_models)
                               .filter((F.col("model_set") == model_set) & (F.col("species") == "NO2"))
                               .select(F.col("device_id").alias("id"), "features", "coefficients", "intercept",
                                       "log_target"))
    out = hours.join(models, "id").groupBy("id").applyInPandasWithState(
        _rolling_step, ROLLING_OUTPUT, ROLLING_STATE, "append", GroupStateTimeout.NoTimeout)
    return out.select("id", F.timestamp_micros("_t").alias("timestamp"),
                      *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in ("no2", "no2_mean_1h")])


def causal_imputed(readings_v3: DataFrame) -> DataFrame:
    """Distinct v3 rows with humidity and temp replaced, where invalid, by the
    device's latest valid value at or before the row's time.

    The look-back runs per (device, day) plus a carry of each earlier day's
    last valid value, so no device is ordered in one task."""
    fp1, fp2 = row_fingerprint(readings_v3)
    rows = (readings_v3.select("id", "timestamp", *V3_LINEAR_FEATURES, fp1.alias("_f1"), fp2.alias("_f2"))
            .dropDuplicates(["id", "timestamp", "_f1", "_f2"]).select("*", F.to_date("timestamp").alias("_day")))
    h_ok = F.expr(f"nanvl(humidity, NULL) > {HUMIDITY_RANGE[0]} AND nanvl(humidity, NULL) < {HUMIDITY_RANGE[1]}")
    t_ok = F.expr(f"nanvl(temp, NULL) > {TEMP_RANGE[0]} AND nanvl(temp, NULL) < {TEMP_RANGE[1]}")
    day_last = rows.groupBy("id", "_day").agg(
        F.max_by(F.col("humidity"), F.when(h_ok, F.col("timestamp"))).alias("_dh"),
        F.max_by(F.col("temp"), F.when(t_ok, F.col("timestamp"))).alias("_dt"))
    before = Window.partitionBy("id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carry = day_last.select("id", "_day", F.last("_dh", ignorenulls=True).over(before).alias("_ch"),
                            F.last("_dt", ignorenulls=True).over(before).alias("_ct"))
    upto = Window.partitionBy("id", "_day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    in_day_h = F.max_by(F.col("humidity"), F.when(h_ok, F.col("timestamp"))).over(upto)
    in_day_t = F.max_by(F.col("temp"), F.when(t_ok, F.col("timestamp"))).over(upto)
    staged = rows.join(carry, ["id", "_day"]).select("*", in_day_h.alias("_ih"), in_day_t.alias("_it"))
    return staged.select("id", "timestamp", "no2_w", "no2_a", "m_no2",
                         F.when(h_ok, F.col("humidity")).otherwise(F.coalesce("_ih", "_ch")).alias("humidity"),
                         F.when(t_ok, F.col("temp")).otherwise(F.coalesce("_it", "_ct")).alias("temp"))


def rolling_no2_batch(readings_v3: DataFrame, calib_models: DataFrame,
                      model_set: str = DEFAULT_V3_MODEL_SET) -> DataFrame:
    """Batch twin of :func:`rolling_no2`."""
    scored = score_linear(causal_imputed(readings_v3), calib_models, model_set)
    return trailing_mean(scored, ["id"], "timestamp", "no2", "no2_mean_1h").select(
        "id", "timestamp", "no2", "no2_mean_1h")


# -------------------------------------------------------------- alert flips

FLIP_OUTPUT = T.StructType([T.StructField("alert_id", T.LongType()), T.StructField("device_id", T.StringType()),
                            T.StructField("species", T.StringType()), T.StructField("_t", T.LongType()),
                            T.StructField("should_alert", T.BooleanType())])
FLIP_STATE = T.StructType([T.StructField("flag", T.BooleanType())])


def _flip_step(key, pdfs, state):
    """Walk a series' closed days in time order (false before true) and emit each change of the held
    flag, which is all that the state holds."""
    flags = np.array(sorted((r["t"], r["flag"]) for pdf in pdfs for day in pdf["flags"] for r in day), dtype=np.int64)
    held = np.append(bool(state.exists and state.get[0]), flags[:, 1])
    flips = flags[held[1:] != held[:-1]]
    state.update((bool(held[-1]),))
    yield pd.DataFrame({"alert_id": key[0], "device_id": key[1], "species": key[2], "_t": flips[:, 0], "should_alert": flips[:, 1].astype(bool)})


def flags_by_day(results: DataFrame, alert_rules: DataFrame, clock: str | None = None, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Threshold flags of a stream of experiment results, gathered by series and day once the day is over."""
    flags = alert_flags(results, alert_rules).select("alert_id", "device_id", "species", "timestamp", "should_alert")
    flag = F.when(F.col("should_alert").isNotNull(), F.struct(F.unix_micros("timestamp").alias("t"), F.col("should_alert").alias("flag")))
    days = (with_clock(flags, clock).withWatermark("timestamp", delay)
            .groupBy("alert_id", "device_id", "species", F.window("timestamp", "1 day")).agg(F.collect_list(flag).alias("flags")))
    return days.select("alert_id", "device_id", "species", "flags").filter(F.size("flags") > 0)


def alert_flips(days: DataFrame) -> DataFrame:
    """Alert events: one row each time a series' threshold flag flips, the held flag starting off.

    ``days`` is a stream of what :func:`flags_by_day` has stored, read in whole
    batches like the hours of :func:`rolling_no2`."""
    out = days.groupBy("alert_id", "device_id", "species").applyInPandasWithState(
        _flip_step, FLIP_OUTPUT, FLIP_STATE, "append", GroupStateTimeout.NoTimeout)
    return out.select("alert_id", "device_id", "species", F.timestamp_micros("_t").alias("timestamp"),
                      "should_alert")


def alert_flips_batch(flags: DataFrame) -> DataFrame:
    """Batch twin of :func:`alert_flips`: transitions less each series' first
    row when its flag is off."""
    t = alert_transitions(flags)
    first = flags.groupBy("alert_id", "device_id", "species").agg(
        F.min(F.struct("timestamp", "should_alert")).alias("_first"))
    return (t.join(first, ["alert_id", "device_id", "species"])
            .filter(~((F.col("timestamp") == F.col("_first.timestamp")) & ~F.col("should_alert")
                      & ~F.col("_first.should_alert")))
            .select("alert_id", "device_id", "species", "timestamp", "should_alert"))


# The per-group steps above run in executor Python processes, which need not
# have this package installed: ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
