"""Training NO₂ calibration models from sensors placed beside monitoring stations.

Pipeline: pair each v4 device with its nearest station, build hourly
training rows (device channels beside the station's NO2, with a lag
feature and an in-order 80/20 split), then fit one partial-least-squares
model per device.

Fitting never moves a device's rows to one place. Single-target PLS needs
only the features' means and covariance and their covariance with the
target, so one grouped aggregation (numerically stable ``covar_samp``,
partially aggregated on the map side) reduces any number of rows to one
small moments row per (device, split). A tiny NumPy solve per device then
runs on executors in ``applyInPandas``; R² and residual spread of both
splits also follow from the moments, so the rows are read once.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerolake.functions.columns import haversine_m, nans_to_nulls, q, row_fingerprint
from aerolake.operators.joins import fits_broadcast
from aerolake.operators.models import distinct_models, linear_score
from aerolake.schemas import NO2_FEATURES, NO2_FILTER_COLUMNS
from aerolake.session import checkpoints_ready

TEST_SHARE = 0.2
DEFAULT_COMPONENTS = 3
DEFAULT_MODEL_SET = "fitted"
MIN_TRAIN_ROWS = 3
# Features of the NO₂ model: 15 channels and the next reading's afewrk3.
TRAINING_CHANNELS = NO2_FILTER_COLUMNS
MODEL_FEATURES = NO2_FEATURES
# A VIP above this marks an important feature.
VIP_IMPORTANT = 0.9


# ----------------------------------------------------------- training rows

def hourly_channels(readings_v4: DataFrame) -> DataFrame:
    """Hourly means of the 15 channels per device over its distinct rows, with the sums and counts of
    the positions that have a fix (``_lat``, ``_lat_n``, ...)."""
    fp1, fp2 = row_fingerprint(readings_v4)
    rows = (readings_v4.select(F.col("id").alias("device_id"), "timestamp", *TRAINING_CHANNELS, "lat", "long", "fix",
                               fp1.alias("_f1"), fp2.alias("_f2"))
            .dropDuplicates(["device_id", "timestamp", "_f1", "_f2"]))
    rows = nans_to_nulls(rows, [*TRAINING_CHANNELS, "lat", "long"])
    fixed = {c: f"CASE WHEN fix = 1 THEN {c} END" for c in ("lat", "long")}
    return rows.groupBy("device_id", F.date_trunc("hour", "timestamp").alias("timestamp")).agg(
        *[F.expr(f"avg({q(c)}) AS {q(c)}") for c in TRAINING_CHANNELS],
        *[F.expr(f"sum({x}) AS _{c}") for c, x in fixed.items()], *[F.expr(f"count({x}) AS _{c}_n") for c, x in fixed.items()])


def device_positions(hourly: DataFrame) -> DataFrame:
    """Mean position of each device over its rows with fix = 1, from :func:`hourly_channels`."""
    return hourly.groupBy("device_id").agg(
        F.try_divide(F.sum("_lat"), F.sum("_lat_n")).alias("_dlat"), F.try_divide(F.sum("_long"), F.sum("_long_n")).alias("_dlon")) \
        .filter(F.col("_dlat").isNotNull() & F.col("_dlon").isNotNull())


# Up to so many stations, each device looks at all of them.
SCAN_SITES = 5_000
# Grid levels, fine to coarse: level k cuts the globe into 2^k columns. At the last, every cell neighbours every other.
GRID_LEVELS = (15, 12, 9, 6, 4, 3, 1)
EARTH_RADIUS_M = 6_371_000.0


def nearest_sites(positions: DataFrame, station_sites: DataFrame, scan: int = SCAN_SITES) -> DataFrame:
    """(device_id, site_code): the station nearest to each device (ties: the smaller code).

    A short list of stations is packed into one row that every device scans in
    one expression. A longer one is searched through :func:`nearest_by_grid`.
    """
    sites = station_sites.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "site_code", "latitude", "longitude")
    if not fits_broadcast(sites, scan):
        return nearest_by_grid(positions, sites)
    packed = sites.agg(F.collect_list(F.struct("site_code", "latitude", "longitude")).alias("_sites"))
    # The packed list is a single row: every device meets it through a constant key.
    j = positions.withColumn("_one", F.lit(1)).join(F.broadcast(packed.withColumn("_one", F.lit(1))), "_one")
    cand = F.transform("_sites", lambda s: F.struct(
        haversine_m(F.col("_dlat"), F.col("_dlon"), s["latitude"], s["longitude"]).alias("d"),
        s["site_code"].alias("site_code")))
    best = F.array_min(cand)
    return j.filter(F.size("_sites") > 0).select("device_id", best["site_code"].alias("site_code"))


def _cell(latitude: Column, longitude: Column, level: int) -> tuple[Column, Column]:
    size = 360 / 2 ** level
    return F.floor((latitude + 90) / size), F.pmod(F.floor((longitude + 180) / size), F.lit(2 ** level))


def nearest_by_grid(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """The nearest site of each device by grids of growing cells.

    A device meets the sites of its own and the eight cells around it. The
    nearest of these is final if it is nearer than any place outside them can
    be; other devices go on to the next grid. Dense areas are settled while
    cells are small, so few pairs are compared however many stations there are.
    """
    checkpoints_ready(positions.sparkSession)
    found, left = None, positions
    for level in GRID_LEVELS:
        size = 360 / 2 ** level
        row, column = _cell(F.col("latitude"), F.col("longitude"), level)
        around = F.array_distinct(F.flatten(F.array(*[F.array(*[
            F.struct((row + i).alias("_row"), F.pmod(column + j, F.lit(2 ** level)).alias("_column")) for j in (-1, 0, 1)]) for i in (-1, 0, 1)])))
        spread = sites.select("site_code", "latitude", "longitude", F.inline(around))
        own_row, own_column = _cell(F.col("_dlat"), F.col("_dlon"), level)
        near = left.select("device_id", "_dlat", "_dlon", own_row.alias("_row"), own_column.alias("_column")).join(spread, ["_row", "_column"])
        distance = haversine_m(F.col("_dlat"), F.col("_dlon"), F.col("latitude"), F.col("longitude"), EARTH_RADIUS_M)
        best = near.groupBy("device_id").agg(F.min(F.struct(distance.alias("d"), "site_code")).alias("_best"))
        # The way to the nearest meridian or parallel one cell away.
        outside = F.least(F.lit(math.radians(size)), F.asin(F.cos(F.radians("_dlat")) * math.sin(math.radians(min(size, 90))))) * EARTH_RADIUS_M
        judged = left.join(best, "device_id", "left").select(
            "device_id", "_dlat", "_dlon", F.col("_best.site_code").alias("site_code"),
            F.coalesce(F.col("_best.d") < outside, F.lit(False)).alias("_final") if level > 1 else F.lit(True).alias("_final")).checkpoint()
        done = judged.filter("_final AND site_code IS NOT NULL").select("device_id", "site_code")
        found = done if found is None else found.unionByName(done)
        left = judged.filter("NOT _final").select("device_id", "_dlat", "_dlon")
        if left.isEmpty():
            break
    return found


def colocated_training_set(readings_v4: DataFrame, station_readings: DataFrame, station_sites: DataFrame,
                           test_share: float = TEST_SHARE) -> DataFrame:
    """Hourly training rows per device beside its nearest station's NO2.

    Hourly means of the 15 channels (distinct rows, NaN as null) are joined
    on the hour to the station's positive NO2; y = ln(NO2). Hours with a
    null channel drop; lag_afewrk3_1 is the next hour row's afewrk3 and the
    last row drops; the last ceil(share * n) rows of a device are 'test'.
    The hourly means are stored once, for the devices' positions come from
    them too. A device's training rows are hourly, so ordering them per device
    is a window over at most a few thousand rows a year.
    """
    checkpoints_ready(readings_v4.sparkSession)
    hourly = hourly_channels(readings_v4).checkpoint()
    pairs = nearest_sites(device_positions(hourly), station_sites)
    no2 = (station_readings.filter((F.col("species_code") == "NO2"))
           .dropDuplicates(["site_code", "species_code", "timestamp"])
           .filter(F.col("value") > 0).select("site_code", "timestamp", F.log("value").alias("y")))
    joined = hourly.select("device_id", "timestamp", *TRAINING_CHANNELS).join(pairs, "device_id").join(no2, ["site_code", "timestamp"])
    complete = F.expr(" AND ".join(f"{q(c)} IS NOT NULL" for c in TRAINING_CHANNELS))
    joined = joined.filter(complete)
    w = Window.partitionBy("device_id").orderBy("timestamp")
    lagged = joined.select("*", F.lead("afewrk3").over(w).alias("lag_afewrk3_1")).filter(
        F.col("lag_afewrk3_1").isNotNull())
    wd = Window.partitionBy("device_id").orderBy(F.col("timestamp").desc())
    ranked = lagged.select("*", F.row_number().over(wd).alias("_from_end"),
                           F.count(F.lit(1)).over(Window.partitionBy("device_id")).alias("_n"))
    split = F.when(F.col("_from_end") <= F.ceil(F.col("_n") * F.lit(test_share)), "test").otherwise("train")
    return ranked.select("device_id", "site_code", "timestamp", *TRAINING_CHANNELS, "lag_afewrk3_1", "y",
                         split.alias("split"))


# ------------------------------------------------------------------ moments

_VARS = MODEL_FEATURES + ["y"]


def split_moments(training: DataFrame) -> DataFrame:
    """Per (device, split): row count, means and the sample covariance of the
    16 features and y, as one grouped aggregation."""
    aggs = ["count(1) AS n"] + [f"avg({q(v)}) AS m_{i}" for i, v in enumerate(_VARS)]
    aggs += [f"covar_samp({q(_VARS[i])}, {q(_VARS[j])}) AS c_{i}_{j}"
             for i in range(len(_VARS)) for j in range(i, len(_VARS))]
    return training.groupBy("device_id", "split").agg(*[F.expr(a) for a in aggs])


def _moments(row) -> tuple[int, np.ndarray, np.ndarray]:
    k = len(_VARS)
    n = int(row["n"])
    mu = np.array([row[f"m_{i}"] for i in range(k)], dtype=float)
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"c_{i}_{j}"]
            v = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)
            cov[i, j] = cov[j, i] = v
    return n, mu, cov


def pls_from_moments(cov_xx: np.ndarray, cov_xy: np.ndarray, n_components: int):
    """Single-target PLS on standardized features from their covariances.

    Kernel form of NIPALS PLS1: per component w = v/|v|, tt = w'Sw, p = Sw/tt,
    q = v'w/tt, then S -= tt pp' and v -= tt q p. Constant features get zero
    weight; it stops early when the remaining covariance vanishes. Returns
    (standardized coefficients, sd of features, weights W, tt, q).
    """
    m = len(cov_xy)
    sd = np.sqrt(np.clip(np.diag(cov_xx), 0.0, None))
    live = sd > 1e-12 * np.maximum(1.0, np.abs(np.diag(cov_xx)))
    inv = np.where(live, 1.0 / np.where(live, sd, 1.0), 0.0)
    s = cov_xx * np.outer(inv, inv)
    v = cov_xy * inv
    start = np.linalg.norm(v)
    ws, ps, qs, tts = [], [], [], []
    for _ in range(n_components):
        nv = np.linalg.norm(v)
        if nv <= 1e-12 * max(start, 1e-300) or nv == 0.0:
            break
        w = v / nv
        tt = float(w @ s @ w)
        if tt <= 1e-300:
            break
        p = s @ w / tt
        qa = float(v @ w) / tt
        s = s - tt * np.outer(p, p)
        v = v - tt * qa * p
        ws.append(w)
        ps.append(p)
        qs.append(qa)
        tts.append(tt)
    if not ws:
        return np.zeros(m), sd, np.zeros((m, 0)), np.zeros(0), np.zeros(0)
    W, P, Q = np.array(ws).T, np.array(ps).T, np.array(qs)
    b = W @ np.linalg.solve(P.T @ W, Q)
    return b, sd, W, np.array(tts), Q


def _split_scores(n: int, mu: np.ndarray, cov: np.ndarray, coef: np.ndarray, intercept: float):
    """(r2, residual sd) of predictions on a split, from its moments."""
    if n == 0:
        return None, None
    k = len(coef)
    cxx, cxy, cyy = cov[:k, :k], cov[:k, k], cov[k, k]
    mean_r = mu[k] - intercept - coef @ mu[:k]
    var_r = max(cyy - 2 * coef @ cxy + coef @ cxx @ coef, 0.0) if n > 1 else 0.0
    sse = (n - 1) * var_r + n * mean_r ** 2
    sst = (n - 1) * cyy if n > 1 else 0.0
    r2 = 1.0 - sse / sst if sst > 0 else None
    resid_sd = math.sqrt(var_r) if n > 1 else None
    return r2, resid_sd


FIT_SCHEMA = T.StructType([
    T.StructField("device_id", T.IntegerType()), T.StructField("n_components", T.IntegerType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())), T.StructField("intercept", T.DoubleType()),
    T.StructField("vip", T.ArrayType(T.DoubleType())), T.StructField("n_train", T.LongType()),
    T.StructField("n_test", T.LongType()), T.StructField("train_r2", T.DoubleType()),
    T.StructField("test_r2", T.DoubleType()), T.StructField("test_resid_sd", T.DoubleType())])


def _fit_device(components) -> callable:
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = {r["split"]: r for _, r in pdf.iterrows()}
        train = rows.get("train")
        if train is None or int(train["n"]) < MIN_TRAIN_ROWS:
            return pd.DataFrame(columns=[f.name for f in FIT_SCHEMA.fields])
        n_tr, mu, cov = _moments(train)
        test = rows.get("test")
        n_te, mu_te, cov_te = _moments(test) if test is not None else (0, None, None)
        k = len(MODEL_FEATURES)
        out = []
        for a in components:
            b, sd, W, tts, Q = pls_from_moments(cov[:k, :k], cov[:k, k], a)
            coef = np.where(sd > 0, b / np.where(sd > 0, sd, 1.0), 0.0)
            intercept = float(mu[k] - coef @ mu[:k])
            s = tts * Q ** 2
            if W.shape[1] and s.sum() > 0:
                vip = np.sqrt(k * (W ** 2 @ s) / s.sum())
            else:
                vip = np.zeros(k)
            tr2, _ = _split_scores(n_tr, mu, cov, coef, intercept)
            te2, te_sd = _split_scores(n_te, mu_te, cov_te, coef, intercept) if n_te else (None, None)
            out.append({"device_id": int(train["device_id"]), "n_components": int(a),
                        "coefficients": [float(x) for x in coef], "intercept": intercept,
                        "vip": [float(x) for x in vip], "n_train": n_tr, "n_test": n_te,
                        "train_r2": tr2, "test_r2": te2, "test_resid_sd": te_sd})
        return pd.DataFrame(out, columns=[f.name for f in FIT_SCHEMA.fields])
    return fit


def fit_pls(training: DataFrame, components=(DEFAULT_COMPONENTS,)) -> DataFrame:
    """Per device with at least 3 train rows and per component count: original-unit
    coefficients, intercept, VIPs and split scores (see :data:`FIT_SCHEMA`)."""
    moments = split_moments(training)
    return moments.groupBy("device_id").applyInPandas(_fit_device(list(components)), FIT_SCHEMA)


def fit_pls_models(training: DataFrame, model_set: str = DEFAULT_MODEL_SET,
                   n_components: int = DEFAULT_COMPONENTS) -> DataFrame:
    """Fitted models in the calibration model table's form."""
    fits = fit_pls(training, (n_components,))
    return fits.select(F.lit(model_set).alias("model_set"), "device_id", F.lit("NO2").alias("species"),
                       F.array(*[F.lit(f) for f in MODEL_FEATURES]).alias("features"), "coefficients",
                       "intercept", F.lit(True).alias("log_target"), F.lit("later").alias("lag_direction"))


def evaluate_models(training: DataFrame, n_components: int = DEFAULT_COMPONENTS) -> DataFrame:
    """Train and held-out scores of each device's fitted model on the log scale."""
    return fit_pls(training, (n_components,)).select(
        "device_id", "n_train", "n_test", "train_r2", "test_r2", "test_resid_sd")


def vip_importance(training: DataFrame, n_components: int = DEFAULT_COMPONENTS) -> DataFrame:
    """VIP of each feature of each device's fitted model; important above 0.9."""
    fits = fit_pls(training, (n_components,))
    names = F.array(*[F.lit(f) for f in MODEL_FEATURES])
    return fits.select("device_id", F.inline(F.arrays_zip(names.alias("feature"), F.col("vip").alias("vip")))) \
        .select("device_id", "feature", "vip", (F.col("vip") > VIP_IMPORTANT).alias("important"))


def sweep_components(training: DataFrame, max_components: int | None = None) -> DataFrame:
    """Train and test R² of each device's model for every component count."""
    top = max_components or len(MODEL_FEATURES) - 1
    return fit_pls(training, range(1, top + 1)).select("device_id", "n_components", "train_r2", "test_r2")


def score_models(training: DataFrame, models: DataFrame) -> DataFrame:
    """Per training row, the stored model's log-scale prediction ``p``
    (intercept plus coefficient times the named feature, no exponent)."""
    m = models.select("device_id", "features", "coefficients", "intercept")
    return training.join(m, "device_id").select(
        "*", linear_score(F.col("features"), F.col("coefficients"), F.col("intercept"), MODEL_FEATURES)
        .alias("p")).drop("features", "coefficients", "intercept")


# A device with this many train rows or fewer keeps its stored model.
FEW_TRAIN_ROWS = 16


def refit_calibration(training: DataFrame, calib_models: DataFrame, model_set: str) -> tuple[DataFrame, DataFrame]:
    """Fit every device's NO₂ model anew and keep whichever errs less on the held-out hours.

    Returns the comparison (device_id, site_code, n_train, n_test, stored_rmse,
    new_rmse on the log scale, replaced) and the whole model table with the
    replaced models in it, one row per set, device and species. A stored model
    of another scale, or a device with few train rows, is left as it is. A stored
    model that can't score the held-out hours, for want of a feature, is replaced.
    """
    stored = distinct_models(calib_models)
    own = stored.filter((F.col("model_set") == model_set) & (F.col("species") == "NO2"))
    fitted = fit_pls_models(training, model_set)
    held_out = training.filter("split = 'test'")

    def errors(models: DataFrame, name: str) -> DataFrame:
        return score_models(held_out, models).groupBy("device_id").agg(F.sqrt(F.avg(F.pow(F.col("p") - F.col("y"), 2))).alias(name))

    sizes = training.groupBy("device_id").agg(F.first("site_code").alias("site_code"), F.count_if(F.col("split") == "train").alias("n_train"),
                                              F.count_if(F.col("split") == "test").alias("n_test")).filter(F.col("n_train") > FEW_TRAIN_ROWS)
    compared = (sizes.join(own.filter(~F.col("log_target")).select("device_id"), "device_id", "left_anti")
                .join(errors(fitted, "new_rmse"), "device_id").join(errors(own, "stored_rmse"), "device_id", "left")
                .select("device_id", "site_code", "n_train", "n_test", "stored_rmse", "new_rmse",
                        (F.col("stored_rmse").isNull() | (F.col("new_rmse") < F.col("stored_rmse"))).alias("replaced")))
    checkpoints_ready(training.sparkSession)
    compared = compared.checkpoint()
    better = fitted.join(compared.filter("replaced").select("device_id"), "device_id", "left_semi")
    kept = stored.join(better.select("model_set", "device_id", "species"), ["model_set", "device_id", "species"], "left_anti")
    return compared, kept.unionByName(better.select(*kept.columns))


def calibration_drift(predictions: DataFrame, pairs: DataFrame, station_readings: DataFrame) -> DataFrame:
    """Per device and week, the error of its hourly NO₂ predictions (device_id, timestamp, predicted) against
    the NO2 of the station it is paired with (device_id, site_code).

    Only hours with a prediction and a positive station value count. A model
    whose error exceeds the spread of the station's own values needs refitting.
    """
    no2 = (station_readings.filter((F.col("species_code") == "NO2") & (F.col("value") > 0) & ~F.isnan("value"))
           .dropDuplicates(["site_code", "timestamp"]).select("site_code", "timestamp", F.col("value").alias("_station")))
    error = F.col("predicted") - F.col("_station")
    weeks = (predictions.filter(F.col("predicted").isNotNull()).join(pairs, "device_id").join(no2, ["site_code", "timestamp"])
             .groupBy("device_id", F.to_date(F.date_trunc("week", "timestamp")).alias("week"), "site_code")
             .agg(F.count(F.lit(1)).alias("n_hours"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
                  F.var_pop("_station").alias("_spread"), (F.min("_station") < F.max("_station")).alias("_varies")))
    r2 = F.when(F.col("_varies"), 1 - F.col("rmse") * F.col("rmse") / F.col("_spread"))
    return weeks.select("device_id", "week", "site_code", "n_hours", "bias", "rmse", r2.alias("r2"),
                        F.coalesce(r2 < 0, F.lit(False)).alias("needs_refit"))


# The per-group steps above run in executor Python processes, which need not
# have this package installed: ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
