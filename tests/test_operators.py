"""Hand-built cases for edges that stored tables rarely hit, and properties
that must hold for any input."""

import base64
import datetime as dt
import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.plans import calibration, v3_live, weather
from aerolake.plans.calibration import pls_from_moments
from aerolake.functions.columns import row_fingerprint
from aerolake.operators.cleaning import distinct_by_hour, with_fingerprint
from aerolake.operators.models import linear_score, model_weights, weighted_value
from aerolake.operators.quality import exact_medians, flag_outliers, mad_stats
from aerolake.operators.sequence import next_values
from aerolake.operators.windows import trailing_mean

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def test_trailing_mean_example(spark):
    df = spark.createDataFrame([(1, ts("2024-05-01 00:00:00"), 10.0), (1, ts("2024-05-01 00:30:00"), 20.0),
                                (1, ts("2024-05-01 01:00:00"), 40.0), (2, ts("2024-05-01 01:00:00"), None)],
                               "id int, timestamp timestamp, no2 double")
    out = trailing_mean(df, ["id"], "timestamp", "no2", "m").orderBy("id", "timestamp").collect()
    assert [r.m for r in out] == [10.0, 15.0, 30.0, None]


def test_impute_takes_newest_valid_value(spark):
    df = spark.createDataFrame([(1, ts("2024-05-01 00:00:00"), 50.0, 10.0), (1, ts("2024-05-01 01:00:00"), 99.0, float("nan")),
                                (1, ts("2024-05-01 02:00:00"), 60.0, None), (2, ts("2024-05-01 00:00:00"), 10.0, 90.0)],
                               "id int, timestamp timestamp, humidity double, temp double")
    out = v3_live.impute_out_of_range(df).orderBy("id", "timestamp").collect()
    assert [r.humidity for r in out] == [50.0, 60.0, 60.0, None]
    assert [r.temp for r in out] == [10.0, 10.0, 10.0, None]


def test_snap_to_hour_examples(spark):
    # 2024-01-01 00:30 and 01:30 London (GMT), and 2017-10-29 01:10 London (first occurrence, BST).
    df = spark.createDataFrame([(1, ts("2024-01-01 00:30:00")), (2, ts("2024-01-01 01:30:00")),
                                (3, ts("2017-10-29 00:10:00")), (4, ts("2024-03-31 00:50:00"))],
                               "id int, timestamp timestamp")
    out = {r.id: r.snapped for r in v3_live.snap_to_hour(df).collect()}
    assert out[1] == dt.datetime(2024, 1, 1, 0, 0)
    assert out[2] == dt.datetime(2024, 1, 1, 2, 0)
    assert out[3] == dt.datetime(2017, 10, 29, 0, 0)
    # 00:50 GMT on the spring-forward day rounds into the missing 01:00; it moves back to 00:00 local.
    assert out[4] == dt.datetime(2024, 3, 31, 0, 0)


def test_rose_with_calm_example(spark):
    rows = [(1, "NO₂", 5.0, 310.0, 100.0), (1, "NO₂", 3.0, 330.0, 40.0), (1, "NO₂", 3.0, 340.0, 40.0),
            (1, "NO₂", 0.0, 0.0, 5.0), (1, "NO₂", 0.0, 0.0, 10.0)]
    df = spark.createDataFrame(rows, "experiment_id long, species string, wind_speed double, wind_dir double, value double")
    out = weather.rose_with_calm(df).collect()
    assert len(out) == 8 * 24
    band0 = [r for r in out if r.speed_band == 0.0]
    assert math.isclose(sum(r.percent for r in band0), 60.0)
    assert math.isclose(sum(r.mean_value for r in band0), 180.0)
    calm = [r for r in out if r.speed_band == -1.0]
    assert math.isclose(sum(r.percent for r in calm), 40.0) and all(r.mean_value == 7.5 for r in calm)


def test_pollution_rose_grid_and_counts(spark):
    rows = [(1, "PM10", 2.0, 359.0, None), (1, "PM10", 2.0, 5.0, 4.0), (1, "PM10", 17.0, 5.0, 4.0)]
    df = spark.createDataFrame(rows, "experiment_id long, species string, wind_speed double, wind_dir double, value double")
    out = weather.pollution_rose(df).collect()
    assert len(out) == 64
    cell = [r for r in out if r.speed_bin == 0.0 and r.dir_bin == -11.25][0]
    assert cell.n == 2 and cell.mean_value == 4.0
    assert sum(r.n for r in out) == 2


def _packet(b0, b1, electrodes, lat, lon, rpm, s1, s2) -> bytes:
    return struct.pack("<BB11Hff B5B5B", b0, b1, *electrodes, lat, lon, rpm, *s1, *s2)


def _nipals_pls1(x: np.ndarray, y: np.ndarray, a: int):
    """Row-wise NIPALS PLS1 on standardized x and centred y, for comparison."""
    mx, sx = x.mean(0), x.std(0, ddof=1)
    xs, yc = (x - mx) / sx, y - y.mean()
    W, P, Q = [], [], []
    for _ in range(a):
        w = xs.T @ yc
        w /= np.linalg.norm(w)
        t = xs @ w
        p = xs.T @ t / (t @ t)
        q = yc @ t / (t @ t)
        xs = xs - np.outer(t, p)
        yc = yc - q * t
        W.append(w), P.append(p), Q.append(q)
    W, P = np.array(W).T, np.array(P).T
    b = W @ np.linalg.solve(P.T @ W, np.array(Q)) / sx
    return b, y.mean() - b @ mx


def test_pls_from_moments_matches_rowwise_and_least_squares():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6)) + 100
    y = x @ rng.normal(size=6) + rng.normal(size=200)
    cov = np.cov(np.column_stack([x, y]), rowvar=False)
    for a in (1, 3, 6):
        b_std, sd, W, tts, Q = pls_from_moments(cov[:6, :6], cov[:6, 6], a)
        coef = b_std / sd
        want, _ = _nipals_pls1(x, y, a)
        assert np.allclose(coef, want, rtol=1e-8, atol=1e-10)
    ls = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)[0]
    assert np.allclose(coef, ls[1:], rtol=1e-6)
    s = tts * Q ** 2
    vip = np.sqrt(6 * (W ** 2 @ s) / s.sum())
    assert math.isclose((vip ** 2).sum(), 6.0, rel_tol=1e-9)


def test_fit_pls_on_built_training_rows(spark):
    # Made-up training rows: y depends linearly on the features; one feature is constant.
    rng = np.random.default_rng(3)
    feats = calibration.MODEL_FEATURES
    rows = []
    for dev in (1, 2):
        x = rng.normal(size=(60, len(feats))) + 50
        x[:, 3] = 7.0
        y = 0.01 * x[:, 0] - 0.02 * x[:, 5] + rng.normal(scale=0.01, size=60)
        for i in range(60):
            rows.append((dev, "S", dt.datetime(2024, 5, 1) + dt.timedelta(hours=i), *map(float, x[i]), float(y[i]),
                         "test" if i >= 48 else "train"))
    schema = ("device_id int, site_code string, timestamp timestamp, "
              + ", ".join(f"{f} double" for f in feats) + ", y double, split string")
    training = spark.createDataFrame(rows, schema)
    models = calibration.fit_pls_models(training).collect()
    assert len(models) == 2
    for m in models:
        assert m.coefficients[3] == 0.0 and len(m.coefficients) == len(feats)
    ev = {r.device_id: r for r in calibration.evaluate_models(training).collect()}
    assert ev[1].n_train == 48 and ev[1].n_test == 12 and ev[1].train_r2 > 0.5
    vips = calibration.vip_importance(training).filter("device_id = 1").collect()
    assert math.isclose(sum(r.vip ** 2 for r in vips), len(feats), rel_tol=1e-6)
    sweep = calibration.sweep_components(training).filter("device_id = 2").collect()
    assert sorted(r.n_components for r in sweep) == list(range(1, 16))
    scored = calibration.score_models(training, spark.createDataFrame(models)).filter("split = 'train'")
    p = scored.filter("device_id = 1").select("p", "y").toPandas()
    r2 = 1 - ((p.p - p.y) ** 2).sum() / ((p.y - p.y.mean()) ** 2).sum()
    assert math.isclose(r2, ev[1].train_r2, rel_tol=1e-6)


def test_outlier_filter_matches_pandas(spark):
    rng = np.random.default_rng(11)
    rows = []
    for rid, n in ((1, 41), (2, 1), (3, 6)):
        for i in range(n):
            a = float(rng.normal(10, 1)) if i % 7 else 80.0
            b = None if (rid == 3 and i == 2) else float(rng.integers(0, 3))
            rows.append((rid, i, a, b))
    df = spark.createDataFrame(rows, "range_id long, i int, a double, b double")
    kept = flag_outliers(df, {"g": ["a", "b"]}).filter("_keep_g").select("range_id", "i").collect()
    got = sorted((r.range_id, r.i) for r in kept)
    pdf = df.toPandas()
    want = []
    for rid, g in pdf.groupby("range_id"):
        if len(g) <= 1:
            want += [(rid, i) for i in g.i]
            continue
        c = g.dropna(subset=["a", "b"])
        out = np.zeros(len(c), dtype=bool)
        for col in ("a", "b"):
            d = (c[col] - c[col].median()).abs()
            mad = d.median()
            out |= (d > 0).to_numpy() if mad == 0 else (0.6745 * d / mad > 7).to_numpy()
        want += [(rid, i) for i in c.i[~out]]
    assert got == sorted(want)


def test_exact_medians_of_even_counts_ties_and_nulls(spark):
    rng = np.random.default_rng(3)
    rows = [(group, float(rng.normal()), float(rng.integers(0, 4)) if i % 5 else None, None)
            for group, size in enumerate((1, 2, 3, 4, 1000, 20_001)) for i in range(size)]
    df = spark.createDataFrame(rows, "range_id int, spread double, tied double, empty double")
    found = exact_medians(df, {c: c for c in ("spread", "tied", "empty")}, "range_id", small=True).toPandas()
    want = df.toPandas().groupby("range_id").median().reset_index()
    found = found.sort_values("range_id").reset_index(drop=True)
    for c in ("spread", "tied"):
        np.testing.assert_array_equal(found[c].astype(float), want[c].astype(float))
    assert found["empty"].isna().all()


def test_next_values_cross_bucket_boundaries(spark):
    rows = [(1, h, m, float(h * 100 + m)) for h in (0, 1, 3) for m in range(3 if h != 1 else 1)]
    df = spark.createDataFrame(rows, "s int, h int, m int, v double")
    out = next_values(df, ["s"], "h", ["h", "m"], ["v"], 2, "_n").orderBy("h", "m").collect()
    vals = [r.v for r in out]
    assert [r._n1_v for r in out] == vals[1:] + [None]
    assert [r._n2_v for r in out] == vals[2:] + [None, None]


def test_sites_within_radius_matches_haversine(spark):
    sites = spark.createDataFrame([(1, "wxobs", "a", 51.40, -0.10), (2, "wxobs", "b", 51.80, -0.10),
                                   (3, "wxobs", "c", None, None), (4, "wxobs", "d", 51.3763008, 0.47)],
                                  "site_id int, mode string, name string, latitude double, longitude double")
    centres = spark.createDataFrame([(51.3763008, -0.0987762)], "centre_latitude double, centre_longitude double")
    got = {r.site_id: r.distance_m for r in weather.sites_within_radius(sites, centres).collect()}

    def hav(a, b, c, d):
        p1, p2 = math.radians(a), math.radians(c)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
        return 2 * 6371000 * math.asin(math.sqrt(h))
    assert set(got) == {1, 4}
    assert math.isclose(got[1], hav(51.3763008, -0.0987762, 51.40, -0.10), rel_tol=1e-9)
    assert hav(51.3763008, -0.0987762, 51.80, -0.10) > 40000 and got[4] < 40000


def test_weather_wide_columns(spark):
    rows = [(1, "s", ts("2024-05-01 00:00:00"), 3600, "Wind Speed", "mph", "10"),
            (1, "s", ts("2024-05-01 00:00:00"), 3600, "Pressure", "hpa", "1003"),
            (1, "s", ts("2024-05-01 01:00:00"), 3600, "Gust", "mph", "3")]
    long_rows = spark.createDataFrame(rows, "site_id int, site_name string, start_time timestamp, duration int, "
                                            "field string, unit string, value string")
    out = weather.weather_wide(long_rows)
    assert out.columns == ["site_id", "start_time", "wind_direction", "wind_speed", "air_temperature",
                           "relative_humidity", "pressure"]
    got = {r.start_time.hour: (r.wind_speed, r.pressure) for r in out.collect()}
    assert got == {0: ("10", "1003"), 1: (None, None)}


def test_a_row_is_gathered_once_for_all_features_of_a_model(spark):
    df = spark.createDataFrame([(["b", "a"], [2.0, 3.0], 1.0, 10.0, 100.0), (["a", "x"], [2.0, 3.0], 1.0, 10.0, 100.0), (["a"], [2.0], 1.0, None, 5.0)],
                               "f array<string>, c array<double>, i double, a double, b double")
    scored = df.select(linear_score(F.col("f"), F.col("c"), F.col("i"), ["a", "b"]).alias("score"))
    assert [r.score for r in scored.collect()] == [231.0, None, None]
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("array(a#") == 1


def test_exact_medians_read_the_rows_once_after_the_sketch(spark):
    df = spark.range(1000).select((F.col("id") % 2).alias("range_id"), F.col("id").alias("v"))
    found = exact_medians(df, {"m": "v"}, "range_id", small=True)
    assert {(r.range_id, r.m) for r in found.collect()} == {(0, 499.0), (1, 500.0)}
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Range (0, 1000") == 1


@pytest.mark.parametrize("exact", [True, False])
def test_completeness_is_judged_once_per_row(spark, exact):
    df = spark.createDataFrame([(1, 1.0, 2.0), (1, 3.0, 6.0), (1, None, 100.0)], "range_id int, a double, b double")
    found = mad_stats(df, {"g": ["a", "b"]}, exact=exact)
    assert found.select("n_rows", "n_complete_g", "_med_g_a", "_mad_g_b").first() == (3, 2, 2.0, 2.0)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [" in line and "isnotnull(b#" in line]


def test_approximate_medians_take_one_sketch_per_column(spark):
    df = spark.createDataFrame([(1, float(x)) for x in (1, 2, 4, 9)] + [(2, float(x)) for x in (1, 5, 7)], "range_id int, a double")
    found = mad_stats(df, {"g": ["a"]}, exact=False)
    assert {(r.range_id, r._med_g_a, r._mad_g_a) for r in found.collect()} == {(1, 3.0, 1.5), (2, 5.0, 2.0)}
    plan = found._jdf.queryExecution().sparkPlan().toString()
    sketches = [line.count("partial_percentile_approx(") for line in plan.splitlines() if "partial_percentile_approx(" in line]
    assert sketches and set(sketches) == {1}


def test_repeated_readings_are_found_without_sorting(spark):
    rows = [(1, 7, ts("2024-05-01 00:10:00"), "HourlyV4", a, b) for a, b in ((None, 1.0), (1.0, None), (None, 1.0))]
    df = spark.createDataFrame(rows, "range_id int, id int, timestamp timestamp, kind string, a double, b double")
    found = distinct_by_hour(with_fingerprint(df), ["kind", "a", "b"])
    assert sorted((r.kind, r.a or 0, r.b or 0) for r in found.collect()) == [("HourlyV4", 0, 1.0), ("HourlyV4", 1.0, 0)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_row_fingerprints_tell_nulls_apart_in_wide_rows(spark):
    names = [f"c{i}" for i in range(130)]
    df = spark.createDataFrame([tuple(1.0 if i == at else None for i in range(130)) for at in (0, 59, 60, 129, 129)],
                               ", ".join(f"{n} double" for n in names))
    hashed = df.select(*row_fingerprint(df))
    assert hashed.distinct().count() == 4
    assert "concat_ws" not in hashed._jdf.queryExecution().optimizedPlan().toString()


def test_model_weights_score_like_the_named_coefficients(spark):
    models = [(["b", "a"], [2.0, 3.0], 10.0, 100.0), (["a", "a"], [2.0, 3.0], 10.0, None), (["a", "x"], [2.0, 3.0], 10.0, 100.0),
              (["a", None], [2.0, 3.0], 10.0, 100.0), (["a"], [None], 10.0, 100.0), (["a", "b"], [2.0], 10.0, 100.0), (["a"], [2.0], None, 5.0), ([], [], 1.0, 1.0)]
    df = spark.createDataFrame([(i, *m, 1.0, False) for i, m in enumerate(models)],
                               "k int, f array<string>, c array<double>, a double, b double, i double, log boolean")
    df = df.withColumn("w", model_weights(F.col("f"), F.col("c"), ["a", "b"]))
    found = df.select("k", weighted_value("w", "i", "log", ["a", "b"]).alias("new"),
                      linear_score(F.col("f"), F.col("c"), F.col("i"), ["a", "b"]).alias("old")).orderBy("k").collect()
    assert [r.new for r in found] == [r.old for r in found] == [231.0, 51.0, None, None, None, None, None, 1.0]


def test_outlier_verdicts_are_compiled(spark):
    """Functions over arrays run interpreted, row by row; a verdict needs none."""
    df = spark.createDataFrame([(1, float(v), 1.0) for v in (1, 2, 3, 4, 1000)] + [(1, None, 1.0), (2, None, None)], "range_id int, a double, b double")
    kept = flag_outliers(df, {"g": ["a", "b"]})
    assert {(r.range_id, r.a) for r in kept.filter("_keep_g").collect()} == {(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (2, None)}
    assert "lambda" not in kept._jdf.queryExecution().optimizedPlan().toString()
