"""DuckDB statements of the v4 hourly series, over the stored tables.

They state the results of ``hourly_v4``, ``hourly_v4_filtered``,
``hourly_v4_calibrated`` and ``outlier_report`` with a dense hour grid and
whole-range windows (a different formulation from the jobs, which build
neither) and are used only to test the jobs. The text is generated from the column lists, so it is
written out once here as constants.
"""

from __future__ import annotations

from aerolake.schemas import (NO2_FEATURES, NO2_FILTER_COLUMNS, PM10_FEATURES, PM10_FILTER_COLUMNS,
                              V4_DEVICE_COLUMNS, V4_FILTER_COLUMNS, V4_HOURLY_SPECIES)

_INT = {"ver", "rtys", "fix"}


def _q(c: str) -> str:
    return '"' + c + '"'


def _clean_cols() -> str:
    out = []
    for c in V4_DEVICE_COLUMNS:
        if c in _INT or c == "time":
            out.append(f"v.{_q(c)}")
        else:
            out.append(f"CASE WHEN isnan(v.{_q(c)}) THEN NULL ELSE v.{_q(c)} END AS {_q(c)}")
    return ", ".join(out)


def _ranges(loader: str) -> str:
    return f"""r AS (
  SELECT range_id, device_id, start_timestamp AS s, end_timestamp AS e,
         json_extract_string(loader_args, '$.kwargs.no2_models') AS no2m,
         json_extract_string(loader_args, '$.kwargs.pm10_models') AS pm10m,
         json_extract_string(loader_args, '$.kwargs.device_name') AS device_name,
         CAST(json_extract(loader_args, '$.kwargs.location[0]') AS DOUBLE) AS loc_lat,
         CAST(json_extract(loader_args, '$.kwargs.location[1]') AS DOUBLE) AS loc_lon,
         coalesce(lower(json_extract_string(loader_args, '$.kwargs.mobile')) IN ('false', '0'), false) AS stationary
  FROM device_ranges WHERE loader = '{loader}'
),
raw AS (
  SELECT DISTINCT r.range_id, v.*
  FROM readings_v4 v JOIN r ON v.id = r.device_id
   AND (r.s IS NULL OR v.timestamp > r.s) AND (r.e IS NULL OR v.timestamp < r.e)
),
clean AS (SELECT v.range_id, v.id, v.timestamp, {_clean_cols()} FROM raw v)"""


def _series(kept: str, cap: str, positions: str, species_cols=None, unit: str = "", hourly_sql: str = "") -> str:
    cols = species_cols or V4_HOURLY_SPECIES
    species = ", ".join(_q(c) for c in cols)
    means = ", ".join(f"avg({_q(c)}) AS {_q(c)}" for c in cols)
    dense = ", ".join(f"c.{_q(c)}" for c in cols)
    hourly = hourly_sql or f"""
  SELECT range_id, date_trunc('hour', timestamp) AS hour, {means},
         avg(CASE WHEN fix = 1 THEN lat END) AS latitude, avg(CASE WHEN fix = 1 THEN long END) AS longitude
  FROM {kept} GROUP BY range_id, date_trunc('hour', timestamp)"""
    return f"""hourly AS ({hourly}
),
capped AS (SELECT * FROM hourly {cap}),
ends AS (
  SELECT c.range_id, min(hour) AS f, max(hour) AS l, {positions}
  FROM capped c GROUP BY c.range_id
),
grid AS (SELECT range_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour FROM ends),
dense AS (
  SELECT g.range_id, g.hour, c.hour IS NOT NULL AS present, c.latitude, c.longitude, {dense}
  FROM grid g LEFT JOIN capped c ON c.range_id = g.range_id AND c.hour = g.hour
),
long AS (SELECT * FROM dense UNPIVOT INCLUDE NULLS (value FOR species IN ({species}))),
marked AS (
  SELECT *, lag(value) OVER w AS pv, lead(value) OVER w AS nv
  FROM long WINDOW w AS (PARTITION BY range_id, species ORDER BY hour)
)
SELECT m.range_id, m.hour AS timestamp,
       CASE WHEN r.loc_lat IS NOT NULL AND r.loc_lon IS NOT NULL THEN r.loc_lat
            WHEN m.present AND r.stationary THEN e.mlat
            WHEN m.present THEN m.latitude END AS latitude,
       CASE WHEN r.loc_lat IS NOT NULL AND r.loc_lon IS NOT NULL THEN r.loc_lon
            WHEN m.present AND r.stationary THEN e.mlon
            WHEN m.present THEN m.longitude END AS longitude,
       m.species, CAST(m.value AS DOUBLE) AS value,
       coalesce(r.device_name, CAST(r.device_id AS VARCHAR)) AS device_id, '{unit}' AS unit
FROM marked m JOIN ends e ON e.range_id = m.range_id JOIN r ON r.range_id = m.range_id
WHERE m.value IS NOT NULL OR m.pv IS NOT NULL OR m.nv IS NOT NULL OR m.hour = e.f OR m.hour = e.l"""


def _filter() -> str:
    complete = " AND ".join(f"{_q(c)} IS NOT NULL" for c in V4_FILTER_COLUMNS)
    meds = ", ".join(f"median({_q(c)}) AS {_q('m_' + c)}" for c in V4_FILTER_COLUMNS)
    mads = ", ".join(f"median(abs({_q(c)} - {_q('m_' + c)})) AS {_q('d_' + c)}" for c in V4_FILTER_COLUMNS)
    outlier = " OR ".join(
        f"(CASE WHEN {_q('d_' + c)} = 0 THEN abs({_q(c)} - {_q('m_' + c)}) > 0 "
        f"ELSE 0.6745 * abs({_q(c)} - {_q('m_' + c)}) / {_q('d_' + c)} > 7 END)" for c in V4_FILTER_COLUMNS)
    return f"""n AS (SELECT range_id, count(*) AS n_rows FROM clean GROUP BY range_id),
comp AS (SELECT * FROM clean WHERE {complete}),
med AS (SELECT range_id, {meds} FROM comp GROUP BY range_id),
mad AS (SELECT range_id, {mads} FROM comp JOIN med USING (range_id) GROUP BY range_id),
kept AS (
  SELECT clean.* FROM clean JOIN n USING (range_id) LEFT JOIN med USING (range_id) LEFT JOIN mad USING (range_id)
  WHERE n_rows <= 1 OR ({complete} AND NOT ({outlier}))
),
raw_pos AS (
  SELECT range_id, avg(CASE WHEN fix = 1 THEN lat END) AS mlat, avg(CASE WHEN fix = 1 THEN long END) AS mlon
  FROM kept GROUP BY range_id
)"""


# Hourly series of every HourlyV4 range: newest 10,000 hours, stationary
# positions from the kept hourly positions.
HOURLY_V4_SERIES_SQL = ("WITH " + _ranges("HourlyV4") + ",\n" + _series(
    "clean",
    "QUALIFY row_number() OVER (PARTITION BY range_id ORDER BY hour DESC) <= 10000",
    "avg(c.latitude) AS mlat, avg(c.longitude) AS mlon"))

# Hourly series of every HourlyV4Filtered range after the median-absolute-
# deviation filter; stationary positions from the kept raw rows; no cap.
HOURLY_V4_FILTERED_SERIES_SQL = ("WITH " + _ranges("HourlyV4Filtered") + ",\n" + _filter() + ",\n" + _series(
    "kept", "", "any_value(p.mlat) AS mlat, any_value(p.mlon) AS mlon").replace(
    "FROM capped c GROUP BY c.range_id", "FROM capped c JOIN raw_pos p USING (range_id) GROUP BY c.range_id"))


def _mad_kept(name: str, source: str, cols, extra: str = "") -> str:
    """Rows of ``source`` complete in ``cols`` that the outlier filter keeps."""
    complete = " AND ".join(f"{_q(c)} IS NOT NULL" for c in cols)
    meds = ", ".join(f"median({_q(c)}) AS {_q('m_' + c)}" for c in cols)
    mads = ", ".join(f"median(abs({_q(c)} - {_q('m_' + c)})) AS {_q('d_' + c)}" for c in cols)
    outlier = " OR ".join(
        f"(CASE WHEN {_q('d_' + c)} = 0 THEN abs({_q(c)} - {_q('m_' + c)}) > 0 "
        f"ELSE 0.6745 * abs({_q(c)} - {_q('m_' + c)}) / {_q('d_' + c)} > 7 END)" for c in cols)
    sel = ", ".join(f"{source}.{_q(c)}" for c in ["range_id", "timestamp"] + list(cols))
    return f"""{name}_med AS (SELECT range_id, {meds} FROM {source} WHERE {complete} GROUP BY range_id),
{name}_mad AS (
  SELECT range_id, {mads} FROM {source} JOIN {name}_med USING (range_id) WHERE {complete} GROUP BY range_id
),
{name} AS (
  SELECT {sel} FROM {source} JOIN n USING (range_id) LEFT JOIN {name}_med USING (range_id)
  LEFT JOIN {name}_mad USING (range_id)
  WHERE {complete} {extra} AND (n_rows <= 1 OR NOT ({outlier}))
)"""


def _calibrated() -> str:
    no2_order = ", ".join(_q(c) for c in ["timestamp"] + NO2_FILTER_COLUMNS)
    pm_order = ", ".join(_q(c) for c in ["timestamp"] + PM10_FILTER_COLUMNS)
    no2_case = "CASE f " + " ".join(f"WHEN '{c}' THEN {_q(c)}" for c in NO2_FEATURES) + " END"
    pm_case = "CASE f " + " ".join(f"WHEN '{c}' THEN {_q(c)}" for c in PM10_FEATURES) + " END"

    def lin(case: str) -> str:
        return (f"m.intercept + list_sum(list_transform(list_zip(m.features, m.coefficients), "
                f"lambda z: z[2] * (CASE z[1] {case[len('CASE f '):]})))")
    return f"""n AS (SELECT range_id, count(*) AS n_rows FROM clean GROUP BY range_id),
{_mad_kept("k1", "clean", NO2_FILTER_COLUMNS)},
{_mad_kept("k2", "clean", PM10_FILTER_COLUMNS, "AND pm110a > 0 AND pm210a > 0")},
models AS (SELECT DISTINCT ON (model_set, device_id, species) * FROM calib_models),
l1 AS (SELECT *, lead(afewrk3) OVER (PARTITION BY range_id ORDER BY {no2_order}) AS lag_afewrk3_1 FROM k1),
p1 AS (
  SELECT l1.range_id, date_trunc('hour', l1.timestamp) AS hour,
         CASE WHEN m.log_target THEN exp({lin(no2_case)}) ELSE {lin(no2_case)} END AS v
  FROM l1 JOIN r USING (range_id) JOIN models m ON m.model_set = r.no2m AND m.device_id = r.device_id
   AND m.species = 'NO2'
  WHERE l1.lag_afewrk3_1 IS NOT NULL
),
k2l AS (SELECT *, ln(pm110a) AS log_pm110a, ln(pm210a) AS log_pm210a FROM k2),
l2 AS (
  SELECT *, lead(log_pm110a, 1) OVER w AS lag_log_pm110a_1, lead(log_pm110a, 2) OVER w AS lag_log_pm110a_2,
         lead(log_pm210a, 1) OVER w AS lag_log_pm210a_1, lead(log_pm210a, 2) OVER w AS lag_log_pm210a_2
  FROM k2l WINDOW w AS (PARTITION BY range_id ORDER BY {pm_order})
),
p2 AS (
  SELECT l2.range_id, date_trunc('hour', l2.timestamp) AS hour,
         CASE WHEN m.log_target THEN exp({lin(pm_case)}) ELSE {lin(pm_case)} END AS v
  FROM l2 JOIN r USING (range_id) JOIN models m ON m.model_set = r.pm10m AND m.device_id = r.device_id
   AND m.species = 'PM10'
  WHERE l2.lag_log_pm110a_2 IS NOT NULL AND l2.lag_log_pm210a_2 IS NOT NULL
),
raw_pos AS (
  SELECT range_id, avg(CASE WHEN fix = 1 THEN lat END) AS mlat, avg(CASE WHEN fix = 1 THEN long END) AS mlon
  FROM clean GROUP BY range_id
)"""


_CALIBRATED_HOURLY = """
  SELECT h.range_id, h.hour, a.v AS "NO₂", b.v AS "PM10", h.latitude, h.longitude
  FROM (SELECT range_id, date_trunc('hour', timestamp) AS hour, avg(CASE WHEN fix = 1 THEN lat END) AS latitude,
               avg(CASE WHEN fix = 1 THEN long END) AS longitude
        FROM clean GROUP BY range_id, date_trunc('hour', timestamp)) h
  LEFT JOIN (SELECT range_id, hour, avg(v) AS v FROM p1 GROUP BY ALL) a USING (range_id, hour)
  LEFT JOIN (SELECT range_id, hour, avg(v) AS v FROM p2 GROUP BY ALL) b USING (range_id, hour)"""

# Hourly calibrated NO₂ and PM10 of every HourlyV4Calibrated range: each
# pollutant filtered on its own inputs, lags from the next kept rows in
# (time, inputs) order, per-row predictions averaged per hour.
HOURLY_V4_CALIBRATED_SERIES_SQL = ("WITH " + _ranges("HourlyV4Calibrated") + ",\n" + _calibrated() + ",\n" + _series(
    "clean", "", "any_value(p.mlat) AS mlat, any_value(p.mlon) AS mlon", ["NO₂", "PM10"], "μg/m³",
    _CALIBRATED_HOURLY).replace(
    "FROM capped c GROUP BY c.range_id", "FROM capped c JOIN raw_pos p USING (range_id) GROUP BY c.range_id"))


def _outlier_report() -> str:
    cols = V4_FILTER_COLUMNS
    complete = " AND ".join(f"{_q(c)} IS NOT NULL" for c in cols)
    test = {c: (f"(CASE WHEN {_q('d_' + c)} = 0 THEN abs({_q(c)} - {_q('m_' + c)}) > 0 "
                f"ELSE 0.6745 * abs({_q(c)} - {_q('m_' + c)}) / {_q('d_' + c)} > 7 END)") for c in cols}
    counts = ",\n         ".join(f"count(*) FILTER (WHERE {complete} AND {test[c]}) AS {_q('o_' + c)}" for c in cols)
    kept = f"count(*) FILTER (WHERE n_rows <= 1 OR ({complete} AND NOT ({' OR '.join(test.values())})))"
    unpivot = ", ".join(_q("o_" + c) for c in cols)
    return f"""WITH {_ranges("HourlyV4Filtered")},
{_filter()},
per_range AS (
  SELECT clean.range_id, any_value(n_rows) AS n_rows, count(*) FILTER (WHERE {complete}) AS n_complete,
         {kept} AS kept,
         {counts}
  FROM clean JOIN n USING (range_id) LEFT JOIN med USING (range_id) LEFT JOIN mad USING (range_id)
  GROUP BY clean.range_id),
long AS (SELECT * FROM per_range UNPIVOT (n_outliers FOR col IN ({unpivot})))
SELECT range_id, substr(col, 3) AS "column", n_rows, n_complete, n_outliers,
       CASE WHEN n_complete > 0 THEN n_outliers / n_complete END AS outlier_share,
       coalesce(n_outliers / n_complete > 0.05, false) AS flagged, kept / n_rows AS kept_share
FROM long WHERE n_rows >= 2"""


# Per filtered range and tested column: outliers the filter flags and the share of rows it keeps.
OUTLIER_REPORT_SQL = _outlier_report()
