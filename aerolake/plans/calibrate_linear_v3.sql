-- Linear NO2 of each distinct v3 row from the 'v3-linear' model of its device, humidity and temperature
-- imputed from the device's newest valid value; a null or NaN feature gives null.
WITH d AS (SELECT DISTINCT * FROM readings_v3),
f AS (
  SELECT id,
         arg_max(humidity, timestamp) FILTER (WHERE NOT isnan(humidity) AND humidity > 30 AND humidity < 95) AS h,
         arg_max(temp, timestamp) FILTER (WHERE NOT isnan(temp) AND temp > -30 AND temp < 80) AS t
  FROM readings_v3 GROUP BY id),
i AS (
  SELECT d.id, d.timestamp,
         CASE WHEN isnan(d.no2_w) THEN NULL ELSE d.no2_w END AS no2_w,
         CASE WHEN isnan(d.no2_a) THEN NULL ELSE d.no2_a END AS no2_a,
         CASE WHEN isnan(d.m_no2) THEN NULL ELSE d.m_no2 END AS m_no2,
         CASE WHEN NOT isnan(d.humidity) AND d.humidity > 30 AND d.humidity < 95 THEN d.humidity ELSE f.h END AS humidity,
         CASE WHEN NOT isnan(d.temp) AND d.temp > -30 AND d.temp < 80 THEN d.temp ELSE f.t END AS temp
  FROM d LEFT JOIN f USING (id)),
m AS (
  SELECT DISTINCT ON (device_id) device_id AS id, features, coefficients, intercept, log_target
  FROM calib_models WHERE model_set = 'v3-linear' AND species = 'NO2'),
terms AS (
  SELECT i.id, i.timestamp, m.intercept, m.log_target,
         list_transform(list_zip(m.features, m.coefficients), lambda z: z[2] * (CASE z[1]
           WHEN 'no2_w' THEN i.no2_w WHEN 'no2_a' THEN i.no2_a WHEN 'm_no2' THEN i.m_no2
           WHEN 'humidity' THEN i.humidity WHEN 'temp' THEN i.temp END)) AS ts
  FROM i JOIN m USING (id))
SELECT id, timestamp,
       CASE WHEN list_count(ts) < len(ts) THEN NULL
            WHEN log_target THEN exp(intercept + list_sum(ts)) ELSE intercept + list_sum(ts) END AS no2
FROM terms
