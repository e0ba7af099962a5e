-- Humidity and temperature outside their plausible ranges take the device's newest valid value.
WITH f AS (
  SELECT id,
         arg_max(humidity, timestamp) FILTER (WHERE NOT isnan(humidity) AND humidity > 30 AND humidity < 95) AS h,
         arg_max(temp, timestamp) FILTER (WHERE NOT isnan(temp) AND temp > -30 AND temp < 80) AS t
  FROM readings_v3 GROUP BY id)
SELECT r.id, r.timestamp,
       CASE WHEN NOT isnan(r.humidity) AND r.humidity > 30 AND r.humidity < 95 THEN r.humidity ELSE f.h END AS humidity,
       CASE WHEN NOT isnan(r.temp) AND r.temp > -30 AND r.temp < 80 THEN r.temp ELSE f.t END AS temp
FROM readings_v3 r LEFT JOIN f USING (id)
