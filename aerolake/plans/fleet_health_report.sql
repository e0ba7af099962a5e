-- One health line per v4 device over its distinct rows, "now" being the newest reading.
WITH d AS (SELECT DISTINCT * FROM readings_v4),
last AS (SELECT id, max(timestamp) AS last_reading FROM d GROUP BY id),
now AS (SELECT max(timestamp) AS t FROM readings_v4),
m AS (SELECT device_id AS id, bool_or(species = 'NO2') AS has_no2, bool_or(species = 'PM10') AS has_pm10
      FROM calib_models WHERE model_set = 'fleet-2024' GROUP BY 1)
SELECT l.id, l.last_reading,
       epoch_us((SELECT t FROM now)) - epoch_us(l.last_reading) < 80000000 AS alive,
       count(*) FILTER (WHERE d.timestamp > l.last_reading - INTERVAL 1 DAY) AS rows_last_day,
       avg(CASE WHEN d.fix = 1 THEN 1.0 ELSE 0.0 END) AS fix_share,
       coalesce(any_value(m.has_no2), false) AS has_no2_model,
       coalesce(any_value(m.has_pm10), false) AS has_pm10_model
FROM last l JOIN d USING (id) LEFT JOIN m USING (id)
GROUP BY l.id, l.last_reading
