-- Per v3 device: last report, state at that time, rows and retries in the hour and day before it.
WITH last AS (SELECT id, max(timestamp) AS last_reading FROM readings_v3 GROUP BY id),
j AS (SELECT r.*, l.last_reading FROM readings_v3 r JOIN last l USING (id)),
c AS (
  SELECT id,
         CAST(sum(CASE WHEN timestamp > last_reading - INTERVAL 1 HOUR THEN retries END) AS BIGINT) AS retries_last_hour,
         CAST(sum(CASE WHEN timestamp > last_reading - INTERVAL 1 DAY THEN retries END) AS BIGINT) AS retries_last_day,
         count(*) FILTER (WHERE timestamp > last_reading - INTERVAL 1 HOUR) AS total_last_hour,
         count(*) FILTER (WHERE timestamp > last_reading - INTERVAL 1 DAY) AS total_last_day
  FROM j GROUP BY id)
SELECT DISTINCT j.id, j.last_reading, j.lonet_bat, j.bat_v, j.gps_fix, c.retries_last_hour, c.retries_last_day,
       c.total_last_hour, c.total_last_day, j.longitude, j.latitude
FROM j JOIN c USING (id)
WHERE j.timestamp = j.last_reading
