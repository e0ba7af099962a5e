-- Hourly v3 series of every HourlyV3 / HourlyDemo range, gap markers taken
-- from a dense hour grid between the range's first and last kept hour.
WITH r AS (
  SELECT range_id, device_id, start_timestamp AS s, end_timestamp AS e,
         json_extract_string(loader_args, '$.kwargs.device_name') AS device_name,
         CAST(json_extract(loader_args, '$.kwargs.location[0]') AS DOUBLE) AS loc_lat,
         CAST(json_extract(loader_args, '$.kwargs.location[1]') AS DOUBLE) AS loc_lon,
         coalesce(lower(json_extract_string(loader_args, '$.kwargs.mobile')) IN ('false', '0'), false) AS stationary
  FROM device_ranges WHERE loader IN ('HourlyV3', 'HourlyDemo')
),
raw AS (
  SELECT DISTINCT r.range_id, v.*
  FROM readings_v3 v JOIN r ON v.id = r.device_id
   AND (r.s IS NULL OR v.timestamp > r.s) AND (r.e IS NULL OR v.timestamp < r.e)
),
hourly AS (
  SELECT range_id, date_trunc('hour', timestamp) AS hour,
         avg(CASE WHEN NOT isnan(temp) THEN temp END) AS temp,
         avg(CASE WHEN NOT isnan(humidity) THEN humidity END) AS humidity,
         avg(CASE WHEN NOT isnan(bat_v) THEN bat_v END) AS bat_v,
         avg(CASE WHEN NOT isnan(m_no2) THEN m_no2 END) AS m_no2,
         avg(CASE WHEN NOT isnan(no2_w) THEN no2_w END) AS no2_w,
         avg(CASE WHEN NOT isnan(no2_a) THEN no2_a END) AS no2_a,
         avg(CASE WHEN gps_fix = 1 AND NOT isnan(latitude) THEN latitude END) AS latitude,
         avg(CASE WHEN gps_fix = 1 AND NOT isnan(longitude) THEN longitude END) AS longitude
  FROM raw GROUP BY ALL
),
capped AS (
  SELECT * FROM hourly
  QUALIFY row_number() OVER (PARTITION BY range_id ORDER BY hour DESC) <= 10000
),
ends AS (
  SELECT range_id, min(hour) AS f, max(hour) AS l, avg(latitude) AS mlat, avg(longitude) AS mlon
  FROM capped GROUP BY range_id
),
grid AS (
  SELECT range_id, unnest(generate_series(f, l, INTERVAL 1 HOUR)) AS hour FROM ends
),
dense AS (
  SELECT g.range_id, g.hour, c.hour IS NOT NULL AS present, c.latitude, c.longitude,
         c.temp, c.humidity, c.bat_v, c.m_no2, c.no2_w, c.no2_a
  FROM grid g LEFT JOIN capped c ON c.range_id = g.range_id AND c.hour = g.hour
),
long AS (
  SELECT * FROM dense
  UNPIVOT INCLUDE NULLS (value FOR species IN (temp, humidity, bat_v, m_no2, no2_w, no2_a))
),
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
       m.species, m.value,
       coalesce(r.device_name, CAST(r.device_id AS VARCHAR)) AS device_id, '' AS unit
FROM marked m JOIN ends e ON e.range_id = m.range_id JOIN r ON r.range_id = m.range_id
WHERE m.value IS NOT NULL OR m.pv IS NOT NULL OR m.nv IS NOT NULL OR m.hour = e.f OR m.hour = e.l
