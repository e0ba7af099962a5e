-- Raw v3 rows of each Demo range, one row per reading and channel, positions as stored.
WITH r AS (SELECT range_id, device_id, start_timestamp AS s, end_timestamp AS e FROM device_ranges WHERE loader = 'Demo'),
raw AS (
  SELECT DISTINCT r.range_id, v.*
  FROM readings_v3 v JOIN r ON v.id = r.device_id
   AND (r.s IS NULL OR v.timestamp > r.s) AND (r.e IS NULL OR v.timestamp < r.e)),
clean AS (
  SELECT range_id, id, timestamp,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
         CASE WHEN isnan(humidity) THEN NULL ELSE humidity END AS humidity,
         CASE WHEN isnan(bat_v) THEN NULL ELSE bat_v END AS bat_v,
         CASE WHEN isnan(m_no2) THEN NULL ELSE m_no2 END AS m_no2,
         CASE WHEN isnan(no2_w) THEN NULL ELSE no2_w END AS no2_w,
         CASE WHEN isnan(no2_a) THEN NULL ELSE no2_a END AS no2_a
  FROM raw)
SELECT range_id, timestamp, latitude, longitude, species, value, CAST(id AS VARCHAR) AS device_id, '' AS unit
FROM clean UNPIVOT INCLUDE NULLS (value FOR species IN (temp, humidity, bat_v, m_no2, no2_w, no2_a))
