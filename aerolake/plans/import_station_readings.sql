-- The station readings table after applying the data documents: the last element of a key in the latest
-- document sets its value (empty gives null); stored keys keep their sync time, new ones take the first
-- document's fetch time.
WITH d AS (
  SELECT doc_id, fetched_at, json_extract_string(body, '$.AirQualityData."@SiteCode"') AS site_code,
         json_extract(body, '$.AirQualityData.Data') AS g
  FROM feed_docs WHERE feed = 'station_data'),
a AS (SELECT doc_id, fetched_at, site_code, CASE WHEN json_type(g) = 'ARRAY' THEN g ELSE json_array(g) END AS arr
      FROM d WHERE g IS NOT NULL),
e AS (
  SELECT doc_id, fetched_at, site_code, i, json_extract(arr, '$[' || i || ']') AS el
  FROM a, range(CAST(json_array_length(arr) AS BIGINT)) t(i)),
r AS (
  SELECT doc_id, fetched_at, i, site_code, json_extract_string(el, '$."@SpeciesCode"') AS species_code,
         try_strptime(nullif(json_extract_string(el, '$."@MeasurementDateGMT"'), ''), '%Y-%m-%d %H:%M:%S')
           AT TIME ZONE 'UTC' AS timestamp,
         TRY_CAST(nullif(json_extract_string(el, '$."@Value"'), '') AS DOUBLE) AS value
  FROM e),
u AS (
  SELECT site_code, species_code, timestamp,
         arg_max({'v': value}, {'f': fetched_at, 'o': doc_id, 'p': i}).v AS value, min(fetched_at) AS first_sync
  FROM r WHERE site_code IS NOT NULL AND species_code IS NOT NULL AND timestamp IS NOT NULL
  GROUP BY site_code, species_code, timestamp),
t AS (SELECT DISTINCT ON (site_code, species_code, timestamp) site_code, species_code, timestamp, value, last_laqn_sync
      FROM station_readings)
SELECT coalesce(t.site_code, u.site_code) AS site_code, coalesce(t.species_code, u.species_code) AS species_code,
       coalesce(t.timestamp, u.timestamp) AS timestamp,
       CASE WHEN u.site_code IS NOT NULL THEN u.value ELSE t.value END AS value,
       CASE WHEN t.site_code IS NOT NULL THEN t.last_laqn_sync ELSE u.first_sync END AS last_laqn_sync
FROM t FULL JOIN u ON t.site_code = u.site_code AND t.species_code = u.species_code AND t.timestamp = u.timestamp
