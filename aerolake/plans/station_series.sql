-- Stored values of each Station range's site and species, with the site position.
WITH r AS (
  SELECT range_id, start_timestamp AS s, end_timestamp AS e,
         json_extract_string(loader_args, '$.kwargs.site_code') AS site, upper(species) AS sp
  FROM device_ranges WHERE loader = 'Station')
SELECT r.range_id, x.timestamp, st.latitude, st.longitude, lower(x.species_code) AS species,
       CASE WHEN isnan(x.value) THEN NULL ELSE x.value END AS value, x.site_code AS device_id, '' AS unit
FROM r JOIN station_readings x ON x.site_code = r.site AND upper(x.species_code) = r.sp
  AND (r.s IS NULL OR x.timestamp > r.s) AND (r.e IS NULL OR x.timestamp < r.e)
JOIN station_sites st ON st.site_code = x.site_code
