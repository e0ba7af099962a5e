"""DuckDB statement of the series catalogue, over the stored tables.

It states the result of ``series_catalog`` with a recursive walk of proxy
experiments and is used only to test the job. The species lists come from
the schema constants, so the text is generated once here.
"""

from __future__ import annotations

from aerolake.schemas import V3_HOURLY_SPECIES, V4_HOURLY_SPECIES


def _list(values) -> str:
    return "[" + ", ".join(f"'{v}'" for v in values) + "]"


# Every (root experiment, range, device label, species) series its ranges can produce.
SERIES_CATALOG_SQL = f"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT src, dst FROM (
    SELECT experiment_id AS src, unnest(CAST(json_extract(loader_args, '$.kwargs.experiment_ids') AS BIGINT[])) AS dst
    FROM device_ranges WHERE loader = 'Proxy') WHERE dst IS NOT NULL),
walk(root, path, e) AS (
  SELECT DISTINCT experiment_id, [experiment_id], experiment_id FROM device_ranges
  UNION ALL
  SELECT w.root, list_append(w.path, x.dst), x.dst FROM walk w JOIN edges x ON w.e = x.src
  WHERE NOT list_contains(w.path, x.dst)),
r AS (
  SELECT range_id, experiment_id, device_id, upper(species) AS range_species,
         CASE WHEN loader = 'Precomputed' THEN json_extract_string(loader_args, '$.kwargs.loader') ELSE loader END AS kind,
         CASE WHEN loader = 'Precomputed' THEN json_extract(loader_args, '$.kwargs.kwargs')
              ELSE json_extract(loader_args, '$.kwargs') END AS kw
  FROM device_ranges WHERE loader <> 'Proxy'),
t AS (
  SELECT range_id, experiment_id, kind,
         coalesce(json_extract_string(kw, '$.device_name'),
                  CASE WHEN kind = 'Station' THEN json_extract_string(kw, '$.site_code')
                       ELSE CAST(device_id AS VARCHAR) END) AS device,
         CASE WHEN json_array_length(json_extract(kw, '$.location')) = 2
              THEN CAST(json_extract(kw, '$.location[0]') AS DOUBLE) END AS location_latitude,
         CASE WHEN json_array_length(json_extract(kw, '$.location')) = 2
              THEN CAST(json_extract(kw, '$.location[1]') AS DOUBLE) END AS location_longitude,
         CASE WHEN kind IN ('HourlyV3', 'HourlyDemo', 'Demo') THEN {_list(V3_HOURLY_SPECIES)}
              WHEN kind IN ('HourlyV4', 'HourlyV4Filtered') THEN {_list(V4_HOURLY_SPECIES)}
              WHEN kind = 'HourlyV4Calibrated' THEN ['NO₂', 'PM10']
              WHEN kind = 'Station' THEN [lower(range_species)] END AS species_list
  FROM r WHERE kind <> 'V4Status')
SELECT DISTINCT w.root AS experiment_id, t.range_id, t.device, unnest(t.species_list) AS species,
       t.location_latitude, t.location_longitude
FROM walk w JOIN t ON t.experiment_id = w.e
"""
