"""DuckDB statements of the feed imports and weather views, over the stored tables.

They state the results of the site imports and of the weather views (long,
wide, sites with data, hourly wind, wind rose) straight from the JSON
documents and are used only to test the jobs. Texts are generated from the
field lists and composed from the observation statement beside them.
"""

from __future__ import annotations

from importlib import resources

from aerolake.plans.feeds import SITE_DOUBLES, SITE_FIELDS, SITE_TIMESTAMPS

_ELEMENTS = """a AS (SELECT doc_id, fetched_at, CASE WHEN json_type(g) = 'ARRAY' THEN g ELSE json_array(g) END AS arr
      FROM d WHERE g IS NOT NULL),
e AS (
  SELECT doc_id, fetched_at, i, json_extract(arr, '$[' || i || ']') AS el
  FROM a, range(CAST(json_array_length(arr) AS BIGINT)) t(i))"""


def _site_field(attr: str, col: str) -> str:
    raw = f"nullif(json_extract_string(el, '$.\"{attr}\"'), '')"
    if col in SITE_TIMESTAMPS:
        return f"try_strptime({raw}, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS {col}"
    if col in SITE_DOUBLES:
        return f"TRY_CAST({raw} AS DOUBLE) AS {col}"
    return f"{raw} AS {col}"


def _station_sites() -> str:
    others = [c for _, c in SITE_FIELDS if c != "site_code"]
    fields = ",\n         ".join(_site_field(a, c) for a, c in SITE_FIELDS)
    packed = "{" + ", ".join(f"'{c}': {c}" for c in others) + "}"
    picks = ",\n       ".join(f"CASE WHEN u.site_code IS NOT NULL THEN u.v.{c} ELSE t.{c} END AS {c}" for c in others)
    return f"""WITH d AS (
  SELECT doc_id, fetched_at, json_extract(body, '$.Sites.Site') AS g FROM feed_docs WHERE feed = 'station_sites'),
{_ELEMENTS},
r AS (
  SELECT doc_id, fetched_at, i,
         {fields}
  FROM e),
u AS (
  SELECT site_code, arg_max({packed}, {{'f': fetched_at, 'o': doc_id, 'p': i}}) AS v, min(fetched_at) AS first_sync
  FROM r WHERE site_code IS NOT NULL GROUP BY site_code)
SELECT coalesce(t.site_code, u.site_code) AS site_code,
       {picks},
       CASE WHEN t.site_code IS NOT NULL THEN t.last_laqn_sync ELSE u.first_sync END AS last_laqn_sync
FROM station_sites t FULL JOIN u ON t.site_code = u.site_code"""


# The station sites table after applying the site documents: the latest element of a code sets every
# field (empty text is null); stored sites keep their sync time, new ones take their first document's.
IMPORT_STATION_SITES_SQL = _station_sites()

# Weather observation sites keyed by (site_id, 'wxobs'); the latest document's name and position win.
IMPORT_WEATHER_SITES_SQL = f"""WITH d AS (
  SELECT doc_id, fetched_at, json_extract(body, '$.Locations.Location') AS g FROM feed_docs
  WHERE feed = 'weather_sites'),
{_ELEMENTS},
r AS (
  SELECT doc_id, fetched_at, i, TRY_CAST(json_extract_string(el, '$.id') AS INTEGER) AS site_id,
         json_extract_string(el, '$.name') AS name,
         TRY_CAST(json_extract_string(el, '$.latitude') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(el, '$.longitude') AS DOUBLE) AS longitude
  FROM e)
SELECT site_id, 'wxobs' AS mode,
       arg_max({{'n': name, 'a': latitude, 'o': longitude}}, {{'f': fetched_at, 'd': doc_id, 'p': i}}).n AS name,
       arg_max({{'n': name, 'a': latitude, 'o': longitude}}, {{'f': fetched_at, 'd': doc_id, 'p': i}}).a AS latitude,
       arg_max({{'n': name, 'a': latitude, 'o': longitude}}, {{'f': fetched_at, 'd': doc_id, 'p': i}}).o AS longitude
FROM r WHERE site_id IS NOT NULL GROUP BY site_id"""


def _statement(name: str) -> str:
    return resources.files("aerolake.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


_OBS_AND_SITES = (f"obs AS (\n{_statement('import_weather_observations')}\n),\n"
                  f"sites AS (\n{IMPORT_WEATHER_SITES_SQL}\n),\n"
                  "long_rows AS (\n  SELECT o.site_id, s.name AS site_name, o.start_time, o.duration, o.field, o.unit,"
                  " o.value\n  FROM obs o JOIN sites s USING (site_id))")

# Observations with their site name, as long rows.
WEATHER_LONG_SQL = f"WITH {_OBS_AND_SITES}\nSELECT * FROM long_rows"

# One row per (site, time) with the text of five chosen fields.
WEATHER_WIDE_SQL = f"""WITH {_OBS_AND_SITES}
SELECT site_id, start_time,
       max(value) FILTER (WHERE field = 'Wind Direction') AS wind_direction,
       max(value) FILTER (WHERE field = 'Wind Speed') AS wind_speed,
       max(value) FILTER (WHERE field = 'Air Temperature') AS air_temperature,
       max(value) FILTER (WHERE field = 'Relative Humidity') AS relative_humidity,
       max(value) FILTER (WHERE field = 'Pressure') AS pressure
FROM long_rows GROUP BY site_id, start_time"""

# Sites with at least one observation.
WEATHER_SITES_WITH_DATA_SQL = f"""WITH {_OBS_AND_SITES}
SELECT * FROM sites WHERE site_id IN (SELECT site_id FROM obs)"""

_COMPASS = " ".join(f"WHEN '{lab}' THEN {22.5 * i}" for i, lab in enumerate(
    ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]))

_HOURLY_WIND = f"""wind AS (
  SELECT site_id, start_time AS timestamp,
         1.15 * TRY_CAST(max(value) FILTER (WHERE field = 'Wind Speed') AS DOUBLE) AS wind_speed,
         CASE max(value) FILTER (WHERE field = 'Wind Direction') {_COMPASS} END AS wind_dir
  FROM long_rows GROUP BY site_id, start_time),
nxt AS (SELECT *, lead(timestamp) OVER (PARTITION BY site_id ORDER BY timestamp) AS nx FROM wind),
gaps AS (
  SELECT site_id, unnest(generate_series(timestamp + INTERVAL 1 HOUR, nx - INTERVAL 1 HOUR, INTERVAL 1 HOUR))
           AS timestamp, wind_speed, wind_dir
  FROM nxt WHERE nx > timestamp + INTERVAL 1 HOUR),
hourly_wind AS (
  SELECT site_id, timestamp, wind_speed, wind_dir, false AS filled FROM wind
  UNION ALL SELECT site_id, timestamp, wind_speed, wind_dir, true AS filled FROM gaps)"""

# Hourly wind per site, missing hours repeating the previous observation hour.
WEATHER_HOURLY_WIND_SQL = f"WITH {_OBS_AND_SITES},\n{_HOURLY_WIND}\nSELECT * FROM hourly_wind"

# Observation counts per site on 19 one-unit speed bins x 24 sectors of 15 degrees.
WIND_ROSE_SQL = f"""WITH {_OBS_AND_SITES},
{_HOURLY_WIND},
observed AS (SELECT * FROM hourly_wind WHERE NOT filled),
binned AS (
  SELECT site_id, floor(wind_speed) AS speed_bin,
         -7.5 + 15 * floor((((wind_dir + 7.5) % 360) + 360) % 360 / 15) AS dir_bin
  FROM observed WHERE wind_speed >= 0 AND wind_speed < 19 AND wind_dir IS NOT NULL),
counts AS (SELECT site_id, speed_bin, dir_bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (
  SELECT s.site_id, CAST(a.sb AS DOUBLE) AS speed_bin, -7.5 + 15 * b.k AS dir_bin
  FROM (SELECT DISTINCT site_id FROM observed) s, range(19) a(sb), range(24) b(k))
SELECT g.site_id, g.speed_bin, g.dir_bin, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON c.site_id = g.site_id AND c.speed_bin = g.speed_bin AND c.dir_bin = g.dir_bin"""

# Weather sites within 40 km (haversine on a 6,371 km sphere) of the default centre in south London.
SITES_WITHIN_RADIUS_SQL = f"""WITH sites AS (
{IMPORT_WEATHER_SITES_SQL}
),
c AS (SELECT 51.3763008 AS centre_latitude, -0.0987762 AS centre_longitude),
d AS (
  SELECT s.site_id, s.name, c.centre_latitude, c.centre_longitude,
         2 * 6371000.0 * asin(least(1.0, sqrt(
           pow(sin(radians(s.latitude - c.centre_latitude) / 2), 2)
           + cos(radians(c.centre_latitude)) * cos(radians(s.latitude))
             * pow(sin(radians(s.longitude - c.centre_longitude) / 2), 2)))) AS distance_m
  FROM sites s, c WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL)
SELECT * FROM d WHERE distance_m < 40000"""
