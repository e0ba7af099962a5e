-- Long weather observation rows: each report key (other than '$') whose code the document's parameter list
-- names gives one row at the period's day plus '$' minutes; the first document holding a
-- (site, field, start) keeps its value.
WITH d AS (SELECT doc_id, fetched_at, body FROM feed_docs WHERE feed = 'weather_obs'),
pa AS (
  SELECT doc_id, CASE WHEN json_type(g) = 'ARRAY' THEN g ELSE json_array(g) END AS arr
  FROM (SELECT doc_id, json_extract(body, '$.SiteRep.Wx.Param') AS g FROM d) WHERE g IS NOT NULL),
params AS (
  SELECT doc_id, json_extract_string(el, '$.name') AS code, json_extract_string(el, '$."$"') AS field,
         json_extract_string(el, '$.units') AS unit
  FROM (SELECT doc_id, json_extract(arr, '$[' || i || ']') AS el
        FROM pa, range(CAST(json_array_length(arr) AS BIGINT)) t(i))),
loc AS (
  SELECT doc_id, fetched_at, TRY_CAST(json_extract_string(l, '$.i') AS INTEGER) AS site_id,
         CASE WHEN json_type(json_extract(l, '$.Period')) = 'ARRAY' THEN json_extract(l, '$.Period')
              ELSE json_array(json_extract(l, '$.Period')) END AS periods
  FROM (SELECT doc_id, fetched_at, json_extract(body, '$.SiteRep.DV.Location') AS l FROM d)
  WHERE l IS NOT NULL AND json_extract(l, '$.Period') IS NOT NULL),
per AS (
  SELECT doc_id, fetched_at, site_id, pi, json_extract(periods, '$[' || pi || ']') AS p
  FROM loc, range(CAST(json_array_length(periods) AS BIGINT)) t(pi) WHERE site_id IS NOT NULL),
reps AS (
  SELECT doc_id, fetched_at, site_id, pi,
         CAST(try_strptime(left(json_extract_string(p, '$.value'), 10), '%Y-%m-%d') AS TIMESTAMP) AS day,
         CASE WHEN json_type(json_extract(p, '$.Rep')) = 'ARRAY' THEN json_extract(p, '$.Rep')
              ELSE json_array(json_extract(p, '$.Rep')) END AS rs
  FROM per WHERE json_extract(p, '$.Rep') IS NOT NULL),
rep AS (
  SELECT doc_id, fetched_at, site_id, pi, ri, day, json_extract(rs, '$[' || ri || ']') AS r
  FROM reps, range(CAST(json_array_length(rs) AS BIGINT)) t(ri)),
cells AS (
  SELECT doc_id, fetched_at, site_id, pi, ri,
         (day + TRY_CAST(json_extract_string(r, '$."$"') AS INTEGER) * INTERVAL 1 MINUTE) AT TIME ZONE 'UTC' AS start_time,
         k AS code, json_extract_string(r, '$."' || k || '"') AS value
  FROM (SELECT *, unnest(json_keys(r)) AS k FROM rep WHERE json_type(r) = 'OBJECT') WHERE k <> '$'),
coded AS (
  SELECT c.*, p.field, p.unit FROM cells c JOIN params p ON p.doc_id = c.doc_id AND p.code = c.code
  WHERE c.start_time IS NOT NULL AND p.field IS NOT NULL)
SELECT site_id, field,
       arg_min({'u': unit, 'v': value}, {'f': fetched_at, 'd': doc_id, 'p': pi, 'r': ri}).u AS unit,
       start_time, 3600 AS duration,
       arg_min({'u': unit, 'v': value}, {'f': fetched_at, 'd': doc_id, 'p': pi, 'r': ri}).v AS value
FROM coded GROUP BY site_id, field, start_time
