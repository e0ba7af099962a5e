-- Station groups after applying the group documents in (fetched_at, doc_id) order: the latest element of a
-- name sets description and URL; the first document holding a name sets its sync time.
WITH d AS (
  SELECT doc_id, fetched_at, json_extract(body, '$.Groups.Group') AS g FROM feed_docs WHERE feed = 'station_groups'),
a AS (SELECT doc_id, fetched_at, CASE WHEN json_type(g) = 'ARRAY' THEN g ELSE json_array(g) END AS arr FROM d
      WHERE g IS NOT NULL),
e AS (
  SELECT doc_id, fetched_at, i, json_extract(arr, '$[' || i || ']') AS el
  FROM a, range(CAST(json_array_length(arr) AS BIGINT)) t(i)),
r AS (
  SELECT doc_id, fetched_at, i, json_extract_string(el, '$."@GroupName"') AS group_name,
         json_extract_string(el, '$."@Description"') AS description,
         json_extract_string(el, '$."@WebsiteURL"') AS website_url
  FROM e)
SELECT group_name,
       arg_max({'d': description, 'u': website_url}, {'f': fetched_at, 'o': doc_id, 'p': i}).d AS description,
       arg_max({'d': description, 'u': website_url}, {'f': fetched_at, 'o': doc_id, 'p': i}).u AS website_url,
       min(fetched_at) AS last_laqn_sync
FROM r WHERE group_name IS NOT NULL GROUP BY group_name
