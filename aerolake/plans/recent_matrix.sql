-- Device x time cells of the last day's m_no2, empty cells as 0.
WITH w AS (
  SELECT id, timestamp, CASE WHEN isnan(m_no2) THEN NULL ELSE m_no2 END AS v FROM readings_v3
  WHERE timestamp > (SELECT max(timestamp) FROM readings_v3) - INTERVAL 1 DAY),
d AS (SELECT DISTINCT id FROM w),
t AS (SELECT DISTINCT timestamp FROM w),
v AS (SELECT id, timestamp, avg(v) AS v FROM w GROUP BY id, timestamp)
SELECT d.id, t.timestamp, coalesce(v.v, 0.0) AS value
FROM d CROSS JOIN t LEFT JOIN v ON v.id = d.id AND v.timestamp = t.timestamp
