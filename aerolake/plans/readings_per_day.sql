-- Rows per UTC day, zero-filled from the first to the last day with data.
WITH d AS (SELECT CAST(timestamp AS DATE) AS day, count(*) AS n FROM readings_v3 GROUP BY 1),
r AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT r.day, coalesce(d.n, 0) AS n FROM r LEFT JOIN d USING (day)
