-- Reading keys stored more than once, with their row and distinct-version counts.
SELECT 'v3' AS version, id, timestamp, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM (SELECT *, count(*) AS c FROM readings_v3 GROUP BY ALL) GROUP BY id, timestamp HAVING sum(c) > 1
UNION ALL
SELECT 'v4' AS version, id, timestamp, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_variants
FROM (SELECT *, count(*) AS c FROM readings_v4 GROUP BY ALL) GROUP BY id, timestamp HAVING sum(c) > 1
