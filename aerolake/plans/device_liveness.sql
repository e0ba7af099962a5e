-- Alive when the last reading is less than 80 s before the newest reading of either table.
WITH now AS (SELECT greatest((SELECT max(timestamp) FROM readings_v3), (SELECT max(timestamp) FROM readings_v4)) AS t)
SELECT 'v3' AS version, id, max(timestamp) AS last_reading,
       epoch_us((SELECT t FROM now)) - epoch_us(max(timestamp)) < 80000000 AS alive
FROM readings_v3 GROUP BY id
UNION ALL
SELECT 'v4' AS version, id, max(timestamp) AS last_reading,
       epoch_us((SELECT t FROM now)) - epoch_us(max(timestamp)) < 80000000 AS alive
FROM readings_v4 GROUP BY id
