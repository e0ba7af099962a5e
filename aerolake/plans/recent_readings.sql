-- Every v3 row of the day before the newest reading.
SELECT * FROM readings_v3 WHERE timestamp > (SELECT max(timestamp) FROM readings_v3) - INTERVAL 1 DAY
